"""Text operators against plain versions of the same definitions, over small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm.bpe import SPLIT, Codec, load_ranks
from barflow.llm.chat import format_conversations, read_back
from barflow.llm.html import main_text
from barflow.llm.jaccard import near_duplicates
from barflow.llm.lines import drop_repeated_chunks
from barflow.llm.neighbours import nearest
from barflow.llm.packing import local_search, pack_documents, packed
from barflow.llm.quality import quality
from barflow.llm.substrings import drop_repeated_passages
from barflow.llm.suffixes import COVERS, drop_repeated_bytes

SCHEMA = "doc_id long, text string, n_words string, found string"


@pytest.fixture(scope="module")
def rows():
    """Random prose with copies, near copies, shared passages, repeats inside a text, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    texts = ["\n".join(" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(rng.randint(1, 8))) for _ in range(40)]
    passage = " ".join(word() for _ in range(120))
    texts += texts[:6] + [text + " " + passage for text in texts[6:12]] + [passage + "\t" + passage]
    texts += [" ".join(words[:-1] + ["Changed"]) for words in map(str.split, texts[12:20])]
    texts += [None, "", "   \n ", "one", "a " * 3000, "x" * 5000, "one\x0btwo\x0cthree\x85four"]
    return [(i, text, "taken", "taken") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, rows):
    got = {r.doc_id: r.q for r in docs.select("doc_id", quality(F.col("text")).alias("q")).collect()}
    for doc_id, text, *_ in rows:
        words = split(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 2000 else set(windows)
        repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [line for line in (text or "").split("\n") if split(line)]
        q = got[doc_id]
        assert (q.n_words, q.word_chars, q.n_repeat_words, q.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert q.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_chat_round_trip(spark):
    # Made-up turns: control strings, strings that look escaped already, and odd rows.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\/s> [\\INST] </s"), (1, 2, "assistant", None),
             (2, None, None, "hi"), (3, 0, "[INST]", "["), (3, 0, "[INST]", "[")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in read_back(formatted).collect()}
    assert all(r.identical for r in got.values())
    assert [got[i].n_turns for i in (1, 2, 3)] == [3, 1, 2]
    assert got[1].loss_chars == len(r"<\/s> [\\INST] </s")


def test_short_lines_that_repeat_everywhere_stay(spark):
    texts = [f"def {name}():\n    if {name}:\n        {{\n            return '{name}'\n        }}\n\n    }}\n}}\n" for name in ("first", "second")]
    texts += ["\n".join([f"own {i}", "a line of text that two documents share", "}", f"end {i}"]) for i in range(2)]
    docs = spark.createDataFrame([(i, text, "a", "b") for i, text in enumerate(texts)], "doc_id long, text string, left string, removed_from string")
    got = {r.doc_id: r for r in drop_repeated_chunks(docs).collect()}
    assert [got[i].text for i in range(4)] == [*texts[:3], "own 1\nend 1"]
    assert (got[3].left, got[3].removed_from, got[3].n_removed_lines) == ("a", "b", 2)


def test_line_chunks_keep_their_first_place(spark):
    shared = "\n".join(f"line {i}" for i in range(12))
    docs = spark.createDataFrame([(1, shared), (2, shared), (3, "alone"), (4, None), (None, shared), (5, "alone")], "doc_id long, text string")
    got = {r.doc_id: r for r in drop_repeated_chunks(docs).collect()}
    assert got[1].text == shared and got[None].text == shared and got[2].text == ""
    assert got[2].n_removed_lines == 12 and got[3].text == got[5].text == "alone" and got[4].text == ""


def test_shared_lines_go_from_different_texts(spark):
    rng = random.Random(5)
    passages = [[f"passage {p} line {i}" for i in range(p + 2)] for p in range(6)]
    own = lambda doc: [f"text {doc} line {rng.random()}" for _ in range(rng.randint(0, 4))]
    texts = [own(i) + rng.choice(passages) + own(i) + rng.choice(passages) + own(i) for i in range(40)] + [["same"] * 5, passages[3][1:3]]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in drop_repeated_chunks(docs.repartition(3), min_chars=0).collect()}
    seen = set()
    for doc_id, lines in enumerate(texts):
        gone = set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            gone |= {i, i + 1} if pair in seen else set()
            seen.add(pair)
        assert got[doc_id].text == "\n".join(line for i, line in enumerate(lines) if i not in gone)
        assert (got[doc_id].n_lines, got[doc_id].n_removed_lines) == (len(lines), len(gone))
    assert {line for lines in texts for line in lines} == {line for r in got.values() for line in r.text.split("\n") if line}


def test_similarity_groups(docs, rows):
    got = {r.doc_id: r for r in near_duplicates(docs, words=4, percent=85).collect()}
    sets = {}
    for doc_id, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in split(text)]
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = min(group[a], group[b])
    assert {i: (len(s), group[i]) for i, s in sets.items()} == {i: (r.n_shingles, r.component_id) for i, r in got.items()}


def test_similarity_of_very_long_texts(spark):
    numbers = [str(i) for i in range(1_100_000)]
    docs = spark.createDataFrame([(1, " ".join(numbers)), (2, " ".join(numbers[:-9]))], "doc_id long, text string")
    got = sorted(tuple(r) for r in near_duplicates(docs).collect())
    assert got == [(1, 1_099_996, 1), (2, 1_099_987, 1)]


def covered(size, starts, length):
    return {at for start in starts for at in range(start, start + length)}


def test_repeated_passages(docs, rows):
    got = {r.doc_id: r for r in drop_repeated_passages(docs, 13).collect()}
    first = {}
    for doc_id, text, *_ in rows:
        words = split(text)
        windows = [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        gone = covered(len(words), [i for i, w in enumerate(windows) if first.get(w, doc_id) < doc_id], 13)
        for window in windows:
            first.setdefault(window, doc_id)
        assert got[doc_id].kept == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_repeated_bytes(docs, rows):
    assert all({(a - b) % period for a in cover for b in cover} == set(range(period)) for period, cover in COVERS.items())
    got = {r.doc_id: r for r in drop_repeated_bytes(docs, 400).collect()}
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    seen = {}
    for text in texts.values():
        for i in range(len(text) - 399):
            seen[text[i:i + 400]] = seen.get(text[i:i + 400], 0) + 1
    for doc_id, text in texts.items():
        gone = covered(len(text), [i for i in range(len(text) - 399) if seen[text[i:i + 400]] > 1], 400)
        assert bytes(got[doc_id].kept) == bytes(byte for i, byte in enumerate(text) if i not in gone)
        assert got[doc_id].n_spans == sum(1 for i in gone if i - 1 not in gone)


@pytest.mark.parametrize("partitions", [1, 4])
def test_repeated_rows_are_one_document(spark, partitions):
    text = lambda name, size: " ".join(f"{name}{i}" for i in range(size))
    # 502 shared bytes: long enough to go, too short for the longer names of the samples.
    own, other, shared = text("long", 300), text("other", 91), text("shared", 57)
    docs = spark.createDataFrame([(5, f"{own} {shared}"), (5, f"{own} {shared}"), (7, f"{other} {shared}"), (8, other[:300])],
                                 "doc_id long, text string").repartition(partitions).cache()
    assert sorted((r.doc_id, r.n_removed) for r in drop_repeated_passages(docs, 13).collect())[:3] == [(5, 0), (5, 0), (7, 57)]
    left = sorted((r.doc_id, bytes(r.kept).decode()) for r in drop_repeated_bytes(docs, 400).collect())
    assert left == [(5, ""), (5, ""), (7, other), (8, other[:300])]


def test_byte_bpe_equals_library_and_round_trips(rows):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    codec = Codec(ranks)
    for text in [text or "" for _, text, *_ in rows] + ["don't 12 ½ 日本語 👩‍👩‍👧", " \n\n x", "\x00\x85"]:
        ids = codec.encode(text)
        assert ids == library.encode_ordinary(text)
        assert "".join(codec.decode(ids)) == text


def test_packing(docs, rows):
    got = pack_documents(docs, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    assert set(got.doc_id) == {row[0] for row in rows}
    ends = got.groupby("sequence_id").length.cumsum()
    assert (ends - got.length == got.offset).all() and ends.max() <= 256
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 256) + 1
    lengths = np.array([6, 4, 5, 5, 3, 3, 4])
    assert packed(lengths, 10)[0].max() == 2
    assert len(set(local_search(np.array([6, 3, 7, 4]), np.array([0, 0, 1, 2]), 10))) == 2


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 16))
    vectors[300:340] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 400, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        want = np.lexsort((np.arange(400), -score))[:5]
        hits += len(set(want) & set(got[got.query_id == query].vec_id))
    assert hits >= 0.9 * 40
    assert got[got.query_id == 0].sort_values("rank").vec_id.tolist() == [300, 301, 302, 303, 304]


def test_main_text():
    # A made-up page with every part that is left out.
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
            "<div class=cookie-notice>We use cookies</div><article><h1>A &amp; b</h1><p>One&nbsp; two <a href=x>three</a><p>Four"
            "<div class=comments><p>I liked this a lot</div></article><form>Sign up</form><footer>&copy; us</footer>")
    assert main_text(page) == "A & b\nOne two three\nFour"
    assert main_text(None) == main_text("") == ""


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (near_duplicates, drop_repeated_passages, drop_repeated_bytes, drop_repeated_chunks, pack_documents):
        assert operator(empty).count() == 0
