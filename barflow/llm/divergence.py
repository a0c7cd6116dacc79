"""Source divergence audit: how far the wording of each source is from the others of its language.

Every source gets a segment tree over the term ids of its language, with the
source's counts as leaves. Trees share nodes: two stretches of terms with the
same counts are one node, wherever they stand and whichever source they belong
to. To compare two sources, both trees are walked together from the top, and a pair
of nodes that comes up many times is followed and priced once.

Terms are dealt to blocks, so a large vocabulary becomes many small trees
whose results add up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNIT = 1_000_000_000  # shares are counted in billionths
HELD = 100_000  # tallies that a task holds before it passes them on
LEAVES = 1 << 18  # leaves of all trees of one block, about
COMPARED = 256  # sources whose comparisons with all others one task makes, about

# ASCII letters in lower case, every other ASCII character a space, all other bytes as they are.
_TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs per language and source, and in how many documents.

    Also gives each group one row without a term.
    """
    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in groups.items():
            terms = [None, *times]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *times.values()], pa.int64()),
                pa.array([0, *(documents[term] for term in times)], pa.int64())], names=["lang", "source", "term", "n", "documents"])

    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            terms = text.as_py().translate(_TERM_BYTES).split()
            times, documents = groups.setdefault((lang, source), (Counter(), Counter()))
            times.update(terms)
            documents.update(set(terms))
        if sum(len(times) for times, _ in groups.values()) > HELD:
            yield from passed_on()
            groups = {}
    yield from passed_on()


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """One segment tree per row of ``counts``, a power of two wide, with equal subtrees as one node.

    Returns the distinct counts; per level, leaves first, the left and right child of each
    node; and the root of each row. A node's number is its place in its level.
    """
    values, nodes = np.unique(counts, return_inverse=True)
    nodes, size, levels = nodes.reshape(counts.shape), len(values), []
    while nodes.shape[1] > 1:
        pairs, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        levels.append((pairs // size, pairs % size))
        nodes, size = above.reshape(len(nodes), -1), len(pairs)
    return values, levels, nodes[:, 0]


def leaf_pairs(levels: list, mine: int, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Walk tree ``mine`` together with each of ``theirs`` down to the leaves.

    Returns distinct triples (which of theirs, my leaf, their leaf) and how often each occurs.
    """
    who, x, y, times = np.arange(len(theirs)), np.full(len(theirs), mine), theirs, np.ones(len(theirs))
    for left, right in reversed(levels):
        who, x, y, times = np.tile(who, 2), np.r_[left[x], right[x]], np.r_[left[y], right[y]], np.tile(times, 2)
        size = int(max(x.max(), y.max())) + 1
        met, place = np.unique((who * size + x) * size + y, return_inverse=True)
        who, x, y, times = met // size // size, met // size % size, met % size, np.bincount(place, times)
    return who, x, y, times


def compare(table: pa.Table) -> pa.Table:
    """Divergence over the terms of one block, for the pairs of sources that are this task's share."""
    block = table.to_pandas()
    sources = block[block["term"].isna()].sort_values("source")
    held = block[block["term"].notna()]
    # Rare terms first: their counts are alike, so their subtrees are shared.
    terms = held.drop_duplicates("term").sort_values(["lang_n", "term"])["term"]
    counts = np.full((len(sources), 1 << max(0, len(terms) - 1).bit_length()), -1, np.int64)
    counts[:, :len(terms)] = 0
    counts[pd.Index(sources["source"]).get_indexer(held["source"]), pd.Index(terms).get_indexer(held["term"])] = held["n"]
    values, levels, roots = shared_trees(counts)
    whole = (sources["group_n"].astype(object) + 2 * sources["n_terms"].astype(object)).to_numpy()
    share = np.array([[1 + UNIT * (int(v) + 2) // w if v >= 0 else 0 for v in values] for w in whole], np.int64)
    names, part, parts = sources["source"].to_numpy(), int(block["part"].iat[0]), int(block["parts"].iat[0])
    found = [([], [], [])]
    for a in range(part, len(names) - 1, parts):
        who, x, y, times = leaf_pairs(levels, roots[a], roots[a + 1:])
        p, q = share[a, x], share[a + 1 + who, y]
        priced = (p - q) ** 2 // np.maximum(p + q, 1)
        total = np.bincount(who, times * priced, len(names) - a - 1)  # whole numbers below 2**53, so exact
        found.append(([names[a]] * len(total), names[a + 1:], total))
    a, b, value = map(np.concatenate, zip(*found))
    return pa.table({"lang": pa.array([block["lang"].iat[0]] * len(a), pa.string()), "a": pa.array(a.tolist(), pa.string()),
                     "b": pa.array(b.tolist(), pa.string()), "value": value.astype(np.int64)})


def share_of(n: Column, all_n: Column, n_terms: Column) -> Column:
    """The smoothed share of a term with ``n`` of ``all_n`` occurrences, in whole billionths and exact."""
    return F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 2), all_n + 2 * n_terms) + 1


def audit(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart within its language.

    A term is a run of letters, with A-Z in lower case; those in at least ``min_documents``
    documents of a language count. ``p`` is a term's smoothed share of the source in billionths,
    ``q`` that of what it is compared with, and they differ by ``(p - q)**2 / (p + q)``,
    rounded down. Part ``pair`` lists every other source of the language with the sum over
    all terms; part ``term`` the ``top`` terms that the source uses more than its language
    does. Equal values are ranked by item. A null text, lang or source counts as empty;
    repeated rows each count; other columns are ignored.
    """
    texts = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    same_term = Window.partitionBy("lang", "term")
    counted = (
        texts.mapInArrow(tally, "lang string, source string, term string, n long, documents long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .withColumn("lang_n", F.sum("n").over(same_term)).withColumn("documents", F.sum("documents").over(same_term))
        .withColumn("is_first", (F.row_number().over(same_term.orderBy("source")) == 1) & F.col("term").isNotNull())
        .where(F.col("term").isNull() | (F.col("documents") >= min_documents)).drop("documents").checkpoint())
    by_source = counted.groupBy("lang", "source").agg(F.sum("n").alias("group_n"), F.count_if("is_first").alias("firsts"))
    by_lang = by_source.groupBy("lang").agg(
        F.sum("group_n").alias("all_n"), F.sum("firsts").alias("n_terms"), F.count("*").alias("n_sources"))
    known = counted.join(by_source.drop("firsts").join(by_lang, "lang"), ["lang", "source"])

    p, q = share_of(F.col("n"), F.col("group_n"), F.col("n_terms")), share_of(F.col("lang_n"), F.col("all_n"), F.col("n_terms"))
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    terms = ranked(
        known.where("term IS NOT NULL").withColumn("p", p).withColumn("q", q).where("p > q")
        .selectExpr("lang", "source", "'term' AS part", "term AS item", "(p - q) * (p - q) div (p + q) AS value")).where(F.col("rank") <= top)

    blocks = F.col("n_terms") * F.col("n_sources") / LEAVES + 1
    parts = (F.col("n_sources") / COMPARED + 1).cast("int")
    # Every block needs all sources, also those that lack its terms.
    block = F.when(F.col("term").isNull(), F.sequence(F.lit(0), blocks.cast("int") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("term"), blocks.cast("int")).cast("int")))
    pairs = (
        known.withColumn("block", F.explode(block)).withColumn("parts", parts)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("lang", "block", "part", "parts", "source", "term", "n", "lang_n", "group_n", "n_terms")
        .groupBy("lang", "block", "part").applyInArrow(compare, "lang string, a string, b string, value long")
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                  F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    listed = pairs.select("lang", both_ways.alias("pair"), "value").selectExpr(
        "lang", "pair.source", "'pair' AS part", "pair.item", "value")
    return ranked(listed).unionByName(terms)
