"""Best-fit packing: documents as token sequences that fill a fixed context.

Token ids are counted where the texts are; only lengths travel. The pieces are
dealt at random into groups of bounded size, and each group is packed by itself:
best fit first, longest piece first, then local search. The search takes the
emptiest bin and exchanges one of its pieces for a smaller one, or for two
smaller ones, or moves it, wherever another bin has room for the difference.
Each step raises the sum of squared fills, until the bin is empty.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import shared_dir

GROUP = 50_000


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every piece: each goes to the fullest bin with room, longest first."""
    bins = np.zeros(len(lengths), np.int64)
    room: list[int] = []
    by_room: dict[int, list[int]] = {}
    count = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        at = bisect_left(room, length)
        if at == len(room):
            chosen, left = count, capacity - length
            count += 1
        else:
            free = room[at]
            chosen, left = by_room[free].pop(), free - length
            if not by_room[free]:
                room.pop(at)
        bins[piece] = chosen
        if left:
            if not by_room.setdefault(left, []):
                insort(room, left)
            by_room[left].append(chosen)
    return bins


def local_search(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empties underfull bins by exchanges that raise the sum of squared fills."""
    bins = bins.copy()
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    while True:
        used = np.flatnonzero(fill)
        if len(used) * capacity - fill.sum() < capacity:
            return bins  # fewer bins cannot hold the pieces
        source = used[np.argmin(fill[used])]
        order = np.lexsort((lengths, bins))
        pairs = np.flatnonzero(bins[order[1:]] == bins[order[:-1]])
        # What a piece of the source can be exchanged for: nothing, one piece, or two pieces of one bin.
        give = [np.full(len(used), -1), order, order[pairs]]
        also = [np.full(len(used), -1), np.full(len(order), -1), order[pairs + 1]]
        home = np.concatenate([used, bins[order], bins[order[pairs]]])
        size = np.concatenate([np.zeros(len(used), np.int64), lengths[order], lengths[order[pairs]] + lengths[order[pairs + 1]]])
        give, also = np.concatenate(give), np.concatenate(also)
        best = (0, None, None)
        for piece in np.flatnonzero(bins == source):
            gain = lengths[piece] - size
            gain[(gain > capacity - fill[home]) | (home == source)] = 0
            at = int(np.argmax(gain))
            if gain[at] > best[0]:
                best = (int(gain[at]), piece, at)
        gained, piece, at = best
        if not gained:
            return bins
        bins[piece] = home[at]
        for back in (give[at], also[at]):
            if back >= 0:
                bins[back] = source
        fill[home[at]] += gained
        fill[source] -= gained


def packed(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece; the pieces of a bin follow each other without gaps."""
    bins = local_search(lengths, best_fit(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    starts = ends - lengths[order]
    first = np.flatnonzero(np.diff(bins[order], prepend=-1))
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = starts - np.repeat(starts[first], np.diff(np.append(first, len(order))))
    return bins, offsets


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers.

    The tokenizer drops blanks and never merges across them, so each word is
    encoded once and remembered, up to a bounded number of words.
    """

    MAX_WORDS = 500_000

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def learn(self, new: list[str]) -> None:
        """Remember the ids of new words. Those of letters alone go through the tokenizer as one text.

        Each of them has at least one token that ends a word. If there are more such tokens than
        words, a word came apart, and all are encoded one by one.
        """
        plain = [word for word in new if word.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (1 + np.flatnonzero(self.ends_word[ids]))
        if len(ends) == len(plain):
            data, start = ids.tobytes(), 0
            for word, end in zip(plain, ends.tolist()):
                self.words[word] = data[start:end]
                start = end
            new = [word for word in new if not word.isalpha()]
        for word, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.words[word] = np.array(encoding.ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if len(self.words) > self.MAX_WORDS:
            self.words.clear()
        words, known = text.replace("\n", " ").split(" "), self.words
        new = [word for word in dict.fromkeys(words) if word not in known]
        if new:
            self.learn(new)
        return b"".join([known[word] for word in words])


_encoders: dict[str, Encoder] = {}


def worker_encoder(name: str, model: Broadcast) -> Encoder:
    """The encoder of this Python worker, kept from task to task."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(model.value)
    return _encoders[name]


def tokenized(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: where it starts, its length and a checksum of its ids."""
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = worker_encoder(tokenizer_path, model).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(own) // 4, zlib.crc32(own)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``. Only documents longer than a
    sequence are cut. Null texts count as empty and take one token; repeated rows
    are packed as often as they come; other columns are ignored. Returns ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``. ``tokenizer_path``
    defaults to the word BPE in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shared_dir(docs.sparkSession)
    pieces = tokenized(docs, path, capacity, end_id).checkpoint()
    groups = max(1, pieces.count() // GROUP)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = packed(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["dealt"].to_numpy() * (1 << 32) + bins, offset=offsets).drop(columns="dealt")

    return (pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("dealt").applyInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                                   "sequence_id long, offset long"))
