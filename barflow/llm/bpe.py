"""Byte-level BPE encoding and decoding with a lazily built transducer.

The merges are compiled into a finite-state transducer over bytes. A state
holds what is still undecided: for each recent position the last token of the
encoding up to it, as far back as a longer token could still start. Reading a
byte appends one position; tokens that every continuation shares are emitted.
States and transitions are made when first needed and kept in a table of
bounded size, which starts anew when full.

Decoding streams token bytes through an incremental UTF-8 state machine, so a
character cut by a token boundary is held back until it is whole.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame

# How a text is cut before merging: contractions, letters, digits, other signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 400_000
MAX_PIECES = 400_000
DECODE_TOKENS = 4096


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes byte strings by the merge order that ``ranks`` states."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:n] for token in ranks for n in range(1, len(token))}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, ...]] = {}
        self.clear()

    def clear(self) -> None:
        # State 0 has read nothing. A state is (token before the window or -1, undecided bytes, last token at each).
        self.live = [0]  # per state, where the longest suffix starts that begins a longer token
        self.states: list[tuple[int, bytes, tuple[int, ...]]] = [(-1, b"", ())]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}  # by 256 * state + byte

    def merged(self, data: bytes, limit: int = 1 << 60) -> list[int]:
        """Merges of ranks under ``limit``, lowest first: the definition that the transducer is compiled from."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best, at = min((self.ranks.get(parts[i] + parts[i + 1], limit), i) for i in range(len(parts) - 1))
            if best >= limit:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can come directly after ``left`` in an encoding."""
        if left < 0:
            return True
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > 4 * MAX_STATES:
                self.pairs.clear()
            known = self.pairs[left, right] = self.stay_apart(left, right)
        return known

    def merged_from(self, token: int) -> tuple[int, ...]:
        """The two tokens that ``token`` is merged from; nothing for a single byte."""
        found = self.halves.get(token)
        if found is None:
            data = self.tokens[token]
            found = self.halves[token] = tuple(self.merged(data, token)) if len(data) > 1 else ()
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the border of two neighbours.

        Going back in time, the token at the border that was merged last comes apart first. At every moment
        the two tokens at the border must have had a better merge, inside ``left`` or ``right``, than with each other.
        """
        never = 1 << 60
        left_until = right_until = never
        while True:
            crossing = self.ranks.get(self.tokens[left] + self.tokens[right], never)
            if crossing < left_until and crossing <= right_until and crossing < never:
                return False
            left_parts, right_parts = self.merged_from(left), self.merged_from(right)
            if left_parts and (left > right or not right_parts):
                left, left_until = left_parts[-1], left
            elif right_parts:
                right, right_until = right_parts[0], right
            else:
                return True

    def step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens that this byte settles."""
        before, window, lasts = self.states[state]
        live = self.live[state]
        window += bytes((byte,))
        # The last token starts inside the suffix that could begin one, or is this byte.
        for start in range(live, len(window)):
            last = self.ranks.get(window[start:])
            if last is not None and self.follows(lasts[start - 1] if start else before, last):
                break
        lasts += (last,)
        while live < len(window) and window[live:] not in self.prefixes:
            live += 1
        out = ()
        if live:
            # Any place from there on may turn out to be a border; what lies before all of them alike is settled.
            borders = set(range(live, len(window) + 1))
            while len(borders) > 1:
                end = max(borders)
                borders.remove(end)
                borders.add(end - len(self.tokens[lasts[end - 1]]))
            cut = borders.pop()
            if cut:
                out = self.path(lasts, cut)
                before, window, lasts, live = lasts[cut - 1], window[cut:], lasts[cut:], live - cut
        key = (before, window, lasts)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
            self.live.append(live)
        result = self.steps[state << 8 | byte] = (number, out)
        return result

    def path(self, lasts: tuple[int, ...], end: int) -> tuple[int, ...]:
        """The tokens of the encoding up to ``end``."""
        out = []
        while end > 0:
            out.append(lasts[end - 1])
            end -= len(self.tokens[out[-1]])
        return tuple(out[::-1])

    def encode(self, data: bytes) -> list[int]:
        if len(self.states) > MAX_STATES:
            self.clear()
        steps, state, out = self.steps, 0, []
        for byte in data:
            found = steps.get(state << 8 | byte)
            state, settled = found if found is not None else self.step(state, byte)
            if settled:
                out += settled
        lasts = self.states[state][2]
        out += self.path(lasts, len(lasts))  # the tokens that are still open
        return out


class Codec:
    """Encodes whole texts and decodes token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(pattern).findall
        self.pieces: dict[str, list[int]] = {}
        self.digits = {rank: str(rank) for rank in ranks.values()}

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``, each match of the split pattern on its own."""
        out: list[int] = []
        pieces, encode = self.pieces, self.transducer.encode
        if len(pieces) > MAX_PIECES:
            pieces.clear()
        for piece in self.split(text):
            ids = pieces.get(piece)
            if ids is None:
                ids = encode(piece.encode())
                if len(piece) < 16:
                    pieces[piece] = ids
            out += ids
        return out

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text in parts, each ending at a whole character."""
        tokens = self.transducer.tokens
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids = list(ids)
        for start in range(0, len(ids), DECODE_TOKENS):
            yield machine.decode(b"".join([tokens[i] for i in ids[start:start + DECODE_TOKENS]]))
        yield machine.decode(b"", final=True)


_codecs: dict[str, Codec] = {}


def worker_codec(name: str, ranks: dict[bytes, int]) -> Codec:
    """The codec of this Python worker; its transducer keeps growing from task to task."""
    if name not in _codecs:
        _codecs.clear()
        _codecs[name] = Codec(ranks)
    return _codecs[name]


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of the ids and of the decoded bytes per row.

    Null texts count as empty, which have no tokens; repeated rows give equal
    rows; other columns are ignored. ``ranks_path`` is read by the calling
    program (default: the multilingual rank file in ``TOKENIZER_DIR``).
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = worker_codec(path, ranks.value)
        digits = codec.digits
        for batch in batches:
            rows = []
            gc.disable()  # the transducer grows by many small tuples without cycles
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = codec.encode(text or "")
                decoded = hashlib.sha256()
                for part in codec.decode(ids):
                    decoded.update(part.encode())
                rows.append((doc_id, len(ids), hashlib.sha256(",".join([digits[i] for i in ids]).encode()).hexdigest(), decoded.hexdigest()))
            gc.enable()
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInPandas(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
