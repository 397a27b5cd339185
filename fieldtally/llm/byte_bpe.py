"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are split where the usual byte-level pattern splits them (contractions; letters, digits or other signs
with one leading blank; runs of white space that leave their last character to what follows), but without a
regular expression: each character gets a class, each class is a transition function on eight states, and a
blocked scan composes those functions to find the state before every character of a batch at once. Each slice is
then merged pair by pair once and kept in a cache.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import struct
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.text import chunks, utf8

# Character classes. A JOINED blank stands before the token it belongs to, a LAST one is a token of its own,
# MID ones run on; SHORT and LONG apostrophes begin a contraction of one or two letters.
LETTER, DIGIT, OTHER, JOINED, LAST, MID, SHORT, LONG, BREAK = range(9)
# States before a character: at a boundary; inside letters, digits, others; after a joined blank; inside white
# space; with one or two letters of a contraction to come.
_BOUNDARY, _LETTERS, _DIGITS, _OTHERS, _BLANK, _WHITE, _ONE, _TWO = range(8)
_BLOCK = 256
_NEVER = 1 << 40
_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a token begins, for each class and state."""
    after = np.zeros((9, 8), np.intp)
    begins = np.ones((9, 8), bool)
    for kind, own in ((LETTER, _LETTERS), (DIGIT, _DIGITS), (OTHER, _OTHERS), (MID, _WHITE)):
        after[kind] = own
        begins[kind, own] = False
    after[JOINED], after[SHORT], after[LONG] = _BLANK, _ONE, _TWO
    for kind in (SHORT, LONG):
        after[kind, [_OTHERS, _BLANK]] = _OTHERS
        begins[kind, [_OTHERS, _BLANK]] = False
    begins[[LETTER, DIGIT, OTHER], _BLANK] = False
    after[LETTER, [_ONE, _TWO]] = [_BOUNDARY, _ONE]
    begins[LETTER, [_ONE, _TWO]] = False
    return after, begins


_AFTER, _BEGINS = _transitions()


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """LETTER, DIGIT, OTHER or MID (white space) for every code point."""
    letter = {"L": LETTER, "N": DIGIT}
    kinds = np.array([letter.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[_WHITE_SPACE] = MID
    return kinds


def character_classes(cps: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Classes of code points; ``breaks`` are the positions of the marks that separate texts."""
    kinds = _character_kinds()[cps]
    kinds[breaks] = BREAK
    white = kinds == MID
    before_text = white.copy()
    before_text[:-1] &= ~(white[1:] | (kinds[1:] == BREAK))
    kinds[before_text] = np.where(cps[before_text] == 32, JOINED, LAST)
    quote = np.flatnonzero(cps[:-2] == 39)
    a, b = cps[quote + 1], cps[quote + 2]
    kinds[quote[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [ord(x) << 21 | ord(y) for x, y in ("re", "ve", "ll")]
    kinds[quote[np.isin(a.astype(np.int64) << 21 | b, pairs)]] = LONG
    return kinds


def token_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a token begins at each character, by a scan over composed transition functions."""
    n = len(kinds)
    width = -(-n // _BLOCK)
    padded = np.full(width * _BLOCK, BREAK, np.intp)
    padded[:n] = kinds
    steps = np.ascontiguousarray(padded.reshape(width, _BLOCK).T) * 8
    table, begins = _AFTER.ravel(), _BEGINS.ravel()
    # What each block does to every possible state.
    blocks = np.broadcast_to(np.arange(8), (width, 8))
    for column in steps:
        blocks = table[column[:, None] + blocks]
    # Compose the blocks before each block, doubling the reach each time.
    reach = 1
    while reach < width:
        blocks = np.concatenate([blocks[:reach], np.take_along_axis(blocks[reach:], blocks[:-reach], 1)])
        reach *= 2
    state = np.concatenate([[_BOUNDARY], blocks[:-1, _BOUNDARY]])
    out = np.empty((_BLOCK, width), bool)
    for i, column in enumerate(steps):
        at = column + state
        out[i] = begins[at]
        state = table[at]
    return out.T.ravel()[:n]


def split_texts(texts: Sequence[str]) -> list[list[str]]:
    """The slices of each text that are merged separately."""
    joined = "\0".join([*texts, "\0"])
    cps = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    at = np.flatnonzero(token_starts(character_classes(cps, np.append(ends, len(cps) - 1))))
    first = np.searchsorted(at, ends)
    out, begin = [], 0
    for stop in first.tolist():
        cuts = at[begin : stop + 1].tolist()
        out.append([joined[a:b] for a, b in zip(cuts, cuts[1:])])
        begin = stop + 1
    return out


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one slice: the neighbouring pair of lowest rank is joined until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    if n <= 64:
        parts = [piece[i : i + 1] for i in range(n)]
        pairs = [ranks.get(piece[i : i + 2], _NEVER) for i in range(n - 1)]
        while pairs and (least := min(pairs)) != _NEVER:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], _NEVER)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], _NEVER)
        return [ranks[p] for p in parts]
    ends = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    alive = [True] * n

    def pair(a: int) -> int | None:
        b = ends[a]
        return ranks.get(piece[a : ends[b]]) if b < n else None

    heap = [(r, a, a + 2) for a in range(n - 1) if (r := pair(a)) is not None]
    heapq.heapify(heap)
    while heap:
        _, a, end = heapq.heappop(heap)
        b = ends[a]
        if not alive[a] or b >= n or ends[b] != end:
            continue
        alive[b] = False
        ends[a] = end
        if end < n:
            before[end] = a
        for x in (a, before[a]):
            if x >= 0 and (r := pair(x)) is not None:
                heapq.heappush(heap, (r, x, ends[ends[x]]))
    out, a = [], 0
    while a < n:
        out.append(ranks[piece[a : ends[a]]])
        a = ends[a]
    return out


class ByteBPE:
    """Encoder and decoder for a file of base64 tokens with their ranks."""

    def __init__(self, rank_file: bytes, cached: int = 500_000):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.cached, self._merged = cached, {}

    def _ids(self, piece: str) -> bytes:
        ids = merge_pairs(utf8(piece), self.ranks)
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            if len(self._merged) >= self.cached:
                self._merged.clear()
            self._merged[piece] = found
        return found

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Token ids of each whole text; null is empty."""
        out, get = [], self._merged.get
        for a, b in chunks(texts, 1 << 17):
            for pieces in split_texts([t if isinstance(t, str) else "" for t in texts[a:b]]):
                out.append(np.frombuffer(b"".join([get(p) or self._ids(p) for p in pieces]), "<u4"))
        return out

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token begins in the encoded text."""
        sizes = self.lengths[ids]
        return np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a text from its token ids."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _loaded(rank_file: bytes, cached: int = 500_000) -> ByteBPE:
    return ByteBPE(rank_file, cached)


def rank_bytes(path: str) -> bytes:
    """Content of a rank file, as read once for all tasks."""
    with open(path, "rb") as f:
        return f.read()


def encode(text: Column, rank_file: bytes, spark: SparkSession, cached: int = 500_000) -> Column:
    """Struct of ``ids`` and ``offsets`` (first byte of each token in the UTF-8 text); null and empty texts give none.

    Each Python worker keeps the ids of up to ``cached`` slices, for about 200 bytes each: fewer take less memory and more time.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("ids array<int>, offsets array<int>")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        bpe = _loaded(shared.value, cached)
        ids = bpe.encode(texts.tolist())
        rows = {"ids": [i.astype(np.int32) for i in ids], "offsets": [bpe.offsets(i).astype(np.int32) for i in ids]}
        return pd.DataFrame(rows, index=texts.index)

    return encoded(text)


def decode(ids: Column, rank_file: bytes, spark: SparkSession) -> Column:
    """The bytes that an array of token ids stands for; null for a null array."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def decoded(arrays: pd.Series) -> pd.Series:
        bpe = _loaded(shared.value)
        return arrays.map(bpe.decode, na_action="ignore")

    return decoded(ids)


def token_digests(ids: Column) -> Column:
    """Struct of the number of ids and the SHA-256 of them as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("n_tokens long, ids_sha256 string")
    def digests(arrays: pd.Series) -> pd.DataFrame:
        rows = [(len(a), hashlib.sha256(np.asarray(a).astype("<u4").tobytes()).hexdigest()) for a in arrays]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256"], index=arrays.index)

    return digests(ids)
