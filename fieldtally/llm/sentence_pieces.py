"""SentencePiece BPE encoding with byte spans in the original text, and decoding.

A text is normalised first: at every place the longest entry of the model's compiled character map is replaced, and each
character that results remembers the source byte it came from. The normalised text is cut where no piece of the
vocabulary can reach across, each slice is merged pair by pair once and kept in a cache, and every piece is projected
through the alignment back to the bytes of the original text. New slices of equal length are merged together, one pair of
each at a time.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.storage import looked_up
from fieldtally.llm.text import Recent, chunks, utf8

MARK = "▁"  # stands for a blank inside pieces
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2
_SHORT = 64
_WRITTEN = 1 << 16  # ids below this are written from a table


def _fields(message: bytes) -> Iterator[tuple[int, object]]:
    """Field numbers and raw values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or number()
        yield tag >> 3, message[at : at + size]
        at += size


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8 bytes, and the replacements it points to."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[str, int] | None:
        """Replacement and length of the longest entry that ``data`` continues with at ``at``."""
        if not self.units:
            return None
        units, found = self.units, None

        def below(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        node = below(units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= below(unit)
            if unit >> 8 & 1:
                found = (units[node] & 0x7FFFFFFF, i + 1 - at)
        if found is None:
            return None
        start, length = found
        return self.replacements[start : self.replacements.index(0, start)].decode(), length


class SentencePieces:
    """Encoder and decoder for the content of a BPE model file without symbols of the user's own."""

    def __init__(self, model: bytes, cached: int = 400_000):
        names, kinds, scores = [], [], []
        trainer, normalizer = {}, {}
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                names.append(piece[1].decode())
                kinds.append(piece.get(3, _NORMAL))
                scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
            elif field in (2, 3):
                (trainer if field == 2 else normalizer).update(_fields(value))
        if trainer.get(3, 1) != _BPE or trainer.get(24, 0) or set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError("only BPE models with blanks before words and without user-defined or unused pieces are supported")
        self.map = CharacterMap(normalizer.get(2, b""))
        self.prefixed, self.trimmed = bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1))
        self.mark = MARK if normalizer.get(5, 1) else " "
        self.ids = {n: i for i, (n, k) in enumerate(zip(names, kinds, strict=True)) if k == _NORMAL}
        self.scores = {n: scores[i] for n, i in self.ids.items()}
        self.unknown = kinds.index(_UNKNOWN)
        self.bytes = [i for i, k in enumerate(kinds) if k == _BYTE] if trainer.get(35, 0) else []
        self.literal = {self.unknown, *self.bytes}
        plain = {_UNKNOWN: trainer.get(44, " ⁇ ".encode()), _CONTROL: b""}
        self.table = [
            bytes([int(n[3:5], 16)]) if k == _BYTE else plain.get(k, n.replace(MARK, " ").encode())
            for n, k in zip(names, kinds, strict=True)
        ]
        self.slices = re.compile(self._slice_pattern())
        self._sizes = np.array([len(n) for n in names], np.int64)
        self._letters, self._pairs = self._letter_table(), self._pair_table()
        self._merged = Recent(cached)

    def _letter_table(self) -> tuple[np.ndarray, np.ndarray]:
        """The characters that are pieces themselves, in code-point order, and their ids."""
        letters = sorted((ord(n), i) for n, i in self.ids.items() if len(n) == 1)
        return np.array([c for c, _ in letters], np.int64), np.array([i for _, i in letters], np.int64)

    def _pair_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of pieces that make up a piece (ids in one number, ascending), their order of merging, and that piece.

        One more entry in the order stands for pairs that make up none and comes last.
        """
        ids, found = self.ids, []
        for name, i in ids.items():
            for cut in range(1, len(name)):
                a, b = ids.get(name[:cut]), ids.get(name[cut:])
                if a is not None and b is not None:
                    found.append((a << 32 | b, -self.scores[name], i))
        found.sort()
        order = np.unique([score for _, score, _ in found], return_inverse=True)[1]
        return np.array([k for k, _, _ in found], np.int64), np.append(order, len(found)), np.array([i for _, _, i in found], np.int64)

    def _slice_pattern(self) -> str:
        """Matches runs of characters that pieces may join; no piece crosses from one match into the next.

        Characters that stand side by side in a piece belong to one alphabet; blanks only lead.
        """
        longer = [n.lstrip(self.mark) for n in self.ids]
        if any(self.mark in n for n in longer):
            return r"(?s:.+)"
        alphabet: dict[str, set[str]] = {}
        for name in longer:
            for a, b in zip(name, name[1:]):
                one, other = alphabet.setdefault(a, {a}), alphabet.setdefault(b, {b})
                if one is not other:
                    if len(one) < len(other):
                        one, other = other, one
                    one |= other
                    alphabet.update(dict.fromkeys(other, one))
        several = sorted({id(x): x for x in alphabet.values()}.values(), key=len, reverse=True)
        runs = [f"[{''.join(map(re.escape, sorted(x)))}]+" for x in several]
        return f"{self.mark}*(?:{'|'.join([*runs, f'[^{self.mark}]'])})|{self.mark}+"

    def normalized(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the source byte at which each of its characters and its end begin."""
        if self.map.units or self.trimmed:
            return self._mapped(utf8(text))
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        first = int(self.prefixed and len(text) > 0)
        source = np.zeros(len(codes) + 1 + first, np.int64)
        np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int64) + (codes > 0xFFFF), out=source[1 + first :])
        return self.mark * first + text.replace(" ", self.mark), source

    def _mapped(self, data: bytes) -> tuple[str, np.ndarray]:
        out, source, at = [], [], 0
        blank = self.trimmed
        while at < len(data):
            found = self.map.longest(data, at)
            if found is None:
                lead = data[at]
                size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
                found = data[at : at + size].decode("utf-8", "surrogatepass"), size
            for c in found[0]:
                if not (blank and c == " "):
                    if not out and self.prefixed:
                        out.append(self.mark)
                        source.append(at)
                    out.append(self.mark if c == " " else c)
                    source.append(at)
                blank = self.trimmed and c == " "
            at += found[1]
        end = at
        while self.trimmed and out and out[-1] == self.mark:
            out.pop()
            end = source.pop()
        return "".join(out), np.array([*source, end], np.int64)

    def _merged_short(self, part: str) -> list[str]:
        """Pieces of a short slice: the best-scored neighbours are merged first, the leftmost ones if scores are equal."""
        get, none = self.scores.get, float("-inf")
        pieces = list(part)
        scores = [get(a + b, none) for a, b in zip(pieces, pieces[1:])]
        while scores:
            best = max(scores)
            if best == none:
                break
            i = scores.index(best)
            pieces[i] += pieces.pop(i + 1)
            del scores[i]
            if i < len(scores):
                scores[i] = get(pieces[i] + pieces[i + 1], none)
            if i:
                scores[i - 1] = get(pieces[i - 1] + pieces[i], none)
        return pieces

    def _merged_long(self, part: str) -> list[str]:
        """The same for a slice of any length, with the candidates in a heap."""
        n, scores = len(part), self.scores
        ends, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
        heap = []

        def offer(a: int) -> None:
            if a >= 0 and ends[a] < n:
                end = ends[ends[a]]
                score = scores.get(part[a:end])
                if score is not None:
                    heapq.heappush(heap, (-score, a, end))

        for a in range(n - 1):
            offer(a)
        while heap:
            _, a, end = heapq.heappop(heap)
            b = ends[a]
            if not alive[a] or b >= n or ends[b] != end:
                continue
            alive[b] = False
            ends[a] = end
            if end < n:
                before[end] = a
            offer(a)
            offer(before[a])
        pieces, a = [], 0
        while a < n:
            pieces.append(part[a : ends[a]])
            a = ends[a]
        return pieces

    def _merge_alike(self, parts: list[str]) -> None:
        """Keep the pieces of short slices of equal length.

        A pair of each slice is merged at a time, so those not finished always have the same number of pieces.
        """
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(parts), -1)
        at, known = looked_up(codes, self._letters[0])
        plain = known.all(axis=1)
        for i in np.flatnonzero(~plain).tolist():
            self._merged[parts[i]] = self._packed(parts[i])
        keys, order, joined = self._pairs

        def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            at, known = looked_up(a << 32 | b, keys)
            return np.where(known, at, len(keys))

        owner = np.flatnonzero(plain)
        if not len(owner):
            return
        ids = self._letters[1][at[owner]]
        pairs = pair(ids[:, :-1], ids[:, 1:])
        while len(owner):
            rows, width = np.arange(len(owner)), ids.shape[1]
            best = order[pairs].argmin(axis=1) if width > 1 else np.zeros(len(owner), np.int64)
            chosen = pairs[rows, best] if width > 1 else np.full(len(owner), len(keys))
            done = chosen == len(keys)
            if done.any():
                data, size = (ids[done] | self._sizes[ids[done]] << 32).astype("<u8").tobytes(), 8 * width
                for i, part in enumerate(owner[done].tolist()):
                    self._merged[parts[part]] = data[i * size : (i + 1) * size]
                left = ~done
                owner, ids, pairs, best, chosen = owner[left], ids[left], pairs[left], best[left], chosen[left]
                rows = rows[: len(owner)]
                if not len(owner):
                    return
            ids = ids[np.arange(width) != best[:, None] + 1].reshape(len(owner), -1)
            ids[rows, best] = joined[chosen]
            pairs = pairs[np.arange(width - 1) != best[:, None]].reshape(len(owner), -1)
            before, after = np.flatnonzero(best > 0), np.flatnonzero(best < width - 2)
            for some, first in ((before, best[before] - 1), (after, best[after])):
                pairs[some, first] = pair(ids[some, first], ids[some, first + 1])

    def _keep(self, parts: set[str]) -> None:
        """Have the pieces of all these slices at hand."""
        alike: dict[int, list[str]] = {}
        for part in self._merged.missing(parts):
            alike.setdefault(len(part), []).append(part)
        for size, same in alike.items():
            if size <= _SHORT:
                self._merge_alike(same)
            else:
                self._merged.update((part, self._packed(part)) for part in same)

    def _packed(self, part: str) -> bytes:
        """Ids (low half) and lengths in characters (high half) of one slice's pieces."""
        packed = []
        for piece in self._merged_short(part) if len(part) <= _SHORT else self._merged_long(part):
            known = self.ids.get(piece)
            if known is None and self.bytes:
                spelt = [self.bytes[b] for b in utf8(piece)]
                packed += [*spelt[:-1], spelt[-1] | len(piece) << 32]
            else:
                packed.append((self.unknown if known is None else known) | len(piece) << 32)
        return struct.pack(f"<{len(packed)}Q", *packed)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a whole text's pieces, and the first byte and the end of each in the UTF-8 text.

        A character that the vocabulary lacks is spelt in byte pieces, the last of which spans it.
        """
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str | None]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The same for many texts."""
        out = []
        for a, b in chunks(texts, 1 << 20):
            plain = [self.normalized(t if isinstance(t, str) else "") for t in texts[a:b]]
            slices = [self.slices.findall(t) for t, _ in plain]
            self._keep(set().union(*slices))
            out += [self._spans(parts, source) for parts, (_, source) in zip(slices, plain, strict=True)]
        return out

    def _spans(self, parts: list[str], source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first bytes and ends of the pieces of a text's slices, which are at hand."""
        packed = np.frombuffer(b"".join(map(self._merged.__getitem__, parts)), "<u8")
        ids, ends = (packed & 0xFFFFFFFF).astype(np.int32), np.cumsum(packed >> 32).astype(np.int64)
        if not self.bytes and (ids == self.unknown).any():
            # Neighbouring unknown pieces are one.
            last = ~((ids == self.unknown) & np.append(ids[1:] == self.unknown, False))
            ids, ends = ids[last], ends[last]
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        return ids, source[starts].astype(np.int32), source[ends].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The normalised text that the ids stand for, with blanks for their marks and without the one put before it."""
        ids = ids.tolist()
        parts = list(map(self.table.__getitem__, ids))
        if self.prefixed or self.trimmed:
            for i, part in enumerate(parts):
                blank = part[:1] == b" " and ids[i] not in self.literal
                parts[i] = part[blank:]
                if parts[i] or blank and not self.trimmed:
                    break
        return b"".join(parts).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> SentencePieces:
    return SentencePieces(model)


def encode(text: Column, model: bytes, spark: SparkSession) -> Column:
    """Struct of ``ids``, ``begins`` and ``ends`` (bytes of the original text) of every piece.

    Null and empty texts give empty arrays. Texts of any length are encoded whole.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("ids array<int>, begins array<int>, ends array<int>")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        found = _loaded(shared.value).encode_all(texts.tolist())
        return pd.DataFrame(found, columns=["ids", "begins", "ends"], index=texts.index)

    return encoded(text)


def decode(ids: Column, model: bytes, spark: SparkSession) -> Column:
    """The text that an array of ids stands for; null for a null array."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decoded(arrays: pd.Series) -> pd.Series:
        return arrays.map(_loaded(shared.value).decode, na_action="ignore")

    return decoded(ids)


@lru_cache(maxsize=1)
def _decimals(n: int) -> list[bytes]:
    """The numbers below ``n`` in decimal."""
    return [b"%d" % i for i in range(n)]


def ids_sha256(ids: np.ndarray) -> str:
    """SHA-256 of ids as decimal numbers joined by commas."""
    written = _decimals(_WRITTEN).__getitem__ if ids.max(initial=0) < _WRITTEN and ids.min(initial=0) >= 0 else b"%d".__mod__
    return hashlib.sha256(b",".join(map(written, ids.tolist()))).hexdigest()


def id_digests(ids: Column) -> Column:
    """Struct of the number of ids and the SHA-256 of them as decimal numbers joined by commas."""

    @F.pandas_udf("n_tokens long, ids_sha256 string")
    def digests(arrays: pd.Series) -> pd.DataFrame:
        rows = [(len(a), ids_sha256(a)) for a in arrays]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256"], index=arrays.index)

    return digests(ids)
