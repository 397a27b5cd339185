"""Token ids in files of length-delimited binary records, with an index for shuffled reads.

Each record is framed as: length (unsigned 64-bit), masked CRC-32C of the length, payload, masked CRC-32C of the
payload, all little-endian. The payload is the document's id (signed 64-bit) and its token ids in two bytes each, or
four where the vocabulary needs them. A file ``part-*.idx`` beside each data file holds the unsigned 64-bit offset of
every record and of the end, so a reader can fetch any record without reading those before it.

Tasks write under names of their own attempt, and only files that a finished task reports belong to the data set, so
repeated tasks leave nothing wrong behind.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.storage import stored
from fieldtally.llm.text import Recent, chunks
from fieldtally.session import new_workspace, shuffle_partitions

_POLYNOMIAL = 0x82F63B78
_CHUNK = 256
_READ_BYTES = 1 << 23
# How byte-level vocabularies write each byte: those that are no visible characters get others. Blanks, which part pieces, stay.
_BYTE_LETTERS = np.arange(256, dtype="<u2")
_BYTE_LETTERS[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)
_BYTE_LETTERS[32] = 32
_FILES = "file string, first long, records long, ids long, bytes long, width int"


# --- checksums -------------------------------------------------------------------------------------------------


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """CRC step for two bytes, and for each k the effect of 2**k zero bytes on each byte of a CRC."""
    step = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(_POLYNOMIAL), step >> 1)
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(_POLYNOMIAL), one >> 1)
    crc = (np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)).astype(np.uint32)
    zeros = [one[crc & 255] ^ (crc >> 8)]
    for _ in range(40):
        zeros.append(_after_zeros(zeros[-1], zeros[-1]))
    return step, zeros


def _after_zeros(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _shifted(crc: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Each CRC as it is after so many more zero bytes."""
    tables = _crc_tables()[1]
    for k in range(int(zeros.max(initial=0)).bit_length()):
        crc = np.where(zeros >> k & 1, _after_zeros(crc, tables[k]), crc)
    return crc


def masked_crc32c(parts: Sequence[bytes]) -> np.ndarray:
    """Masked CRC-32C of each byte string, computed for all of them at once."""
    step, _ = _crc_tables()
    sizes = np.array([len(p) for p in parts], np.int64)
    counts = -(-sizes // _CHUNK)
    # Leading zeros leave a CRC that starts at zero unchanged, so every string is filled up in front.
    data = b"".join(x for p in parts for x in (bytes(-len(p) % _CHUNK), p))
    columns = np.frombuffer(data, "<u2").reshape(-1, _CHUNK // 2).T
    crc = np.zeros(columns.shape[1], np.uint32)
    for column in np.ascontiguousarray(columns):
        crc = step[(crc ^ column) & 0xFFFF] ^ (crc >> 16)
    last = np.cumsum(counts)
    owner = np.repeat(np.arange(len(parts)), counts)
    crc = _shifted(crc, (last[owner] - 1 - np.arange(len(crc))) * _CHUNK)
    whole = np.zeros(len(parts), np.uint32)
    some = counts > 0
    if some.any():
        whole[some] = np.bitwise_xor.reduceat(crc, (last - counts)[some])
    whole = ~(whole ^ _shifted(np.full(len(parts), 0xFFFFFFFF, np.uint32), sizes))
    return ((whole >> 15 | whole << 17) + np.uint32(0xA282EAD8)).astype(np.uint32)


# --- tokens ----------------------------------------------------------------------------------------------------


class WordTokenizer:
    """Whole texts through a tokenizer of the ``tokenizers`` library that drops white space.

    Such a tokenizer handles each word by itself, and each run of letters or signs in it. Plain words skip the normalizer,
    whose effect on them is to lower their letters. Their pieces are encoded once and kept, and the new ones of many texts
    go to the library's model in one call. Words with any other character or an added token go through the whole tokenizer.
    """

    _WORD = re.compile(r"[^ \t\n\r\f\v]+")
    _PIECE = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^ \t\n\r\f\va-z0-9ß-öø-ÿ]+")

    def __init__(self, definition: str, cached: int = 500_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        parts = json.loads(definition)
        self.plain = self._is_word_tokenizer(parts)
        vocabulary = self.tokenizer.get_vocab()
        self._last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # tokens that end a piece
        self._last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        added = [re.escape(t["content"]) for t in parts.get("added_tokens") or []]
        self._special = re.compile("|".join([r"[^ \t\n\r\f\v!-~À-ÖØ-öø-ÿ]", *added]))
        self._model = Tokenizer(self.tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._known = Recent(cached)

    @staticmethod
    def _is_word_tokenizer(definition: dict) -> bool:
        """Whether the definition has the lower-casing normalizer, word pattern and word ends that plain words rely on."""
        kinds = [n["type"] for n in (definition.get("normalizer") or {}).get("normalizers", [])]
        split = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        ends = definition["model"].get("end_of_word_suffix") == "</w>"
        return ends and kinds == ["NFC", "Replace", "Lowercase"] and split == pattern

    def _packed(self, ids: Sequence[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def _learn(self, parts: list[str]) -> None:
        """Keep the ids of these parts of texts."""
        pieces = []
        for part in parts:
            if part[0] == " ":
                self._known[part] = self._packed(self.tokenizer.encode(part[1:], add_special_tokens=False).ids)
            else:
                pieces.append(part)
        if not pieces:
            return
        spelt = _BYTE_LETTERS[np.frombuffer(" ".join(pieces).encode(), np.uint8)].tobytes().decode("utf-16-le")
        ids = np.array(self._model.encode_batch_fast([spelt], add_special_tokens=False)[0].ids, f"<u{self.width}")
        ends = (np.flatnonzero(self._last[ids]) + 1) * self.width
        data, start = ids.tobytes(), 0
        for piece, end in zip(pieces, ends.tolist(), strict=True):
            self._known[piece] = data[start:end]
            start = end

    def _parts(self, text: str | None) -> list[str]:
        """The pieces of a text's plain words, and its other words whole, with a blank before them."""
        if not isinstance(text, str):
            return []
        if not self._special.search(text):
            return self._PIECE.findall(text.lower())
        # str.split also parts words at four control characters that are no white space to the tokenizer.
        words = self._WORD.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        out, start = [], 0
        for i, word in enumerate(words):
            if self._special.search(word):
                out += self._PIECE.findall(" ".join(words[start:i]).lower())
                out.append(" " + word)
                start = i + 1
        return out + self._PIECE.findall(" ".join(words[start:]).lower())

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Token ids of each whole text in ``width`` bytes each; null is empty."""
        if not self.plain:
            return [self._packed(self.tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
        out = []
        for a, b in chunks(texts, 1 << 21):
            parts = [self._parts(t) for t in texts[a:b]]
            self._learn(self._known.missing(set().union(*parts)))
            out += [b"".join(map(self._known.__getitem__, p)) for p in parts]
        return out


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


# --- files -----------------------------------------------------------------------------------------------------


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if re.match(r"file:/|/", folder):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


def write_token_records(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None, partitions: int | None = None
) -> DataFrame:
    """Encode ``text`` of every row of ``docs`` (doc_id, text) and write records in ascending doc_id order.

    ``tokenizer`` is the JSON definition of a tokenizer. ``end_id`` is appended to every document; null and empty texts
    consist of it alone. Rows without a doc_id are left out; rows that share one are ordered by text. Returns the
    manifest, one row per file: file, position of its first token among all files, records, ids, bytes, width.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        words = _tokenizer(shared.value)
        end = b"" if end_id is None else end_id.to_bytes(words.width, "little")
        system, path = _open(folder)
        name = f"part-{context.partitionId():06d}-{context.taskAttemptId()}"
        offsets, ids, out = [0], 0, None
        for batch in batches:
            payloads = [
                struct.pack("<q", k) + encoded + end
                for k, encoded in zip(batch["doc_id"], words.encode(batch["text"].tolist()), strict=True)
            ]
            if out is None and payloads:
                system.create_dir(path, recursive=True)
                out = system.open_output_stream(f"{path}/{name}.bin")
            lengths = [struct.pack("<Q", len(p)) for p in payloads]
            frames = zip(lengths, masked_crc32c(lengths).tolist(), payloads, masked_crc32c(payloads).tolist(), strict=True)
            for length, a, payload, b in frames:
                out.write(b"".join([length, struct.pack("<I", a), payload, struct.pack("<I", b)]))
                offsets.append(offsets[-1] + len(payload) + 16)
                ids += (len(payload) - 8) // words.width
        if out is None:
            return
        out.close()
        with system.open_output_stream(f"{path}/{name}.idx") as index:
            index.write(np.array(offsets, "<u8").tobytes())
        row = (f"{path}/{name}.bin", context.partitionId(), len(offsets) - 1, ids, offsets[-1], words.width)
        yield pd.DataFrame([row], columns=["file", "first", "records", "ids", "bytes", "width"])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .where(F.col("doc_id").isNotNull())
        .repartitionByRange(partitions or shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    files = stored(ordered.mapInPandas(write, _FILES), "record-files").orderBy("first").collect()  # a row for each file
    before = accumulate((f["ids"] for f in files), initial=0)
    rows = [(f["file"], at, *f[2:]) for f, at in zip(files, before, strict=False)]
    return spark.createDataFrame(rows, _FILES)


def read_token_records(manifest: DataFrame, folder: str) -> DataFrame:
    """All records of the files in ``manifest``: doc_id, start (tokens before it in all files) and ids.

    Both checksums of every record are verified; a damaged record raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _open(folder)
        for batch in batches:
            for f in batch.to_pylist():
                with system.open_input_stream(f["file"][:-4] + ".idx") as s:
                    offsets = np.frombuffer(s.read(), "<u8").astype(np.int64)
                start, a = f["first"], 0
                with system.open_input_stream(f["file"]) as s:
                    while a < len(offsets) - 1:
                        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + _READ_BYTES, "right")) - 1)
                        rows = parse_records(s.read(int(offsets[b] - offsets[a])), offsets[a : b + 1] - offsets[a], f["width"])
                        ends = np.cumsum([0] + [len(ids) for _, ids in rows])
                        ids = pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate([ids for _, ids in rows]))
                        columns = [pa.array([k for k, _ in rows], pa.int64()), pa.array(start + ends[:-1]), ids]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
                        start, a = start + int(ends[-1]), b

    # One file for each task: a single partition is dealt out row by row.
    return (
        manifest.coalesce(1)
        .repartition(max(1, manifest.count()))
        .mapInArrow(read, "doc_id long, start long, ids array<int>")
    )


def parse_records(data: bytes, offsets: np.ndarray, width: int) -> list[tuple[int, np.ndarray]]:
    """Document id and token ids of consecutive records that begin at ``offsets`` (the last is their end)."""
    frames = [data[a:b] for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
    said = np.array([(*struct.unpack("<QI", x[:12]), *struct.unpack("<I", x[-4:])) for x in frames], np.uint64).reshape(-1, 3)
    whole = said[:, 0] == np.array([len(x) - 16 for x in frames], np.uint64)
    whole &= said[:, 1] == masked_crc32c([x[:8] for x in frames])
    whole &= said[:, 2] == masked_crc32c([x[12:-4] for x in frames])
    if not whole.all():
        raise ValueError(f"damaged record at byte {offsets[int(np.argmin(whole))]}")
    return [(struct.unpack("<q", x[12:20])[0], np.frombuffer(x[20:-4], f"<u{width}").astype(np.int32)) for x in frames]


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of token ids as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("long")
    def checksum(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda a: zlib.crc32(np.asarray(a).astype("<u4").tobytes())).astype("int64")

    return checksum(ids)


def new_record_folder(spark: SparkSession) -> str:
    """A fresh folder on shared storage for one data set."""
    return new_workspace(spark, "token-records")
