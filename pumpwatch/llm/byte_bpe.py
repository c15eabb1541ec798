"""Byte-level BPE through sentencepiece, for vocabularies published as ranked byte strings.

A rank file lists byte strings in merge order. The same merges run in sentencepiece
when every byte is one character, every vocabulary entry one piece and its score the
negative rank; the model file is written here directly, nothing is trained. Texts are
cut by the vocabulary's split pattern first, and each cut is encoded by itself.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern that belongs to the rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the character U+0100 + b, so no byte is a space or control character.
FIRST_CHAR = 0x100
BYTE_CHARS = {b: FIRST_CHAR + b for b in range(256)}

# A worker forgets the cuts it remembers once there are more than this.
MAX_CACHED = 200_000

ASTRAL = re.compile("[\U00010000-\U0010ffff]").search


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """Byte string -> rank from a rank file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _as_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_CHARS)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    out.append(value)
    return bytes(out)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """The sentencepiece model of a ranked vocabulary; piece ids are the ranks.

    Ranks must be 0..n-1. Piece n is the unknown piece every model needs; it never
    occurs, as all 256 single bytes are in the vocabulary.
    """
    ordered = sorted(ranks, key=ranks.__getitem__)
    if [ranks[p] for p in ordered] != list(range(len(ordered))) or any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("ranks must be 0..n-1 and hold every single byte")
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _message(1, _message(1, _as_chars(piece).encode()) + b"\x15" + struct.pack("<f", -rank) + _number(3, normal))
        for rank, piece in enumerate(ordered)
    ]
    pieces.append(_message(1, _message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0.0) + _number(3, unknown)))
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(ordered))
    normalizer = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _message(2, trainer) + _message(3, normalizer)


def _bmp_split() -> str:
    """SPLIT with its classes spelt out as ranges: the same cuts, found faster, below U+10000."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letters, numbers, spaces = (
        "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(f"{kind}+", characters))
        for kind in (r"\p{L}", r"\p{N}", r"\s")
    )
    return (
        SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]")
        .replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]")
        .replace(r"(?!\S)", f"(?![^{spaces}])").replace(r"\s", f"[{spaces}]")
    )


class Codec:
    """Encoder and decoder of one vocabulary inside a worker."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(ranks))
        self.cuts_any = regex.compile(SPLIT).findall
        self.cuts_bmp = re.compile(_bmp_split()).findall
        self.known: dict[str, list[int]] = {}

    def _learn(self, cuts: set[str]) -> None:
        """Encode cuts not seen before, all in one call."""
        bytes_of = {cut: cut.encode() for cut in cuts}
        whole = {cut: [self.ranks[data]] for cut, data in bytes_of.items() if data in self.ranks}
        parts = [cut for cut in cuts if cut not in whole]
        self.known.update(whole)
        self.known.update(zip(parts, self.model.encode([_as_chars(bytes_of[cut]) for cut in parts], num_threads=1)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The token ids of each text."""
        cuts = [(self.cuts_any if ASTRAL(text) else self.cuts_bmp)(text) for text in texts]
        self._learn(set(chain.from_iterable(cuts)).difference(self.known))
        ids = [list(chain.from_iterable(map(self.known.__getitem__, own))) for own in cuts]
        if len(self.known) > MAX_CACHED:
            self.known.clear()
        return ids


@lru_cache(maxsize=2)
def _codec(rank_lines: tuple[bytes, ...]) -> Codec:
    return Codec({piece: rank for rank, piece in enumerate(rank_lines)})


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in a new column ``ids``.

    A NULL or empty text has no tokens (an empty list). Rows, their other columns and
    repeated rows stay as they are; a column already named ``ids`` is replaced.
    """
    docs = docs.drop(ids)
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(sorted(ranks, key=ranks.__getitem__)))

    def run(batches):
        codec = _codec(vocabulary.value)
        for batch in batches:
            for rows in _slices(batch):
                tokens = codec.encode([t or "" for t in rows.column(text).to_pylist()])
                yield _with_column(rows, ids, pa.array(tokens, pa.list_(pa.int32())))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_tokens(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids in ``ids`` stand for in a new binary column.

    NULL ids give empty bytes; a column already named ``decoded`` is replaced.
    """
    docs = docs.drop(decoded)
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(sorted(ranks, key=ranks.__getitem__)))

    def run(batches):
        pieces = vocabulary.value
        for batch in batches:
            for rows in _slices(batch):
                texts = [b"".join(map(pieces.__getitem__, own or ())) for own in rows.column(ids).to_pylist()]
                yield _with_column(rows, decoded, pa.array(texts, pa.binary()))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(decoded, T.BinaryType())]))


def _slices(batch: pa.RecordBatch, rows: int = 250):
    """A batch in short runs of rows, so that few texts are Python lists at a time."""
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: token count, SHA-256 of the decimal ids and of the decoded bytes."""
    encoded = encode_texts(docs.select("doc_id", "text"), ranks).drop("text")
    decoded = decode_tokens(encoded, ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
