"""Documents packed into training sequences of one length, with hardly any padding.

Every task reads its documents once and keeps a fixed number of sequences open. A document
goes where it leaves the least room; where none has room for it, the fullest sequence is
closed. What is open at the end is joined into full sequences, and the last tokens of a task
into sequences whose lengths are powers of two. Nothing is shuffled, and a task that is run
again gives the same sequences.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
LENGTH = 4096

# Sequences that a task keeps open.
OPEN = 64

# A sequence with this many free places or fewer may be closed as it is. One with more is
# filled with the first tokens of the next document.
SPARE = 16

# Each token id takes four bytes, lowest first.
ID_BYTES = 4

# Remembered chunks of text: about so many at most, none longer than this.
MAX_KNOWN, MAX_CHUNK = 1_000_000, 60

# Byte-level vocabularies write printable bytes as themselves and the others as U+0100 and up.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Encoder(dict):
    """Chunk of text -> token ids, four bytes each, under a byte-level tokenizer that lower-cases and drops white space.

    White space is a mere boundary for such a tokenizer, so chunks between blanks are encoded
    apart, and each only once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def _ids(self, chunk: str) -> list[int]:
        # a lower-case word in composed form passes all steps before the merges unchanged
        if chunk.isalpha() and chunk == chunk.lower() and is_normalized("NFC", chunk):
            return [token.id for token in self.model.tokenize(chunk.encode().decode("latin-1").translate(BYTE_CHARS))]
        return self.tokenizer.encode(chunk, add_special_tokens=False).ids

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(".,;:!?")
        if word != chunk and word[-1:].isalpha():
            ids = self[word] + self[chunk[len(word) :]]
        else:
            ids = b"".join(i.to_bytes(ID_BYTES, "little") for i in self._ids(chunk))
        if len(chunk) <= MAX_CHUNK:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > MAX_KNOWN:
            self.clear()
        # lower-casing A-Z here leaves fewer chunks to tell apart
        return b"".join(map(self.__getitem__, text.encode().lower().decode().replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's JSON definition; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def with_token_ids(docs: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """``docs`` with column ``ids`` in place of ``text``: the text's token ids and ``end_id``, four bytes each.

    A NULL or empty text has ``end_id`` alone. A column already named ``ids`` is replaced.
    The tokenizer must treat white space as a mere boundary.
    """
    kept = [f for f in docs.schema if f.name not in ("text", "ids")]
    names = [f.name for f in kept]
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches):
        encode = _encoder(shared.value).encode
        for batch in batches:
            ids = [encode(text.as_py() or "") + end for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(ids, pa.binary())], [*names, "ids"])

    return docs.select(*(f"`{name}`" for name in names), "text").mapInArrow(run, T.StructType([*kept, T.StructField("ids", T.BinaryType())]))


class Packer:
    """Places pieces of documents (key, start, ids, doc_tokens) into sequences, a few of which are open at a time."""

    def __init__(self, first_id: int, length: int, open_sequences: int, spare: int):
        self.numbers = count(first_id)
        self.length, self.open_sequences, self.spare = length, open_sequences, spare
        self.room: list[tuple[int, int]] = []  # (free places, sequence number), fullest first
        self.pieces: dict[int, list[tuple]] = {}

    def add(self, key, ids: bytes) -> Iterator[tuple[int, list[tuple]]]:
        """Place a document; yields the sequences (number, pieces) that this closes."""
        total = len(ids) // ID_BYTES
        start = 0
        while total - start >= self.length:
            yield next(self.numbers), [self._piece(key, start, self.length, ids, total)]
            start += self.length
        if start == total:
            return
        at = bisect_left(self.room, (total - start, -1))
        if at == len(self.room) and len(self.room) == self.open_sequences:
            free, number = self.room.pop(0)
            if free > self.spare:
                self.pieces[number].append(self._piece(key, start, free, ids, total))
                start += free
            yield number, self.pieces.pop(number)
            at = bisect_left(self.room, (total - start, -1))
        free, number = self.room.pop(at) if at < len(self.room) else (self.length, next(self.numbers))
        own = self.pieces.setdefault(number, [])
        own.append(self._piece(key, start, total - start, ids, total))
        free -= total - start
        if free:
            insort(self.room, (free, number))
        else:
            yield number, self.pieces.pop(number)

    def finish(self) -> Iterator[tuple[int, list[tuple]]]:
        """Join what is open, end to end; the last sequences have powers of two as lengths."""
        rest = [piece for number in sorted(self.pieces) for piece in self.pieces[number]]
        tokens = sum(self._size(piece) for piece in rest)
        rest.reverse()
        while tokens:
            size = self.length if tokens >= self.length else 1 << tokens.bit_length() - 1
            tokens -= size
            own = []
            while size:
                key, start, ids, total = rest.pop()
                own.append((key, start, ids[: size * ID_BYTES], total))
                if len(ids) > size * ID_BYTES:
                    rest.append((key, start + size, ids[size * ID_BYTES :], total))
                size -= self._size(own[-1])
            yield next(self.numbers), own

    @staticmethod
    def _piece(key, start: int, size: int, ids: bytes, total: int) -> tuple:
        return key, start, ids[start * ID_BYTES : (start + size) * ID_BYTES], total

    @staticmethod
    def _size(piece: tuple) -> int:
        return len(piece[2]) // ID_BYTES


def packed(docs: DataFrame, length: int = LENGTH, open_sequences: int = OPEN, spare: int = SPARE, key: str = "doc_id") -> DataFrame:
    """Where the tokens of ``docs`` (``key``, ids) go: one row per piece of a document.

    ``start`` counts the document's tokens before the piece, ``length`` and ``ids`` are its
    own, ``doc_tokens`` is the document's count; ``sequence_id`` and ``offset`` say where the
    piece lies. Documents longer than ``length`` fill sequences of their own first. Only
    sequences with ``spare`` free places or fewer, and none whose length is a power of two,
    are short of ``length``. Documents without tokens and empty tables give no rows; repeated
    rows are packed as often as they occur.
    """

    def run(batches):
        packer = Packer(TaskContext.get().partitionId() << 32, length, open_sequences, spare)

        def rows(sequences):
            for number, pieces in sequences:
                offset = 0
                for own, start, ids, total in pieces:
                    size = len(ids) // ID_BYTES
                    yield own, start, size, ids, total, number, offset
                    offset += size

        for batch in batches:
            closed = [row for own, ids in zip(batch.column(0).to_pylist(), batch.column(1)) for row in rows(packer.add(own, ids.as_py() or b""))]
            yield _batch(closed, schema)
        yield _batch(list(rows(packer.finish())), schema)

    fields = [docs.schema[key], *T._parse_datatype_string(PIECE).fields]
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(T.StructType(fields))
    return docs.select(key, "ids").mapInArrow(run, T.StructType(fields))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)
