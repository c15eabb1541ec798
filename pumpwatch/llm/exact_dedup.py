"""Exact duplicates by block naming.

Every normalised text is cut into blocks of a fixed size. Sorting the distinct blocks
gives each an integer name; then adjacent names are paired and the distinct pairs named
the same way, until one name is left per document. Equal names mean equal texts, always:
no hash takes part. Blocks travel once, and one task reads a repeated block at most once
per Arrow batch it came from, so a text with very many copies does not fill a task.
"""

from __future__ import annotations

import hashlib
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.llm.storage import ScratchTable, pinned

BLOCK_BYTES = 4096

# Deleted before texts are compared: space and the characters U+0009 to U+000D.
IGNORED = b" \t\n\x0b\x0c\r"

# Names and row numbers of one task stay below this; the task's number goes above it.
PER_TASK = 1 << 33

CUT = "row long, doc_id long, n_chars int, text_sha256 string, blocks array<long>, fresh array<struct<id: long, block: binary>>"


def _cut_blocks(block_bytes: int):
    """Arrow batches (doc_id, text) -> one row per document with its blocks by number.

    Within a batch equal blocks share one number, and only their first holder carries the bytes.
    """

    def run(batches):
        rows = count(TaskContext.get().partitionId() * PER_TASK)
        numbers = count(TaskContext.get().partitionId() * PER_TASK)
        for batch in batches:
            seen: dict[bytes, int] = {}
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                data = text.encode().translate(None, IGNORED)
                own, fresh = [], []
                for at in range(0, max(len(data), 1), block_bytes):
                    block = data[at : at + block_bytes]
                    if block not in seen:
                        seen[block] = next(numbers)
                        fresh.append({"id": seen[block], "block": block})
                    own.append(seen[block])
                out.append((next(rows), doc_id, len(text), hashlib.sha256(data).hexdigest(), own, fresh))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), ARROW_CUT)], names=CUT_NAMES)

    return run


CUT_NAMES = ["row", "doc_id", "n_chars", "text_sha256", "blocks", "fresh"]
ARROW_CUT = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int64()),
             pa.list_(pa.struct([("id", pa.int64()), ("block", pa.binary())]))]


def _name_sorted(keys: DataFrame, by: list[str], keep: list[str]) -> DataFrame:
    """``keep`` with an integer ``name`` per distinct value of ``by``: its rank in its sorted partition."""

    def run(batches):
        name, last = TaskContext.get().partitionId() * PER_TASK - 1, None
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = pa.array([tuple(batch.column(c)[0].as_py() for c in by) != last])
            for c in by:
                column = batch.column(c)
                changed = pc.not_equal(column.slice(1), column.slice(0, len(column) - 1))
                rest = changed if c == by[0] else pc.or_(rest, changed)
            names = pc.add(pc.cumulative_sum(pc.cast(pa.concat_arrays([starts, rest]), pa.int64())), name)
            name, last = names[-1].as_py(), tuple(batch.column(c)[-1].as_py() for c in by)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), names], [*keep, "name"])

    schema = T.StructType([*(keys.schema[c] for c in keep), T.StructField("name", T.LongType())])
    return keys.repartition(*by).sortWithinPartitions(*by).mapInArrow(run, schema)


def name_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): row, doc_id, n_chars, text_sha256, level, name.

    Two texts have equal (level, name) exactly when they are identical without white
    space. A NULL text counts as empty; all empty texts are equal.
    """
    cut = ScratchTable(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_cut_blocks(block_bytes), CUT), "blocks")
    fresh = cut.frame.select(F.inline("fresh"))
    names = _name_sorted(fresh, ["block"], ["id"])
    rows = pinned(cut.frame.drop("fresh", "blocks"))
    left = pinned(
        cut.frame.select("row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("at", "id")).join(names, "id").drop("id")
    )
    cut.drop()
    done, level = [], 0
    while True:
        done.append(left.filter("n = 1").select("row", F.lit(level).alias("level"), "name"))
        left = left.filter("n > 1")
        if left.isEmpty():
            break
        halved = left.select(
            "row", "name", F.floor((F.col("n") + 1) / 2).cast("int").alias("n"),
            F.floor(F.col("at") / 2).cast("int").alias("at"), (F.col("at") % 2 == 0).alias("leads"),
        )
        pairs = pinned(halved.groupBy("row", "n", "at").agg(
            F.max(F.when(F.col("leads"), F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(~F.col("leads"), F.col("name"))), F.lit(-1)).alias("second"),
        ))
        named = _name_sorted(pairs.select("first", "second").distinct(), ["first", "second"], ["first", "second"])
        left = pinned(pairs.join(named, ["first", "second"]).select("row", "n", "at", "name"))
        level += 1
    identities = done[0]
    for more in done[1:]:
        identities = identities.unionByName(more)
    return rows.join(identities, "row")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) the row of equal text that stays.

    Of equal texts the longest original stays, then the smallest doc_id; of wholly
    repeated rows one stays. Columns: doc_id, keep_id, group_size, kept, text_sha256
    (of the text without white space, NULL read as empty). Rows without a doc_id take
    part and stay only where no other row has their text.
    """
    named = name_texts(docs)
    order = F.struct("n_chars", F.coalesce(-F.col("doc_id"), F.lit(-(2**63))).alias("back"), (-F.col("row")).alias("first"), "doc_id", "row")
    # written first, so that the join below is a plain one, whose crowded groups Spark splits over tasks
    groups = pinned(named.groupBy("level", "name").agg(F.count("*").alias("group_size"), F.max(order).alias("stays")))
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )
