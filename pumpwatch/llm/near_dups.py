"""Near duplicates by SimHash fingerprints and pivot distances.

A document's fingerprint has 64 bits; documents link when theirs differ in few bits.
By the triangle inequality two fingerprints that differ in k bits have distances to any
reference fingerprint that differ by k at most, so a table of distances to fixed
references discards most pairs before their bits are compared. Pairs are only looked at
within buckets that agree in two of four quarters, which no pair within two bits misses.
Buckets too large to compare are linked through shared one-bit neighbours instead, where
a group has 65 members at most.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.llm.components import connected_components
from pumpwatch.llm.storage import content_key, pinned

BITS = 64
HASH_SEED = 42
MAX_BITS = 2

# Distances are kept to this many reference fingerprints, drawn once from this seed.
PIVOTS = 24
PIVOT_SEED = 7

# Buckets with more fingerprints than this go through one-bit neighbours.
BUCKET = 512

QUARTERS = [(a, b) for a, b in combinations(range(4), 2)]


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        rows = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text", name: str = "simhash") -> DataFrame:
    """``docs`` without ``text``, with the text's fingerprint as a long column ``name``.

    A word is a run of characters other than space and U+0009..U+000D; A-Z count as a-z.
    A text shorter than one shingle is hashed whole; NULL counts as empty, fingerprint 0.
    """
    docs = docs.drop(name)
    kept = [f for f in docs.schema if f.name != text]

    def run(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column(text)]
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(prints, pa.int64())], [*(f.name for f in kept), name])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(name, T.LongType())]))


def _pivots() -> np.ndarray:
    return np.random.default_rng(PIVOT_SEED).integers(0, 2**63, PIVOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bucket_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one bucket that are within ``max_bits`` of each other.

    Only links between parts not joined yet are returned: fewer than there are fingerprints.
    """
    own = prints.astype(np.uint64)
    table = np.bitwise_count(own[:, None] ^ _pivots()[None, :]).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    own, table = own[order], table[order]
    reach = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    part = np.arange(len(own))
    links = []
    for i in range(len(own) - 1):
        span = slice(i + 1, reach[i])
        near = np.flatnonzero((np.abs(table[span] - table[i]).max(axis=1) <= max_bits) & (part[span] != part[i])) + i + 1
        for j in near[np.bitwise_count(own[near] ^ own[i]) <= max_bits]:
            if part[i] != part[j]:
                part[part == part[j]] = part[i]
                links.append((int(own[i].astype(np.int64)), int(own[j].astype(np.int64))))
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in column ``simhash``.

    The links hold every connection at ``max_bits`` (2 at most) or fewer differing bits,
    though not every pair: following them reaches exactly what all pairs would reach.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    quarter = [F.shiftrightunsigned("simhash", 16 * q).bitwiseAND(0xFFFF) for q in range(4)]
    keys = F.array(*(quarter[a] + quarter[b] * 65536 + i * 2**32 for i, (a, b) in enumerate(QUARTERS)))
    keyed = prints.select("simhash", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    keyed = pinned(keyed.join(sizes, "key"))

    def compare(batches):
        for batch in batches:
            links = [link for own in batch.column("prints") for link in bucket_links(np.array(own.as_py()), max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    small = keyed.filter(F.col("size") <= bucket).groupBy("key").agg(F.collect_list("simhash").alias("prints"))
    links = small.select("prints").mapInArrow(compare, "a long, b long")
    # two fingerprints share a one-bit neighbour exactly when they differ in two bits or fewer
    crowded = keyed.filter(F.col("size") > bucket).select("simhash").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(2**63)) for b in range(BITS)))
    near = crowded.select("simhash", F.explode(flips).alias("flip"))
    shared = near.groupBy(F.col("simhash").bitwiseXOR(F.col("flip"))).agg(F.collect_list("simhash").alias("prints"))
    dense = shared.filter(F.size("prints") > 1).select("prints").mapInArrow(compare, "a long, b long")
    return links.unionByName(dense)


def _component_of(prints: DataFrame, max_bits: int) -> DataFrame:
    """(simhash, component_id) per distinct fingerprint of ``prints`` (doc_id, simhash)."""
    firsts = pinned(prints.groupBy("simhash").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(firsts.select("simhash"), max_bits))
    firsts = firsts.join(roots, firsts.simhash == roots.node, "left").select(
        "simhash", "first", F.coalesce("root", "simhash").alias("root")
    )
    components = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return firsts.join(components, "root").select("simhash", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id reachable over links between fingerprints that
    differ in ``max_bits`` bits or fewer, the row's own included. Texts without words
    have fingerprint 0 and link like others; repeated rows share a component.
    """
    rows = pinned(with_fingerprints(docs.select("doc_id", "text"), shingle_words))
    component_of = _component_of(rows, max_bits)
    return rows.join(component_of, "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` per group of near duplicates: that with the smallest doc_id.

    Of rows that share the doc_id as well, the one with the smallest text hash stays, once.
    """
    rows = pinned(with_fingerprints(docs.select(content_key().alias("doc"), "doc_id", "text"), shingle_words))
    groups = _component_of(rows, max_bits)
    stay = rows.join(groups, "simhash").groupBy("component_id").agg(F.min("doc").alias("doc")).select(F.col("doc").alias("_doc"))
    found = docs.join(stay, content_key().eqNullSafe(F.col("_doc")), "left_semi")
    repeated = rows.groupBy("doc").count().filter("count > 1").select(F.col("doc").alias("_doc"))
    if repeated.isEmpty():
        return found
    again = content_key().eqNullSafe(F.col("_doc"))
    return found.join(repeated, again, "left_anti").unionByName(found.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))
