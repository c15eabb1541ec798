"""Exact top-k inner products by sorted lists read in step, without random access.

Each vector component is a list of candidates sorted by what they add to a query's
score. Reading all lists to the same depth bounds every candidate: components read count
in full, the others lie between the list's end and the depth reached. Once nothing
outside k or few more candidates can still qualify, only those are scored in full. The
bounds of all queries come from matrix products over one block of candidates, so a task
holds a block and a bounded set of queries, whatever the size of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256

# Shares of every list read before the bounds are compared; the lists end after the last.
DEPTHS = (0.25, 0.5)

# At most this share of a block is scored one by one; beyond it the lists are read on.
FEW = 0.02

# Queries sent to the tasks at a time, and of these bounded at a time.
QUERY_SET = 8192
QUERY_ROWS = 256

LONGEST = 2**63 - 1

# Whole numbers up to here are exact in floating point.
EXACT = 2.0**53


def _exact_scores(query: np.ndarray, own: int, ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """A query's k best rows where scores may pass EXACT: those within rounding of the best are scored in whole numbers."""
    with np.errstate(over="ignore", invalid="ignore"):
        scores = rows @ query
        slack = np.abs(rows) @ np.abs(query) * (len(query) + 2) / EXACT
        least, most = (np.clip(bound, -LONGEST, LONGEST) for bound in (scores - slack, scores + slack))
        lowest = np.partition(least, -min(k, len(ids)))[-min(k, len(ids))]
        rest = np.flatnonzero(most >= lowest) if np.isfinite(slack).all() else np.arange(len(ids))
    whole = [int(x) for x in query]
    scores = [max(-LONGEST, min(LONGEST, sum(a * int(b) for a, b in zip(whole, rows[i])))) for i in rest]
    return [(own, int(ids[rest[i]]), scores[i]) for i in sorted(range(len(rest)), key=lambda i: (-scores[i], ids[rest[i]]))[:k]]


def _resolved(query: np.ndarray, own: int, ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    scores = rows @ query
    best = np.lexsort((ids, -scores))[:k]
    return [(own, int(ids[i]), float(scores[i])) for i in best]


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query id, vector id, score) of each query's k best rows of one block, its own id left out."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] > EXACT:
        out = []
        for query, query_id in zip(queries, query_ids):
            others = ids != query_id
            if others.any():
                out += _exact_scores(query, int(query_id), ids[others], vectors[others], k)
        return out
    lists = np.sort(vectors, axis=0)
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    own = query_ids[:, None] == ids[None, :]
    open_ = np.arange(len(queries))
    out = []
    for share in DEPTHS:
        depth = int(len(ids) * share)
        if depth < k or not len(open_):
            break
        high, low = lists[-depth], lists[depth - 1]
        upper = plus[open_] @ np.maximum(vectors, high).T + minus[open_] @ np.minimum(vectors, low).T
        lower = plus[open_] @ np.where(vectors >= high, vectors, lists[0]).T + minus[open_] @ np.where(vectors <= low, vectors, lists[-1]).T
        upper[own[open_]] = lower[own[open_]] = -np.inf
        qualify = upper >= np.partition(lower, -k, axis=1)[:, -k, None]
        ready = qualify.sum(axis=1) <= max(k, FEW * len(ids))
        for i in np.flatnonzero(ready):
            q = open_[i]
            rest = qualify[i] & ~own[q]
            out += _resolved(queries[q], int(query_ids[q]), ids[rest], vectors[rest], k)
        open_ = open_[~ready]
    scores = queries[open_] @ vectors.T
    scores[own[open_]] = -np.inf
    edge = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    for i, q in enumerate(open_):
        rest = (scores[i] >= edge[i]) & ~own[q]
        out += _resolved(queries[q], int(query_ids[q]), ids[rest], vectors[rest], k)
    return out


def _grid(column: pa.Array) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(SCALE * np.array(column.to_pylist(), dtype=np.float64)))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that are present, finite and not empty throughout."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & whole
    )


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with ``vectors`` on the integer grid floor(256 x).

    Both frames have vec_id and embedding. Columns: query_id, rank (from 1), vec_id,
    score; ties go to the smaller vec_id, a query's own id is no candidate, and fewer
    than k candidates are all returned. Vectors that are NULL, empty or hold NULL or
    non-finite components take no part; scores are exact, and those beyond 64 bits count as
    the largest (or smallest) that fit; only vectors of equal length are compared. A
    repeated query row asks once; repeated candidates are candidates each.
    """
    asked, found = usable(queries).distinct(), usable(vectors)
    sets = -(-asked.count() // QUERY_SET) or 1
    best = None
    for number in range(sets):
        rows = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(sets)) == number).toArrow()
        by_length = {}
        for size in set(map(len, rows["embedding"])):
            own = rows.filter(pa.compute.equal(pa.compute.list_value_length(rows["embedding"]), size))
            by_length[size] = (own["vec_id"].to_numpy(), _grid(own["embedding"]))
        sent = found.sparkSession.sparkContext.broadcast(by_length)

        def run(batches, sent=sent):
            for batch in batches:
                sizes = pa.compute.list_value_length(batch.column("embedding"))
                for size, (query_ids, asked_rows) in sent.value.items():
                    own = batch.filter(pa.compute.equal(sizes, size))
                    if not own.num_rows:
                        continue
                    ids, block = own.column("vec_id").to_numpy(), _grid(own.column("embedding"))
                    for at in range(0, len(query_ids), QUERY_ROWS):
                        part = slice(at, at + QUERY_ROWS)
                        hits = block_top_k(asked_rows[part], query_ids[part], block, ids, k)
                        q, v, s = zip(*hits) if hits else ((), (), ())
                        yield pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(v, pa.int64()), pa.array(map(int, s), pa.int64())], ["query_id", "vec_id", "score"])

        hits = found.mapInArrow(run, "query_id long, vec_id long, score long")
        best = hits if best is None else best.unionByName(hits)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
