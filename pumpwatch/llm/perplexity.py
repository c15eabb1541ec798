"""Quality filter: perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over UTF-8 bytes, so every
language and script has probabilities and no vocabulary has to be chosen. Counts of all
orders are joined in Spark into smoothed probabilities. Documents then meet the model
shard by shard: each shard holds a bounded number of n-grams, and all orders that one
byte may need lie in the same shard, so partial sums add up to the document's exact score.
A document is rejected when its score lies far above those of trusted text of its language.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.storage import content_key, pinned

ORDER = 5

# n-grams sent to the tasks at a time.
SHARD_ROWS = 3_000_000

# One trusted document in HELD_OUT sets the thresholds instead of training the model.
HELD_OUT = 5

# A language needs this many held-out documents for thresholds of its own.
ENOUGH = 30

# Every score is blended with this many bytes of typical text: a few words prove little.
PRIOR_BYTES = 150

# Rejected: scores above median + REACH * (99th percentile - median) of trusted text.
REACH = 4.0

ROWS = 500


def _codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The last ORDER bytes up to each byte of the texts as one integer, and the texts' lengths in bytes."""
    start = b"\n" * (ORDER - 1)
    data = [(t or "").encode() for t in texts]
    flat = np.frombuffer(b"".join(start + d for d in data), np.uint8).astype(np.int64)
    sizes = np.array([len(d) for d in data])
    codes = np.zeros(max(len(flat) - ORDER + 1, 0), np.int64)
    for i in range(ORDER):
        codes = (codes << 8) | flat[i : i + len(codes)]
    ends = np.cumsum(sizes + ORDER - 1)
    inside = np.ones(len(flat), bool)
    for i in range(ORDER - 1):
        inside[(ends - sizes - ORDER + 1) + i] = False
    return codes[inside[ORDER - 1 :]], sizes


def _count(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            codes, _ = _codes(batch.column(0).slice(at, ROWS).to_pylist())
            grams, times = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(times.astype(np.int64))], ["gram", "times"])


def _mask(order: int) -> int:
    return (1 << 8 * order) - 1


def _discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What counts of 1, 2 and 3 or more give up, from how many n-grams occur 1 to 4 times."""
    share = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [i - (i + 1) * share * above / own if own else 0.5 * i for i, own, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return [min(max(d, 0.1), i - 0.1) for i, d in enumerate(raw, 1)]


def train(texts: DataFrame) -> DataFrame:
    """The model of column ``text``: (length, gram, logp, backoff).

    logp is the log probability of the gram's last byte after the others; backoff the log
    weight of shorter contexts after the whole gram, where it occurs as a context.
    """
    table = texts.select("text").mapInArrow(_count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    orders = {ORDER: pinned(table)}
    for n in range(ORDER - 1, 0, -1):  # below the top, a gram counts once per byte seen before it
        orders[n] = pinned(orders[n + 1].groupBy(F.col("gram").bitwiseAND(_mask(n)).alias("gram")).agg(F.count("*").alias("times")))
    model, lower = None, None
    for n in range(1, ORDER + 1):
        found = orders[n].agg(*(F.count(F.when(F.col("times") == i, 1)) for i in (1, 2, 3, 4))).first()
        d1, d2, d3 = _discounts(*found)
        discount = F.when(F.col("times") == 1, d1).when(F.col("times") == 2, d2).otherwise(d3)
        context = F.shiftright("gram", 8).alias("context")
        contexts = orders[n].groupBy(context).agg(F.sum("times").alias("total"), (F.sum(discount) / F.sum("times")).alias("left"))
        grams = orders[n].select("gram", context, "times", discount.alias("discount")).join(contexts, "context")
        if n == 1:
            rest = F.lit(1 / 256)
        else:
            grams = grams.withColumn("suffix", F.col("gram").bitwiseAND(_mask(n - 1))).join(lower, "suffix")
            rest = F.col("p_lower")
        known = pinned(grams.select("gram", ((F.col("times") - F.col("discount")) / F.col("total") + F.col("left") * rest).alias("p")))
        lower = known.select(F.col("gram").alias("suffix"), F.col("p").alias("p_lower"))
        rows = known.select(F.lit(n).alias("length"), "gram", F.log("p").alias("logp"), F.lit(None).cast("double").alias("backoff"))
        rows = rows.unionByName(contexts.select(F.lit(n - 1).alias("length"), F.col("context").alias("gram"), F.lit(None).cast("double").alias("logp"), F.log("left").alias("backoff")))
        model = rows if model is None else model.unionByName(rows)
    return model


def _tables(rows: pa.Table) -> dict[tuple[int, str], tuple[np.ndarray, np.ndarray]]:
    """(length, logp or backoff) -> sorted grams and their values."""
    length, gram = rows["length"].to_numpy(), rows["gram"].to_numpy()
    out = {}
    for name in ("logp", "backoff"):
        values = rows[name].to_numpy()
        for n in range(ORDER + 1):
            own = np.flatnonzero((length == n) & ~np.isnan(values))
            own = own[np.argsort(gram[own])]
            out[n, name] = gram[own], values[own].astype(np.float32)
    return out


def _looked_up(table: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, values = table
    if not len(keys):
        return np.zeros(len(codes), bool), np.zeros(len(codes), np.float32)
    at = np.searchsorted(keys, codes)
    at[at == len(keys)] = 0
    return keys[at] == codes, values[at]


def log_probabilities(tables: dict, codes: np.ndarray) -> np.ndarray:
    """The log probability of the last byte of each code after the bytes before it."""
    total = np.zeros(len(codes))
    open_ = np.arange(len(codes))
    for n in range(ORDER, 0, -1):
        own = codes[open_] & _mask(n)
        hit, logp = _looked_up(tables[n, "logp"], own)
        total[open_[hit]] += logp[hit]
        open_, own = open_[~hit], own[~hit]
        seen, backoff = _looked_up(tables[n - 1, "backoff"], own >> 8)
        total[open_[seen]] += backoff[seen]
    total[open_] -= math.log(256)
    return total


def log_losses(docs: DataFrame, model: DataFrame) -> DataFrame:
    """(doc, loss, n_bytes): per distinct document the summed negative log probability of its bytes."""
    model = pinned(model)
    shards = -(-model.count() // SHARD_ROWS) or 1
    # grams share a shard by the two bytes before the last; the few shorter ones are in all
    before = F.when(F.col("logp").isNull(), F.col("gram")).otherwise(F.shiftright("gram", 8)).bitwiseAND(0xFFFF)
    spans = F.when(F.col("logp").isNull(), F.col("length")).otherwise(F.col("length") - 1)
    keyed, parts = docs.select(content_key().alias("doc"), "text"), None
    for shard in range(shards):
        sent = docs.sparkSession.sparkContext.broadcast(_tables(model.filter((spans < 2) | (before % shards == shard)).toArrow()))

        def run(batches, shard=shard, sent=sent):
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    rows = batch.slice(at, ROWS)
                    codes, sizes = _codes(rows.column("text").to_pylist())
                    own = np.flatnonzero(((codes >> 8) & 0xFFFF) % shards == shard)
                    document = np.repeat(np.arange(len(sizes)), sizes)[own]
                    loss = np.bincount(document, -log_probabilities(sent.value, codes[own]), len(sizes))
                    yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(loss), pa.array(sizes.astype(np.int64))], ["doc", "loss", "n_bytes"])

        part = keyed.mapInArrow(run, f"doc {keyed.schema['doc'].dataType.simpleString()}, loss double, n_bytes long")
        parts = part if parts is None else parts.unionByName(part)
    # a repeated document adds the same partial sums again: the mean undoes it
    return parts.groupBy("doc").agg((F.avg("loss") * shards).alias("loss"), F.max("n_bytes").alias("n_bytes"))


def judged(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc, lang, perplexity, score, threshold, kept) per distinct document of ``docs``.

    ``docs`` has doc_id, text and lang; ``trusted`` the doc_id of documents known to be
    good, which train the model and set the thresholds. perplexity is per byte, NULL for
    an empty or NULL text; those are kept, as nothing speaks against them. Languages with
    few trusted documents (NULL too) use the thresholds of all languages together;
    without any trusted document everything is kept.
    """
    # the trusted ids grow with the corpus, so they are never broadcast; before a large shuffle
    # Spark drops other documents by a Bloom filter of the ids
    trusted = trusted.select("doc_id").distinct().hint("merge")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    model = train(docs.join(trusted, "doc_id", "left_semi").filter(~held_out))
    losses = log_losses(docs, model)
    langs = docs.select(content_key().alias("doc"), "lang").groupBy("doc").agg(F.min("lang").alias("lang"))
    scored = pinned(losses.join(langs, F.struct(losses.doc).eqNullSafe(F.struct(langs.doc))).select(losses.doc, "lang", "loss", "n_bytes"))

    known = scored.join(trusted, scored.doc.doc_id == trusted.doc_id, "left_semi").filter(F.pmod(F.xxhash64("doc.doc_id"), F.lit(HELD_OUT)) == 0)
    middle = known.filter("n_bytes > 0").agg(F.percentile_approx(F.col("loss") / F.col("n_bytes"), 0.5, 10_000)).first()[0]
    score = (F.col("loss") + PRIOR_BYTES * F.lit(middle)) / (F.col("n_bytes") + PRIOR_BYTES)
    quantiles = F.percentile_approx(score, [0.5, 0.99], 10_000)
    limit = (quantiles[0] + REACH * (quantiles[1] - quantiles[0])).alias("limit")
    general = known.agg(limit).first()["limit"]
    own = known.groupBy("lang").agg(limit, F.count("*").alias("n")).filter(F.col("n") >= ENOUGH).select("lang", "limit")
    threshold = F.coalesce("limit", F.lit(general))
    return scored.join(own, "lang", "left").select(
        "doc", "lang", F.exp(F.col("loss") / F.nullif("n_bytes", F.lit(0))).alias("perplexity"), score.alias("score"),
        threshold.alias("threshold"), F.coalesce(score <= threshold, F.lit(True)).alias("kept"),
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents that reviewers found good and not toxic."""
    return labels.filter("quality = 1 and toxic = 0").select("doc_id")


def good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, unchanged."""
    rejected = judged(docs, trusted).filter(~F.col("kept")).select(F.col("doc").alias("_doc"))
    return docs.join(rejected, content_key().eqNullSafe(F.col("_doc")), "left_anti")
