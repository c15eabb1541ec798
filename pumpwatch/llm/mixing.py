"""Mixing a corpus to target shares when documents belong to domains only in part.

A classifier trained on a labelled table gives every document a probability for each
domain. Rates (copies per document, zero or more) are then fitted by projected-gradient
least squares so that the expected tokens per domain meet the targets. A pass over the
documents yields one number per domain; only these go to the driver.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.llm.storage import content_key, pinned

# The classifier learns from at most about this many labelled documents, chosen by hash.
SAMPLE = 20_000
FEATURES = 1 << 14

# Tasks that train it: each sends a gradient as wide as the model to the driver at every step.
TRAINING_TASKS = 4

# The fit ends when every domain is this close to its target, relative to all tokens,
# or when PATIENCE passes together made the largest gap less than 1 % smaller.
CLOSE = 1e-3
PATIENCE = 10

log = logging.getLogger(__name__)

# Shares of all tokens in the mix. Documents of unlisted domains go; such a domain's target
# is only the tokens that doubt about documents of other domains leaves it.
TARGETS = {"en": 0.52, "de": 0.16, "fr": 0.16, "es": 0.16}
# Domains of documents that no language's share should hold.
LOW_GRADE, TOXIC = "low-grade", "toxic"

# The mix is as large as it takes to keep all text of wanted domains, and this much more,
# so that documents whose domain isn't quite certain stay too.
HEADROOM = 1.1


def _words(text: str = "text") -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` that have a label, with ``domain``: toxic, low-grade or else the language."""
    known = labels.filter("quality IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    domain = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, LOW_GRADE).otherwise(F.col("lang"))
    return docs.select("doc_id", "text", "lang").join(known, "doc_id").select("doc_id", "text", domain.alias("domain")).filter("domain IS NOT NULL")


def posteriors(docs: DataFrame, labelled: DataFrame) -> tuple[DataFrame, list[str]]:
    """(doc, n_words, posterior) per distinct document, and the domains in order.

    ``labelled`` has doc_id, text and domain; at most about SAMPLE of its rows, evenly
    chosen by a hash of doc_id, train the classifier (words present or not).
    """
    share = min(1.0, SAMPLE / max(labelled.count(), 1))
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    sample = pinned(sample.select(_words().alias("words"), "domain")).coalesce(TRAINING_TASKS)
    index = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc").fit(sample)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    learner = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40, standardization=False)
    model = Pipeline(stages=[tf, learner]).fit(index.transform(sample))
    words = docs.select(content_key().alias("doc"), _words().alias("words"))
    found = model.transform(words).select("doc", F.size("words").alias("n_words"), vector_to_array("probability").alias("posterior"))
    return pinned(found.groupBy("doc").agg(F.max("n_words").alias("n_words"), F.first("posterior").alias("posterior"), F.count("*").alias("rows"))), list(index.labels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _rates(posterior: np.ndarray, moves: list[np.ndarray]) -> np.ndarray:
    """Copies per document after the given steps, from one each; never below zero."""
    rate = np.ones(len(posterior))
    for move in moves:
        rate = np.maximum(0.0, rate - posterior @ move)
    return rate


def _totals(soft: DataFrame, moves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens per domain after ``moves``, and the tokens each two domains share."""

    def run(batches):
        values = 0.0
        for batch in batches:
            if batch.num_rows:
                posterior, tokens = _matrix(batch.column("posterior")), batch.column("tokens").to_numpy()
                now = posterior.T @ (tokens * _rates(posterior, moves))
                both = posterior.T @ (posterior * tokens[:, None])
                values = values + np.concatenate([now, both.ravel()])
        if np.ndim(values):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    sums = soft.select("posterior", (F.col("n_words") * F.col("rows")).alias("tokens")).mapInArrow(run, "at long, value double")
    values = np.array([value for _, value in sorted(sums.groupBy("at").agg(F.sum("value")).collect())])
    domains = int((np.sqrt(1 + 4 * len(values)) - 1) / 2)
    return values[:domains], values[domains:].reshape(domains, domains)


def fit_rates(soft: DataFrame, targets: np.ndarray) -> DataFrame:
    """``soft`` with ``rate``: nonnegative copies per document whose expected tokens meet ``targets`` (tokens per domain).

    Starts from one copy each. Every step moves the rates along the gradient of the
    squared gaps, scaled by the domains' overlap, and cuts them off at zero. The steps are
    a few numbers, from which each task works out its documents' rates anew. Where no rates
    meet the targets, the closest ones found are used and the gaps left are logged.
    """
    moves: list[np.ndarray] = []
    best, least, left, mark = 0, np.inf, np.zeros(len(targets)), (0, np.inf)
    while True:
        now, overlap = _totals(soft, moves)
        gap = now - targets
        largest = np.abs(gap).max()
        if largest < least:
            best, least, left = len(moves), largest, gap
        if largest <= CLOSE * max(targets.sum(), 1.0):
            break
        if least < 0.99 * mark[1]:
            mark = len(moves), least
        elif len(moves) - mark[0] >= PATIENCE:
            log.warning("targets not met; tokens per domain above (+) or below (-) them: %s", left.round().tolist())
            break
        moves.append(np.linalg.pinv(overlap) @ gap)
    moves = moves[:best]

    def run(batches):
        for batch in batches:
            rate = _rates(_matrix(batch.column("posterior")), moves) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], [*batch.schema.names, "rate"])

    return soft.mapInArrow(run, T.StructType([*soft.schema, T.StructField("rate", T.DoubleType())]))


def mixing_rates(docs: DataFrame, labels: DataFrame, shares: dict[str, float] | None = None) -> DataFrame:
    """(doc, domain, posterior, n_words, rate, copies) per distinct document of ``docs`` (doc_id, text, lang).

    ``copies`` is the rate rounded up or down by a hash of the document, so that totals
    hold on average. ``labels`` has doc_id, quality and toxic. Without two labelled domains
    nothing can be told apart and every document keeps one copy. Texts without words
    have no tokens and keep a rate by their posterior like others.
    """
    shares = TARGETS if shares is None else shares
    labelled = labelled_domains(docs, labels)
    if labelled.select("domain").distinct().count() < 2:
        return docs.select(content_key().alias("doc")).distinct().selectExpr(
            "doc", "CAST(NULL AS STRING) AS domain", "CAST(NULL AS ARRAY<DOUBLE>) AS posterior", "0 AS n_words", "1.0D AS rate", "1 AS copies")
    soft, domains = posteriors(docs, labelled)
    tokens, likeliest = F.col("n_words") * F.col("rows"), F.array_max("posterior")
    share = [F.col("posterior")[k] for k in range(len(domains))]
    sums = soft.agg(*(F.sum(tokens * p) for p in share), *(F.sum(F.when(p < likeliest, tokens * p)) for p in share)).first()
    there, doubt = np.array([x or 0.0 for x in sums]).reshape(2, -1)
    wanted = np.array([shares.get(d, 0.0) for d in domains])
    if not (wanted > 0).any():
        raise ValueError(f"no domain with a target has labelled documents; there are {domains}")
    size = HEADROOM * (there[wanted > 0] / wanted[wanted > 0]).max()
    rated = fit_rates(soft, np.where(wanted > 0, wanted * size, HEADROOM * doubt))
    chance = F.pmod(F.xxhash64("doc", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    names = F.array(*map(F.lit, domains))
    likely = names[F.array_position("posterior", F.array_max("posterior")).cast("int") - 1]
    return rated.select("doc", likely.alias("domain"), "posterior", "n_words", "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))


def mixed(docs: DataFrame, labels: DataFrame, shares: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with every row as often as its ``copies`` say, unchanged otherwise."""
    copies = mixing_rates(docs, labels, shares).filter("copies > 0").select(F.col("doc").alias("_doc"), F.col("copies").alias("_copies"))
    joined = docs.join(copies, content_key().eqNullSafe(F.col("_doc")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
