"""From raw documents to training tokens: filter, dedup, mix and encode.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet`` in turn. Each
stage gets all that the one before kept, written as Parquet below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm import byte_bpe, line_dedup, mixing, near_dups, perplexity
from pumpwatch.llm.storage import ScratchTable, documents, labels


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    return perplexity.good_documents(docs, perplexity.trusted_documents(labels(spark, folder)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand elsewhere already; documents with nothing left go."""
    rest = line_dedup.without_repeated_lines(docs)
    emptied = (F.col("removed_lines") > 0) & (F.trim("text") == "")
    return rest.filter(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the row with the smallest doc_id stays."""
    return near_dups.without_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that languages meet their shares and toxic text goes."""
    return mixing.mixed(docs, labels(spark, folder))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs.select("doc_id", "text", "lang", "source"), ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("round_trip"))


STAGES = [
    ("good text", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("domain mix", mix_domains),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage; the tables between stages are removed once read."""
    docs, before = documents(spark, folder), None
    for name, stage in STAGES:
        table = ScratchTable(stage(spark, docs, folder), name.replace(" ", "-"))
        if before:
            before.drop()
        docs, before = table.frame, table
    return docs
