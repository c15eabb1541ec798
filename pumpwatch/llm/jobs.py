"""One job per corpus operator: ``job(spark, folder)`` reads ``<folder>/<table>.parquet``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm import byte_bpe, exact_dedup, html_text, license_scan, line_dedup, mixing, near_dups, packing, perplexity, phrases, pseudonyms, top_k
from pumpwatch.llm.storage import documents, labels


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as byte-level BPE tokens and back, reported as counts and digests."""
    return byte_bpe.token_digests(documents(spark, folder), byte_bpe.read_ranks())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text apart from white space, and which row of them stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked at two bits or fewer."""
    return near_dups.near_duplicates(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, forms and reader comments."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return html_text.extract_text(pages)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all other vectors."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return top_k.top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by keyed pseudonyms of the same format.

    The key is the session's setting ``spark.pumpwatch.pseudonymKey``; without one, a new
    random key is drawn, and pseudonyms of two runs cannot be linked.
    """
    key = spark.conf.get("spark.pumpwatch.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymised(documents(spark, folder), key)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of three or more lines that an earlier place already has."""
    return line_dedup.without_repeated_lines(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, its language's limit and the decision."""
    found = perplexity.judged(documents(spark, folder), perplexity.trusted_documents(labels(spark, folder)))
    return found.select("doc.doc_id", "lang", "perplexity", "score", "threshold", "kept")


def domain_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix with set shares per language and no toxic or low-grade text."""
    rates = mixing.mixing_rates(documents(spark, folder), labels(spark, folder))
    return rates.select("doc.doc_id", "domain", "posterior", "n_words", "rate", "copies")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, with the license each one names."""
    return license_scan.license_notices(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 4096, with a checksum of each piece."""
    tokens = packing.with_token_ids(documents(spark, folder).select("doc_id", "text"), packing.read_tokenizer())
    return packing.packed(tokens).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The most telling phrases of two and three words in each language."""
    return phrases.collocations(documents(spark, folder))
