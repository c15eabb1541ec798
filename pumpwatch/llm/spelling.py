"""Spelling variants: rare words beside a far more frequent word that differs in one letter.

A word's letters form a set: its first e, its second e, its first r and so on. One letter
inserted, deleted or replaced changes at most two members. The members are dealt into three
parts, so two such words agree in at least one part, and a signature is made of each. One
edit also leaves one half of a word alone; each signature therefore carries a half and the
length, which keeps groups small. Words that share a signature are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.storage import pinned

SHORTEST = 7
LEAST = 2

# A word is taken for a variant of one that occurs at least this many times as often.
RATIO = 10

# Two changed members leave one of three parts as it is.
PARTS = 3

# A task hands its counts on once it holds this many different words.
MAX_HELD = 1_000_000


def _count_batch(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """(word, n): the words of column ``text`` with ``shortest`` letters and ``least`` occurrences or more.

    A word is a run of letters from A-Z, a-z and U+00C0..U+00FF; only A-Z are lower-cased.
    NULL and empty texts have no words.
    """
    found = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}").findall

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(found((text.as_py() or "").encode().lower().decode()))
                if len(counts) > MAX_HELD:
                    yield _count_batch(counts)
                    counts = Counter()
        yield _count_batch(counts)

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def signatures(word: str, length: int) -> list[int]:
    """Keys of ``word`` for comparison with words one edit away, the shorter of both having ``length`` letters."""
    parts = [""] * PARTS
    for letter, times in sorted(Counter(word).items()):
        for i in range(times):
            parts[(ord(letter) + i) % PARTS] += letter
    half = length // 2
    halves = (f"<{word[:half]}", f">{word[len(word) - length + half:]}")
    keys = (f"{length}{side}|{i}{part}" for side in halves for i, part in enumerate(parts))
    return [xxhash.xxh64_intdigest(key) - 2**63 for key in keys]


def _keyed(words: DataFrame, shorter: bool) -> DataFrame:
    """(word, n, key) per signature; with ``shorter`` also those for words that have one letter less."""

    def run(batches):
        for batch in batches:
            keys = [
                signatures(word, len(word)) + (signatures(word, len(word) - 1) if shorter else [])
                for word in batch.column("word").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], ["word", "n", "keys"])

    return words.mapInArrow(run, "word string, n long, keys array<long>").select("word", "n", F.explode("keys").alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two of ``words`` (word, n) that are one edit apart, both ways round.

    An edit inserts, deletes or replaces exactly one code point. ``words`` must be distinct.
    """
    left = _keyed(words.select("word", "n"), False)
    right = _keyed(words.select("word", "n"), True).toDF("near", "near_n", "key")
    length, near_length = F.length("word"), F.length("near")
    once = (near_length > length) | ((near_length == length) & (F.col("near") > F.col("word")))
    pairs = left.join(right, "key").filter(once & (F.levenshtein("word", "near", 1) == 1)).drop("key").distinct()
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form, ...) with column ``root``: where following form after form ends.

    A word without a form is its own root. Forms must not lead in a circle. Each pass
    doubles the steps taken, so a chain of 2^k words takes k passes.
    """
    links = pinned(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = pinned(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = after.select("word", "root")
        if after.filter("moved").isEmpty():
            break
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO) -> DataFrame:
    """Per word of ``docs`` (text, ...): word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word one edit away (of equals the first in code-point
    order) if it occurs at least ``ratio`` times as often, else NULL; ``root`` is where
    forms of forms end. ``n`` and ``form_n`` count occurrences, ``n_near`` the words one
    edit away. Repeated rows count as often as they occur; no words give no rows.
    """
    words = pinned(word_counts(docs, shortest, least))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    often = -F.col("best.minus") >= ratio * F.col("n")
    found = pinned(words.join(best, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, -F.col("best.minus")).alias("form_n"),
    ))
    return with_roots(found).select("word", "form", "root", "n", "n_near", "form_n")
