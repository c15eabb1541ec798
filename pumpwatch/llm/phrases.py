"""Phrases whose words stand together far more often than chance, per language.

Every task indexes its texts over word numbers, a shard of bounded size at a time. The index
holds all occurrences in suffix order, with the word before each (the Burrows-Wheeler
transform of the text) and the word after it (that of the reversed text). A phrase is an
interval of this order, and it grows to the right by the words after and to the left by the
words before its occurrences. Spark adds up the shards' counts.

Phrases are counted one length after the other. One that is frequent enough has only parts
that are, so each pass leaves out phrases with other parts. It knows them by a bit set of
fixed size, which may let a few too many through but never drops one.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.llm.storage import pinned

# Candidates are phrases of two and three words that occur this often.
LEAST = 10
# A phrase goes if a longer candidate holds it in at least this many percent of its places.
PART_OF = 50
TOP = 2000
UNKNOWN = "und"

# A task indexes its texts once it holds this many words.
SHARD_WORDS = 2_000_000

# The bit set of frequent phrases has 2^BITS bits (16 MB), built in rows of 2^15.
BITS, ROW_BITS = 27, 15

# A-Z to a-z, tabs to spaces and all that ends a piece of text to line feeds.
CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\x0d", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
BREAK, NOTHING = 0, 1

HASH_SEED = 42
COUNTS = "lang string, phrase string, n long"


class Shard:
    """Texts of one language as word numbers; pieces are set apart by BREAK."""

    def __init__(self):
        self.numbers = defaultdict(count(NOTHING + 1).__next__, {b"\n": BREAK, b"": NOTHING})
        self.texts = [np.array([BREAK], dtype=np.int32)]

    def add(self, text: str) -> int:
        """Take a text in; returns how many words it has, breaks included."""
        words = text.encode().translate(CHARACTERS).replace(b"\n", b" \n ").split(b" ")
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))
        self.texts += [numbers[numbers != NOTHING], self.texts[0]]
        return len(self.texts[-2]) + 1


class Index:
    """Occurrences of words in suffix order, with the words before and after them."""

    def __init__(self, shard: Shard, lang: str):
        text = np.concatenate(shard.texts)
        self.words = pa.array(shard.numbers, pa.binary()).cast(pa.string())
        self.codes = np.array([xxhash.xxh64_intdigest(word, HASH_SEED) for word in shard.numbers], dtype=np.uint64)
        self.lang, self.lang_code = lang, np.uint64(xxhash.xxh64_intdigest(lang.encode(), HASH_SEED))
        at = np.flatnonzero(text)
        at = at[np.argsort(text[at].astype(np.int64) * len(self.words) + text[at + 1])]
        self.word, self.after, self.before = text[at], text[at + 1], text[at - 1]

    def _known(self, frequent: np.ndarray, *numbers: np.ndarray) -> np.ndarray:
        """Which phrases may be frequent, given the numbers of their words."""
        code = np.full(len(numbers[0]), self.lang_code)
        for own in numbers:
            code = code << np.uint64(1) ^ self.codes[own]
        code &= np.uint64(2**BITS - 1)
        return frequent[code >> np.uint64(3)] >> (code & np.uint64(7)).astype(np.uint8) & 1 == 1

    def _batch(self, numbers: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
        phrases = pc.binary_join_element_wise(*(self.words.take(pa.array(own)) for own in numbers), " ")
        return pa.RecordBatch.from_arrays([pa.repeat(self.lang, len(n)), phrases, pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    def single_words(self) -> list[pa.RecordBatch]:
        """Counts of all words, and of the empty phrase, which stands at every word."""
        n = np.bincount(self.word, minlength=len(self.words))
        found = np.flatnonzero(n)
        return [self._batch([found], n[found]), self._batch([np.array([NOTHING])], np.array([len(self.word)]))]

    def pairs(self, frequent: np.ndarray) -> list[pa.RecordBatch]:
        """Counts of two words: each word's interval, cut by the words after."""
        rows = (self.after != BREAK) & self._known(frequent, self.word) & self._known(frequent, self.after)
        word, after = self.word[rows], self.after[rows]
        first, n = _intervals(word, after)
        return [self._batch([word[first], after[first]], n)]

    def triples(self, frequent: np.ndarray) -> list[pa.RecordBatch]:
        """Counts of three words: the interval of each two, cut by the words before."""
        rows = np.flatnonzero((self.after != BREAK) & (self.before != BREAK))
        rows = rows[self._known(frequent, self.word[rows], self.after[rows])]
        rows = rows[self._known(frequent, self.before[rows], self.word[rows])]
        first, n = _intervals(self.word[rows], self.after[rows])
        interval = np.repeat(np.arange(len(n)), n)
        rows = rows[np.lexsort((self.before[rows], interval))]
        first, n = _intervals(interval, self.before[rows])
        rows = rows[first]
        return [self._batch([self.before[rows], self.word[rows], self.after[rows]], n)]


def _intervals(*ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal rows begin, and how long they are."""
    if not len(ordered[0]):
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    changes = np.any([own[1:] != own[:-1] for own in ordered], axis=0)
    first = np.concatenate(([0], np.flatnonzero(changes) + 1))
    return first, np.diff(first, append=len(ordered[0]))


GROW = [lambda index, _: index.single_words(), Index.pairs, Index.triples]


def _counts(docs: DataFrame, words: int, frequent: np.ndarray | None) -> DataFrame:
    """(lang, phrase, n): occurrences of phrases of ``words`` words, as far as ``frequent`` allows them."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    grow = GROW[words - 1]

    def run(batches):
        shards, held = defaultdict(Shard), 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                held += shards[lang.as_py() or UNKNOWN].add(text.as_py() or "")
                if held > SHARD_WORDS:
                    for own, shard in shards.items():
                        yield from grow(Index(shard, own), shared.value)
                    shards, held = defaultdict(Shard), 0
        for own, shard in shards.items():
            yield from grow(Index(shard, own), shared.value)

    lang = F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")
    return docs.select(lang, "text").mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _bit_set(phrases: DataFrame) -> np.ndarray:
    """The bit set of ``phrases`` (lang, phrase): at most 2^BITS bits reach the driver."""
    code = F.aggregate(F.split("phrase", " "), F.xxhash64("lang"), lambda code, word: F.shiftleft(code, 1).bitwiseXOR(F.xxhash64(word)))
    placed = phrases.select(code.bitwiseAND(2**BITS - 1).alias("bit"))
    rows = placed.groupBy(F.shiftright("bit", ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(2**ROW_BITS - 1)).alias("bits"))
    found = np.zeros((2 ** (BITS - ROW_BITS), 2 ** (ROW_BITS - 3)), dtype=np.uint8)
    for row in rows.toLocalIterator():
        found[row["row"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found.ravel()


def _score(a: str, l: str, r: str) -> Column:
    """floor(1000000 a² / (l r)) in whole numbers of up to 38 digits."""
    a, l, r = (f"cast({name} AS decimal(18, 0))" for name in (a, l, r))
    return F.expr(f"cast(1000000 * {a} * {a} AS decimal(38, 0)) div cast({l} * {r} AS decimal(38, 0))")


def collocations(docs: DataFrame, least: int = LEAST, part_of: int = PART_OF, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two and three words per language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut at ``.,;:!?`` and line ends, and phrases don't cross these; A-Z count as
    a-z. ``a`` counts the phrase, ``n`` all words of the language. Of the ways to cut the
    phrase in two, the one with the lowest score 1000000 a² / (l r), rounded down, gives the
    counts ``l`` and ``r`` of its parts (of equals the earliest cut). Phrases that mostly
    stand within one longer phrase are left out. A NULL language counts as ``und``; NULL and
    empty texts have no phrases; repeated rows count each time.
    """
    levels, frequent = [], None
    for words in (1, 2, 3):
        levels.append(pinned(_counts(docs, words, frequent).filter(F.col("n") >= least)))
        if words < 3:
            frequent = _bit_set(levels[-1].filter("phrase <> ''"))
    known = levels[0].unionByName(levels[1])
    word = F.split("phrase", " ")
    held = levels[2].select("lang", "n", F.explode(F.array(F.array_join(F.slice(word, 1, 2), " "), F.array_join(F.slice(word, 2, 2), " "))).alias("phrase"))
    longer = held.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    pairs = levels[1].join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < part_of * F.col("n"), F.lit(True))).drop("longer")

    cuts = pairs.unionByName(levels[2]).select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(word) - 1)).alias("k"))
    halves = cuts.select("*", F.array_join(F.slice(word, 1, F.col("k")), " ").alias("left"), F.array_join(F.slice(word, F.col("k") + 1, F.lit(3)), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        halves = halves.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    lowest = halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = levels[0].filter("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
