"""Repeated passages of three or more lines or sentences, removed wherever they come again.

Texts are cut at line feeds and sentence ends. Every three consecutive pieces with text form
a window, so windows overlap; where sentences run over several lines, every three whole
sentences form one too, so a passage is found however it is wrapped. A window that
occurs more than once stays where it comes first, by doc_id and position; the pieces of its
later occurrences are removed, overlapping ones together. Windows with hardly any text, such as
closing braces, are no passages.

Texts are cut once and their windows' hashes written per document. A first count finds the hashes
that repeat; a bit set of them keeps all other windows out of the joins, and each document's
text travels once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.storage import ScratchTable, content_key

WINDOW = 3
# A window's lines with letters or digits have this many characters together, or it is no passage.
LEAST_CHARS = 20

# The bit set of repeated hashes has 2^BITS bits (16 MB), in rows of 2^ROW_BITS.
BITS, ROW_BITS = 27, 15

BLANKS = " \t\r\n"
# What ends a sentence, with closing quotes and brackets.
STOP = r"""[.!?…。！？]["'”’»)\]」』）]{0,2}"""
# Between pieces; the line feed or blank after a piece belongs to it. Few places pass the first condition.
CUT = rf"""(?<!\w)(?:(?<=\n)|(?<=[ \t])(?<={STOP}[ \t])(?=[ \t]*\S)|(?<=[。！？][”’」』）]?)(?=[^\s”’」』）]))"""


def _hashes(*values) -> list:
    """Two independent 64-bit hashes: no chance meetings among trillions of windows."""
    return [F.xxhash64(*values), F.xxhash64(F.lit("second"), *values)]


def _pieces(text: Column | str) -> Column:
    return F.split(text, CUT, -1)


def _runs(units: Column | str) -> Column:
    """Every WINDOW consecutive ones of ``units`` (first, last, n, chars, hash), added up and with an array of their hashes."""
    shifted = [F.slice(units, i + 1, F.greatest(F.size(units) - (WINDOW - 1), F.lit(0))).alias(f"u{i}") for i in range(WINDOW)]
    return F.transform(F.arrays_zip(*shifted), lambda w: F.struct(
        w["u0"]["first"].alias("first"), w[f"u{WINDOW - 1}"]["last"].alias("last"),
        *(sum(w[f"u{i}"][name] for i in range(WINDOW)).alias(name) for name in ("n", "chars")),
        F.array(*(w[f"u{i}"]["hash"] for i in range(WINDOW))).alias("hashes")))


def _windows(docs: DataFrame) -> DataFrame:
    """(doc, windows): piece numbers and content hashes (first, last, h1, h2) of each document's windows."""
    def unit(first: Column, last: Column, n: Column, text: Column) -> Column:
        chars = F.when(text.rlike(r"[\p{L}\p{N}]"), F.length(text)).otherwise(0)
        return F.struct(first.alias("first"), last.alias("last"), n.alias("n"), chars.alias("chars"), F.struct(*_hashes(text)).alias("hash"))

    cut = docs.select("doc", F.transform(_pieces("text"), lambda piece: F.btrim(piece, F.lit(BLANKS))).alias("all"))
    # a sentence also ends where a blank line or the text's end follows
    numbered = F.transform("all", lambda piece, at: F.struct(
        at.alias("at"), piece.alias("text"), (piece.rlike(STOP + "$") | (F.coalesce(F.get("all", at + 1), F.lit("")) == "")).alias("ends")))
    pieces = cut.select("doc", F.filter(numbered, lambda piece: piece["text"] != "").alias("pieces"))
    ends = F.filter(F.transform("pieces", lambda piece, i: F.when(piece["ends"], i + 1)), lambda end: end.isNotNull())
    spans = pieces.select("doc", "pieces", F.concat(F.array(F.lit(0)), ends).alias("ends"))

    def sentence(end: Column, i: Column) -> Column:
        after = F.get("ends", i + 1)
        own = F.slice("pieces", end + 1, after - end)
        joined = F.array(F.array_join(F.transform(own, lambda piece: piece["text"]), " "))
        return F.transform(joined, lambda text: unit(F.get("pieces", end)["at"], F.get("pieces", after - 1)["at"], after - end, text))[0]

    single = F.transform("pieces", lambda piece: unit(piece["at"], piece["at"], F.lit(1), piece["text"]))
    whole = F.transform(F.slice("ends", 1, F.size("ends") - 1), sentence)
    units = spans.select("doc", single.alias("single"), F.when(F.size("ends") <= F.size("pieces"), whole).otherwise(F.array()).alias("whole"))
    # three sentences of one piece each are among the single pieces' windows already
    runs = F.concat(_runs("single"), F.filter(_runs("whole"), lambda w: w["n"] > WINDOW))

    def window(run: Column) -> Column:
        h1, h2 = _hashes(run["hashes"])
        return F.struct(run["first"].alias("first"), run["last"].alias("last"), h1.alias("h1"), h2.alias("h2"))

    # documents without windows stay in: a filter on the result would be moved below and cut the text again for every piece
    return units.select("doc", F.transform(F.filter(runs, lambda w: w["chars"] >= LEAST_CHARS), window).alias("windows"))


def _repeated(windows: DataFrame) -> DataFrame:
    """(doc, first, last, h1, h2) of all windows that occur more than once, and of few others."""
    def place(hashed: Column | str) -> tuple[Column, Column]:
        bit = F.col(hashed).bitwiseAND(2**BITS - 1)
        return F.shiftright(bit, ROW_BITS), bit.bitwiseAND(2**ROW_BITS - 1)

    again = windows.select(F.explode("windows.h1").alias("h1")).groupBy("h1").count().filter("count > 1")
    row, bit = place("h1")
    # at most 2^(BITS - ROW_BITS) rows of 4 KB
    known = again.groupBy(row.alias("row")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    rows = windows.select("doc", F.explode("windows").alias("w")).select("doc", "w.*")
    byte = F.conv(F.hex(F.substr("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = rows.withColumn("row", row).join(F.broadcast(known), "row").filter(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1)
    return held.select(*rows.columns)


def _without(pieces: Column, covered: Column) -> Column:
    """The text of ``pieces`` but for the numbers in ``covered``; lines of which something stays keep their line feed."""
    def joined(kept: Column) -> Column:
        def piece(at: Column, i: Column) -> Column:
            text, after = F.get(pieces, at), F.coalesce(F.get(kept, i + 1), F.size(pieces))
            broken = ~text.endswith("\n") & F.exists(F.slice(pieces, at + 2, after - at - 1), lambda gone: gone.endswith("\n"))
            return F.when(broken, F.concat(F.rtrim(text), F.lit("\n"))).otherwise(text)

        return F.array_join(F.transform(kept, piece), "")

    last = F.size(pieces) - 1
    text = F.transform(F.array(F.array_except(F.sequence(F.lit(0), last), covered)), joined)[0]
    return F.when(F.array_contains(covered, last), F.regexp_replace(text, r"(?:\n|[ \t]+)\z", "")).otherwise(text)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without later occurrences of windows of three lines or sentences.

    They are compared without blanks at their ends; lines without text are skipped when
    windows are formed and go with the lines around them. Where a passage runs on into its own
    repeat, only what follows the whole first window goes. ``removed_lines`` counts the lines,
    and the sentences within lines, that went (a column of that name is replaced); all other
    columns stay as they are. NULL stays NULL, texts of fewer than three lines or sentences
    stay whole, and wholly repeated rows are treated as one document, so each keeps the same.
    """
    doc = content_key()
    windows = _repeated(ScratchTable(_windows(docs.select(doc.alias("doc"), "text")), "windows").frame)
    places = windows.groupBy("h1", "h2").agg(F.min(F.struct("doc", "first", "last")).alias("kept"), F.count("*").alias("times"))
    # written first, so that Spark can split a very common window in the join
    kept = ScratchTable(places.filter("times > 1").select("h1", "h2", "kept"), "first-places").frame
    after = F.when(F.col("doc").eqNullSafe(F.col("kept.doc")), F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    later = windows.join(kept, ["h1", "h2"]).filter(~F.struct("doc", "first").eqNullSafe(F.struct("kept.doc", "kept.first")))
    spans = later.select("doc", after.alias("first"), "last").filter("first <= last")
    covered = spans.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("covered"))

    rest = [c for c in docs.columns if c not in ("text", "removed_lines")]
    whole = docs.select(doc.alias("doc"), F.struct(*rest).alias("rest"), "text")
    joined = whole.join(covered.withColumnRenamed("doc", "other"), F.col("doc").eqNullSafe(F.col("other")), "left")
    shorter = F.transform(F.array(_pieces("text")), lambda pieces: _without(pieces, F.col("covered")))[0]
    text = F.when(F.col("covered").isNull(), F.col("text")).otherwise(shorter)
    columns = [text.alias("text") if c == "text" else F.col(f"rest.`{c}`").alias(c) for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.size("covered"), F.lit(0)).alias("removed_lines"))
