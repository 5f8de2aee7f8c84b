"""Removal of repeated passages by overlapping three-line windows.

A line ends at a line break or after a punctuation mark followed by a space, so a passage is
found whether it stands alone or inside running text. Every three consecutive lines are
hashed; a window met before, in any document, covers its lines. Overlapping windows of a long
passage cover one unbroken stretch, which is removed if it is long enough as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfolio.llm.membership import bit_table, with_possible
from snapfolio.session import materialize

WINDOW = 3
#: A whole line with its end. It runs from mark to mark, as looking for an end at every character takes
#: several times as long.
_LINE = r"(?<=\A|\n|[.!?,;:] )[^\n.!?,;:]*+(?:[.!?,;:](?! )[^\n.!?,;:]*+)*+(?:\n|[.!?,;:] |\z)"


def _lines(text: Column) -> Column:
    """The lines of a text, which joined give the text again. After a last line end comes an empty line."""
    return F.regexp_extract_all(text, F.lit(_LINE), F.lit(0))


def _windows(rows: DataFrame) -> DataFrame:
    """Hash, second hash and place of every window over the hashed ``lines`` of ``rows``."""
    # The outer form of the explode has no filter put before it, which would cut all texts twice.
    places = rows.select("*", F.posexplode_outer("lines").alias("pos", "line")).where(F.col("pos") <= F.size("lines") - WINDOW)
    a, b, c = (F.get("lines", F.col("pos") + k) for k in range(WINDOW))
    at = F.struct("doc_id", "version", "pos").alias("at")
    return places.select(F.xxhash64(a, b, c).alias("window"), F.hash(c, a, b).alias("witness"), at)


def _runs(starts: Column) -> Column:
    """First line and end of every unbroken stretch that windows at the sorted ``starts`` cover."""
    before = F.concat(F.array(F.lit(None).cast("int")), F.slice(starts, 1, F.size(starts) - 1))
    after = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.lit(None).cast("int")))
    begins = F.zip_with(before, starts, lambda a, b: F.when(a.isNull() | (b - a > WINDOW), b))
    ends = F.zip_with(starts, after, lambda a, b: F.when(b.isNull() | (b - a > WINDOW), a + WINDOW))
    return F.zip_with(F.array_compact(begins), F.array_compact(ends), lambda a, b: F.struct(a.alias("begin"), b.alias("end")))


def _without(text: Column, runs: Column, min_chars: int) -> Column:
    """The text less its runs of lines of ``min_chars`` characters or more, and how many lines those have."""

    def part(lines: Column, begin: Column, end: Column) -> Column:
        return F.array_join(F.slice(lines, begin + 1, end - begin), "")

    def cut(lines: Column) -> Column:
        long = F.filter(runs, lambda r: F.length(part(lines, r["begin"], r["end"])) >= min_chars)

        def rest(long: Column) -> Column:
            left = F.concat(F.array(F.lit(0)), F.transform(long, lambda r: r["end"]))
            right = F.concat(F.transform(long, lambda r: r["begin"]), F.array(F.size(lines)))
            return F.struct(
                F.array_join(F.zip_with(left, right, lambda a, b: part(lines, a, b)), "").alias("text"),
                F.aggregate(long, F.lit(0), lambda n, r: n + r["end"] - r["begin"]).alias("removed_lines"),
            )

        return F.get(F.transform(F.array(long), rest), F.lit(0))

    # An array of one element binds the split lines to a name, so they are split once.
    return F.get(F.transform(F.array(_lines(text)), cut), F.lit(0))


def _maybe_repeated(windows: DataFrame) -> DataFrame:
    """``windows`` without almost all of those whose hash occurs once. Only hashes are shuffled to
    count them."""
    repeats = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    return with_possible(windows, "window", bit_table(repeats, "window")).where("possible").drop("possible")


def first_passages(docs: DataFrame, min_chars: int = 80) -> DataFrame:
    """Every row of ``docs`` with each passage of three or more lines only where it occurs first.

    Returns the row in ``row``, its new ``text`` and the number of ``removed_lines``. First
    means the smallest ``doc_id`` (a missing one is smallest), then the earliest position. The
    text is otherwise unchanged to the character. Unbroken stretches of repeated lines under
    ``min_chars`` characters, such as three one-word clauses, are too common to show copying
    and stay; how long their single lines are does not matter. Missing texts stay missing,
    texts of fewer than three lines stay whole, and rows that repeat both id and text are one
    document, so they keep the same lines.
    """
    rows = docs.select(F.struct("*").alias("row")).withColumn("version", F.xxhash64("row.text"))
    lines = F.transform(_lines(F.col("row.text")), lambda x: F.xxhash64(F.btrim(x, F.lit(" \r\n"))))
    windows = materialize(_windows(rows.select("row.doc_id", "version", lines.alias("lines"))))
    windows = materialize(_maybe_repeated(windows))
    repeated = (
        windows.groupBy("window")
        .agg(F.min(F.struct("at", "witness")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    covered = (
        windows.join(repeated, "window")
        .where((F.col("at") != F.col("first.at")) & (F.col("witness") == F.col("first.witness")))
        .groupBy(F.col("at.doc_id").alias("of"), F.col("at.version").alias("of_version"))
        .agg(F.sort_array(F.collect_set("at.pos")).alias("starts"))
        .select("of", "of_version", _runs(F.col("starts")).alias("runs"))
    )
    covered = materialize(covered.withColumn("document", F.xxhash64("of", "of_version")))
    # Most texts repeat nothing and stay where they are; only the others are shuffled to their runs.
    marked = with_possible(rows.withColumn("document", F.xxhash64("row.doc_id", "version")), "document", bit_table(covered, "document"))
    same = (F.col("version") == F.col("of_version")) & F.col("row.doc_id").eqNullSafe(F.col("of"))
    whole = marked.where("not possible").select("row", F.lit(None).cast(covered.schema["runs"].dataType).alias("runs"))
    return (
        marked.where("possible")
        .join(covered, same, "left")
        .select("row", "runs")
        .unionByName(whole)
        .select("row", F.when(F.col("runs").isNotNull(), _without(F.col("row.text"), F.col("runs"), min_chars)).alias("cut"))
        .select(
            "row",
            F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(F.col("cut.text")).alias("text"),
            F.coalesce("cut.removed_lines", F.lit(0)).alias("removed_lines"),
        )
    )


def dedup_lines(docs: DataFrame, min_chars: int = 80) -> DataFrame:
    """``docs`` with the texts that :func:`first_passages` gives, all other columns as they are."""
    return first_passages(docs, min_chars).select(
        *["text" if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    )
