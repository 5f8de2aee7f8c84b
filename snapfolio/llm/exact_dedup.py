"""Exact duplicates by a tree merge of sorted digest runs.

Every partition of the documents is a run: sorted by digest, one entry for each different
text, holding the best row and the number of copies. Rounds then merge a fixed number of
neighbouring runs at a time, in a tree, until one run is left. Entries of a round are spread
over all tasks by run and digest, so the last rounds are as parallel as the first, and a text
that fills a third of the table has already shrunk to one entry for each run before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfolio.llm.text import BLANKS, present
from snapfolio.session import materialize

#: What makes two texts equal: the digest, verified by length and an unrelated hash.
_SAME = ["digest", "bare_length", "witness"]


def exact_groups(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Which row stays for every document, when texts differing only in ASCII blanks are equal.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without blanks), one row for each row of ``docs``. Of equal texts the longest original
    stays, then the smallest ``doc_id`` (a missing one is smallest); of rows that repeat an id
    as well, exactly one is kept. Missing texts equal empty ones. ``fan_in`` runs are merged in
    each round.
    """
    original = docs.select("doc_id", present().alias("text"))
    rows = materialize(
        original.withColumn("bare", F.regexp_replace("text", BLANKS, "")).select(
            "doc_id",
            F.unhex(F.sha2("bare", 256)).alias("digest"),
            F.length("bare").alias("bare_length"),
            F.xxhash64("bare").alias("witness"),
            F.length("text").alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        )
    ).withColumn("run", F.shiftrightunsigned("row", 33))

    rank = F.struct((-F.col("n_chars")).alias("shortness"), "doc_id", "row")
    leaves = rows.groupBy("run", *_SAME).agg(F.min(rank).alias("best"), F.count("*").alias("copies"))
    merged, runs = leaves, (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", *_SAME)
            .agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        )
        runs = -(-runs // fan_in)

    # The verdict goes back down the tree: to the runs that hold the text, then to their rows.
    verdicts = leaves.select("run", *_SAME).join(merged.drop("run"), _SAME)
    return rows.join(verdicts, ["run", *_SAME]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("copies").cast("long").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
