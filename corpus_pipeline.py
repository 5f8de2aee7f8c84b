"""From raw documents to a training corpus, stage by stage.

Each stage takes the documents that the one before it kept and returns documents with the same
columns: rejects low quality, cuts repeated passages, keeps one of each group of near copies,
drops documents that hold benchmark passages, and mixes the sources by weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfolio.llm.decontamination import without_leaks
from snapfolio.llm.line_dedup import dedup_lines
from snapfolio.llm.mixing import mix_sources
from snapfolio.llm.quality import accepted_documents
from snapfolio.llm.queries import NEAR_BITS, NEAR_SHINGLE, SOURCE_WEIGHTS, trusted_ids
from snapfolio.llm.simhash import near_groups
from snapfolio.llm.text import present, word_count
from snapfolio.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, trained on those labelled as good, accepts."""
    return accepted_documents(docs, trusted_ids(spark, folder))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each repeated passage left only where it occurs first."""
    return dedup_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_groups(docs, NEAR_SHINGLE, NEAR_BITS).where("first").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mix_sources(docs, word_count(present()), SOURCE_WEIGHTS)


STAGES = [
    ("quality", keep_good),
    ("repeated passages", cut_repeats),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training corpus made of the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
