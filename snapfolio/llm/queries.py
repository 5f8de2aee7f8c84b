"""The document operators over stored tables: each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfolio.llm.decontamination import find_leaks
from snapfolio.llm.exact_dedup import exact_groups
from snapfolio.llm.language_id import fit_languages, identify
from snapfolio.llm.license_scan import scan_licenses
from snapfolio.llm.likelihood import fit_words, text_likelihoods
from snapfolio.llm.line_dedup import first_passages
from snapfolio.llm.mixing import plan_mix
from snapfolio.llm.quality import judge_quality
from snapfolio.llm.resampling import resample
from snapfolio.llm.search import search
from snapfolio.llm.simhash import fingerprints, group_fingerprints
from snapfolio.llm.text import present, word_count
from snapfolio.llm.token_counts import token_count
from snapfolio.llm.toxicity import fit_chain, labelled_sample, predict_chain

#: Sources in code point order weigh these in turn.
SOURCE_WEIGHTS = (5, 2, 1)
MOST_TOKENS = 2048
TOXIC_FROM = 0.3
#: Near copies: words of a shingle, and the bits in which linked fingerprints may differ.
NEAR_SHINGLE, NEAR_BITS = 4, 4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that occur earlier, and the lines it lost."""
    found = first_passages(_table(spark, folder, "documents"))
    return found.select("row.doc_id", "text", "removed_lines")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of low quality and then of toxicity for every document, learned from the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = fit_chain(labelled_sample(docs, labels), ["low_quality", "toxic"])
    scored = docs.select("doc_id", predict_chain(chain, F.col("text")).alias("p"))
    low, toxic = F.get("p", F.lit(0)), F.get("p", F.lit(1))
    return scored.select("doc_id", low.alias("p_low_quality"), toxic.alias("p_toxic"), (toxic >= TOXIC_FROM).alias("toxic"))


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that were labelled as good."""
    return _table(spark, folder, "labels").where("quality = 1").select("doc_id")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether its language's threshold accepts it."""
    docs = _table(spark, folder, "documents")
    judged = judge_quality(docs, trusted_ids(spark, folder), columns=["doc_id", "lang"])
    return judged.select("row.doc_id", "row.lang", "perplexity", "surprise", "threshold", "accepted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the rows; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")).select("text", "lang"))
    told = docs.select("doc_id", "held_out", identify(model, F.col("text")).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score", "told.rejected")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count(present()).alias("words"))
    plan = plan_mix(docs, F.col("words"), SOURCE_WEIGHTS)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select("row.doc_id", "size", "source_size", "target", taken, "copies", "row.source")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under a byte-pair vocabulary, and whether they are too many at once."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, folder, "documents").select("doc_id", present().alias("text"))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_count(file, F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages that documents hold."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal documents stays, for every document."""
    return exact_groups(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document over four-word shingles, and its group at four bits or fewer."""
    docs = _table(spark, folder, "documents")
    prints = docs.select(F.struct("doc_id").alias("row"), fingerprints(F.col("text"), NEAR_SHINGLE).alias("fingerprint"))
    grouped = group_fingerprints(prints, NEAR_BITS)
    return grouped.select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents, with their coverage and place."""
    return scan_licenses(_table(spark, folder, "documents"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=10)


def document_likelihoods(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them; the rest is held out."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = fit_words(docs.select("text", (~F.col("held_out")).alias("trains")), file)
    scored = text_likelihoods(docs, model)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known", train_tokens, "base_score", "score")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark, and every document's weight."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    drawn = resample(docs, _table(spark, folder, "benchmark"), percent=10, max_words=1, buckets=10_000, min_words=20, seed=2024)
    return drawn.select("row.doc_id", "n_features", "weight", "score", "rank")
