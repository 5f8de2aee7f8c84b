"""What the queries over stored tables add to the operators: held-out rows, limits, columns."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import pytest

from snapfolio.llm import queries as q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()


def remainder(doc_id, by: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % by


def test_languages_hold_out_a_third(spark, folder, docs):
    got = q.document_languages(spark, folder)
    assert got.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    rows = got.collect()
    assert len(rows) == len(docs) and all(r.held_out == (remainder(r.doc_id, 3) == 1) and 0 <= r.score <= 1 for r in rows)


def test_likelihoods_hold_out_a_seventh(spark, folder, docs):
    got = q.document_likelihoods(spark, folder)
    assert got.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = got.collect()
    train = sum(len((d.text or "").encode().split()) + 1 for d in docs if remainder(d.doc_id, 7) != 2)
    assert len(rows) == len(docs) and {r.train_tokens for r in rows} == {train}
    assert all(r.held_out == (remainder(r.doc_id, 7) == 2) and (r.held_out or r.n_known == r.n_tokens) for r in rows)


def test_token_counts_tell_bytes_and_the_limit(spark, folder, docs):
    got = q.document_tokens(spark, folder)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    rows = got.collect()
    assert sorted(r.n_bytes for r in rows) == sorted(len((d.text or "").encode()) for d in docs)
    assert all(r.over_limit == (r.n_tokens > 2048) for r in rows)


def test_the_mix_takes_words_near_each_target(spark, folder, docs):
    got = q.source_mix(spark, folder)
    assert got.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    taken, largest, target = defaultdict(int), defaultdict(int), {}
    for r in got.collect():
        assert r.size <= r.source_size and r.taken <= 3 * r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in taken)


def test_near_copies_have_hex_fingerprints(spark, folder, docs):
    got = q.near_copies(spark, folder)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    rows = got.collect()
    assert len(rows) == len(docs) and all(len(r.fingerprint) == 16 and int(r.fingerprint, 16) >= 0 for r in rows)


def test_resampling_draws_a_tenth_of_the_longer_documents(spark, folder, docs):
    got = q.benchmark_like_documents(spark, folder)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    rows = got.collect()
    drawn = sorted(r["rank"] for r in rows if r["rank"])
    assert drawn == list(range(1, sum(r.n_features >= 20 for r in rows) // 10 + 1)) and len(rows) == len(docs)
