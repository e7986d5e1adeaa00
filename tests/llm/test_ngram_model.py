"""Backoff scores against a plain Python model, and shuffled text as held-out check."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from uptimekit.llm import ngram_model, queries
from uptimekit.sources.tables import load_table


def plain_scores(docs):
    """docs: (id, fold, text)."""
    out = {}
    for f in (0, 1):
        pairs, words = Counter(), Counter()
        for _, fold, text in docs:
            if fold != f and (text or "").split():
                t = ["", *text.lower().split()]
                words.update(t)
                pairs.update(zip(t, t[1:]))
        total = sum(words.values()) - words[""]
        for doc, fold, text in docs:
            if fold == f:
                t = ["", *(text or "").lower().split()]
                score = sum(
                    math.log(
                        pairs[a, b] / words[a] if pairs[a, b]
                        else 0.4 * words[b] / total if words[b]
                        else 0.4 / (total + 1)
                    )
                    for a, b in zip(t, t[1:])
                )
                out[doc] = (len(t) - 1, pytest.approx(score))
    return out


@pytest.mark.parametrize("common, frequent", [(200_000, 100), (640, 10**9), (640, 3), (200_000, 10**9)])
def test_scores_of_odd_texts(spark, monkeypatch, common, frequent):
    monkeypatch.setattr(ngram_model, "FREQUENT_LEAST", frequent)
    monkeypatch.setattr(ngram_model, "HEAVY_WORDS", 2 * frequent)
    monkeypatch.setattr(ngram_model, "COMMON_DOCUMENTS", common)
    monkeypatch.setattr(ngram_model, "BLOCK_WORDS", 500)
    texts = [None, "", "a", "Abc abd", "abc abc 😀", "the cat sat", "THE CAT", "zzz", "x" * 5000, " the cat sat\non THE mat ", "É é the cat"]
    texts += [f"the cat number {i % 7} sat" for i in range(1500)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    folds = {r[0]: r[1] for r in docs.select("doc_id", F.expr("cast(pmod(xxhash64(doc_id), 2) as int)")).collect()}
    got = {r["doc_id"]: (r["n_words"], r["log_score"]) for r in ngram_model.score_documents(docs).collect()}
    assert got == plain_scores([(i, folds[i], t) for i, t in enumerate(texts)])
    assert ngram_model.score_documents(docs.limit(0)).count() == 0


def test_scores_of_stored_documents(spark, odd):
    docs = load_table(spark, odd, "documents")
    rows = docs.selectExpr("doc_id", "cast(pmod(xxhash64(doc_id), 2) as int)", "text").collect()
    got = {r["doc_id"]: (r["n_words"], r["log_score"]) for r in ngram_model.score_documents(docs).collect()}
    # Only ASCII white space ends a word.
    assert got == plain_scores([(i, f, re.sub(r"[^\x20\x09-\x0D]+", lambda m: re.sub(r"\s", "_", m[0]), t or "")) for i, f, t in map(tuple, rows)])


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "a b"), (None, "a c"), (1, "a b"), (1, "a b"), (2, None)]
    got = {r["doc_id"]: r["n_words"] for r in ngram_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {None: 4, 1: 4, 2: 0}


def test_texts_with_shuffled_words_score_lower(spark, sf001):
    docs = load_table(spark, sf001, "documents").select("doc_id", "text")
    good = load_table(spark, sf001, "labels").where("quality = 1").select("doc_id")
    texts = [(r["doc_id"], r["text"].split()) for r in docs.join(good, "doc_id").orderBy("doc_id").limit(200).collect()]
    texts = [(i, words) for i, words in texts if len(words) > 100][:50]
    draw = random.Random(1)
    mixed = [(10**9 + i, " ".join(draw.sample(words, len(words)))) for i, words in texts]
    frame = docs.union(spark.createDataFrame(mixed, "doc_id long, text string"))
    mean = {r["doc_id"]: r["mean_log_score"] for r in ngram_model.score_documents(frame).collect()}
    assert sum(mean[i] > mean[10**9 + i] for i, _ in texts) >= 48


def test_query_covers_all_documents(spark, odd):
    assert queries.document_fluency(spark, odd).count() == load_table(spark, odd, "documents").count()
