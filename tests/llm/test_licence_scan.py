"""Licence phrases against a plain search, and statements as written, changed and cut."""

from __future__ import annotations

import re

from uptimekit.llm import licence_scan, queries
from uptimekit.llm.licence_texts import PHRASES, STATEMENTS
from uptimekit.sources.tables import load_table

SCHEMA = "doc_id long, text string, label string"


def plain_row(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    ]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_of_odd_texts(spark, tmp_path):
    texts = [
        None,
        "",
        "MIT-License, mit license; the GENERAL\npublic license",
        "mit",
        "license",
        "ümit license mit license MIT licenseé",
        "word " * 300_000 + "Apache License" + " word" * 5,
        "general public", "license at the start of the next text",
        *["mit license"] * 3,
    ]
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.licence_labels(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:6] == plain_row(text), i


def test_phrases_of_stored_documents(spark, sf001):
    got = {r["doc_id"]: r for r in queries.licence_labels(spark, sf001).collect()}
    docs = load_table(spark, sf001, "documents").collect()
    assert got.keys() == {r["doc_id"] for r in docs}
    for doc in docs:
        row = got[doc["doc_id"]]
        assert tuple(row)[1:6] == plain_row(doc["text"])
        assert 0 <= row["score"] <= 1 and set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        assert ("cc-by-nc" in row["labels"]) == ("CC BY-NC" in doc["text"])


def found_labels(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = {r["doc_id"]: r["statements"] for r in licence_scan.scan_licences(docs).collect()}
    return [{s["label"] for s in rows[i] if s["found"]} for i in range(len(texts))]


def test_every_statement_is_found_within_other_text(spark):
    filler = " ".join(f"w{k}" for k in range(50))
    texts = [f"{filler} {' '.join(s.text.split())} {filler}" for s in STATEMENTS]
    for statement, labels in zip(STATEMENTS, found_labels(spark, texts)):
        assert statement.label in labels


def test_changed_statements(spark):
    words = next(s.text for s in STATEMENTS if s.text.startswith("Permission is hereby granted")).split()
    inserted = " ".join([*words[:60], "by", "Example", "Ltd", *words[60:]])
    reworded = " ".join("other" if k % 9 == 8 else w for k, w in enumerate(words))
    halved = " ".join(words[: len(words) // 2])
    without_phrase = " ".join(words[8:])
    assert found_labels(spark, [inserted, reworded, halved, without_phrase, f"{inserted} {inserted}"]) == [{"mit"}, {"mit"}, set(), set(), {"mit"}]


def test_empty_table_and_rows_without_ids(spark):
    assert licence_scan.scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = licence_scan.scan_licences(spark.createDataFrame([(None, "mit license", "x"), (None, None, None), (1, "a", "x"), (1, "a", "x")], SCHEMA))
    assert sorted(r["n_words"] for r in rows.collect()) == [0, 1, 1, 2]
