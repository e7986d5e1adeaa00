"""The pipeline's stages take effect in order and leave clean documents alone."""

from __future__ import annotations

import corpus_pipeline
from uptimekit.llm import near_duplicates
from uptimekit.sources.tables import load_table


def prose(tag, n=60):
    return " ".join(f"{tag}{k}" for k in range(n))


def test_stages_over_made_up_documents(spark, tmp_path):
    clean = [(i, prose(f"clean{i}x")) for i in range(10)]
    leak = " ".join(f"bench{k}" for k in range(15))
    # The password below is made up for this test.
    docs = [*clean, (20, "too short"), (21, prose("clean3x") + " more"), (22, prose("leaky") + " " + leak), (23, prose("s") + " password=hunter22abc")]
    rows = [(i, t, "en", f"host{i % 3}", len(t), i) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = load_table(spark, str(tmp_path), "documents")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    ids = set(range(10))
    assert [set(k) for k in kept] == [ids | {21, 22, 23}, ids | {22, 23}, ids | {23}, ids | {23}]
    assert all(kept[-1][i] == t for i, t in clean)
    assert "hunter22abc" not in kept[-1][23]


def test_near_duplicates_are_judged_by_five_words(spark, tmp_path):
    text = prose("w", 41)  # with another word in its middle: 81 % of four-word shingles, 76 % of five-word ones
    docs = spark.createDataFrame([(1, text), (2, text.replace("w20 ", "other ")), (3, text)], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.group_near_duplicates(docs).collect()} == {1}
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()} == {1, 2}


def test_run_over_stored_documents(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    total = load_table(spark, odd, "documents").count()
    assert 0 < packed.select("doc_id").distinct().count() < total
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
