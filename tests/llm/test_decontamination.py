"""Benchmark leaks against a plain Python search."""

from __future__ import annotations

import re

from uptimekit.llm import decontamination, queries
from uptimekit.sources.tables import load_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_leaks(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    found |= ids
                    hit |= set(range(i, i + n))
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def leaks(docs, items):
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.find_leaks(docs, items).collect()}


def test_made_up_passages(spark):
    passage = "Alpha beta, GAMMA delta epsilon zeta eta theta iota kappa lambda mu"
    items = [(1, passage), (2, "short Item"), (3, "solo"), (4, None), (5, ""), (6, "ΑΣ ΟΔΟΣ"), (10, "the the the"), (2, "short Item")]
    docs = [
        (1, f"x {passage.lower()} y"),
        (2, passage.replace("zeta", "zebra")),
        (3, "a short... item; SOLO solo"),
        (4, None),
        (5, ""),
        (6, "the the the the"),
        (7, "ΑΣ'ΟΔΟΣ and ΑΣ ΟΔΟΣ"),
        (8, passage + " " + passage),
        (9, "w " * 5000 + passage),
        (10, "beta gamma delta epsilon zeta eta theta iota kappa lambda"),
    ]
    got = leaks(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_words int"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert got == plain_leaks(docs, items)


def test_query_over_stored_documents(spark, odd):
    rows = queries.benchmark_leaks(spark, odd).collect()
    docs, items = load_table(spark, odd, "documents").collect(), load_table(spark, odd, "benchmark").collect()
    want = plain_leaks([(r["doc_id"], r["text"]) for r in docs], [(r["item_id"], r["text"]) for r in items if r["item_id"] is not None])
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"]) for r in rows} == {
        k: (a, b, len(c)) for k, (a, b, c) in want.items()
    }
    assert any(r["contaminated"] for r in rows)


def test_stage_keeps_clean_rows_whole(spark):
    docs = spark.createDataFrame([(1, "a clean text", "x"), (2, "has secret sauce in it", "y"), (None, "secret sauce", "z")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, "secret sauce")], "item_id long, text string")
    kept = decontamination.remove_leaking_documents(docs, items)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1}


def test_stage_judges_rows_by_text_whatever_their_ids(spark):
    rows = [(None, "clean"), (None, "secret sauce"), (1, "clean too"), (1, "the secret sauce"), (2, None)]
    docs = spark.createDataFrame(rows, "text_digest long, text string")
    items = spark.createDataFrame([(1, "secret sauce")], "item_id long, text string")
    kept = decontamination.remove_leaking_documents(docs, items)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, "clean"), (1, "clean too"), (2, None)], key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert leaks(docs, items.limit(0)) == {1: (2, 0, [])}
    assert leaks(docs.limit(0), items) == {}


def test_near_items_have_one_word_changed(spark):
    item = [f"w{k}" for k in range(14)]
    texts = {
        "as it is": item,
        "inserted": [*item[:7], "new", *item[7:]],
        "left out": item[:6] + item[7:],
        "replaced": [*item[:7], "new", *item[8:]],
        "unseen": [w if k != 5 else "new" for k, w in enumerate(item)],
        "shuffled": item[::-1],
        "apart": [x for w in item for x in (w, "a", "b")],
        "half": item[:7],
    }
    rows = [(name, " ".join(["x", "y", *words, "z"])) for name, words in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    # No document has the last item's extra word.
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join([*item[:7], "nowhere", *item[8:]])), (3, "w1 w2")], "item_id long, text string")
    got = {r["doc_id"]: (r["items"], r["near_items"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert got["as it is"] == (["1", "3"], ["2"])
    assert got["inserted"][0] == got["left out"][0] == got["replaced"][0] == got["unseen"][0] == ["3"]
    assert all("1" in got[name][1] for name in ("inserted", "left out", "replaced", "unseen"))
    assert got["shuffled"] == got["apart"] == ([], []) and got["half"] == (["3"], [])
