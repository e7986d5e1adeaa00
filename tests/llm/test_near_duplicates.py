"""Near-duplicate groups against all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from uptimekit.llm import near_duplicates, queries
from uptimekit.llm.components import connected_components
from uptimekit.sources.tables import load_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_groups(docs):
    sets = {}
    for doc, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    for d, s in sets.items():
        common = defaultdict(int)
        for x in s:
            for e in holders[x]:
                common[e] += 1
        for e, n in common.items():
            if e < d and 100 * n >= 80 * (len(s) + len(sets[e]) - n):
                a, b = sorted((root(d), root(e)))
                parent[b] = a
    return {d: (len(s), root(d)) for d, s in sets.items()}


def groups(frame):
    rows = near_duplicates.group_near_duplicates(frame).collect()
    assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in rows if r["doc_id"] is not None)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


def test_query_over_stored_documents(spark, odd):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.near_duplicate_groups(spark, odd).collect()}
    assert got == plain_groups([(r["doc_id"], r["text"]) for r in load_table(spark, odd, "documents").collect()])


def test_made_up_copies(spark):
    draw = random.Random(3)
    word = lambda: f"w{draw.randint(0, 10**6)}"
    docs = [(1, None), (2, ""), (3, " \t"), (4, "One two"), (5, "one TWO"), (6, "one two three"), (7, "a a a a a a"), (8, "a a a a")]
    for g in range(12):
        base = [word() for _ in range(draw.choice([20, 60, 300]))]
        for c in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 1 + len(base) // 50)):
                copy[draw.randrange(len(copy))] = word()
            docs.append((100 * g + c + 100, " ".join(copy)))
    base = [word() for _ in range(200)]
    for c in range(80):  # each copy is close to the origin, but not always to the others
        copy = list(base)
        for k in draw.sample(range(0, 200, 5), 5 if c else 0):
            copy[k] = word()
        docs.append((5000 + c, " ".join(copy)))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, component_id string")
    assert groups(frame) == plain_groups(docs)
    kept = near_duplicates.keep_one_per_group(frame)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for _, c in plain_groups(docs).values()}


def test_rows_without_id_and_empty_table(spark):
    frame = spark.createDataFrame([(None, "a b c d e"), (1, "a b c d e"), (1, "a b c d e")], "doc_id long, text string")
    rows = near_duplicates.group_near_duplicates(frame).collect()
    assert sorted(map(str, (r["component_id"] for r in rows))) == ["1", "1", "None"]
    assert groups(frame.limit(0)) == {}


def test_estimates_are_close():
    draw = np.random.default_rng(1)
    for shared in (500, 800, 950):
        a, b = draw.integers(0, 2**64, (2, 1000), np.uint64)
        b[:shared] = a[:shared]
        true = shared / (2000 - shared)
        got = near_duplicates.estimated_similarity(near_duplicates.registers(a), near_duplicates.registers(b), 1000, 1000)
        assert got == pytest.approx(true, abs=0.12)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 999)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {999: 999, 1000: 999, 1001: 999}
