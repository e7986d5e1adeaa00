"""Removal of repeated passages against a direct search of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from uptimekit.llm import queries, repeated_passages
from uptimekit.sources.tables import load_table


def plain_removal(texts, length=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(d[i : i + length]) for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        kept, runs, end, before = bytearray(), 0, 0, False
        for i in range(len(d)):
            if i + length <= len(d) and seen[hash(d[i : i + length])] > 1:
                end = i + length
            if i >= end:
                kept.append(d[i])
            runs += i < end and not before
            before = i < end
        out.append((len(d), len(d) - len(kept), runs, hashlib.sha256(bytes(kept)).hexdigest()))
    return out


def test_query_over_stored_documents(spark, odd):
    docs = load_table(spark, odd, "documents").collect()
    want = {r["doc_id"]: w for r, w in zip(docs, plain_removal([r["text"] for r in docs]))}
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.unrepeated_text(spark, odd).collect()}
    assert got == want
    assert any(n for _, n, _, _ in want.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_overlaps(spark, seed):
    draw = random.Random(seed)
    text = lambda n: "".join(draw.choice("abcé 😀") for _ in range(n))
    passages = [text(n) for n in (60, 150, 199, 200, 201, 230, 400, 900)]
    texts = [None, "", "a" * 199, "a" * 200, "b" * 201, "ab" * 300, text(1000)]
    for _ in range(60):
        parts = [p[draw.randint(0, 30) : len(p) - draw.randint(0, 30)] for p in draw.choices(passages, k=draw.randint(1, 4))]
        texts.append(text(draw.randint(0, 90)).join(["", *parts, ""]))
    texts += [texts[-1], texts[-2] + "x"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = {
        r["doc_id"]: (r["n_bytes"], r["n_bytes"] - len(r["kept"]), r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
        for r in repeated_passages.remove_repeated_passages(frame).collect()
    }
    assert got == dict(enumerate(plain_removal(texts)))


def test_rows_without_or_with_repeated_ids(spark):
    long = "".join(map(str, range(200)))
    frame = spark.createDataFrame([(None, long), (1, long[:300]), (1, "other"), (2, None)], "doc_id long, text string")
    got = repeated_passages.remove_repeated_passages(frame).collect()
    assert sorted((str(r["doc_id"]), len(r["kept"])) for r in got) == [("1", 0), ("1", 5), ("2", 0), ("None", len(long) - 300)]
    assert repeated_passages.remove_repeated_passages(frame.limit(0)).count() == 0


def test_merge_ranges_joins_within_each_text_only():
    start, n = np.array([5, 0, 7, 3, 9, 9]), np.array([2, 2, 1, 1, 5, 1])
    low, size, offsets = repeated_passages.merge_ranges(start, n, np.array([0, 3, 3, 6]))
    assert (low.tolist(), size.tolist(), offsets.tolist()) == ([0, 5, 3, 9], [2, 3, 1, 5], [0, 2, 2, 4])
    assert [len(x) for x in repeated_passages.merge_ranges(start[:0], n[:0], np.array([0]))] == [0, 0, 1]
