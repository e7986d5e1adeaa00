"""Token counts and packing against the public tokenizer library."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from uptimekit.llm import packing, queries, token_counts, vocabulary
from uptimekit.sources.tables import load_table

TEXTS = [
    None,
    "",
    "\n",
    "one line",
    "two\nlines\n",
    " \n\n  \n x",
    "naïve 😀\U0001f1e9\U0001f1ea\n日本語 a<|endoftext|>b\n\n",
    "x" * 3000 + "\n" + " " * 3000,
    "words and numbers 123 " * 2000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain_sections(tokenizer, text):
    text = text or ""
    lines = text.splitlines(keepends=True) if "\n" in text else [text]
    lines = [x for x in text.split("\n")]
    edges, at = [], 0
    for i, line in enumerate(lines):
        end = at + len(line) + (i < len(lines) - 1)
        if end > at or not i:
            edges.append((at, end))
        at = end
    counts = [0] * len(edges)
    for a, b in tokenizer.encode(text, add_special_tokens=False).offsets:
        overlap = [min(b, e) - max(a, s) for s, e in edges]
        counts[overlap.index(max(overlap))] += 1
    return [(*e, n) for e, n in zip(edges, counts)]


def test_sections_of_odd_texts(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, section int")
    got = defaultdict(list)
    for r in token_counts.count_section_tokens(docs).orderBy("doc_id", "section").collect():
        got[r["doc_id"]].append((r["section_start"], r["section_end"], r["n_tokens"]))
    assert dict(got) == {i: plain_sections(tokenizer, t) for i, t in enumerate(TEXTS)}


def test_section_counts_add_up_over_stored_documents(spark, odd, tokenizer):
    got = defaultdict(int)
    for r in queries.section_token_counts(spark, odd).collect():
        got[r["doc_id"]] += r["n_tokens"]
    docs = load_table(spark, odd, "documents").collect()
    encoded = tokenizer.encode_batch([r["text"] or "" for r in docs], add_special_tokens=False)
    assert dict(got) == {r["doc_id"]: len(e.ids) for r, e in zip(docs, encoded)}


def check_packing(rows, want, window):
    """Every id in exactly one piece, sequences gapless, full or a power of two."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert docs.keys() == want.keys()
    for i, pieces in docs.items():
        at = 0
        for p in sorted(pieces, key=lambda p: p["start"]):
            ids = np.array(want[i][at : at + p["length"]], "<u4").tobytes()
            assert (p["start"], p["doc_tokens"], p["ids_crc32"]) == (at, len(want[i]), zlib.crc32(ids))
            at += p["length"]
        assert at == len(want[i])
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= window and at & (at - 1) == 0


def test_packing_over_stored_documents(spark, odd, tokenizer):
    docs = load_table(spark, odd, "documents").collect()
    encoded = tokenizer.encode_batch([r["text"] or "" for r in docs], add_special_tokens=False)
    want = {r["doc_id"]: [*e.ids, 1] for r, e in zip(docs, encoded)}
    check_packing(queries.packed_sequences(spark, odd).collect(), want, 2048)


def test_packing_small_shards_and_odd_texts(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int").coalesce(1)
    rows = packing.pack_documents(docs, window=64, shard_tokens=500).collect()
    got = [r.asDict() | {"ids_crc32": zlib.crc32(r["ids"])} for r in rows]
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    check_packing(got, want, 64)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_neighbours_share_a_sequence(spark):
    topics = ["apples pears orchard harvest", "engine piston gearbox torque", "violin cello sonata orchestra"]
    docs = [(10 * k + i, f"{topics[i % 3]} " * 8) for k in range(20) for i in range(3)]
    rows = packing.pack_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), window=128).collect()
    members = defaultdict(set)
    for r in rows:
        members[r["sequence_id"]].add(r["doc_id"] % 10)
    assert sum(len(m) == 1 for m in members.values()) >= 0.7 * len(members)


def test_related_documents_of_different_partitions_meet(spark):
    draw = np.random.default_rng(5)
    words = [[f"{a}{b}{c}" for a, b, c in draw.choice(list("bcdfghjklmnprstvz"), (40, 3))] for _ in range(12)]
    texts = [(i, " ".join(draw.choice(words[i % 12], 60))) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(8, "doc_id")
    rows = packing.pack_documents(docs, window=512, shard_tokens=10_000).collect()
    assert len({r["sequence_id"] >> 40 for r in rows}) > 3
    members = defaultdict(list)
    for r in rows:
        members[r["sequence_id"]].append(r["doc_id"] % 12)
    alike = [np.bincount(m).max() / len(m) for m in members.values() if len(m) > 1]
    assert np.mean(alike) >= 0.8


def test_neighbours_are_ranked_by_all_shared_terms():
    draw = np.random.default_rng(3)
    docs = [np.minimum(draw.zipf(1.3, 300), 2000) for _ in range(60)]
    held = [dict(zip(*np.unique(d, return_counts=True))) for d in docs]
    found_in = {t: sum(t in h for h in held) for h in held for t in h}
    index = packing.Bm25Index(docs)
    for seed in range(10):
        unused = np.arange(60) != seed
        score = np.zeros(60)
        for t in held[seed]:
            idf = np.log(1 + (60 - found_in[t] + 0.5) / (found_in[t] + 0.5))
            score += [idf * h.get(t, 0) * 2.2 / (h.get(t, 0) + 1.2) for h in held]
        assert packing.best_unused(index.scores([docs[seed]])[0], unused).tolist() == np.argsort(-score * unused)[:59].tolist()


def test_very_long_runs(tokenizer):
    for text in (" " * 200_000, "a" * 200_000, "\n" * 50_000 + "x"):
        assert vocabulary.encode(vocabulary.default_folder(), text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_are_encoded_few_at_a_time():
    batches = [pa.record_batch({"id": range(n)}) for n in (0, 1200, 3)]
    parts = list(packing.small_batches(iter(batches)))
    assert max(map(len, parts)) <= packing.ENCODED_AT_ONCE
    assert [i for part in parts for i in part.column(0).to_pylist()] == [*range(1200), *range(3)]
