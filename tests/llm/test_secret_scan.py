"""Secret search. All credentials here are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import time

import pytest

from uptimekit.llm import queries, secret_scan, vocabulary
from uptimekit.sources.tables import load_table


@pytest.fixture(scope="module")
def words():
    return secret_scan.word_bits(vocabulary.default_folder())


def plain_base(text):
    text, found = text or "", []
    name = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in k) for k in ("password", "passwd", "secret", "token"))
    assign = rf"""({name}|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for k, (kind, pattern, group, least) in enumerate(
        [("assign", assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    ):
        found += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(x for _, _, x in sorted(found))


def test_query_over_stored_documents(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in load_table(spark, odd, "documents").collect()}
    rows = queries.document_secrets(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain_base(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(r["spans"].split(","))
    assert sum(r["n_assign"] for r in rows)


def test_guess_cost_orders_passwords(words):
    weak = ["password", "qwertyuiop", "aaaaaaaaaaaa", "abcabcabcabc", "1987-12-24", "monkey2019", "P@ssw0rd"]
    strong = ["xK9#mPq2$vLz", "7f!Qz_Lw8^Rb", "gq7xw2kzv9pj"]
    assert max(secret_scan.guess_bits(w, words) for w in weak) < secret_scan.MIN_GUESS_BITS
    assert min(secret_scan.guess_bits(s, words) for s in strong) > secret_scan.MIN_GUESS_BITS


def cheapest_of_all(value, words):
    """The least cost over all ways to cut the value into segments."""
    bits = {}
    for i, j, b in secret_scan._segments(value, words):
        bits[i, j] = min(bits.get((i, j), b), b)
    plain = [10 if c.isdigit() else 26 if c.islower() else 32 for c in value]
    costs = {(i, i + 1): math.log2(x) for i, x in enumerate(plain)} | {k: b + secret_scan.SEGMENT_BITS for k, b in bits.items()}
    for i, u, k in itertools.product(range(len(value)), range(1, 9), range(2, len(value) + 1)):
        if value[i : i + u] * k == value[i : i + u * k]:
            b = sum(map(math.log2, plain[i : i + u])) + secret_scan.REPEAT_BITS + secret_scan.SEGMENT_BITS
            costs[i, i + u * k] = min(costs.get((i, i + u * k), b), b)

    def rest(i):
        return min((b + rest(j) for (start, j), b in costs.items() if start == i), default=0.0)

    return rest(0)


def test_guess_cost_equals_a_search_over_all_segmentations(words):
    draw = random.Random(2)
    parts = ["monkey", "P@ss", "2019", "12-11-87", "qwert", "lkjh", "abab", "aaa", "x", "K", "#", "7", "the"]
    for _ in range(150):
        value = "".join(draw.choices(parts, k=4))[:12]
        assert secret_scan.guess_bits(value, words) == pytest.approx(cheapest_of_all(value, words)), value


def test_guess_cost_of_very_long_values(words):
    draw = random.Random(4)
    mixed = "".join(draw.choices("abcXYZ019#$", k=200_000))
    start = time.perf_counter()
    assert secret_scan.guess_bits("a" * 200_000, words) < secret_scan.MIN_GUESS_BITS < secret_scan.guess_bits(mixed, words)
    assert found("pwd is " + mixed + " ok") == [("guess", mixed)]
    assert time.perf_counter() - start < 60


def found(text):
    folder = vocabulary.default_folder()
    return [(secret_scan.KINDS[k], text[s:e]) for s, k, e, _ in secret_scan.find_secrets(text, folder)]


def test_values_in_credential_context():
    assert found("the pwd is xK9#mPq2$vLz, ok") == [("guess", "xK9#mPq2$vLz")]
    assert found("the xK9#mPq2$vLz is no credential") == []
    assert found("the secret is understanding people") == []
    assert found("Password: ab#Kq9$xW2!zR") == [("guess", "ab#Kq9$xW2!zR")]
    assert found("token=token: 'abcdef'") == [("assign", "token=token")] or found("token=token: 'abcdef'") == []


def test_masking_and_odd_rows(spark):
    rows = [(1, "password=hunter22x rest", 23), (2, None, None), (3, "", 0), (None, "😀 key " + "ab12" * 8, 38), (5, "clean text", 10)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_chars long, secrets int")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in secret_scan.mask_secrets(docs).collect()}
    assert got == {1: ("password=[secret] rest", 22), 2: (None, None), 3: ("", 0), None: ("😀 key [secret]", 14), 5: ("clean text", 10)}
    assert secret_scan.scan_documents(docs).count() == 5
    assert secret_scan.scan_documents(docs.limit(0)).count() == 0


def test_long_text():
    assert found("word " * 100_000 + "secret = " + "k" * 50_000)[0][0] == "assign"
