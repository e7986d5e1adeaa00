"""Source divergences against a plain version with whole numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from uptimekit.llm import queries, source_divergence
from uptimekit.sources.tables import load_table

SCHEMA = "doc_id long, text string, lang string, source string, item int, value string"


def plain_rows(docs, least=30, top=50):
    uses, found = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang, source].update(words)
        found[lang].update(set(words))
    out = set()
    for lang, documents in found.items():
        terms = [w for w, n in documents.items() if n >= least]
        sources = {s: c for (x, s), c in uses.items() if x == lang}
        whole = sum(sources.values(), Counter())

        def shares(count):
            total = sum(count[w] for w in terms) + 5 * len(terms)
            return {w: 1 + 1_000_000_000 * (count[w] + 5) // total for w in terms}

        own, q = {s: shares(c) for s, c in sources.items()}, shares(whole)
        for s in sources:
            pairs = [(sum(abs(own[s][w] - own[o][w]) for w in terms), o) for o in sources if o != s]
            above = [(own[s][w] - q[w], w) for w in terms if sources[s][w] and own[s][w] > q[w]]
            for part, values, keep in (("pair", pairs, None), ("term", above, top)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:keep]
                out |= {(lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)}
    return out


def test_odd_documents(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "STRIPE_ENTRIES", 3)  # pass stripes on after nearly every text
    texts = ["The cat, the DOG", "Élan élan É_x", None, "", "the " * 5000, "cat dog 9 bird", "𝔘 ﬀ the"]
    docs = [(lang, source, text) for text in texts for lang in ("en", None, "") for source in ("a", "b", None)]
    docs += [("xx", "only", "rare words"), ("yy", "a", None), ("yy", "b", "1 2 3"), *[("en", "a", "the cat")] * 3]
    rows = [(i, t, lang, source, 1, "x") for i, (lang, source, t) in enumerate(docs)]
    got = source_divergence.source_divergences(spark.createDataFrame(rows, SCHEMA), min_documents=4, top_terms=2).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_rows(docs, 4, 2)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_stored_documents(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = [(r["lang"], r["source"], r["text"]) for r in load_table(spark, folder, "documents").collect()]
    assert set(map(tuple, queries.source_divergences(spark, folder).collect())) == plain_rows(docs)


def test_empty_table(spark):
    assert source_divergence.source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0
