"""How far apart the sources of a language are in their use of words.

Every task folds whole documents into stripes: per word, how many documents
have it and how often each source uses it. A task passes its stripes on when
they grow past a fixed size. Merged by word, a stripe holds a word's full
record, and alone yields the word's part of every divergence. Word shares are
smoothed and kept as whole billionths, so all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptimekit.llm.frames import broadcast_if_small
from uptimekit.session import reliable_checkpoint

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SHARE_UNIT = 1_000_000_000
STRIPE_ENTRIES = 400_000  # words held by one task, counted once per source

# Lower-cases A-Z and turns every other ASCII character but letters into a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary() if pa.types.is_large_string(batch.column(2).type) else pa.binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            uses, docs = stripes.setdefault((lang, source), (Counter(), Counter()))
            words = text.as_py().translate(_LETTERS).split()
            held -= len(uses)
            uses.update(words)
            docs.update(set(words))
            held += len(uses)
            if held > STRIPE_ENTRIES:
                yield from _entries(stripes)
                stripes, held = {}, 0
    yield from _entries(stripes)


def _entries(stripes: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (uses, docs) in stripes.items():
        if uses:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(lang, len(uses)),
                    pa.repeat(source, len(uses)),
                    pa.array(uses, pa.binary()).cast(pa.string()),
                    pa.array(uses.values(), pa.int64()),
                    pa.array([docs[w] for w in uses], pa.int64()),
                ],
                names=["lang", "source", "term", "uses", "docs"],
            )


def word_stripes(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per language and word in enough documents: ``uses``, its count in every source that has it.

    ``docs`` has the columns ``lang, source, text`` without nulls.
    """
    schema = "lang string, source string, term string, uses long, docs long"
    # Dealt by word once; both groupings below keep to that.
    dealt = docs.select("lang", "source", "text").mapInArrow(_fold, schema).repartition("lang", "term")
    per_source = dealt.groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    return (
        per_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "uses")).alias("uses"))
        .where(F.col("docs") >= min_documents)
        .select("lang", "term", F.map_from_entries("uses").alias("uses"))
    )


def _share(uses: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a word in whole billionths, rounded down, plus one."""
    exact = lambda c: c.cast("decimal(20,0)")
    return 1 + F.call_function(
        "div", exact(uses + SMOOTHING) * F.lit(SHARE_UNIT).cast("decimal(10,0)"), exact(total + SMOOTHING * n_terms)
    )


def _languages(docs: DataFrame, stripes: DataFrame) -> DataFrame:
    """One row per language: its sources in order with their word totals, its own total and number of words."""
    totals = stripes.select("lang", F.explode("uses").alias("source", "uses")).groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    terms = stripes.groupBy("lang").agg(F.count("*").alias("n_terms"))
    return (
        docs.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("total"))
        .join(terms, "lang", "left")
        .select("lang", "sources", "total", F.coalesce("n_terms", F.lit(0)).alias("n_terms"))
    )


def _pair_sums(shares: DataFrame) -> DataFrame:
    """(lang, a, b, value) for places a < b in a language's sources: their distance over all words."""
    first = shares.select("lang", "shares", F.posexplode("shares").alias("a", "share_a"))
    both = first.select(
        "lang",
        "a",
        F.posexplode(F.slice("shares", F.col("a") + 2, F.size("shares"))).alias("step", "share_b"),
        "share_a",
    )
    return both.groupBy("lang", "a", (F.col("a") + F.col("step") + 1).alias("b")).agg(
        F.sum(F.abs(F.col("share_a") - F.col("share_b"))).alias("value")
    )


def source_divergences(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Distances between the sources of each language, and the words that set a source apart.

    Words are runs of letters, lower-cased (A-Z only); a language keeps those
    in at least ``min_documents`` of its documents. Rows with the part
    ``pair`` rank every other source of the language by its distance, the
    summed difference of all word shares. Rows with the part ``term`` rank the
    ``top_terms`` words that a source uses more than its language does. Values
    are in billionths; ties go by the item's UTF-8 bytes.

    A null language, source or text counts as an empty one. Sources without
    words are listed too, an empty table gives no rows, repeated rows each
    count, and other columns are ignored.
    """
    named = docs.select(
        *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text")))
    )
    stripes = reliable_checkpoint(word_stripes(named, min_documents))
    languages = reliable_checkpoint(_languages(named, stripes))
    uses = lambda s: F.coalesce(F.try_element_at("uses", s["source"]), F.lit(0))
    emitted = stripes.join(broadcast_if_small(languages, 1000), "lang").select(
        "lang",
        "term",
        "uses",
        "sources",
        F.transform("sources", lambda s: _share(uses(s), s["total"], F.col("n_terms"))).alias("shares"),
        _share(F.aggregate(F.map_values("uses"), F.lit(0).cast("long"), lambda a, n: a + n), F.col("total"), F.col("n_terms")).alias("share"),
    )
    sources = languages.select("lang", "sources", F.posexplode("sources").alias("at", "own"))
    pairs = sources.select(
        "lang", F.col("own.source").alias("source"), "at", F.posexplode("sources").alias("other_at", "other")
    ).where("at != other_at")
    distances = pairs.withColumns({"a": F.least("at", "other_at"), "b": F.greatest("at", "other_at")}).join(
        _pair_sums(emitted.select("lang", "shares")), ["lang", "a", "b"], "left"
    )
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    by_pair = distances.select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    ).withColumn("rank", F.row_number().over(group))
    above = emitted.select(
        "lang", "term", "share", "uses", F.inline(F.arrays_zip(F.col("sources.source").alias("source"), F.col("shares").alias("own")))
    ).where((F.col("own") > F.col("share")) & F.map_contains_key("uses", F.col("source")))
    by_term = (
        above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("own") - F.col("share")).alias("value"))
        .withColumn("rank", F.row_number().over(group))
        .where(F.col("rank") <= top_terms)
    )
    return by_pair.unionByName(by_term)
