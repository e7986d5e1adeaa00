"""Finding benchmark passages in documents with a positional inverted index.

An occurrence of a passage puts each of its words at a fixed distance from the
others. So the index stores positions for the rarest words of each passage
only, shifts every posting back by the word's place in its passage, and
intersects the shifted lists: postings that meet at one alignment of a document
and a passage, or nearly so, mark a candidate. Candidates are compared word by
word, which tells whole windows from near ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptimekit.llm.frames import broadcast_if_small, let, unused_name
from uptimekit.session import reliable_checkpoint

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# One changed word may be a window's rarest, so a near window keeps two of three lists.
LISTS_PER_WINDOW = 3
MEETING_LISTS = 2
NEAR_SLACK = 2  # words by which a part of a near window may have moved
NEAR_MIN_WORDS = 5


def passage_words(text: Column) -> Column:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _terms(text: Column) -> Column:
    """Word hashes under full lower-casing, which is faster over whole corpora.

    Words equal after A-Z lower-casing are equal here too, and both forms
    split at the same places, so no occurrence is lost; the final comparison
    uses the words themselves.
    """
    folded = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ς"), F.lit("σ"))
    return F.transform(F.array_remove(F.split(folded, BETWEEN_WORDS), ""), lambda w: F.xxhash64(w))


def _rare_terms(docs: DataFrame, items: DataFrame, text_col: str, window: int) -> DataFrame:
    """The rarest terms of each passage window and their places (``at``) in the item."""
    placed = items.select("item_key", F.size("terms").alias("n"), F.posexplode("terms").alias("at", "term"))
    vocabulary = broadcast_if_small(placed.select("term").distinct())
    counts = (
        docs.select(F.explode_outer(_terms(F.col(text_col))).alias("term"))
        .join(vocabulary, "term")
        .groupBy("term")
        .agg(F.count("*").alias("n_corpus"))
    )
    last_start = F.greatest(F.col("n") - window, F.lit(0))
    # A word that no document has helps to find nothing.
    in_windows = placed.join(counts, "term").select(
        "item_key",
        "n",
        "at",
        "term",
        "n_corpus",
        F.explode(
            F.sequence(F.greatest(F.col("at") - (window - 1), F.lit(0)), F.least(F.col("at"), last_start))
        ).alias("start"),
    )
    by_rarity = Window.partitionBy("item_key", "start").orderBy("n_corpus", "at")
    return (
        in_windows.withColumn("rank", F.row_number().over(by_rarity))
        .where(F.col("rank") <= LISTS_PER_WINDOW)
        .select("item_key", F.col("n").alias("n_item"), "at", "term")
        .distinct()
    )


def _alignments(docs: DataFrame, rare: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Shifted postings of the rare terms, intersected per document and item.

    ``shift`` is the document position at which the item would begin and
    ``lists`` how many postings meet there or up to ``NEAR_SLACK`` words later. The hash of the empty word ends
    every document, so each also gives one row without an item whose shift is
    its number of words.
    """
    end = F.xxhash64(F.lit(""))
    nearby = Window.partitionBy("doc", "item_key").orderBy("shift").rangeBetween(0, NEAR_SLACK)
    wanted = rare.unionByName(
        rare.sparkSession.range(1).select(
            F.lit(None).cast("long").alias("item_key"), F.lit(0).alias("n_item"), F.lit(0).alias("at"), end.alias("term")
        )
    )
    return (
        docs.where(F.col(id_col).isNotNull())
        .select(
            F.col(id_col).alias("doc"),
            F.posexplode_outer(F.concat(_terms(F.col(text_col)), F.array(end))).alias("position", "term"),
        )
        .join(broadcast_if_small(wanted), "term")
        .select("doc", "item_key", "n_item", (F.col("position") - F.col("at")).alias("shift"))
        .repartition("doc", "item_key")
        .groupBy("doc", "item_key", "n_item", "shift")
        .agg(F.count("*").alias("met"))
        .select("doc", "item_key", "n_item", "shift", F.sum("met").over(nearby).alias("lists"))
    )


def _hit_words(words: Column, item: Column, window: int) -> Column:
    """Document positions inside whole windows of ``item`` at its shift."""
    size = F.least(F.size(item["words"]), F.lit(window))
    equal = F.filter(
        F.sequence(F.lit(0), F.size(item["words"]) - 1),
        lambda j: F.coalesce(F.get(words, item["shift"] + j) == F.get(item["words"], j), F.lit(False)),
    )
    starts = let(
        equal, lambda e: F.filter(e, lambda x, k: F.coalesce(F.get(e, k + size - 1) == x + size - 1, F.lit(False)))
    )
    return F.array_distinct(
        F.flatten(
            F.transform(starts, lambda s: F.sequence(item["shift"] + s, item["shift"] + s + size - 1))
        )
    )


def _is_near(words: Column, item: Column, window: int) -> Column:
    """Whether all but one word of some window of ``item`` stand near their places."""
    size = F.least(F.size(item["words"]), F.lit(window))
    first = lambda j: item["shift"] + j - NEAR_SLACK  # of the places where word j may stand
    placed = F.filter(
        F.sequence(F.lit(0), F.size(item["words"]) - 1),
        lambda j: F.array_contains(
            F.slice(words, F.greatest(first(j), F.lit(0)) + 1, F.greatest(first(j) + 2 * NEAR_SLACK + 1, F.lit(0)) - F.greatest(first(j), F.lit(0))),
            F.get(item["words"], j),
        ),
    )
    enough = let(placed, lambda p: F.exists(F.transform(p, lambda x, k: F.get(p, k + size - 2) - x < size), lambda x: F.coalesce(x, F.lit(False))))
    return (size >= NEAR_MIN_WORDS) & enough


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Per document, the benchmark windows that occur in it.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter item. Returns ``id_col, n_words, n_hit`` (words inside any
    occurrence), ``items`` (sorted ids, as strings, of items with an occurring
    window) and ``near_items`` (other items with a window of which all words but
    one stand near their places, so that a word was put in, left out or replaced;
    not for items under ``NEAR_MIN_WORDS`` words).

    Null or empty texts have no words. Documents without an id are left out;
    rows that repeat an id give one row, with the largest of their counts.
    Items without an id or words match nothing; rows that repeat an item id
    count as one item. Other columns are ignored.
    """
    items = reliable_checkpoint(
        benchmark.select(
            F.col(item_id_col).cast("string").alias("item_id"),
            passage_words(F.col(item_text_col)).alias("words"),
            _terms(F.col(item_text_col)).alias("terms"),
        )
        .where(F.col("item_id").isNotNull() & (F.size("words") > 0))
        .distinct()
        .withColumn("item_key", F.xxhash64("item_id", "words"))
    )
    rare = reliable_checkpoint(_rare_terms(docs, items, text_col, window))
    # One shifted posting proves a one-word item; a longer window has two in step, or nearly so.
    found = reliable_checkpoint(
        _alignments(docs, rare, id_col, text_col).where(
            F.col("item_key").isNull() | (F.col("lists") >= F.least(F.col("n_item"), F.lit(MEETING_LISTS)))
        )
    )
    candidates = (
        found.where(F.col("item_key").isNotNull())
        .join(items.select("item_key", "item_id", "words"), "item_key")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("item_id", "shift", "words")).alias("candidates"))
    )
    suspects = found.where(F.col("item_key").isNotNull()).select("doc").distinct()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(
        broadcast_if_small(suspects), "doc", "left_semi"
    )
    compared = texts.join(candidates, "doc").select(
        "doc",
        let(
            passage_words(F.col("text")),
            lambda w: F.transform(
                "candidates",
                lambda c: F.struct(
                    c["item_id"].alias("item_id"), _hit_words(w, c, window).alias("hits"), _is_near(w, c, window).alias("near")
                ),
            ),
        ).alias("compared"),
    )
    whole = lambda c: F.size(c["hits"]) > 0
    ids = lambda a: F.array_sort(F.array_distinct(F.transform(a, lambda c: c["item_id"])))
    hits = (
        compared.select(
            "doc",
            F.size(F.array_distinct(F.flatten(F.transform("compared", lambda c: c["hits"])))).cast("long").alias("n_hit"),
            ids(F.filter("compared", whole)).alias("items"),
            ids(F.filter("compared", lambda c: c["near"])).alias("near"),
        )
        .groupBy("doc")
        .agg(
            F.max("n_hit").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))).alias("near"),
        )
    )
    none = F.array().cast("array<string>")
    return (
        found.where(F.col("item_key").isNull())
        .groupBy("doc")
        .agg(F.max("shift").cast("long").alias("n_words"))
        .join(hits, "doc", "left")
        .select(
            F.col("doc").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", none).alias("items"),
            F.coalesce(F.array_except("near", "items"), none).alias("near_items"),
        )
    )


def remove_leaking_documents(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with their columns unchanged.

    Rows are judged by their text alone, so missing and repeated ids don't matter.
    """
    key = unused_name(docs, "text_digest")
    keyed = docs.withColumn(key, F.md5(F.coalesce(text_col, F.lit("")).cast("binary")))
    found = find_leaks(keyed, benchmark, id_col=key, text_col=text_col, **options)
    leaking = reliable_checkpoint(found.where("n_hit > 0").select(key))
    return keyed.join(broadcast_if_small(leaking), key, "left_anti").select(*docs.columns)
