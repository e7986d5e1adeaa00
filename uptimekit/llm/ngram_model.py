"""How likely a text is under the word pairs of the rest of the corpus.

Documents are dealt into two folds by id, and each is scored with the counts of
the other fold, so a text never vouches for itself. Scores are stupid backoff:
the share of a word after the one before it; where that pair is unseen, 0.4
times the word's share of all words.

Every document's pairs are counted first and packed into tables of their own
for each bucket of pairs. All documents with a pair meet in one bucket, and so
do all pairs with the same first word, whose count follows from theirs. The
counts of frequent words, a bounded number, go to every task, and the heaviest
of them spread their pairs over all buckets. What is left to look up is the own word of
unseen pairs, where it is a rare one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptimekit.llm.byte_hashing import mix, text_blocks, word_hashes
from uptimekit.llm.frames import broadcast_if_small
from uptimekit.session import reliable_checkpoint

BACKOFF = 0.4
FOLDS = 2
START = END = 0  # stands before the first word of every text and after the last
SAMPLE_ONE_IN = 64
COMMON_DOCUMENTS = 200_000  # with a pair, estimated from the sample; decides how it travels, not its counts
BLOCK_WORDS = 1_500_000  # packed together by one task
BUCKET_WORDS = 4_000_000
PARTS = 4  # of a bucket, unpacked one after the other
HEAVY_WORDS = BUCKET_WORDS // PARTS // 10  # uses of one word that its pairs share a part up to
FREQUENT_ONE_IN = 1_000_000  # words; at most that many words are this frequent
FREQUENT_LEAST = 100
MIN_BUCKETS = 8
_HASH_BITS = 48  # of one word; two words fill a long and an int
PAIR = ["head", "tail"]


def _fingerprints(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    return mix(head.astype(np.uint64) + tail.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts as (first row, word hashes, each text's first word)."""
    for row, offsets, data in text_blocks(pc.utf8_lower(column)):
        words, first = word_hashes(data, offsets)
        yield row, words >> np.uint64(64 - _HASH_BITS), first


def _pairs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(head, tail, text, times) of every text's distinct pairs, ordered by pair; the last word has one with ``END``.

    The first word of a pair and the beginning of the second fill ``head``, the rest is ``tail``.
    """
    sizes = np.diff(first)
    ends = first[1:][sizes > 0]
    after = np.insert(words, ends, END)
    before = np.insert(words, first[:-1][sizes > 0], START)
    head = (before << np.uint64(16)) | (after >> np.uint64(32))
    tail = after.astype(np.uint32)
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + (sizes > 0))
    order = np.lexsort((text, tail, head))
    head, tail, text = head[order], tail[order], text[order]
    at = np.flatnonzero(_differs(head, tail, text))
    return head[at], tail[at], text[at], np.diff(np.append(at, len(order))).astype(np.int32)


def _two_words(head: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return head >> np.uint64(16), ((head & np.uint64(0xFFFF)) << np.uint64(32)) | tail


def _differs(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; the first one does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _document_pairs(docs: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """(doc, head, tail, n) per document and distinct pair, or just those with the fingerprints ``only``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, first in _words(batch.column(1)):
                pairs = _pairs(words, first)
                if only is not None:
                    wanted = np.isin(_fingerprints(*pairs[:2]), only)
                    pairs = tuple(c[wanted] for c in pairs)
                head, tail, text, times = pairs
                ids = batch.column(0).take(pa.array(text + row))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (head.view(np.int64), tail.view(np.int32), times))], names=["doc", *PAIR, "n"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "text").mapInArrow(count, f"doc {kind}, head long, tail int, n int")


def _packed(values: np.ndarray) -> bytes:
    """All highest bytes, then all next ones, and so on, compressed, after their number: good for ascending values."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T[::-1].tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd"), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes[::-1].T).view(kind).ravel()


PACKED = {"head": np.uint64, "tail": np.uint32, "docs": np.uint32, "text": np.uint32, "times": np.uint32}


def _packed_pairs(docs: DataFrame, common: np.ndarray, heavy: np.ndarray, n_buckets: int) -> DataFrame:
    """Pairs but for the common ones, packed into one row per block of texts and bucket of pairs.

    A bucket has several parts. In each, a pair stands once, in order, with the
    number of its documents; they follow as places in ``ids``, with twice the
    times they have the pair plus their fold. That takes a third of the room of
    a row per document and pair. Pairs with the same first word share a part
    unless that word is ``heavy``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        ids: list[pa.Array] = []
        n_texts = n_words = 0
        for batch in batches:
            folds = batch.column(1).to_numpy()
            for row, words, first in _words(batch.column(2)):
                head, tail, text, times = _pairs(words, first)
                times = 2 * times + folds[row + text]
                rare = ~np.isin(_fingerprints(head, tail), common)
                held.append((head[rare], tail[rare], text[rare] + n_texts, times[rare]))
                ids.append(batch.column(0).slice(row, len(first) - 1))
                n_texts, n_words = n_texts + len(first) - 1, n_words + len(words)
                if n_words >= BLOCK_WORDS:
                    yield from rows(held, pa.concat_arrays(ids))
                    held, ids, n_texts, n_words = [], [], 0, 0
        if held:
            yield from rows(held, pa.concat_arrays(ids))

    def rows(held: list[tuple], ids: pa.Array) -> Iterator[pa.RecordBatch]:
        head, tail, text, times = map(np.concatenate, zip(*held))
        before, _ = _two_words(head, tail)
        spread = np.where(np.isin(before, heavy), _fingerprints(head, tail), mix(before))
        part = (spread % np.uint64(n_buckets * PARTS)).astype(np.int32)
        order = np.lexsort((tail, head, part))
        head, tail, text, times, part = (c[order] for c in (head, tail, text, times, part))
        bucket = part // PARTS
        edges = np.append(np.flatnonzero(_differs(bucket)) if len(bucket) else [], len(bucket)).astype(np.int64)
        for a, b in zip(edges[:-1], edges[1:]):
            own, place = np.unique(text[a:b], return_inverse=True)
            packed = {name: [] for name in PACKED}
            borders = a + np.searchsorted(part[a:b], bucket[a] * PARTS + np.arange(PARTS + 1))
            for c, d in zip(borders[:-1], borders[1:]):
                at = np.flatnonzero(_differs(head[c:d], tail[c:d])) if d > c else np.zeros(0, np.int64)
                runs = np.diff(np.append(at, d - c)) if d > c else at
                for (name, kind), column in zip(PACKED.items(), (head[c:d][at], tail[c:d][at], runs, place[c - a : d - a], times[c:d])):
                    packed[name].append(_packed(column.astype(kind)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[a : a + 1]),
                    pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), ids.take(pa.array(own))),
                    *(pa.array([parts], pa.list_(pa.binary())) for parts in packed.values()),
                ],
                names=["bucket", "ids", *PACKED],
            )

    kind = docs.schema["doc"].dataType.simpleString()
    fields = ", ".join(f"{name} array<binary>" for name in PACKED)
    return docs.select("doc", "fold", "text").mapInArrow(pack, f"bucket int, ids array<{kind}>, {fields}")


class _Counts(NamedTuple):
    """Counts of the frequent words in each fold, and of all words."""

    words: np.ndarray  # ascending
    in_fold: np.ndarray
    totals: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``words`` among the frequent ones, and whether they are there."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words


def _bucket_scorer(counts: _Counts) -> Callable[[pa.Table], pa.Table]:
    """Scores the pairs of one bucket: ``doc, n, log_score, word``.

    What the bucket and the frequent words settle comes as one row per document,
    with a negative ``word``. Unseen pairs with a rare word of their
    own come as rows without a score, and wait for that word's counts.
    """

    def score(table: pa.Table) -> pa.Table:
        ids = table.column("ids").combine_chunks()
        shifts = ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()
        ids = ids.flatten()
        n_settled, log_score = np.zeros(len(ids), np.int64), np.zeros(len(ids))
        waiting = []
        for part in range(PARTS):
            columns = {name: [_unpacked(row[part].as_py(), kind) for row in table.column(name)] for name, kind in PACKED.items()}
            text = np.concatenate([places + shift for places, shift in zip(columns.pop("text"), shifts)])
            settled, rest = score_part(*map(np.concatenate, columns.values()), text)
            n_settled += np.bincount(settled[0], settled[1], len(ids)).astype(np.int64)
            log_score += np.bincount(settled[0], settled[2], len(ids))
            waiting.append(rest)
        whole = np.flatnonzero(n_settled)
        text, n, word = map(np.concatenate, zip(*waiting))
        scores = pa.array(np.append(log_score[whole], np.zeros(len(text))), mask=np.repeat([False, True], [len(whole), len(text)]))
        return pa.table(
            {
                "doc": ids.take(pa.array(np.append(whole, text))),
                "n": np.append(n_settled[whole], n),
                "log_score": scores,
                "word": np.append(-1 - whole, word),
            }
        )

    def score_part(head, tail, docs, times, text) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """(text, n, log score) of settled pairs, and (text, n, own word) of the others."""
        entry, n, fold = np.repeat(np.arange(len(head)), docs), (times >> 1).astype(np.int64), times & 1
        before, own = _two_words(head, tail)
        # How often each fold has the pair, and the word before.
        order = np.lexsort((tail, head))
        pair = np.empty(len(head), np.int64)
        pair[order] = np.cumsum(_differs(head[order], tail[order])) - 1
        _, context = np.unique(before, return_inverse=True)
        at, known = counts.find(before)
        of_pair, of_context = np.zeros((FOLDS, len(head))), np.zeros((FOLDS, len(head)))
        for f in range(FOLDS):
            here = np.where(fold == f, n, 0)
            of_pair[f] = np.bincount(pair[entry], here, len(head))[pair]
            of_context[f] = np.bincount(context[entry], here, len(head))[context]
            if known.any():
                of_context[f] = np.where(known, counts.in_fold[f][at], of_context[f])
        real = own[entry] != END
        entry, n, other, text = entry[real], n[real], 1 - fold[real].astype(np.int64), text[real]
        seen = of_pair[other, entry]
        at, known = counts.find(own)
        at, known = at[entry], known[entry]
        share = np.where(seen > 0, seen / np.maximum(of_context[other, entry], 1), BACKOFF / (counts.totals[other] + 1))
        if len(counts.words):
            uses = counts.in_fold[other, at]
            backed_off = (seen == 0) & known & (uses > 0)
            share[backed_off] = BACKOFF * uses[backed_off] / counts.totals[other][backed_off]
        settled = (seen > 0) | known
        rest = ~settled
        return (text[settled], n[settled], n[settled] * np.log(share[settled])), (text[rest], n[rest], own[entry[rest]].view(np.int64))

    return score


def _common_pairs(docs: DataFrame, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that very many documents have, going by a sample: their fingerprints and their words."""
    sample = docs.where(F.pmod(F.xxhash64("doc", F.lit(1)), F.lit(SAMPLE_ONE_IN)) == 0)
    found = _document_pairs(sample).groupBy(*PAIR).agg(F.count("*").alias("n_docs"))
    least = max(COMMON_DOCUMENTS, n_words // FREQUENT_ONE_IN)
    rows = found.where(F.col("n_docs") * SAMPLE_ONE_IN >= least).select(*PAIR).collect()
    head, tail = np.array([r[0] for r in rows], np.int64).view(np.uint64), np.array([r[1] for r in rows], np.int32).view(np.uint32)
    return _fingerprints(head, tail), np.unique(np.concatenate(_two_words(head, tail)))


def _word_counts(docs: DataFrame) -> DataFrame:
    """(word, c0, c1): how often each fold has the word; the start counts once a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch.column(1).to_numpy()
            for row, words, first in _words(batch.column(2)):
                sizes = np.diff(first)
                own = folds[row : row + len(sizes)]
                words = np.append(words, np.full(np.count_nonzero(sizes), START, np.uint64))
                distinct, at = np.unique(words, return_inverse=True)
                fold = np.append(np.repeat(own, sizes), own[sizes > 0])
                counts = [np.bincount(at[fold == f], minlength=len(distinct)).astype(np.int64) for f in range(FOLDS)]
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, counts)], names=["word", "c0", "c1"])

    blocks = docs.select("doc", "fold", "text").mapInArrow(count, "word long, c0 long, c1 long")
    return blocks.groupBy("word").agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1"))


def _of_other_fold(zero: Column, one: Column) -> Column:
    return F.when(_fold(F.col("doc")) == 0, one).otherwise(zero)


def _fold(doc: Column) -> Column:
    return F.pmod(F.xxhash64(doc), F.lit(FOLDS)).cast("int")


def _scored_common_pairs(docs: DataFrame, common: np.ndarray, score: Callable[[Column, Column], Column], words: DataFrame) -> DataFrame:
    """``doc, n, log_score`` for the common pairs, whose counts and words go to the documents."""
    rows = _document_pairs(docs, common).where(~((F.col("tail") == 0) & (F.col("head").bitwiseAND(0xFFFF) == 0)))
    in_fold = [F.sum(F.when(_fold(F.col("doc")) == f, F.col("n")).otherwise(0)) for f in range(FOLDS)]
    pairs = reliable_checkpoint(rows.groupBy(*PAIR).agg(in_fold[0].alias("p0"), in_fold[1].alias("p1")))
    before = F.shiftrightunsigned("head", 16)
    word = F.shiftleft(F.col("head").bitwiseAND(0xFFFF), 32).bitwiseOR(F.col("tail").cast("long").bitwiseAND(0xFFFFFFFF))
    seen = _of_other_fold(F.col("p0"), F.col("p1"))
    against = rows.join(broadcast_if_small(pairs), PAIR).select("doc", "n", seen.alias("seen"), F.when(seen > 0, before).otherwise(word).alias("word"))
    # Every word of a common pair is among the frequent ones, a bounded number.
    return against.join(F.broadcast(words), "word").select("doc", F.col("n").cast("long"), (F.col("n") * score(F.col("seen"), _of_other_fold(F.col("c0"), F.col("c1")))).alias("log_score"))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its words, the log score of the whole text, and the mean per word.

    Words are lower-cased and end at ASCII white space. A null or empty text
    has 0 words, a log score of 0 and a null mean. Rows that repeat an id give
    one row for all their texts, as do rows without an id. Other columns are
    ignored.
    """
    wanted = docs.select(
        F.col(id_col).alias("doc"), _fold(F.col(id_col)).alias("fold"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    words = reliable_checkpoint(_word_counts(wanted))
    totals = np.array(words.where(F.col("word") != START).agg(*(F.coalesce(F.sum(f"c{f}"), F.lit(0)) for f in range(FOLDS))).first())
    n_words = int(totals.sum())
    common, in_common = _common_pairs(wanted, n_words)
    spark = docs.sparkSession
    of_common = spark.createDataFrame(pd.DataFrame({"word": in_common.view(np.int64)}), "word long")
    uses = F.col("c0") + F.col("c1")
    often = words.where(uses >= max(n_words // FREQUENT_ONE_IN, FREQUENT_LEAST))
    frequent = reliable_checkpoint(often.union(words.join(F.broadcast(of_common), "word", "left_semi")).distinct())
    rows = frequent.orderBy("word").toPandas()
    counts = _Counts(rows["word"].to_numpy(np.int64).view(np.uint64), rows[["c0", "c1"]].to_numpy(np.int64).T.copy(), totals)

    total = _of_other_fold(*(F.lit(int(t)) for t in totals))

    def score(seen: Column, count: Column) -> Column:
        return F.log(
            F.when(seen > 0, seen / count).when(count > 0, BACKOFF * count / total).otherwise(F.lit(BACKOFF) / (total + 1))
        )

    kind = wanted.schema["doc"].dataType.simpleString()
    heavy = counts.words[counts.in_fold.sum(axis=0) > max(HEAVY_WORDS, n_words // FREQUENT_ONE_IN)]
    packed = _packed_pairs(wanted, common, heavy, max(n_words // BUCKET_WORDS + 1, MIN_BUCKETS))
    by_bucket = packed.groupBy("bucket").applyInArrow(_bucket_scorer(counts), f"doc {kind}, n long, log_score double, word long")
    own_count = F.coalesce(_of_other_fold(F.col("c0"), F.col("c1")), F.lit(0))
    scored = by_bucket.join(broadcast_if_small(words), "word", "left").select(
        "doc", "n", F.coalesce("log_score", F.col("n") * score(F.lit(0), own_count)).alias("log_score")
    )
    if len(common):
        scored = scored.unionByName(_scored_common_pairs(wanted, common, score, frequent))
    none = wanted.select("doc", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("log_score"))
    return (
        scored.unionByName(none)
        .groupBy("doc")
        .agg(F.sum("n").alias("n_words"), F.sum("log_score").alias("log_score"))
        .select(
            F.col("doc").alias(id_col),
            "n_words",
            "log_score",
            F.when(F.col("n_words") > 0, F.col("log_score") / F.nullif("n_words", F.lit(0))).alias("mean_log_score"),
        )
    )
