"""Packing documents into training sequences next to their lexical neighbours.

Documents are sorted by topic and dealt in that order, so that those with the
same rare terms meet in one task wherever they were stored. Each task builds a
BM25 inverted index over its documents, in shards of bounded size. A document
opens a sequence, the index returns the unused documents most like it, and
these fill the rest of the window; the one that no longer fits is cut, and
what is left of it goes into a later sequence. So sequences hold related text
and need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.llm import topic_order, vocabulary
from uptimekit.llm.frames import stored

WINDOW = 2048
SHARD_TOKENS = 4_000_000
END_TOKEN = 1
K1, B = 1.2, 0.75
# A term is common if one in so many documents of a shard has it.
COMMON_PART = 8
# Seeds are scored together, as many as give about this number of scores.
SCORES_AT_ONCE = 100_000
# Documents whose texts, ids and packed ids a task holds side by side.
ENCODED_AT_ONCE = 500
PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Bm25Index:
    """Inverted index over token ids: for each term the documents and their weights."""

    def __init__(self, docs: list[np.ndarray]):
        parts = [np.unique(ids, return_counts=True) for ids in docs]
        sizes = np.array([len(ids) for ids in docs], float)
        terms = np.concatenate([t for t, _ in parts]).astype(np.int64)
        owner = np.repeat(np.arange(len(docs)), [len(t) for t, _ in parts])
        tf = np.concatenate([c for _, c in parts]).astype(float)
        order = np.argsort(terms, kind="stable")
        self.terms, self.first, self.found_in = np.unique(terms[order], return_index=True, return_counts=True)
        self.idf = np.log1p((len(docs) - self.found_in + 0.5) / (self.found_in + 0.5))
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        self.owner = owner[order]
        self.weight = (tf * (K1 + 1) / (tf + norm[owner]))[order] * np.repeat(self.idf, self.found_in)
        self.size = len(docs)
        # Lists of common terms are rows of a matrix: one product reads them for many documents.
        common = self.found_in * COMMON_PART >= self.size
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.common = np.zeros((np.count_nonzero(common), self.size), np.float32)
        listed = np.repeat(self.row, self.found_in)
        self.common[listed[listed >= 0], self.owner[listed >= 0]] = self.weight[listed >= 0]

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        """How well every document of the index matches each of ``docs``, by all shared terms."""
        terms = [np.searchsorted(self.terms, np.unique(ids)) for ids in docs]
        asked = np.zeros((len(docs), len(self.common)), np.float32)
        for k, found in enumerate(terms):
            asked[k, self.row[found[self.row[found] >= 0]]] = 1
        scores = (asked @ self.common).astype(float)
        for k, found in enumerate(terms):
            rare = found[(self.row[found] < 0) & (self.found_in[found] > 1)]
            if len(rare):
                lists = [slice(a, b) for a, b in zip(self.first[rare].tolist(), (self.first[rare] + self.found_in[rare]).tolist())]
                owner, weight = (np.concatenate([x[part] for part in lists]) for x in (self.owner, self.weight))
                scores[k] += np.bincount(owner, weight, self.size)
        return scores


def best_unused(scores: np.ndarray, unused: np.ndarray) -> np.ndarray:
    """Unused documents that share a term, best first."""
    scores = scores * unused
    return np.argsort(-scores, kind="stable")[: np.count_nonzero(scores)]


class Packer:
    """Packs one task's stream of documents; pieces are (doc, start, length, sequence, offset)."""

    def __init__(self, window: int):
        self.window, self.sequence = window, 0
        self.docs: list[tuple] = []  # (id, token ids, tokens already placed)

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of all full sequences; the rest stays for the next shard unless it is the last."""
        pieces = []
        done = np.array([start for _, _, start in self.docs], np.int64)
        left = np.array([len(ids) for _, ids, _ in self.docs], np.int64) - done

        def put(doc: int, length: int, offset: int) -> None:
            pieces.append((doc, int(done[doc]), length, self.sequence, offset))
            done[doc] += length
            left[doc] -= length

        for doc in np.flatnonzero(left >= self.window):
            while left[doc] >= self.window:
                put(doc, self.window, 0)
                self.sequence += 1
        seeds, total = np.argsort(-left, kind="stable"), int(left.sum())
        index = Bm25Index([ids for _, ids, _ in self.docs]) if total >= self.window else None
        opened, scores = 0, {}
        while total >= self.window:
            while not left[seeds[opened]]:
                opened += 1
            seed = seeds[opened]
            if seed not in scores:
                coming = seeds[opened:]
                coming = coming[left[coming] > 0][: max(1, SCORES_AT_ONCE // len(self.docs))]
                scores = dict(zip(coming.tolist(), index.scores([self.docs[doc][1] for doc in coming])))
            used = int(left[seed])
            put(seed, used, 0)
            for group in (best_unused(scores[seed], left > 0), seeds[opened:]):
                for doc in group:
                    if used == self.window:
                        break
                    if left[doc]:
                        length = min(int(left[doc]), self.window - used)
                        put(doc, length, used)
                        used += length
            total -= self.window
            self.sequence += 1
        if last:
            # What cannot fill a window becomes sequences whose sizes are powers of two.
            rest = [d for d in seeds if left[d]]
            while total:
                size, used = 1 << (total.bit_length() - 1), 0
                while used < size:
                    length = min(int(left[rest[0]]), size - used)
                    put(rest[0], length, used)
                    used += length
                    if not left[rest[0]]:
                        rest.pop(0)
                total -= size
                self.sequence += 1
        out = [(*self.docs[doc][:2], start, length, sequence, offset) for doc, start, length, sequence, offset in pieces]
        self.docs = [(i, ids, int(s)) for (i, ids, _), s, more in zip(self.docs, done, left) if more]
        return out


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ENCODED_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, at most ``rows`` in a batch."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def encode_in_topic_order(texts: DataFrame, folder: str, shard_tokens: int) -> DataFrame:
    """``id, tokens`` of every ``id, text``, in partitions of about ``shard_tokens`` that follow the order of topics.

    Texts are encoded once and stored as 16-bit token ids before they move. A
    topic or a group of copies larger than a partition is spread over several.
    """
    encode = lambda text: vocabulary.encode(folder, text)
    topics = topic_order.fit_topics(texts.select("text"), encode)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = [encode(text.as_py()) for text in batch.column(1)]
            places = pa.array([topic_order.place(topics, i) for i in ids], pa.int64())
            packed = pa.array([np.append(i, END_TOKEN).astype("<u2").tobytes() for i in ids], pa.binary())
            sizes = pa.array([len(i) + 1 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed, sizes, places], names=["id", "tokens", "n_tokens", "place"])

    id_type = texts.schema["id"].dataType.simpleString()
    encoded = texts.mapInArrow(tokens, f"id {id_type}, tokens binary, n_tokens long, place long")
    kept = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "token-ids")
    total = kept.agg(F.sum("n_tokens")).first()[0] or 0
    order = ["place", "row"]
    return kept.repartitionByRange(max(1, -(-total // shard_tokens)), *order).sortWithinPartitions(*order).select("id", "tokens")


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary_folder: str | None = None,
    window: int = WINDOW,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """One row per piece of a document, placed in a sequence of at most ``window`` tokens.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, ``start`` the ids of its document before it, ``doc_tokens`` the
    document's ids with the closing one, and ``offset`` its place in the
    sequence. Every id lies in exactly one piece. Sequences are full, apart
    from up to eleven per task whose lengths are powers of two.

    A null or empty text has only the closing id. Rows with null or repeated
    ids are packed as documents of their own. Other columns are ignored.
    """
    folder = vocabulary_folder or vocabulary.default_folder()
    wanted = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = wanted.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base, held = Packer(window), TaskContext.get().partitionId() << 40, 0

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            pieces = packer.pack(last)
            for k in range(0, len(pieces), 1000):
                ids, tokens, start, length, sequence, offset = zip(*pieces[k : k + 1000])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, id_arrow),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array([t[s : s + n].tobytes() for t, s, n in zip(tokens, start, length)], pa.binary()),
                        pa.array(map(len, tokens), pa.int64()),
                        pa.array([base + s for s in sequence], pa.int64()),
                        pa.array(offset, pa.int64()),
                    ],
                    names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

        id_arrow = pa.int64()
        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for doc, tokens in zip(batch.column(0), batch.column(1)):
                ids = np.frombuffer(tokens.as_py(), "<u2").astype("<u4")
                packer.docs.append((doc.as_py(), ids, 0))
                held += len(ids)
                if held >= shard_tokens:
                    yield from rows(last=False)
                    held = sum(len(ids) - start for _, ids, start in packer.docs)
        if packer.docs:
            yield from rows(last=True)

    ordered = encode_in_topic_order(wanted, folder, shard_tokens)
    return ordered.mapInArrow(pack, f"id {id_type}, {PIECE_SCHEMA}").withColumnRenamed("id", id_col)
