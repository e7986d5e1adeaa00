"""An order of documents in which those with the same rare terms stand close together.

A document's terms, weighted by how rare they are, add up to a short vector
through a fixed random projection. Topics are the centres of such vectors of
a sample, laid out as a chain in which each is followed by the one most like
it. A document's place is its nearest topic and, within it, the second nearest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Documents that the topics are fitted on, on average; every document gets its place.
SAMPLE_DOCS = 4000
TOPICS = 128
DIMENSIONS = 64
TERM_IDS = 1 << 16
SATURATION = 1.2
ROUNDS = 10
SEED = 7


@cache
def term_vectors() -> np.ndarray:
    """A random direction for every term id, as long as the term is rare.

    Ids of a byte-pair vocabulary rise as tokens get rarer, so they stand in
    for counts of the documents that hold a term.
    """
    directions = np.random.default_rng(SEED).standard_normal((TERM_IDS, DIMENSIONS), np.float32)
    return directions * (np.log(np.arange(TERM_IDS) + 2, dtype=np.float32) ** 4)[:, None]


def document_vector(ids: np.ndarray) -> np.ndarray:
    """Unit vector of a document's terms; zeros if it has none."""
    terms, counts = np.unique(ids, return_counts=True)
    vector = (counts / (counts + SATURATION)).astype(np.float32) @ term_vectors()[terms]
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def centres(vectors: np.ndarray, topics: int = TOPICS) -> np.ndarray:
    """Centres of the vectors by direction, each followed by the most similar one left."""
    found = np.unique(vectors, axis=0)
    found = found[np.random.default_rng(SEED).permutation(len(found))[:topics]]
    for _ in range(ROUNDS):
        nearest = (vectors @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, vectors)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(sizes > 0, sums / np.maximum(sizes, 1e-9), found)
    order, left = [0], list(range(1, len(found)))
    while left:
        order.append(left.pop(int(np.argmax(found[left] @ found[order[-1]]))))
    return found[order]


def fit_topics(texts: DataFrame, encode: Callable[[str], np.ndarray], sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Topics of a one-column frame of texts, fitted on about ``sample_docs`` whole ones."""
    n = texts.count()
    some = texts if n <= sample_docs else texts.sample(sample_docs / n, seed=SEED)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [document_vector(encode(text.as_py())).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["vector"])

    found = b"".join(bytes(r[0]) for r in some.mapInArrow(vectors, "vector binary").collect())
    return centres(np.frombuffer(found or bytes(4 * DIMENSIONS), np.float32).reshape(-1, DIMENSIONS))


def place(topics: np.ndarray, ids: np.ndarray) -> int:
    """A document's place among the topics, as one number."""
    likeness = topics @ document_vector(ids)
    nearest = int(likeness.argmax())
    likeness[nearest] = -np.inf
    return nearest * len(topics) + int(likeness.argmax())
