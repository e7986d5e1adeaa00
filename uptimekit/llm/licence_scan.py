"""Find licence statements in texts by the rarest words they share with known ones.

A first pass over the corpus counts the documents that have each licence word.
The positional index then holds, for every known statement, only its rarest
words: as many as it takes for any text that repeats the wanted share of the
statement to have one of them. Each hit places the statement in the text. All
its words are compared with the text around their expected places, and its key
phrase must stand there word for word. Phrases that name a licence outright
are found through their rarest word alone, since a place needs all of them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.llm.byte_hashing import PUNCTUATION, text_blocks, word_hashes
from uptimekit.llm.licence_texts import PHRASES, STATEMENTS, Statement

MIN_SHARE = 0.75  # of a statement's words, for it to count as found
MAX_SLACK = 8  # words by which a part of a longer statement may have moved


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), PUNCTUATION)[0]


def _blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, offsets, data in text_blocks(pc.fill_null(column, "")):
        yield row, *word_hashes(data, offsets, PUNCTUATION)


def document_frequencies(docs: DataFrame, text_col: str, vocabulary: np.ndarray) -> dict[int, int]:
    """How many documents have each word of ``vocabulary``, a sorted array of hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, words, first in _blocks(batch.column(0)):
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == words)
                document = np.searchsorted(first, known, "right")
                found += np.bincount(np.unique(document * len(vocabulary) + at[known]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(found)], names=["word", "docs"])

    counts = docs.select(text_col).mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    return {int(vocabulary[r["word"]]): r["docs"] for r in counts.collect()}  # one row per licence word


class _Index:
    """Postings of the rarest words: (statement or phrase, place of the word in it)."""

    def __init__(self, phrases: dict[str, str], statements: Sequence[Statement], docs_with: dict[int, int], min_share: float):
        self.phrases = [_hashes(p) for p in [*phrases, *(s.phrase for s in statements)]]
        self.statements = [_hashes(s.text) for s in statements]
        self.n_named, self.min_share = len(phrases), min_share
        rarest = lambda words: sorted(range(len(words)), key=lambda i: (docs_with.get(int(words[i]), 0), i))
        self.phrase_anchor = [rarest(words)[0] for words in self.phrases]
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, words in enumerate(self.statements):
            missing = len(words) - math.ceil(min_share * len(words))
            for place in rarest(words)[: missing + 1]:
                self.postings[int(words[place])].append((k, place))
        self.rare = np.array(sorted(self.postings), np.uint64)

    def phrase_places(self, k: int, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Every place where the words of phrase ``k`` stand in a row within one text."""
        phrase, anchor = self.phrases[k], self.phrase_anchor[k]
        starts = np.flatnonzero(words == phrase[anchor]) - anchor
        starts = starts[(starts >= 0) & (starts + len(phrase) <= len(words))]
        for i, word in enumerate(phrase):
            starts = starts[words[starts + i] == word]
        return starts[starts + len(phrase) <= first[np.searchsorted(first, starts, "right")]]

    def statement_places(self, words: np.ndarray, first: np.ndarray, keys: list[np.ndarray]) -> list[tuple]:
        """(text, word, statement, share of its words in place, found) where rare words point to a statement.

        ``keys`` has the places of every statement's key phrase. Of places
        closer than the statement's length, the one with the largest share stays.
        """
        at = np.minimum(np.searchsorted(self.rare, words), len(self.rare) - 1)
        hits = np.flatnonzero(self.rare[at] == words)
        owners = np.searchsorted(first, hits, "right") - 1
        pointed = {
            (text, k, hit - place) for hit, text in zip(hits.tolist(), owners.tolist()) for k, place in self.postings[int(words[hit])]
        }
        out: list[tuple] = []
        for text, k, start in sorted(pointed):
            statement = self.statements[k]
            n, slack = len(statement), min(len(statement) // 4, MAX_SLACK)
            around = np.zeros(n + 2 * slack, np.uint64)
            a, b = max(start - slack, int(first[text])), min(start + n + slack, int(first[text + 1]))
            around[a - start + slack : b - start + slack] = words[a:b]
            share = float((np.lib.stride_tricks.sliding_window_view(around, n) == statement).any(axis=0).mean())
            key = np.searchsorted(keys[k], a)
            stands = key < len(keys[k]) and keys[k][key] + len(self.phrases[self.n_named + k]) <= b
            place = (text, start, k, share, bool(share >= self.min_share and stands))
            if out and out[-1][0] == text and out[-1][2] == k and start - out[-1][1] < n:
                if (place[4], share) > (out[-1][4], out[-1][3]):
                    out[-1] = place
            else:
                out.append(place)
        return sorted(out)


def _lists(n_texts: int, owner: np.ndarray, **fields: pa.Array) -> pa.Array:
    """Per text, the list of its records, which come in the order of their texts."""
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=n_texts)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), names=list(fields)))


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    statements: Sequence[Statement] = STATEMENTS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Per row, its number of words and the licences it names or states.

    ``phrases`` lists each place of a phrase that names a licence, as its label
    and its first word (from 0). ``statements`` lists the places where rare
    words point to a known statement: its label, its first word, the share of
    its words in place, and whether it counts as found.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z are
    lower-cased. A null or empty text has no words and no licences. Every row
    gives one row, also if its id is null or repeated. Other columns are ignored.
    """
    known = np.unique(np.concatenate([_hashes(t) for t in [*phrases, *(s.text for s in statements)]]))
    index = _Index(phrases, statements, document_frequencies(docs, text_col, known), min_share)
    phrase_labels = pa.array(phrases.values())
    statement_labels = pa.array([s.label for s in statements])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, first in _blocks(batch.column(1)):
                n_texts = len(first) - 1
                places = [index.phrase_places(k, words, first) for k in range(len(index.phrases))]
                named = places[: index.n_named]
                word, kind = np.concatenate(named), np.repeat(np.arange(len(named)), [len(p) for p in named])
                order = np.lexsort((kind, word))
                word, kind = word[order], kind[order]
                owner = np.searchsorted(first, word, "right") - 1
                stated = index.statement_places(words, first, places[index.n_named :])
                text, start, which, share, found = map(list, zip(*stated)) if stated else ([], [], [], [], [])
                text = np.array(text, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, n_texts),
                        pa.array(np.diff(first), pa.int64()),
                        _lists(n_texts, owner, label=phrase_labels.take(pa.array(kind)), word=pa.array(word - first[owner], pa.int64())),
                        _lists(
                            n_texts,
                            text,
                            label=statement_labels.take(pa.array(which, pa.int64())),
                            word=pa.array(np.maximum(np.array(start, np.int64) - first[text], 0)),
                            share=pa.array(share, pa.float64()),
                            found=pa.array(found, pa.bool_()),
                        ),
                    ],
                    names=[id_col, "n_words", "phrases", "statements"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        scan,
        f"`{id_col}` {kind}, n_words long, phrases array<struct<label: string, word: long>>, "
        "statements array<struct<label: string, word: long, share: double, found: boolean>>",
    )
