"""Tokens per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than training sees, since a
token may reach over a boundary. Here the whole text is encoded once, every
token keeps its character span, and the spans are joined to the sections they
overlap. A token that crosses a boundary goes to the section with most of its
characters, and to the earlier one on a tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.llm import vocabulary

SCHEMA = "section long, section_start long, section_end long, n_tokens long"


def token_spans(text: str, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """First and end character of each token; parts of one character share it."""
    sizes = vocabulary.token_sizes(folder)[vocabulary.encode(folder, text)]
    ends = np.cumsum(sizes)
    data = np.frombuffer(text.encode(), np.uint8)
    char_at = np.cumsum((data & 0xC0) != 0x80) - 1
    return char_at[ends - sizes], char_at[ends - 1] + 1


def line_starts(text: str) -> np.ndarray:
    """Start of every line; a line keeps its newline, and the text always has one line."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts = np.concatenate(([0], np.flatnonzero(codes == 10) + 1))
    return starts[(starts < len(codes)) | (starts == 0)]


def tokens_by_section(text: str, starts: np.ndarray, folder: str) -> np.ndarray:
    """Number of tokens allotted to each section; ``starts`` begins with 0 and ascends."""
    counts = np.zeros(len(starts), np.int64)
    if not text:
        return counts
    first, end = token_spans(text, folder)
    section = np.searchsorted(starts, first, "right") - 1
    last = np.searchsorted(starts, end - 1, "right") - 1
    edges = np.append(starts, len(text))
    for i in np.flatnonzero(section != last):
        inner = np.clip(edges[section[i] : last[i] + 2], first[i], end[i])
        section[i] += np.argmax(np.diff(inner))
    np.add.at(counts, section, 1)
    return counts


def count_section_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary_folder: str | None = None
) -> DataFrame:
    """One row per line of every document: its place, character span and tokens.

    A null or empty text has one empty section with 0 tokens. Rows keep null
    and repeated ids as they are. The counts of a document add up to the tokens
    of its whole text. Other columns are ignored.
    """
    folder = vocabulary_folder or vocabulary.default_folder()
    wanted = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], [[], [], [], []]
            for row, text in enumerate(batch.column(1)):
                text = text.as_py()
                starts = line_starts(text)
                rows.append(np.full(len(starts), row))
                columns[0].append(np.arange(len(starts)))
                columns[1].append(starts)
                columns[2].append(np.append(starts[1:], len(text)))
                columns[3].append(tokens_by_section(text, starts, folder))
            if rows:
                ids = batch.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(np.concatenate(c).astype(np.int64)) for c in columns)],
                    names=["id", "section", "section_start", "section_end", "n_tokens"],
                )

    id_type = wanted.schema["id"].dataType.simpleString()
    return wanted.mapInArrow(count, f"id {id_type}, {SCHEMA}").withColumnRenamed("id", id_col)
