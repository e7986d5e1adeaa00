"""Secrets in texts: fixed patterns, and passwords judged by how hard they are to guess.

Fixed patterns find assignments to well-known names, cloud access keys and
long hexadecimal keys. Other values that a text presents as credentials are
judged by guess cost: the cheapest way to build the value from dictionary
words, dates, repeats, keyboard walks and single characters, in bits. A value
that stays expensive is random enough to be a real secret.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.llm import vocabulary

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CREDENTIAL = re.compile(
    r"\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|private[_-]?key|credentials?|login|bearer)"
    r"[\"']?(?:\x20*(?:[:=]|=>|:=)|\x20+is\b:?)\x20*[\"'`]?([^\s\"'`,;<>]{8,})",
    re.IGNORECASE | re.ASCII,
)
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)\d\d\1\d\d)?|\d\d([-/.])\d\d\2(?:\d\d){1,2}")
LONGEST_UNIT = 8  # of a repeat
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "1qaz2wsx3edc4rfv", "abcdefghijklmnopqrstuvwxyz")
WALK_STARTS: dict[str, list[tuple[str, int]]] = {}  # keys in a row: (walk, place)
for _walk in WALKS:
    for _row in (_walk, _walk[::-1]):
        for _at in range(len(_row) - 2):
            WALK_STARTS.setdefault(_row[_at : _at + 3], []).append((_row, _at))
LOOKALIKES = str.maketrans("@4310$57!", "aaeiossti")
MIN_GUESS_BITS = 36.0
SEGMENT_BITS, DATE_BITS, YEAR_BITS, LOOKALIKE_BITS, REPEAT_BITS = 1.0, 15.5, 7.0, 2.0, 2.0
LONGEST_WORD = 24


@cache
def word_bits(folder: str) -> dict[str, float]:
    """Bits to guess each alphabetic vocabulary word of 3 letters or more, by its rank."""
    words: dict[str, float] = {}
    for token, rank in vocabulary.read_ranks(folder).items():
        word = token.decode(errors="replace").strip().lower()
        if 3 <= len(word) <= LONGEST_WORD and word.isalpha():
            words.setdefault(word, math.log2(rank + 2))
    return words


def _character_bits(c: str) -> float:
    return math.log2(10 if c.isdigit() else 26 if c.islower() else 32)


def _segments(value: str, words: dict[str, float]) -> Iterator[tuple[int, int, float]]:
    """(start, end, bits) of every word, date and keyboard walk in the value, by start."""
    lower = value.lower()
    plain = lower.translate(LOOKALIKES)
    letters = [0] * (len(value) + 1)  # in a row from here on, lookalikes included
    for i in range(len(value) - 1, -1, -1):
        letters[i] = letters[i + 1] + 1 if plain[i].isalpha() else 0
    for i in range(len(value)):
        for j in range(i + 3, i + min(letters[i], LONGEST_WORD) + 1):
            bits = words.get(lower[i:j])
            if bits is None and (bits := words.get(plain[i:j])) is not None:
                bits += LOOKALIKE_BITS
            if bits is not None:
                capitals = sum(c.isupper() for c in value[i:j])
                yield i, j, bits + (math.log2(1 + math.comb(j - i, capitals)) if capitals else 0.0)
        if date := DATE.match(value, i):
            yield i, date.end(), YEAR_BITS if date.end() - i == 4 else DATE_BITS
        for row, at in WALK_STARTS.get(lower[i : i + 3], ()):
            j = 3
            while True:
                yield i, i + j, math.log2(2 * len(row) * len(WALKS)) + math.log2(j)
                if i + j == len(value) or at + j == len(row) or lower[i + j] != row[at + j]:
                    break
                j += 1


def guess_bits(value: str, words: dict[str, float]) -> float:
    """Cost in bits of the cheapest segmentation of the whole value.

    Segments are single characters, those of :func:`_segments`, and units of up
    to ``LONGEST_UNIT`` characters that stand twice or more. A repeat can only
    go on by another unit, so its cost is carried along, and the time grows
    with the value's length alone.
    """
    n = len(value)
    cost = [_character_bits(c) for c in value]
    spent = [0.0, *itertools.accumulate(cost)]
    best = [0.0] + [math.inf] * n
    units = range(1, LONGEST_UNIT + 1)
    same = [0] * (LONGEST_UNIT + 1)  # characters up to here that equal the one a unit earlier
    repeat = [[math.inf] * (n + 1) for _ in range(LONGEST_UNIT + 1)]
    segments = _segments(value, words)
    segment = next(segments, None)
    for i in range(n + 1):
        if i:
            best[i] = min(best[i], best[i - 1] + cost[i - 1])
        for u in units:
            same[u] = same[u] + 1 if u < i and value[i - 1] == value[i - 1 - u] else 0
            if same[u] >= u:
                unit = spent[i - u] - spent[i - 2 * u]
                repeat[u][i] = min(best[i - 2 * u] + SEGMENT_BITS + unit + REPEAT_BITS, repeat[u][i - u])
                best[i] = min(best[i], repeat[u][i])
        while segment and segment[0] == i:
            best[segment[1]] = min(best[segment[1]], best[i] + SEGMENT_BITS + segment[2])
            segment = next(segments, None)
    return best[n]


def find_secrets(text: str, folder: str, min_bits: float = MIN_GUESS_BITS) -> list[tuple[int, int, int, int]]:
    """Secrets of a text as sorted (start, kind, end, value start); kind is a place in ``KINDS``."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    fixed = sorted(found)
    for m in CREDENTIAL.finditer(text):
        value = m[1].rstrip(".)]}!?:")
        start, end = m.start(1), m.start(1) + len(value)
        known = any(s <= start and end <= e for s, _, e, _ in fixed)
        if len(value) >= 8 and not known and guess_bits(value, word_bits(folder)) >= min_bits:
            found.append((start, 3, end, start))
    return sorted(found)


def scan_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary_folder: str | None = None,
    min_bits: float = MIN_GUESS_BITS,
) -> DataFrame:
    """One row per input row with its secrets as ``secrets``, sorted by start and kind.

    Each secret has ``kind``, ``start`` and ``end`` in characters of the whole
    text, end exclusive. A null or empty text has none. Rows with null or
    repeated ids keep a row each. Other columns are ignored.
    """
    folder = vocabulary_folder or vocabulary.default_folder()

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(
                [
                    [{"kind": KINDS[k], "start": s, "end": e} for s, k, e, _ in find_secrets(text, folder, min_bits)]
                    for text in batch
                ],
                dtype=object,
            )

    return docs.select(id_col, scan(F.coalesce(F.col(text_col), F.lit(""))).alias("secrets"))


def mask_text(text: str, folder: str, mask: str, min_bits: float = MIN_GUESS_BITS) -> str:
    """The text with every secret value replaced; names such as ``password=`` stay."""
    out, at = [], 0
    for start, end in sorted((v, e) for _, _, e, v in find_secrets(text, folder, min_bits)):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(
    docs: DataFrame,
    text_col: str = "text",
    length_col: str = "n_chars",
    vocabulary_folder: str | None = None,
    mask: str = "[secret]",
    min_bits: float = MIN_GUESS_BITS,
) -> DataFrame:
    """``docs`` with secrets masked in its texts, and their length updated if ``docs`` has it.

    Null texts stay null, and texts without secrets stay as they are.
    """
    folder = vocabulary_folder or vocabulary.default_folder()

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda t: t if t is None else mask_text(t, folder, mask, min_bits))

    kind = docs.schema[length_col].dataType if length_col in docs.columns else None
    out = docs.withColumn(text_col, masked(text_col))
    if kind is not None:
        changed = F.col(length_col).isNotNull() & F.col(text_col).isNotNull()
        out = out.withColumn(length_col, F.when(changed, F.length(text_col)).otherwise(F.col(length_col)).cast(kind))
    return out
