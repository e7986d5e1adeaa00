"""Removing passages that occur more than once anywhere in a corpus.

A byte goes when a string of ``length`` bytes around it also starts somewhere
else. Comparing such strings at every position would multiply the corpus, so
they are compared in ranges that share text.

Every string is assigned to the anchor inside it: its 40-byte piece with the
smallest hash. Equal strings have equal anchors at equal places, so only ranges
around a repeated anchor can repeat. A range whose whole text recurs is
repeated throughout. A range whose core, the part common to all of its strings,
is unique has no repeated string. What is left, mostly at the ends of shared
passages, is cut into smaller ranges and judged again, down to single strings.
Every step counts hashes, which Spark combines before the shuffle, so a passage
in a third of all documents costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.llm.byte_hashing import running_hash, stretch_hash, text_blocks
from uptimekit.llm.frames import broadcast_if_small, stored
from uptimekit.session import reliable_checkpoint

LENGTH = 200
ANCHOR_BYTES = 40
RANGE_SIZES = (16, 1)
# Rows of one or a few numbers, some 50 MB at most; more are joined by shuffle.
MAX_BROADCAST_NUMBERS = 2_000_000
RANGE_SCHEMA = "doc long, place long, start long, n long, core long, whole long"
_NAMES = ["doc", "place", "start", "n", "core", "whole"]
# Low bits of an anchor's rank hold its place, so the leftmost of equal hashes wins.
_PLACE = np.uint64((1 << 31) - 1)


def _batch(docs: pa.Array, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([docs, *(pa.array(c.view(np.int64)) for c in columns)], names=_NAMES)


def anchored_ranges(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Ranges of string starts with a common anchor: text, place of the anchor, start, n, core and whole hash."""
    strings = len(data) - length + 1
    if strings <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    prefix = running_hash(data)
    pieces, span = len(data) - ANCHOR_BYTES + 1, length - ANCHOR_BYTES + 1
    hashes = stretch_hash(prefix, slice(0, pieces), slice(ANCHOR_BYTES, None))
    ranked = np.full(-(-pieces // span) * span, 0xFFFFFFFFFFFFFFFF, np.uint64)
    ranked[:pieces] = (hashes & ~_PLACE) | np.arange(pieces, dtype=np.uint64)
    # The least of any span is the lesser of a row's tail and the next row's head.
    rows = ranked.reshape(-1, span)
    tails = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    heads = np.minimum.accumulate(rows, axis=1).ravel()
    least = np.minimum(tails[:strings], heads[span - 1 : span - 1 + strings])
    # Texts of the block lie end to end; strings that would cross from one to the next don't count.
    long = np.flatnonzero(np.diff(offsets) >= length)
    first, end = offsets[long], offsets[long + 1] - length + 1
    new = np.append(True, least[1:] != least[:-1])
    new[first] = True
    new[end[end < strings]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], strings)
    owner = np.searchsorted(first, starts, "right") - 1
    inside = (owner >= 0) & (starts < end[owner])
    starts, ends, text = starts[inside], ends[inside], long[owner[inside]]
    place = (least[starts] & _PLACE).astype(np.int64)
    whole = stretch_hash(prefix, starts, ends + length - 1)
    base = offsets[text]
    return text, place - base, starts - base, ends - starts, hashes[place], whole


def _find_ranges(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                text, *columns = anchored_ranges(data, offsets, length)
                yield _batch(batch.column(0).take(pa.array(text + row)), *columns)

    return docs.select("doc", "text").mapInArrow(find, RANGE_SCHEMA)


def cut_ranges(data: np.ndarray, place: np.ndarray, start: np.ndarray, n: np.ndarray, size: int, length: int) -> tuple:
    """The given ranges of one text cut at multiples of ``size`` bytes before their anchors."""
    low, high = (place - start - n + 1) // size, (place - start) // size
    count = high - low + 1
    of = np.repeat(np.arange(len(place)), count)
    part = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    last, first = place[of] - part * size, place[of] - (part + 1) * size + 1
    prefix = running_hash(data)
    core = stretch_hash(prefix, last, first + length)
    first, last = np.maximum(first, start[of]), np.minimum(last, start[of] + n[of] - 1)
    return place[of], first, last - first + 1, core, stretch_hash(prefix, first, last + length)


def _cut(ranges: DataFrame, docs: DataFrame, size: int, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, spans in zip(batch.column(0), batch.column(1), batch.column(2)):
                place, start, n = (spans.values.field(k).to_numpy() for k in range(3))
                out = cut_ranges(np.frombuffer(text.as_py().encode(), np.uint8), place, start, n, size, length)
                yield _batch(pa.array(np.full(len(out[0]), doc.as_py())), *out)

    by_doc = ranges.groupBy("doc").agg(F.collect_list(F.struct("place", "start", "n")).alias("ranges"))
    return _with_ranges(docs.select("doc", "text"), by_doc).mapInArrow(cut, RANGE_SCHEMA)


def _with_ranges(docs: DataFrame, by_doc: DataFrame) -> DataFrame:
    """Documents that have ranges, with these; texts move only if the ranges are too many to broadcast."""
    by_doc = reliable_checkpoint(by_doc)
    total = by_doc.agg(F.sum(F.size("ranges"))).first()[0] or 0
    if total <= MAX_BROADCAST_NUMBERS:
        return docs.join(F.broadcast(by_doc), "doc")
    named = broadcast_if_small(by_doc.select("doc"), MAX_BROADCAST_NUMBERS)
    return docs.join(named, "doc", "left_semi").join(by_doc, "doc")


def merge_ranges(start: np.ndarray, n: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ranges of every text sorted, with those that touch or overlap made one.

    The ranges of text k lie between ``offsets`` k and k + 1, before and after.
    """
    # Texts are set 4 GB apart, so one pass over all never joins ranges of two.
    start = start + np.repeat(np.arange(len(offsets) - 1) << 32, np.diff(offsets))
    order = np.argsort(start)
    low = start[order]
    high = np.maximum.accumulate(low + n[order])
    first = np.flatnonzero(np.append(True, low[1:] > high[:-1])[: len(low)])
    low, high = low[first], high[np.append(first, len(low))[1:] - 1]
    return low & 0xFFFFFFFF, high - low, np.searchsorted(low >> 32, np.arange(len(offsets)))


def _merged(by_doc: DataFrame) -> DataFrame:
    """``by_doc`` (doc, ranges) with the ranges of every document merged."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column(1).offsets.to_numpy().astype(np.int64)
            spans = batch.column(1).values.slice(offsets[0], offsets[-1] - offsets[0])
            start, n, offsets = merge_ranges(*(spans.field(k).to_numpy() for k in range(2)), offsets - offsets[0])
            spans = pa.StructArray.from_arrays([pa.array(start), pa.array(n)], names=["start", "n"])
            ranges = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), ranges], names=["doc", "ranges"])

    return by_doc.mapInArrow(merge, "doc long, ranges array<struct<start:long,n:long>>")


def _judge(ranges: DataFrame) -> DataFrame:
    """Ranges with a repeated core: whether the whole range is ``repeated``, and whether to look ``closer``.

    Ranges whose core has several surroundings may still share strings. One
    copy of each repeated range is looked at too, as a partner for the others.
    """
    here = F.struct("doc", "start")
    wholes = ranges.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(here).alias("first"))
    cores = wholes.groupBy("core").agg(F.count("*").alias("variants"), F.sum("copies").alias("total"))
    states = wholes.join(cores.where("total > 1"), "core").drop("total")
    repeated = F.col("copies") > 1
    closer = (F.col("variants") > 1) & (~repeated | (F.col("first") == here))
    judged = ranges.join(states, ["core", "whole"])
    return stored(judged.select("doc", "place", "start", "n", repeated.alias("repeated"), closer.alias("closer")), "judged")


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Starts of repeated strings as ranges (doc, start, n) for ``docs`` (doc, text)."""
    anchors = _find_ranges(docs, length).groupBy(F.col("core").alias("anchor")).agg(F.count("*").alias("n_anchor"))
    found = _find_ranges(docs, length)
    repeated = anchors.where("n_anchor > 1").select("anchor")
    repeated = broadcast_if_small(reliable_checkpoint(repeated), MAX_BROADCAST_NUMBERS)
    ranges = stored(found.join(repeated, F.col("core") == F.col("anchor"), "left_semi"), "ranges")
    parts = []
    for size in (*RANGE_SIZES, None):
        judged = _judge(ranges)
        parts.append(judged.where("repeated").select("doc", "start", "n"))
        if size:
            ranges = reliable_checkpoint(_cut(judged.where("closer"), docs, size, length))
    return parts[0].union(parts[1]).union(parts[2])


def remove_ranges(data: bytes, start: np.ndarray, n: np.ndarray, length: int) -> tuple[bytes, int]:
    """The bytes outside all strings that start in the ranges, and the number of removed runs."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + n - 1 + length, -1)
    removed = np.cumsum(change[:-1]) > 0
    runs = np.count_nonzero(removed[1:] & ~removed[:-1]) + int(removed[:1].any())
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), runs


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """One row per input row with the bytes that occur nowhere else.

    ``kept`` holds the UTF-8 bytes outside every string of ``length`` bytes
    that also starts at another place of the same or any other text; overlaps
    count, and strings are judged on the input. ``n_bytes`` is the size of the
    whole text and ``n_spans`` the number of removed runs. A null text is
    empty. Rows with null or repeated ids are texts of their own, so equal rows
    lose all that is long enough. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    wanted = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("doc"))
    ranges = repeated_ranges(wanted, length)
    by_doc = ranges.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    by_doc = reliable_checkpoint(_merged(by_doc))
    named = broadcast_if_small(by_doc.select("doc"), MAX_BROADCAST_NUMBERS)
    id_type = wanted.schema["id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, runs = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode()
                rest, n = remove_ranges(data, *(spans.values.field(k).to_numpy() for k in range(2)), length)
                kept.append(rest)
                sizes.append(len(data))
                runs.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(runs, pa.int64())],
                names=["id", "kept", "n_bytes", "n_spans"],
            )

    touched = _with_ranges(wanted, by_doc).select("id", "text", "ranges")
    whole = wanted.join(named, "doc", "left_anti").select(
        "id",
        F.encode("text", "UTF-8").alias("kept"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_spans"),
    )
    changed = touched.mapInArrow(remove, f"id {id_type}, kept binary, n_bytes long, n_spans long")
    return whole.unionByName(changed).withColumnRenamed("id", id_col)
