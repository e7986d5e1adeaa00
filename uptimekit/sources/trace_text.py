"""Trace text: scanning files as lines, lenient and strict parsing, quarantine.

A trace line reads ``index node_id event_type start end [extra ...]``,
separated by runs of whitespace. The index token carries no meaning. Lines
starting with ``#`` are comments; lines holding only characters up to U+0020
are blank. A line needs a non-empty fifth token (token 4); the id must be a
signed 64-bit ASCII integer and both times decimal numbers, which are
truncated toward zero to whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from uptimekit.functions.formatting import full_decimals
from uptimekit.functions.parsing import (
    ACTIVE_EVENT_TYPE,
    is_blank,
    is_comment,
    parse_double,
    parse_long,
    parse_seconds,
    trace_tokens,
)
from uptimekit.session import reliable_checkpoint, scratch_location

REASON_COMMENT = "comment"
REASON_BLANK = "blank"
REASON_SHORT = "short"
REASON_BAD_ID = "bad_id"
REASON_BAD_START = "bad_start"
REASON_BAD_END = "bad_end"
MALFORMED_REASONS = (REASON_BAD_ID, REASON_BAD_START, REASON_BAD_END)

TRACE_HEADER = "# index\tnode_id\tevent_type\tstart_time\tend_time"
EVENT_COLUMNS = ["file_name", "line_no", "node_id", "event_type", "start_s", "end_s"]


def _split_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines with the split they were read from and a row id that rises within it."""
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )


def read_placed_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan trace text files in a single pass, with places instead of line numbers.

    ``line_no`` holds each line's split and row. :func:`rejected_lines` turns
    them into numbers for the few lines it returns, so a report on damaged
    lines costs one scan and neither copies nor moves the rest of the text.
    """
    return _split_lines(spark, paths).select("file_name", F.struct("block_start", "row_id").alias("line_no"), "line")


def rejected_lines(judged: DataFrame, reason: Column) -> DataFrame:
    """``file_name, line_no, line, reason`` of the ``judged`` lines with a reason.

    Where lines have places instead of numbers, the same pass counts every
    split: its other lines are summed up as one row, and the counts of a file's
    earlier splits number the rejected lines.
    """
    found = judged.select("file_name", "line_no", "line", reason.alias("reason"))
    if not isinstance(found.schema["line_no"].dataType, StructType):
        return found.where("reason is not null")
    split = ["file_name", "block_start"]
    rejected = F.when(F.col("reason").isNotNull(), F.struct("line_no.row_id", "line", "reason"))
    # Spark may split the files differently in another pass, so both uses below start from this one.
    counted = reliable_checkpoint(
        found.groupBy("file_name", F.col("line_no.block_start").alias("block_start"), rejected.alias("rejected")).agg(
            F.count("*").alias("n_lines"), F.min("line_no.row_id").alias("first_row")
        )
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        counted.groupBy(*split)
        .agg(F.sum("n_lines").alias("n_lines"), F.min("first_row").alias("first_row"))
        .select(*split, (F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)) - F.col("first_row") + 1).alias("shift"))
    )
    return (
        counted.where("rejected is not null")
        .join(splits, split)
        .select("file_name", (F.col("rejected.row_id") + F.col("shift")).cast("int").alias("line_no"), "rejected.line", "rejected.reason")
    )


def read_trace_files(
    spark: SparkSession, paths: str | list[str], line_numbers: bool = False
) -> DataFrame:
    """Scan trace text files (a file, a folder or a glob; local, HDFS or object store).

    Returns ``file_name, line_no, line``. Without ``line_numbers`` this is a
    single pass and ``line_no`` is null. With them, line numbers come from
    each split's byte offset and the row order inside the split, so no file
    is read whole by one task. Spark may split files differently each time it
    plans a scan, so the lines are read once and written to scratch space with
    their split; counting and numbering both start from that copy.
    """
    raw = _split_lines(spark, paths)
    if not line_numbers:
        return raw.select("file_name", F.lit(None).cast("int").alias("line_no"), "line")
    copy = scratch_location(spark, "trace-lines")
    raw.write.parquet(copy)
    raw = spark.read.parquet(copy)
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("n_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "lines_before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0))
    )
    return raw.join(blocks, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("row_id") - F.col("first_row_id") + F.col("lines_before") + 1)
        .cast("int")
        .alias("line_no"),
        "line",
    )


def read_trace_lines(lines: DataFrame) -> DataFrame:
    """Every stored trace line, text unchanged: ``file_name, line_no, line``."""
    return lines.select("file_name", "line_no", "line")


def classify_trace_lines(lines: DataFrame) -> DataFrame:
    """Parse every line once and name its outcome.

    Output: ``file_name, line_no, line, node_id, event_type, start_time,
    end_time, start_s, end_s, reason``: times as written and in whole seconds.
    Reason is null for a kept line and otherwise the first of comment, blank,
    short, bad_id, bad_start, bad_end that applies.
    """
    # Split once per line: the generator keeps Catalyst from inlining the
    # split into every later predicate and projection.
    tokenized = lines.select(
        "file_name",
        "line_no",
        "line",
        F.explode(F.array(trace_tokens(F.col("line")))).alias("tokens"),
    )
    tok = F.col("tokens")
    node_id = parse_long(F.get(tok, 1))
    start_s = parse_seconds(F.get(tok, 3))
    end_s = parse_seconds(F.get(tok, 4))
    parsed = tokenized.select(
        "file_name",
        "line_no",
        "line",
        node_id.alias("node_id"),
        F.get(tok, 2).alias("event_type"),
        parse_double(F.get(tok, 3)).alias("start_time"),
        parse_double(F.get(tok, 4)).alias("end_time"),
        start_s.alias("start_s"),
        end_s.alias("end_s"),
        F.coalesce(F.get(tok, 4) != "", F.lit(False)).alias("has_end_token"),
    )
    reason = (
        F.when(is_comment(F.col("line")), REASON_COMMENT)
        .when(is_blank(F.col("line")), REASON_BLANK)
        .when(~F.col("has_end_token"), REASON_SHORT)
        .when(F.col("node_id").isNull(), REASON_BAD_ID)
        .when(F.col("start_s").isNull(), REASON_BAD_START)
        .when(F.col("end_s").isNull(), REASON_BAD_END)
    )
    return parsed.withColumn("reason", reason).drop("has_end_token")


def parse_trace(lines: DataFrame) -> DataFrame:
    """Lenient parse: one typed event per well-formed line, whatever its type."""
    return classify_trace_lines(lines).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def distinct_events(lines: DataFrame) -> DataFrame:
    """Each event of the lenient parse once, with the number of lines that carry it.

    Lines equal in machine, type and both times (fractions included) are one
    event, whichever files hold them: ``node_id, event_type, start_time,
    end_time, n_lines``.
    """
    kept = classify_trace_lines(lines).where(F.col("reason").isNull())
    return kept.groupBy("node_id", "event_type", "start_time", "end_time").agg(F.count("*").alias("n_lines"))


def write_events(events: DataFrame, path: str) -> None:
    """Write events as trace text under one ``#`` header line, replacing earlier output.

    Fields are separated by tabs and the index is always 0. Times keep their
    full value, so a later parse gives the same events.
    """
    header = events.sparkSession.range(0, 1, 1, 1).select(F.lit(TRACE_HEADER).alias("value"))
    text = F.concat_ws(
        "\t", F.lit("0"), F.col("node_id").cast("string"), "event_type",
        full_decimals(F.col("start_time"), 3), full_decimals(F.col("end_time"), 3),
    )
    header.union(events.select(text.alias("value"))).write.mode("overwrite").text(path)


def quarantine_trace_lines(lines: DataFrame) -> DataFrame:
    """Every line the lenient parse skips, with the first reason that applies."""
    return rejected_lines(classify_trace_lines(lines), F.col("reason"))


def write_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Write rejected lines as a Parquet quarantine table (replacing it); returns the table.

    The table is partitioned by reason, so each kind of damage can be read
    on its own.
    """
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)
    spark = rejected.sparkSession
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)


def _strict_failure(file_name: Column, line_no: Column, line: Column, reason: Column) -> Column:
    return F.raise_error(
        F.concat(
            F.lit("malformed active trace line ("),
            reason,
            F.lit(") at "),
            file_name,
            F.lit(":"),
            F.coalesce(line_no.cast("string"), F.lit("?")),
            F.lit(": "),
            line,
        )
    )


def parse_trace_strict(lines: DataFrame) -> DataFrame:
    """Strict parse: one event per active line; a malformed active line fails the job.

    Comment, blank and short lines, and lines whose type token is not exactly
    ``"1"``, are skipped unchecked. The check sits in the filter itself, so it
    runs on every active line even when later steps prune columns.
    """
    classified = classify_trace_lines(lines).where(
        (F.col("event_type") == ACTIVE_EVENT_TYPE)
        & (F.col("reason").isNull() | F.col("reason").isin(*MALFORMED_REASONS))
    )
    guard = F.when(
        F.col("reason").isNotNull(),
        _strict_failure(F.col("file_name"), F.col("line_no"), F.col("line"), F.col("reason")),
    ).otherwise(F.lit(True))
    return classified.where(guard).select(*EVENT_COLUMNS)


def validate_trace_files(lines: DataFrame) -> DataFrame:
    """Per file, line counts by parse outcome and whether a strict parse accepts it."""
    c = classify_trace_lines(lines)
    reason = F.col("reason")
    kept = reason.isNull()
    active = F.col("event_type") == ACTIVE_EVENT_TYPE
    malformed = reason.isin(*MALFORMED_REASONS)
    out = c.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(reason == REASON_COMMENT).alias("n_comment"),
        F.count_if(reason == REASON_BLANK).alias("n_blank"),
        F.count_if(reason == REASON_SHORT).alias("n_short"),
        F.count_if(kept & active).alias("n_active"),
        F.count_if(kept & ~F.coalesce(active, F.lit(False))).alias("n_inactive"),
        F.count_if(malformed).alias("n_malformed"),
        F.count_if(malformed & active).alias("n_malformed_active"),
    )
    return out.withColumn("strict_ok", F.col("n_malformed_active") == 0)


RESENT_MARK = ".resent-"


def resent_trace_files(lines: DataFrame) -> DataFrame:
    """Trace files whose lines repeat another file's lines exactly, with the file they repeat.

    Each file gets an order-independent fingerprint, the exact (decimal) sum
    of a 64-bit hash of (line number, text) over its lines, in one aggregation.
    Files with the same fingerprint and line count are copies; within each
    such group the file not marked ``.resent-`` (else the smallest name) is
    the original. Output: ``file_name, original_file, n_lines,
    n_active_lines``, the last being the active intervals the copy adds to
    the totals a second time.
    """
    classified = classify_trace_lines(lines)
    active = F.col("reason").isNull() & (F.col("event_type") == ACTIVE_EVENT_TYPE)
    per_file = classified.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(active).alias("n_active_lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("fingerprint"),
    )
    marked = F.col("file_name").contains(RESENT_MARK)
    originals = per_file.groupBy("fingerprint", "n_lines").agg(
        F.min_by("file_name", F.struct(marked, F.col("file_name"))).alias("original_file"),
        F.count("*").alias("copies"),
    ).where(F.col("copies") > 1)
    return (
        per_file.join(originals, ["fingerprint", "n_lines"])
        .where(F.col("file_name") != F.col("original_file"))
        .select("file_name", "original_file", "n_lines", "n_active_lines")
    )
