"""Quality rules judged per document and per host.

Each document is measured on its whole text. Hosts are then judged by the
share of their documents that break a rule. A host with few documents says
little, so its rate is shrunk towards the rate of all hosts with a beta prior
whose strength is fitted to the spread between hosts. A document stays when it
breaks no rule itself and its host is not rejected: one whose shrunk rate stands
out from that prior and is not low, or exceeds a fixed bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptimekit.llm.frames import broadcast_if_small, let, stored, unused_name
from uptimekit.session import reliable_checkpoint

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[ \t\n\x0B\f\r]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINE_PERCENT = 40
MAX_HOST_FAILURE_RATE = 0.5
MAX_HOST_DEVIATIONS = 2  # of the fitted prior above its mean
MIN_OUTLYING_RATE = 0.2  # below it, a host may stand out and stay
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def _covered(starts: Column) -> Column:
    """Words covered by windows at the ascending positions ``starts``."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda a, s: F.struct(
            (a["words"] + F.least(F.lit(REPEAT_WINDOW), s - a["last"])).alias("words"), s.alias("last")
        ),
        lambda a: a["words"],
    )


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs at two or more positions.

    Most texts repeat no window, which a distinct count shows; only the others
    are sorted to find the repeated positions.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    twice = lambda p: F.filter(
        p,
        lambda x, i: F.coalesce(F.get(p, i + 1)["hash"] == x["hash"], F.lit(False))
        | F.coalesce(F.get(p, i - 1)["hash"] == x["hash"], F.lit(False)),
    )
    starts = let(placed, lambda p: F.sort_array(F.transform(twice(p), lambda x: x["at"])))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_covered(starts))


def document_measures(docs: DataFrame, text_col: str = "text") -> Column:
    """Struct of the measures of one text; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    last = F.lit(REPEAT_WINDOW - 1)

    def measured(words: Column) -> Column:
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        windows = let(
            hashes,
            lambda h: F.transform(
                F.when(F.size(h) > last, F.slice(h, F.lit(1), F.size(h) - last)).otherwise(
                    F.array().cast("array<bigint>")
                ),
                lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, REPEAT_WINDOW)]),
            ),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(windows, _repeated_words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    return let(_words(text), measured)


def _base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def _rule_failed(m: Column) -> Column:
    """Breaks any rule: the base rule, too many symbols or too many repeated lines."""
    return (
        _base_failed(m)
        | (100 * m["n_symbols"] > MAX_SYMBOL_PERCENT * m["word_chars"])
        | (100 * m["n_dup_lines"] > MAX_DUPLICATE_LINE_PERCENT * m["n_lines"])
    )


def host_rates(measured: DataFrame, host: str, failed: Column) -> DataFrame:
    """Per host: documents, failures, the failure rate after shrinkage and the rate that stands out.

    The beta prior has the mean of the hosts' rates; its strength comes from
    their variance less what sampling alone explains. Where nothing remains of
    the variance, every host gets the mean and none stands out. Rows without a
    host are left out.
    """
    hosts = (
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    spread = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("n_docs")).alias("noise")
    )
    own = F.col("mean") * (1 - F.col("mean"))
    between = F.col("var") - own * F.col("noise")
    strength = F.when(between > 0, F.greatest(own / F.nullif(between, F.lit(0.0)) - 1, F.lit(0.0)))
    outlying = F.col("mean") + MAX_HOST_DEVIATIONS * F.sqrt(F.greatest(between, F.lit(0.0)))
    prior = spread.select("mean", strength.alias("strength"), outlying.alias("outlying_rate"))
    shrunk = (F.col("n_failed") + F.col("strength") * F.col("mean")) / (F.col("n_docs") + F.col("strength"))
    # The prior is a single row, so this join adds columns and no rows.
    return hosts.join(F.broadcast(prior)).select(
        "host", "n_docs", "n_failed", F.coalesce(shrunk, F.col("mean")).alias("failure_rate"), "outlying_rate"
    )


def _host_rejected(max_host_failure_rate: float) -> Column:
    stands_out = F.greatest(F.col("outlying_rate"), F.lit(MIN_OUTLYING_RATE))
    return F.col("failure_rate") > F.least(stands_out, F.lit(max_host_failure_rate))


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """One row per input row with its measures and verdict.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` describe the whole text; ``base_failed`` is the
    document's length and repetition rule; ``host_failure_rate`` is its host's
    shrunk rate; ``kept`` is false if the document breaks any rule or its host
    is rejected. A null or empty text has no
    words and fails. A null host gets no host verdict. Repeated rows are
    judged alike, and other columns of ``docs`` are ignored.
    """
    measured = reliable_checkpoint(
        docs.select(F.col(id_col), F.col(host_col).alias("host"), document_measures(docs, text_col).alias("m"))
    )
    rates = reliable_checkpoint(host_rates(measured, "host", _rule_failed(F.col("m")))).select(
        "host", F.col("failure_rate").alias("host_failure_rate"), _host_rejected(max_host_failure_rate).alias("rejected")
    )
    return measured.join(broadcast_if_small(rates), "host", "left").select(
        id_col,
        *(f"m.{name}" for name in MEASURES),
        _base_failed(F.col("m")).alias("base_failed"),
        (~_rule_failed(F.col("m")) & ~F.coalesce("rejected", F.lit(False))).alias("kept"),
        "host_failure_rate",
    )


def keep_good_documents(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with their columns unchanged."""
    name = unused_name(docs, "measures")
    bad_host = unused_name(docs, "rejected_host")
    measured = stored(docs.withColumn(name, document_measures(docs, text_col)), "measured-documents")
    rates = reliable_checkpoint(host_rates(measured, host_col, _rule_failed(F.col(name))))
    rejected = rates.where(_host_rejected(max_host_failure_rate)).select(F.col("host").alias(bad_host))
    passed = measured.where(~_rule_failed(F.col(name)))
    return passed.join(
        broadcast_if_small(rejected), F.col(host_col) == F.col(bad_host), "left_anti"
    ).select(*docs.columns)
