"""Named corpus queries: each reads the tables of a folder and runs one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptimekit.llm import (
    decontamination,
    licence_scan,
    main_text,
    near_duplicates,
    ngram_model,
    packing,
    quality_rules,
    repeated_passages,
    secret_scan,
    source_divergence,
    token_counts,
    warc,
)
from uptimekit.session import scratch_location
from uptimekit.sources.tables import load_table


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words inside benchmark passages and a digest of the items found."""
    found = decontamination.find_leaks(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, text measures, the base rule and the verdict with its host's record."""
    return quality_rules.judge_documents(load_table(spark, folder, "documents"))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, counted within the whole text."""
    return token_counts.count_section_tokens(load_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences, with a checksum of their ids."""
    pieces = packing.pack_documents(load_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back by index, and describe each record."""
    location = scratch_location(spark, "warc")
    index = warc.write_archives(load_table(spark, folder, "pages"), location)
    return warc.read_records(index, location).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = load_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages, out_col="text").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.scan_documents(load_table(spark, folder, "documents"))

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def places(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(places(of("assign", "access", "hex")), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it stands for it."""
    return near_duplicates.group_near_duplicates(load_table(spark, folder, "documents"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from every document, with a digest of the bytes that stay."""
    rest = repeated_passages.remove_repeated_passages(load_table(spark, folder, "documents"))
    return rest.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under the n-grams of the rest of the corpus."""
    return ngram_model.score_documents(load_table(spark, folder, "documents"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or states, and how fully it states one."""
    found = licence_scan.scan_licences(load_table(spark, folder, "documents"))
    named, stated = F.col("phrases.label"), F.filter("statements", lambda s: s["found"])["label"]
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        listed(named).alias("base_labels"),
        listed(F.concat(named, stated)).alias("labels"),
        F.coalesce(F.array_max("statements.share"), F.lit(0.0)).alias("score"),
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the words typical of each source."""
    return source_divergence.source_divergences(load_table(spark, folder, "documents"))
