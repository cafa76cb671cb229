"""The operators of this package applied to whole corpus tables.

Each function takes a session and the folder of the tables and returns a
digest per row: counts, spans and checksums of what the operator produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.llm import (
    chat,
    collocations,
    decontaminate,
    filter_audit,
    licenses,
    near_dedup,
    packing,
    quality,
    quality_model,
    secret_scan,
    token_files,
    url_rules,
    warc,
)
from rosterlink.llm.tables import read_table, stored
from rosterlink.llm.tokens import default_tokenizer
from rosterlink.session import work_dir


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents")
    return quality.judge(docs, keep=("doc_id", "lang", "source")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_marks",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    found = near_dedup.near_duplicates(read_table(spark, folder, "documents"), k=3, percent=85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from token files."""
    path = f"{work_dir(spark, 'token_files')}/tokens"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, default_tokenizer())
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = packing.pack(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """The places of secrets in every document, with counts and a checksum of those found by pattern."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"), secret_scan.default_ranks())
    by_pattern = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(by_pattern), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, too, and in which."""
    found = decontaminate.benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    names = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the WARC archives of all pages hold about each page."""
    path = work_dir(spark, "warc")
    archives = stored(warc.write_archives(read_table(spark, folder, "pages"), path), "archives")
    return warc.read_archives(archives, path, with_payload=False).select(
        F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


URL_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.license_notices(read_table(spark, folder, "documents")).select(
        "row.doc_id", "n_words", F.col("n_exact").alias("n_base"), "first_word", "last_word",
        F.array_join("exact_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Counts and checksums of every conversation, read back from its training windows."""
    read = chat.read_back(chat.windows(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each of the 120 orders in which they can run, by language."""
    flagged = filter_audit.flagged_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_audit.interactions(flagged, "ABCDE")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to four words in each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document; a third of the labels is held out for testing."""
    docs = read_table(spark, folder, "documents")
    model = quality_model.learn_quality(docs, read_table(spark, folder, "labels"))
    return quality_model.with_scores(docs, model).select(
        "doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
