"""Predefined queries over a data directory containing the tables in ``SCHEMAS``. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.chat import render_conversations
from vacantia.llm.decontamination import benchmark_overlap
from vacantia.llm.html_extraction import extract_main_text
from vacantia.llm.license_templates import FAMILY_NAMES, TEMPLATES
from vacantia.llm.licenses import scan_licenses
from vacantia.llm.line_dedup import dedup_lines
from vacantia.llm.packing import plan_batches
from vacantia.llm.quality import clean_lines
from vacantia.llm.simhash import near_duplicate_groups
from vacantia.llm.tokens import Tokenizer
from vacantia.llm.toxicity import train_toxicity_model
from vacantia.sources.tables import repartition_for_parallelism, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def length_bucket_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length bucket, padding, batch and slot for each document's sequences."""
    return plan_batches(_read_documents(spark, data_dir), Tokenizer(spark)).drop(
        "text_hash"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for the 20% of ids flagged ``held_out`` are excluded from training."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return model.score(docs).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return total and dropped line counts and a hash of the remaining text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, excluding boilerplate."""
    pages = repartition_for_parallelism(read_corpus_table(spark, data_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their response spans, excluding snapshots and duplicates of other conversations."""
    return render_conversations(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and hash the matching item ids."""
    overlap = benchmark_overlap(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, along with its text metrics and failed line counts."""
    results = clean_lines(_read_documents(spark, data_dir)).drop("text", "clean_text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document. The ``base`` columns and word positions cover only bare family names."""
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match["template_no"].isin(family_indices)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
