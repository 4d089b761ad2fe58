"""Jobs that normalize the external feeds, combine them and sample a working set.

Each job writes to its output directory, overwrites the previous run's table, and returns the table
read back from storage along with a summary, which it also logs.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.errors import MissingInputError, NoUsableRowsError
from vacantia.functions.salary import mid_salary
from vacantia.operators import live_feed, merging, static_feeds, uploads
from vacantia.operators.explorer import facet_values
from vacantia.operators.phrases import terms_of
from vacantia.session import run_concurrently
from vacantia.sources import schemas
from vacantia.sources.files import input_exists, read_input, read_pages, read_uploads
from vacantia.sources.scratch import materialize, scratch_scope
from vacantia.sources.stored import store
from vacantia.sources.tables import repartition_for_parallelism
from vacantia.sources.term_lists import read_term_lists

log = logging.getLogger(__name__)

# Directory names of the output tables.
LIVE_POSTINGS = "live_postings"
UNREADABLE_PAGES = "unreadable_pages"
BOARD_POSTINGS = "board_postings"
DUMP_POSTINGS = "dump_postings"
RELEVANT_DUMP_ROWS = "relevant_dump_rows"
UPLOADED_POSTINGS = "uploaded_postings"
REJECTED_UPLOADS = "rejected_uploads"
EXTERNAL_POSTINGS = "external_postings"
WORKING_SET = "working_set"
REJECTED_RECORDS = "rejected_records"

# Summaries list only the most frequent values of these free-text columns, and every value of the others.
_FREE_TEXT_COLUMNS = ("job_title", "location")
_MAX_FREE_TEXT_VALUES = 20


@dataclass(frozen=True)
class PublishedTable:
    """A written output table. ``summary`` holds row counts by value for selected columns."""

    path: str
    table: DataFrame
    summary: dict[str, dict[str, int]]


def _publish(df: DataFrame, path: str, *summary_columns: str) -> PublishedTable:
    """Write the table and count its rows by ``salary`` (stated or missing) and by each of ``summary_columns``."""
    table = store(df, path)
    salary_status = F.when(mid_salary().isNull(), "missing").otherwise("stated")
    summary: dict[str, dict[str, int]] = {
        name: {} for name in ("salary", *summary_columns)
    }
    categorical_columns = [name for name in summary if name not in _FREE_TEXT_COLUMNS]
    value_counts = facet_values(
        table.withColumn("salary", salary_status), categorical_columns, limit=None
    )
    if free_text_columns := [name for name in summary if name in _FREE_TEXT_COLUMNS]:
        value_counts = value_counts.union(
            facet_values(table, free_text_columns, _MAX_FREE_TEXT_VALUES)
        )
    for row in sorted(value_counts.collect(), key=lambda row: row.rank_no):
        summary[row.facet][row.facet_value] = row.postings
    log.info("wrote %s: %s", path, summary)
    return PublishedTable(path, table, summary)


def _keywords(
    spark: SparkSession, term_lists_path: str | None, list_name: str
) -> DataFrame:
    return terms_of(read_term_lists(spark, term_lists_path), list_name)


@scratch_scope()
def ingest_live_feed(
    spark: SparkSession, pages_path: str, output_dir: str
) -> PublishedTable:
    """Parse landed search pages into deduplicated live postings. Unreadable pages are quarantined."""
    pages = materialize(
        live_feed.parse_pages(
            repartition_for_parallelism(read_pages(spark, pages_path))
        ).drop("payload")
    )
    postings = merging.without_stored_repeats(
        live_feed.normalize_ads(live_feed.flatten_pages(pages))
    )
    published, _ = run_concurrently(
        spark,
        lambda: _publish(
            postings,
            f"{output_dir}/{LIVE_POSTINGS}",
            "salary_source",
            "experience_source",
        ),
        lambda: store(
            live_feed.unreadable_pages(pages), f"{output_dir}/{UNREADABLE_PAGES}"
        ),
    )
    return published


def normalize_board_export(
    spark: SparkSession, export_path: str, as_of: date, output_dir: str
) -> PublishedTable:
    """Normalize a job board export into postings. ``as_of`` is the export's snapshot date."""
    export = read_input(
        spark, export_path, rejects_path=f"{output_dir}/{REJECTED_RECORDS}/board"
    )
    postings = static_feeds.normalize_board_feed(
        repartition_for_parallelism(export), as_of
    )
    return _publish(postings, f"{output_dir}/{BOARD_POSTINGS}")


@scratch_scope()
def normalize_market_dump(
    spark: SparkSession,
    dump_path: str,
    term_lists_path: str | None,
    as_of: date,
    output_dir: str,
) -> PublishedTable:
    """Write the relevant raw rows of a full market dump taken on ``as_of``, and their normalized postings.

    Raises NoUsableRowsError if no row is relevant, leaving the previous run's postings in place.
    """
    dump = read_input(
        spark, dump_path, rejects_path=f"{output_dir}/{REJECTED_RECORDS}/dump"
    )
    dump = static_feeds.align_dump_columns(repartition_for_parallelism(dump))
    relevant_rows = static_feeds.filter_relevant_ads(
        dump, _keywords(spark, term_lists_path, "dump_relevance")
    )
    relevant_rows = store(relevant_rows, f"{output_dir}/{RELEVANT_DUMP_ROWS}")
    if relevant_rows.isEmpty():
        raise NoUsableRowsError(
            f"no row of {dump_path} mentions a term of the list dump_relevance"
        )
    postings = merging.without_stored_repeats(
        static_feeds.normalize_dump_rows(relevant_rows, as_of)
    )
    return _publish(
        postings,
        f"{output_dir}/{DUMP_POSTINGS}",
        "experience_level",
        "job_title",
        "location",
    )


@scratch_scope()
def load_uploads(
    spark: SparkSession, uploads_path: str, output_dir: str
) -> PublishedTable:
    """Load landed CSV files into one table of string columns. Rejected files and overlong records are quarantined."""
    records = materialize(
        uploads.read_records(
            repartition_for_parallelism(read_uploads(spark, uploads_path))
        )
    )
    path = f"{output_dir}/{UPLOADED_POSTINGS}"
    table, _, rejection_counts = run_concurrently(
        spark,
        lambda: store(uploads.filter_valid_records(records), path),
        lambda: store(
            uploads.rejected_records(records), f"{output_dir}/{REJECTED_UPLOADS}"
        ),
        lambda: uploads.count_rejections(records),
    )
    log.info("wrote %s and set aside: %s", path, rejection_counts)
    return PublishedTable(path, table, {"rejected": rejection_counts})


def read_existing(
    spark: SparkSession, paths: Sequence[str], schema: str, rejects_dir: str
) -> list[DataFrame]:
    """Read the inputs in order, skipping missing paths with a warning. Overlong CSV records are quarantined."""
    tables = []
    for input_no, path in enumerate(paths, 1):
        if input_exists(spark, path):
            tables.append(
                read_input(
                    spark, path, schema, rejects_path=f"{rejects_dir}/{input_no}"
                )
            )
        else:
            log.warning("skipping %s, which does not exist", path)
    return tables


def combine_sources(
    spark: SparkSession, source_paths: Sequence[str], output_dir: str
) -> PublishedTable:
    """Union the normalized tables, given in order of precedence, and deduplicate by job ID."""
    feeds = read_existing(
        spark,
        source_paths,
        schemas.POSTINGS,
        f"{output_dir}/{REJECTED_RECORDS}/combined",
    )
    if not feeds:
        raise MissingInputError(
            f"none of the sources exists: {', '.join(map(str, source_paths))}"
        )
    return _publish(
        merging.combine_feeds(feeds), f"{output_dir}/{EXTERNAL_POSTINGS}", "source"
    )


def sample_working_set(
    spark: SparkSession,
    postings_path: str,
    term_lists_path: str | None,
    output_dir: str,
    static_rows: int = merging.WORKING_SET_ROWS,
    description_length: int = merging.WORKING_SET_DESCRIPTION_CHARS,
    seed: int = merging.WORKING_SET_SEED,
) -> PublishedTable:
    """Write all live ads plus a sample of relevant static ads, keeping every column."""
    keywords = _keywords(spark, term_lists_path, "sample_relevance")
    postings = repartition_for_parallelism(
        read_input(spark, postings_path, schemas.POSTINGS)
    )
    sample = merging.working_set(
        postings, keywords, static_rows, description_length, seed
    )
    return _publish(sample, f"{output_dir}/{WORKING_SET}", "source")
