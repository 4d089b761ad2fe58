"""End-to-end pipeline and export jobs."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators.quality import profile_columns
from vacantia.plans import exports, market, refresh
from vacantia.queries.folder import feed_paths, taxonomy_paths
from vacantia.sources.scratch import scratch_path
from vacantia.sources.stored import store
from vacantia.sources.tables import read_repartitioned, table_path


def market_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch job on the raw postings and CSV uploads, and return the size of each output."""
    base_path = table_path(data_dir, "raw_postings")
    uploads_path = table_path(data_dir, "csv_uploads")
    return market.run_market_batch(
        spark,
        base_path,
        [uploads_path],
        taxonomy_paths(data_dir),
        scratch_path(spark, "market"),
    )


def refresh_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the feeds, select and analyse the working set, and return input and output row counts per stage."""
    base_path = table_path(data_dir, "raw_postings")
    output_dir = scratch_path(spark, "refresh")
    return refresh.refresh_all(
        spark, feed_paths(data_dir), base_path, taxonomy_paths(data_dir), output_dir
    )


def all_reports_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reports for the postings table, export them as CSV, and return the export's control totals."""
    reports_dir = scratch_path(spark, "reports")
    export_dir = scratch_path(spark, "export")
    postings = store(
        read_repartitioned(spark, data_dir, "postings"),
        f"{reports_dir}/{market.PROCESSED_POSTINGS}",
    )
    market.write_reports(postings, reports_dir)
    store(profile_columns(postings), f"{reports_dir}/{market.QUALITY_REPORT}")
    return exports.compute_export_totals(
        spark,
        reports_dir,
        export_dir,
        exports.export_reports(spark, reports_dir, export_dir),
    )
