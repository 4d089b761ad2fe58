"""Export the current reports as plain CSV at fixed paths, for tools that cannot read versioned tables."""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from vacantia.plans.market import MODEL_METRICS, OUTPUTS, QUALITY_REPORT
from vacantia.session import run_concurrently
from vacantia.sources.files import CSV_OPTIONS, input_exists, replace_csv
from vacantia.sources.filesystem import Location
from vacantia.sources.stored import StoredTable, VersionedOutput

log = logging.getLogger(__name__)

REPORTS = (*OUTPUTS, QUALITY_REPORT)

# Sums of row numbers or free-text lengths are not meaningful control totals.
_CONTROL_TOTAL_EXCLUDED_COLUMNS = ("row_no", "business_question", "interpretation")


def export_reports(spark: SparkSession, reports_dir: str, export_dir: str) -> list[str]:
    """Export each stored report as CSV to ``export_dir/NAME`` and copy the model metrics JSON to ``export_dir``.

    Overwrites any previous export without recomputing the reports. Missing reports are skipped and logged
    in a warning. Returns the names of the exported reports.
    """
    available = [
        name for name in REPORTS if input_exists(spark, f"{reports_dir}/{name}")
    ]
    if missing := [name for name in REPORTS if name not in available]:
        log.warning("skipping reports that are not stored: %s", ", ".join(missing))

    def export_report(name: str) -> None:
        replace_csv(
            StoredTable(spark, f"{reports_dir}/{name}").read(), f"{export_dir}/{name}"
        )

    run_concurrently(spark, *(partial(export_report, name) for name in available))
    if metrics_dir := VersionedOutput(
        spark, f"{reports_dir}/{MODEL_METRICS}"
    ).current():
        file_name = f"{MODEL_METRICS}.json"
        (Location(spark, export_dir) / file_name).overwrite(
            (metrics_dir / file_name).read_bytes()
        )
    return available


def _control_totals(field: StructField) -> Column:
    value = F.nullif(F.col(field.name), F.lit(""))
    total = F.lit(None).cast("long")
    if (
        isinstance(field.dataType, IntegralType | StringType)
        and field.name not in _CONTROL_TOTAL_EXCLUDED_COLUMNS
    ):
        total = F.zeroifnull(
            F.sum(
                F.length(value)
                if isinstance(field.dataType, StringType)
                else value.cast("long")
            )
        )
    aggregates = (
        F.count("*").alias("row_count"),
        F.count(value).alias("filled"),
        total.alias("total"),
    )
    return F.struct(F.lit(field.name).alias("column_name"), *aggregates)


def compute_export_totals(
    spark: SparkSession, reports_dir: str, export_dir: str, report_names: list[str]
) -> DataFrame:
    """Read back the exported reports and compute control totals for downstream load reconciliation.

    Returns one row per report and column, with ``row_count``, the number of non-empty values (``filled``)
    and ``total``, the sum of an integer column's values or a string column's lengths.
    """

    def compute_report_totals(name: str) -> DataFrame:
        schema = StoredTable(spark, f"{reports_dir}/{name}").read().schema
        string_schema = ", ".join(f"`{field.name}` string" for field in schema)
        reader = spark.read.options(
            **CSV_OPTIONS, enforceSchema=False, pathGlobFilter="rows-*.csv"
        )
        exported = reader.schema(string_schema).csv(f"{export_dir}/{name}")
        column_totals = exported.agg(
            F.array(*map(_control_totals, schema)).alias("columns")
        )
        return column_totals.select(
            F.lit(name).alias("report_name"), F.inline("columns")
        )

    return reduce(DataFrame.union, map(compute_report_totals, report_names))
