"""The main batch job: build the processed table, all reports and both models from posting files and taxonomies."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacantia.operators import cleaning, forecasts, reports, statistics, trends, uploads
from vacantia.operators.enrichment import Taxonomies, as_tagged_postings, enrich
from vacantia.operators.phrases import stop_words_of
from vacantia.operators.quality import profile_columns
from vacantia.operators.similarity import role_similarity
from vacantia.operators.summaries import Summaries, summarize
from vacantia.plans.feeds import REJECTED_RECORDS, read_existing
from vacantia.plans.modelling import train_both
from vacantia.session import run_concurrently
from vacantia.sources import schemas
from vacantia.sources.files import read_input
from vacantia.sources.scratch import materialize, scratch_scope
from vacantia.sources.stored import StoredTable, VersionedOutput, store
from vacantia.sources.tables import repartition_for_parallelism
from vacantia.sources.term_lists import read_term_lists

log = logging.getLogger(__name__)

PROCESSED_POSTINGS = "processed_job_postings"
QUALITY_REPORT = "data_quality_report"
MODELS, MODEL_METRICS = "models", "model_metrics"

# Reports built from the processed postings or their shared summaries, ordered slowest first.
POSTING_REPORTS: dict[str, Callable[[DataFrame, Summaries], DataFrame]] = {
    "statistical_tests_report": statistics.tests_report,
    "role_skill_similarity": lambda _, summaries: role_similarity(summaries.mentions),
    "skill_fact_table": lambda postings, _: reports.skill_facts(postings),
    "role_demand": lambda _, summaries: reports.role_demand(summaries.roles),
    "location_demand": lambda postings, _: reports.location_demand(postings),
    "top_companies": lambda postings, _: reports.top_companies(postings),
    "salary_by_role_experience": lambda _, summaries: reports.salary_by_role_experience(
        summaries.roles
    ),
    "monthly_role_demand": lambda _, summaries: reports.monthly_role_demand(
        summaries.roles
    ),
    "source_mix": lambda postings, _: reports.source_mix(postings),
    "top_skills": lambda postings, _: reports.top_skills(postings),
    "skills_by_role": lambda _, summaries: reports.skills_by_role(summaries.mentions),
    "skills_by_location": lambda postings, _: reports.skills_by_location(postings),
}
TREND_REPORTS = (
    "monthly_skill_demand",
    "skill_monthly_panel",
    "skill_trends",
    "skill_forecasts",
)
OUTPUTS = (PROCESSED_POSTINGS, *POSTING_REPORTS, *TREND_REPORTS)


@dataclass(frozen=True)
class TaxonomyPaths:
    """Paths to the two taxonomies (CSV or Parquet) and to optional term lists that override the built-in ones."""

    skills: str
    occupations: str
    term_lists: str | None = None

    def read(self, spark: SparkSession) -> Taxonomies:
        """Read the taxonomies and term lists. Raises a JobError if one is missing or lacks a required column."""
        return Taxonomies(
            read_input(spark, self.skills, schemas.SKILL_TAXONOMY),
            read_input(spark, self.occupations, schemas.OCCUPATION_TAXONOMY),
            stop_words_of(read_term_lists(spark, self.term_lists)),
        )


def _external_to_postings(external_df: DataFrame) -> DataFrame:
    """Convert an external input to postings, parsing it first if it is a table of landed CSV files."""
    if "csv_text" not in external_df.columns:
        return repartition_for_parallelism(external_df)
    records = materialize(
        uploads.read_records(repartition_for_parallelism(external_df))
    )
    rejection_counts = uploads.count_rejections(records)
    if rejection_counts:
        log.warning("leaving out uploaded files and records: %s", rejection_counts)
    return uploads.filter_valid_records(records)


def clean_sources(
    spark: SparkSession, base_path: str, external_paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Union and clean the postings from all sources. ``row_no`` is a row's position in the raw union."""
    rejects_dir = f"{output_dir}/{REJECTED_RECORDS}"
    base_df = repartition_for_parallelism(
        read_input(
            spark, base_path, schemas.RAW_POSTINGS, rejects_path=f"{rejects_dir}/base"
        )
    )
    external_dfs = read_existing(
        spark, external_paths, schemas.RAW_POSTINGS, f"{rejects_dir}/external"
    )
    return cleaning.clean_postings(
        cleaning.union_sources(
            base_df, [_external_to_postings(df) for df in external_dfs]
        )
    )


def write_processed(
    cleaned: DataFrame, taxonomies: Taxonomies, output_dir: str
) -> DataFrame:
    """Enrich and write the cleaned postings, and return the table read back from storage."""
    return store(
        enrich(cleaned, taxonomies).drop("skills"), f"{output_dir}/{PROCESSED_POSTINGS}"
    )


def _write_trend_reports(postings: DataFrame, periods: int, output_dir: str) -> None:
    demand_path, *paths = (f"{output_dir}/{name}" for name in TREND_REPORTS)
    series = materialize(
        trends.build_monthly_series(
            store(reports.monthly_skill_demand(postings), demand_path)
        )
    )
    derived_reports = (
        trends.build_monthly_panel(series),
        trends.skill_trends(series),
        forecasts.forecast_demand(series, periods),
    )
    for report, path in zip(derived_reports, paths, strict=True):
        store(report, path)


@scratch_scope()
def write_reports(
    postings: DataFrame,
    output_dir: str,
    forecast_periods: int = forecasts.FORECAST_MONTHS,
) -> None:
    """Write all reports, trends, forecasts and statistics for tagged postings. None of them reads the ad text."""
    summaries = summarize(postings)

    def write_report(name: str) -> None:
        store(POSTING_REPORTS[name](postings, summaries), f"{output_dir}/{name}")

    run_concurrently(
        postings.sparkSession,
        partial(_write_trend_reports, postings, forecast_periods, output_dir),
        *(partial(write_report, name) for name in POSTING_REPORTS),
    )


def _write_models(
    postings: DataFrame, stop_words: Sequence[str], output_dir: str
) -> None:
    metrics = train_both(postings, stop_words, f"{output_dir}/{MODELS}")
    metrics_output = VersionedOutput(
        postings.sparkSession, f"{output_dir}/{MODEL_METRICS}"
    )
    metrics_output.publish(
        lambda version_dir: (version_dir / f"{MODEL_METRICS}.json").write_json(metrics)
    )


def read_outputs(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read a run's outputs, keyed by name. A missing output is returned as a DataFrame with no rows or columns."""
    return {
        name: StoredTable(spark, f"{output_dir}/{name}").read(if_absent=StructType())
        for name in OUTPUTS
    }


def summarize_output_sizes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per output with its ``row_count`` and the ``total`` of its mentions or postings column."""

    def summarize_output(name: str, table: DataFrame) -> DataFrame:
        count_column = next(
            (
                F.col(column)
                for column in ("mentions", "postings")
                if column in table.columns
            ),
            F.lit(None),
        )
        total = F.sum(count_column.cast("long")).alias("total")
        return table.agg(
            F.lit(name).alias("output_name"), F.count("*").alias("row_count"), total
        )

    return reduce(
        DataFrame.union,
        starmap(summarize_output, read_outputs(spark, output_dir).items()),
    )


@scratch_scope()
def run_market_batch(
    spark: SparkSession,
    base_path: str,
    external_paths: Sequence[str],
    taxonomy_paths: TaxonomyPaths,
    output_dir: str,
    forecast_periods: int = forecasts.FORECAST_MONTHS,
) -> DataFrame:
    """Clean and enrich the postings, write every report, train both models, and return ``summarize_output_sizes``.

    Text is processed once, into the processed table. Downstream steps run concurrently and read only the
    columns they need from it. Each output is replaced atomically, so an interrupted job is safe to rerun.
    """
    taxonomies = taxonomy_paths.read(spark)
    with scratch_scope():
        cleaned = clean_sources(spark, base_path, external_paths, output_dir)
        postings = as_tagged_postings(write_processed(cleaned, taxonomies, output_dir))
    run_concurrently(
        spark,
        lambda: _write_models(postings, taxonomies.stop_words, output_dir),
        lambda: write_reports(postings, output_dir, forecast_periods),
        lambda: store(
            profile_columns(postings.to(cleaned.schema.toNullable())),
            f"{output_dir}/{QUALITY_REPORT}",
        ),
    )
    log.info(
        "wrote %d outputs, the quality report and the models to %s",
        len(OUTPUTS),
        output_dir,
    )
    return summarize_output_sizes(spark, output_dir)
