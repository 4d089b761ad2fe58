"""Dashboard jobs: views per source scope, explorer exports and skill-gap advice."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.expressions import exact_column
from vacantia.functions.salary import mid_salary
from vacantia.operators import advice, explorer, scopes
from vacantia.operators.enrichment import as_tagged_postings
from vacantia.operators.phrases import terms_of
from vacantia.operators.rows import require_columns
from vacantia.operators.skills import canonical_skills
from vacantia.session import run_concurrently
from vacantia.sources import schemas
from vacantia.sources.files import export_csv, read_input
from vacantia.sources.stored import StoredTable, create_empty_table, store
from vacantia.sources.tables import repartition_for_parallelism
from vacantia.sources.term_lists import read_term_lists

log = logging.getLogger(__name__)

VIEWS_FOLDER = "views"
EXPORTED_POSTINGS = "exported_postings"
SKILL_GAP_ADVICE = "skill_gap_advice"
PAGE_SIZE = 500


def _read_tagged_postings(spark: SparkSession, path: str) -> DataFrame:
    return as_tagged_postings(read_input(spark, path, schemas.POSTINGS, ordered=False))


def _read_report_as_view(spark: SparkSession, name: str, reports_dir: str) -> DataFrame:
    """Read a stored report in the view's schema, replicated to every scope. Returns no rows if it is missing."""
    empty_view = scopes.VIEWS[name].build(create_empty_table(spark, schemas.POSTINGS))
    report = StoredTable(spark, f"{reports_dir}/{name}").read(
        if_absent=empty_view.drop("scope").schema
    )
    return empty_view.unionByName(
        scopes.replicate_to_all_scopes(report), allowMissingColumns=True
    ).select(empty_view.columns)


def publish_views(
    spark: SparkSession, postings_path: str, reports_dir: str
) -> DataFrame:
    """Write the nine views for all scopes under ``reports_dir`` and return their union in a common schema.

    Each view scans its required columns once and is partitioned by scope. If a required column is
    missing from the postings, the view falls back to the stored report.
    """
    postings = _read_tagged_postings(spark, postings_path)

    def publish_view(name: str, view: scopes.View) -> DataFrame:
        missing = [column for column in view.needs if column not in postings.columns]
        if missing:
            log.warning(
                "the postings lack %s, so %s shows the stored report",
                ", ".join(missing),
                name,
            )
        df = (
            _read_report_as_view(spark, name, reports_dir)
            if missing
            else view.build(postings)
        )
        table = StoredTable(spark, f"{reports_dir}/{VIEWS_FOLDER}/{name}").replace(
            df, slice_by=F.col("scope")
        )
        return scopes.to_common_schema(name, table.read())

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(publish_view, *view) for view in scopes.VIEWS.items())
        ),
    )


def read_view(
    spark: SparkSession, reports_dir: str, name: str, scope: str
) -> DataFrame:
    """Read only the given scope's partition of a published view. An unknown scope defaults to all sources."""
    resolved_scope = scope if scope in scopes.SCOPES else scopes.ALL_SOURCES
    return (
        StoredTable(spark, f"{reports_dir}/{VIEWS_FOLDER}/{name}")
        .read([resolved_scope])
        .drop("scope")
    )


def export_matches(
    spark: SparkSession,
    postings_path: str,
    facets: Mapping[str, Sequence[str]],
    output_dir: str,
    phrase: str = "",
    scope: str = scopes.ALL_SOURCES,
    page_rows: int = PAGE_SIZE,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Export all postings that match the scope, facets and phrase as CSV, and return the first page.

    Both outputs contain the selected ``columns`` (all by default). The page also includes the totals.
    """
    postings = scopes.filter_by_scope(
        read_input(spark, postings_path, schemas.POSTINGS), scope
    )
    matches = explorer.filter_by_facets(postings, facets).withColumn(
        "salary_mid_lpa", mid_salary()
    )
    if phrase:
        matches = explorer.search(matches, phrase)
    require_columns(matches, columns, "the postings table")
    selected_columns = [exact_column(name) for name in columns or matches.columns]
    export_path = export_csv(
        matches.select(selected_columns), f"{output_dir}/{EXPORTED_POSTINGS}"
    )
    log.info("exported the matching postings to %s", export_path)
    page = explorer.first_page(matches, page_rows)
    return page.select(*selected_columns, *page.columns[len(matches.columns) :])


def build_learning_plans(
    candidates: DataFrame,
    postings: DataFrame,
    taxonomy: DataFrame,
    term_lists: DataFrame,
    max_skills: int,
) -> DataFrame:
    """Build a learning plan for each candidate, normalizing their free-text skills against the taxonomy."""
    require_columns(
        candidates, ("target_role", "current_skills"), "the candidates table"
    )
    profiles = canonical_skills(
        repartition_for_parallelism(candidates),
        taxonomy,
        terms_of(term_lists, "skill_fallback"),
    )
    return advice.learning_plans(
        profiles,
        advice.role_curricula(repartition_for_parallelism(postings), max_skills),
    )


def write_skill_gap_advice(
    spark: SparkSession,
    candidates_path: str,
    postings_path: str,
    skills_path: str,
    term_lists_path: str | None,
    output_dir: str,
    max_skills: int = advice.MAX_RECOMMENDED_SKILLS,
) -> DataFrame:
    """Write the top ``max_skills`` skills for each candidate's target role, with trend and priority."""
    plans = build_learning_plans(
        read_input(spark, candidates_path, schemas.CANDIDATES),
        _read_tagged_postings(spark, postings_path),
        read_input(spark, skills_path, schemas.SKILL_TAXONOMY),
        read_term_lists(spark, term_lists_path),
        max_skills,
    )
    return store(
        advice.skill_gap_recommendations(plans), f"{output_dir}/{SKILL_GAP_ADVICE}"
    )
