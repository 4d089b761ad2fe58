"""Source scopes (overlapping subsets of postings selectable in the dashboard) and their views."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.labels import normalize_source
from vacantia.functions.salary import mid_salary
from vacantia.operators import reports

ALL_SOURCES = "all"
REAL_SOURCES = "real"
SINGLE_SOURCES = ("market_dump", "live_api", "synthetic_sample")
SCOPES = (ALL_SOURCES, REAL_SOURCES, *SINGLE_SOURCES)
_NON_REAL_SOURCES = ("synthetic_sample", "unknown")


def _scopes_of(family: Column) -> Column:
    """Return an array of the scopes that include a source family, with nulls for scopes that do not apply."""
    return F.array(
        F.lit(ALL_SOURCES),
        F.when(~family.isin(*_NON_REAL_SOURCES), REAL_SOURCES),
        F.when(family.isin(*SINGLE_SOURCES), family),
    )


def filter_by_scope(postings: DataFrame, scope: str) -> DataFrame:
    """Filter postings to one scope. An unknown scope falls back to all sources."""
    if scope == ALL_SOURCES or scope not in SCOPES:
        return postings
    return explode_by_scope(postings).filter(F.col("scope") == scope).drop("scope")


def replicate_to_all_scopes(df: DataFrame) -> DataFrame:
    """Replicate each row across all five scopes."""
    return df.select(F.explode(F.lit(list(SCOPES))).alias("scope"), "*")


def explode_by_scope(postings: DataFrame) -> DataFrame:
    """Return one row per posting and matching ``scope``, so that all scopes can be aggregated in one pass.

    If there is no source column, postings cannot be classified and are assigned to every scope.
    """
    if "source" not in postings.columns:
        return replicate_to_all_scopes(postings)
    classified = postings.withColumn("_family", normalize_source("source"))
    scoped = classified.withColumn("scope", F.explode(_scopes_of(F.col("_family"))))
    return scoped.filter(F.col("scope").isNotNull()).drop("_family")


def scope_overview(postings: DataFrame) -> DataFrame:
    """Return summary metrics for every scope, including empty scopes."""
    scoped = explode_by_scope(postings)
    metrics = scoped.groupBy("scope").agg(
        F.count("*").alias("postings"),
        F.count_distinct("role_label").alias("roles"),
        F.count_distinct("location").alias("locations"),
        F.count_distinct("company").alias("companies"),
        F.avg(mid_salary()).alias("avg_salary_lpa"),
    )
    all_scopes = replicate_to_all_scopes(
        postings.sparkSession.range(0, 1, 1, 1)
    ).select("scope")
    return all_scopes.join(metrics, "scope", "left").fillna(
        0, ["postings", "roles", "locations", "companies"]
    )


@dataclass(frozen=True)
class View:
    """A dashboard view: its required columns and a per-scope builder that applies no row limit or rounding.

    ``keys``, ``count``, ``variety`` and ``salary`` map its columns to the schema shared by all views.
    """

    needs: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    count: str = "postings"
    variety: str | None = None
    salary: str | None = None


def _additive_view_builder(
    report: Callable[..., DataFrame], *by: str
) -> Callable[[DataFrame], DataFrame]:
    """Create a builder for additive counts. It pre-aggregates by source so only totals are replicated per scope."""

    def build(postings: DataFrame) -> DataFrame:
        source_columns = ["source"] if "source" in postings.columns else []
        counts = report(postings, *source_columns, *by)
        *keys, count_col = counts.drop("source").columns
        return (
            explode_by_scope(counts)
            .groupBy("scope", *keys)
            .agg(F.sum(count_col).alias(count_col))
        )

    return build


def _role_counts(postings: DataFrame, *by: str) -> DataFrame:
    return postings.groupBy(*by, "role_label").agg(F.count("*").alias("postings"))


def _skill_view(*by: str) -> View:
    return View(
        (*by, "skill_tags"),
        _additive_view_builder(reports.mention_counts, *by),
        (*by, "skill"),
        "mentions",
    )


def _salary_view(postings: DataFrame) -> DataFrame:
    with_salary = postings.filter(mid_salary().isNotNull())
    return reports.salary_by_role_experience(
        explode_by_scope(with_salary), "scope", decimals=None
    )


_SALARY_COLUMNS = ("salary_min_lpa", "salary_max_lpa")
VIEWS = {
    "skills_by_location": _skill_view("location"),
    "skills_by_role": _skill_view("role_label"),
    "top_skills": _skill_view(),
    "location_demand": View(
        needs=("location", "company", *_SALARY_COLUMNS),
        build=lambda postings: reports.location_demand(
            explode_by_scope(postings), "scope", decimals=None
        ),
        keys=("location",),
        variety="companies",
        salary="avg_salary_lpa",
    ),
    "source_mix": View(
        needs=("source", "company", "location", *_SALARY_COLUMNS),
        build=lambda postings: reports.source_mix(
            explode_by_scope(postings), "scope", decimals=None
        ),
        keys=("source",),
        variety="companies",
        salary="avg_salary_lpa",
    ),
    "top_companies": View(
        needs=("company", "role_label"),
        build=lambda postings: reports.company_demand(
            explode_by_scope(postings), "scope"
        ),
        keys=("company",),
        variety="role_variety",
    ),
    "salary_by_role_experience": View(
        needs=("role_label", "experience_level", *_SALARY_COLUMNS),
        build=_salary_view,
        keys=("role_label", "experience_level"),
        salary="avg_mid_lpa",
    ),
    "monthly_role_demand": View(
        needs=("posted_date", "role_label"),
        build=_additive_view_builder(reports.monthly_role_demand),
        keys=("month", "role_label"),
    ),
    "role_demand": View(
        ("role_label",), _additive_view_builder(_role_counts), ("role_label",)
    ),
}


def to_common_schema(view_name: str, df: DataFrame) -> DataFrame:
    """Project a view onto the schema shared by all views, filling absent columns with null."""
    view = VIEWS[view_name]
    first_key, second_key = (*view.keys, None)[:2]

    def project_column(source_col: str | None, data_type: str, alias: str) -> Column:
        return (
            (F.col(source_col) if source_col else F.lit(None))
            .cast(data_type)
            .alias(alias)
        )

    return df.select(
        "scope",
        F.lit(view_name).alias("view_name"),
        project_column(first_key, "string", "key_1"),
        project_column(second_key, "string", "key_2"),
        project_column(view.count, "long", "n"),
        project_column(view.variety, "long", "variety"),
        project_column(view.salary, "double", "avg_salary_lpa"),
    )
