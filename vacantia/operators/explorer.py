"""Posting exploration: facet counts, phrase search, facet filters and the first page of results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.salary import mid_salary
from vacantia.functions.text import join_fields, trim
from vacantia.operators.ordering import arrival_key, take_ordered, top_per_group

FACETS = (
    "company",
    "job_title",
    "location",
    "employment_type",
    "experience_level",
    "source",
    "role_label",
)

# Only live postings have a source_query column.
SEARCHED_COLUMNS = (
    "job_title",
    "company",
    "job_description",
    "location",
    "source_query",
)


def facet_values(
    postings: DataFrame, facets: Sequence[str] = FACETS, limit: int | None = 50
) -> DataFrame:
    """Return each facet's most frequent values (all if ``limit`` is None) in one pass. Nulls are reported as N/A."""
    unpivoted = (
        postings.select(*facets)
        .unpivot([], list(facets), "facet", "facet_value")
        .fillna("N/A")
    )
    counts = unpivoted.groupBy("facet", "facet_value").agg(
        F.count("*").alias("postings")
    )
    return top_per_group(counts, ["facet"], [F.desc("postings"), "facet_value"], limit)


def search(
    postings: DataFrame, phrase: str, columns: Sequence[str] = SEARCHED_COLUMNS
) -> DataFrame:
    """Return postings whose concatenated ``columns`` contain ``phrase`` as a case-insensitive literal substring."""
    text = join_fields(*(name for name in columns if name in postings.columns))
    return postings.filter(F.lower(text).contains(F.lower(trim(F.lit(phrase)))))


def filter_by_facets(
    postings: DataFrame, selections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return postings that match a selected value in every facet column. Empty selections are ignored."""
    for column, values in selections.items():
        if values:
            postings = postings.filter(F.col(column).isin(*values))
    return postings


def first_page(matches: DataFrame, page_size: int) -> DataFrame:
    """Return the first ``page_size`` rows in arrival order, each with three aggregates over all matching postings."""
    totals = F.struct(
        F.count("*").alias("matching_postings"),
        F.count_distinct("company").alias("matching_companies"),
        F.avg(mid_salary()).alias("avg_salary_lpa"),
    )
    page = take_ordered(matches, arrival_key(matches), page_size)
    return (
        page.withColumn("_totals", matches.agg(totals).scalar())
        .select("*", "_totals.*")
        .drop("_totals")
    )
