"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_tuples
from vacantia.operators import cleaning, explorer, merging, quality, reports, scopes
from vacantia.operators.enrichment import enrich
from vacantia.operators.live_feed import flatten_pages, normalize_ads
from vacantia.queries import dashboard, enrichment, feeds
from vacantia.queries import reports as report_queries
from vacantia.queries.folder import load_taxonomies
from vacantia.sources.tables import read_table
from vacantia.streaming.base import build_key_range_filter

ROWS = 60_000


def plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def measure_shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Execute the query and return the partition sizes in bytes for each shuffle."""

    def collect_shuffle_sizes(node) -> list[list[int]]:
        node_sizes = (
            [list(node.mapStats().get().bytesByPartitionId())]
            if node.nodeName() == "ShuffleQueryStage"
            else []
        )
        if node.nodeName().endswith("QueryStage"):
            return node_sizes + collect_shuffle_sizes(node.plan())
        children = node.children()
        return [
            sizes
            for i in range(children.size())
            for sizes in collect_shuffle_sizes(children.apply(i))
        ]

    df.toArrow()
    return collect_shuffle_sizes(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture
def lopsided(spark, configure) -> DataFrame:
    """Return skewed postings: a third duplicate one ad, sharing its ID, company, location, source, role and skill."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_value = F.when(
        F.col("id") % 3 == 0, "the very same text in every copy"
    ).otherwise(F.md5(F.hex("id")))
    string_columns = ("job_id", "job_description", "skill_tags", *explorer.FACETS)
    return spark.range(0, ROWS, 1, 4).select(
        F.xxhash64("id").alias("row_no"),
        F.timestamp_seconds("id").alias("posted_date"),
        *(F.sqrt("id").alias(name) for name in ("salary_min_lpa", "salary_max_lpa")),
        *(skewed_value.alias(name) for name in string_columns),
    )


@pytest.mark.parametrize(
    "operator",
    [
        reports.location_demand,
        reports.source_mix,
        reports.top_companies,
        reports.skills_by_location,
        reports.monthly_skill_demand,
        scopes.scope_overview,
        quality.profile_columns,
        explorer.facet_values,
        merging.without_repeats,
        merging.without_stored_repeats,
        cleaning.distinct_ads,
        cleaning.judge_copies,
    ],
)
def test_hot_key_does_not_skew_shuffle_partitions(lopsided, operator):
    large_shuffles = [
        sizes
        for sizes in measure_shuffle_sizes(operator(lopsided))
        if sum(sizes) > 4 * ROWS
    ]
    assert large_shuffles
    assert all(max(sizes) < 2 * sum(sizes) / len(sizes) for sizes in large_shuffles)


def test_counts_all_duplicates_of_hot_key(lopsided):
    status_counts_df = (
        cleaning.judge_copies(lopsided).groupBy("verdict", "copies").count()
    )
    hot_key_count = ROWS // 3
    assert collect_sorted_tuples(status_counts_df) == [
        ("duplicate", hot_key_count, hot_key_count - 1),
        ("kept", 1, ROWS - hot_key_count),
        ("kept", hot_key_count, 1),
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (report_queries.skills_by_role, {"role_label", "skill_tags"}),
        (report_queries.top_companies, {"company", "role_label"}),
        (report_queries.monthly_skill_demand, {"job_id", "posted_date", "skill_tags"}),
        (enrichment.extract_posting_skills, {"row_no", "title", "description"}),
        (feeds.dump_experience_level, {"row_no", "experience", "minimum_experience"}),
    ],
)
def test_large_table_is_scanned_once_with_column_pruning(
    spark, small_data, monkeypatch, query, columns
):
    monkeypatch.setattr("vacantia.sources.tables._pieces", lambda file: 1_000_000)
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan(query(spark, small_data))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_facet_filters_are_pushed_down(spark, small_data):
    filtered_df = explorer.filter_by_facets(
        read_table(spark, small_data, "postings"), dashboard.EXPLORER_FACETS
    )
    assert re.search(
        r"PushedFilters: \[In\(role_label.*In\(location", plan(filtered_df)
    )


def test_text_processing_avoids_shuffles_joins_and_python_udfs(spark, small_data):
    cleaned_df = cleaning.clean_rows(read_table(spark, small_data, "raw_postings"))
    ads_df = normalize_ads(flatten_pages(read_table(spark, small_data, "api_pages")))
    for df in (enrich(cleaned_df, load_taxonomies(spark, small_data)), ads_df):
        assert not re.search(
            r"^\(\d+\) \w*(Exchange|Join|Python|Pandas|Arrow)", plan(df), re.MULTILINE
        )


@pytest.mark.parametrize("roles", [12, 25, 1000])
def test_enrichment_scans_text_once_for_many_roles_and_long_profiles(
    spark, small_data, roles
):
    occupations_df = spark.range(0, roles, 1, 1).selectExpr(
        "id AS role_no",
        "'data work' AS occupation_family",
        "concat('data role', id) AS role_label",
        "concat('analyst|keyword', id) AS role_keywords",
        "repeat('shared skill|', 100) AS core_skills",
    )
    cleaned_df = cleaning.clean_rows(read_table(spark, small_data, "raw_postings"))
    physical_plan = plan(
        enrich(
            cleaned_df,
            replace(load_taxonomies(spark, small_data), occupations=occupations_df),
        )
    )
    assert physical_plan.count("ReadSchema") == 1
    assert not re.search(r"^\(\d+\) \w*(Exchange|Join)", physical_plan, re.MULTILINE)


def test_unioned_sources_are_cleaned_once_and_joined_once(spark, small_data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_df = read_table(spark, small_data, "raw_postings")
    physical_plan = plan(
        cleaning.clean_postings(cleaning.union_sources(raw_df, [raw_df]))
    )
    assert "regexp_replace" not in physical_plan
    assert len(re.findall(r"^\(\d+\) \w*Join", physical_plan, re.MULTILINE)) == 1


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10MB"])
def test_deduplicating_stored_feed_shuffles_descriptions_once(
    lopsided, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    feed_df = lopsided.union(lopsided)
    deduplicated_df = merging.without_stored_repeats(feed_df)
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", plan(deduplicated_df), re.MULTILINE
    )
    assert sum("job_description" in columns for columns in exchange_inputs) == 1
    assert_same_rows(deduplicated_df, merging.without_repeats(feed_df))


def test_old_retry_does_not_widen_key_range_scan_to_all_later_responses(
    spark, tmp_path
):
    spark.range(10_000).write.parquet(str(tmp_path / "answers"))
    responses_df = spark.read.parquet(str(tmp_path / "answers"))
    batch_df = spark.range(9_999, 10_100).union(
        spark.sql(f"VALUES (3L), (NULL), ({-(2**63)}L)")
    )
    candidates_df = responses_df.where(build_key_range_filter(batch_df, "id"))
    assert collect_sorted_tuples(candidates_df) == [(3,), (9_999,)]
    assert "PushedFilters: [Or(" in plan(candidates_df)
    assert responses_df.where(build_key_range_filter(batch_df.limit(0), "id")).isEmpty()
