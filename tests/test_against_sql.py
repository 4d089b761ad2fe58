"""Check that every query with a DuckDB SQL reference returns exactly the same rows as that reference."""

import importlib
import pkgutil
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from vacantia import queries


def collect_reference_queries() -> dict[str, tuple]:
    module_names = {
        module_info.name for module_info in pkgutil.iter_modules(queries.__path__)
    }
    reference_queries = {}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module, sql_module = (
            importlib.import_module(f"{queries.__name__}.{name}{suffix}")
            for suffix in ("", "_sql")
        )
        for query_name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, query_name.upper()
            ):
                reference_queries[query_name] = (
                    query,
                    getattr(sql_module, query_name.upper()),
                )
    return reference_queries


REFERENCE_QUERIES = collect_reference_queries()

# These queries raise an error if the market dump has no relevant rows.
QUERIES_REQUIRING_ROWS = ("market_dump_normalize", "combine_external_sources")
CASES = [
    (name, folder)
    for folder in ("small_data", "awkward_data", "empty_data")
    for name in REFERENCE_QUERIES
    if not (folder == "empty_data" and name in QUERIES_REQUIRING_ROWS)
]


def compare(spark, name: str, data_dir: str) -> None:
    query, reference_sql = REFERENCE_QUERIES[name]
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, reference_sql))


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple, Future]:
    """Return a future per selected test case. Cases run concurrently, since each is too small to use all cores."""
    selected_items = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (name, folder): pool.submit(
                compare, spark, name, request.getfixturevalue(folder)
            )
            for name, folder in cases
        }


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_matches_its_statement(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize(
    "name",
    [
        "monthly_skill_demand",
        "parse_dates_and_salaries",
        "board_feed_normalize",
        "api_feed_ingest",
        "enrich_postings",
    ],
)
def test_result_does_not_depend_on_session_settings(
    spark, awkward_data, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    compare(spark, name, awkward_data)


@pytest.mark.parametrize(
    "name",
    [
        "skill_match_evidence",
        "enrich_postings",
        "dump_relevance_filter",
        "candidate_skills_canonical",
    ],
)
def test_lookup_falls_back_to_join_above_inline_size_limit(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr("vacantia.operators.lookup.MAX_INLINE_BYTES", 400)
    compare(spark, name, awkward_data)
