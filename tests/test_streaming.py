"""Verify that streaming jobs match batch results regardless of micro-batch boundaries or failure points."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    read_input_rows,
    run_sql,
    table,
    collect_sorted_tuples,
)
from vacantia.operators import live_feed
from vacantia.operators.merging import without_repeats
from vacantia.plans import modelling
from vacantia.queries import streams_sql
from vacantia.queries.models import train_and_save_role_classifier
from vacantia.sources import schemas
from vacantia.sources.files import read_input
from vacantia.sources.filesystem import Location
from vacantia.sources.stored import StoredTable
from vacantia.sources.tables import read_table, table_path
from vacantia.streaming.demand import MonthlyRoleDemand, MonthlySkillDemand
from vacantia.streaming.live_ads import LiveAds
from vacantia.streaming.role_answers import RoleScoringStream


def split_into_loads(df, key: str, num_loads: int = 3):
    return [
        df.filter(F.pmod(F.hash(key), num_loads) == bucket)
        for bucket in range(num_loads)
    ]


def run_with_crash_and_restart(
    make_stream, loads, monkeypatch, table_name: str, committed: bool
):
    """Fail the second batch just before or just after its table commit, then restart the stream."""
    original_write_json = Location.write_json

    def failing_write_json(location, document):
        if committed or table_name not in location.path:
            original_write_json(location, document)
        if table_name in location.path:
            raise OSError("stopped for the test")

    make_stream().backfill(loads[:1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Location, "write_json", failing_write_json)
        make_stream().backfill(loads[1:2])
    assert not make_stream().read().isEmpty()
    return make_stream().backfill(loads[2:])


@pytest.mark.parametrize(
    ("job", "source", "statement", "table_name", "committed"),
    [
        (
            MonthlyRoleDemand,
            "postings",
            "STREAM_MONTHLY_ROLE_DEMAND",
            "/monthly_role_demand/",
            True,
        ),
        (
            MonthlyRoleDemand,
            "postings",
            "STREAM_MONTHLY_ROLE_DEMAND",
            "/monthly_role_demand/",
            False,
        ),
        (
            MonthlySkillDemand,
            "postings",
            "STREAM_MONTHLY_SKILL_DEMAND",
            "/monthly_skill_demand/",
            False,
        ),
        (
            MonthlySkillDemand,
            "postings",
            "STREAM_MONTHLY_SKILL_DEMAND",
            "/counted_jobs/",
            False,
        ),
        (
            MonthlySkillDemand,
            "postings",
            "STREAM_MONTHLY_SKILL_DEMAND",
            "/counted_jobs/",
            True,
        ),
        (LiveAds, "api_pages", "STREAM_API_INGEST", "/live_ads/", True),
    ],
)
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    spark,
    awkward_data,
    tmp_path,
    monkeypatch,
    job,
    source,
    statement,
    table_name,
    committed,
):
    source_df = read_table(spark, awkward_data, source)
    loads = split_into_loads(source_df, source_df.columns[0])
    result_df = run_with_crash_and_restart(
        lambda: job(spark, tmp_path / "in", tmp_path / "out"),
        loads,
        monkeypatch,
        table_name,
        committed,
    )
    expected = run_sql(awkward_data, getattr(streams_sql, statement))
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_late_posting_rewrites_only_its_month_partition(spark, small_data, tmp_path):
    postings_df = read_table(spark, small_data, "postings")
    stream = MonthlyRoleDemand(spark, tmp_path / "in", tmp_path / "out")
    report = StoredTable(spark, str(tmp_path / "out" / "monthly_role_demand"))
    stream.backfill([postings_df])
    folders_before = set(report.folders())
    stream.backfill(
        [postings_df.dropna(subset="posted_date").orderBy("posted_date").limit(1)]
    )
    assert [
        folder.rsplit("=", 1)[1] for folder in set(report.folders()) - folders_before
    ] == ["2023-06"]


def test_late_page_can_restore_ad_dropped_as_duplicate(spark, tmp_path):
    def make_page(page_id: int, payload: str):
        return table(
            spark,
            schemas.API_PAGES,
            [{"page_id": page_id, "search_query": "q", "payload": payload}],
        )

    def make_payload(**titles: str) -> str:
        return json.dumps(
            {
                "results": [
                    {"id": ad_id, "title": title} for ad_id, title in titles.items()
                ]
            }
        )

    stream = LiveAds(spark, tmp_path / "in", tmp_path / "out")
    assert collect_sorted_tuples(
        stream.backfill([make_page(5, make_payload(a="Dev", b="Dev"))]), "job_id"
    ) == [("API_a",)]
    # The truncated payload is synthetic test data.
    result_df = stream.backfill(
        [make_page(7, "{"), make_page(2, make_payload(a="Ops")), make_page(7, "{")]
    )
    assert collect_sorted_tuples(result_df, "job_id", "job_title", "page_id") == [
        ("API_a", "Ops", 2),
        ("API_b", "Dev", 5),
    ]
    assert collect_sorted_tuples(stream.unreadable_pages()) == [(7, "malformed_json")]

    stream.backfill([make_page(1, make_payload(b="Ops"))])
    stored_df = read_input(spark, str(tmp_path / "out" / "live_ads"))
    assert stored_df.columns == result_df.columns and collect_sorted_tuples(
        stored_df, "job_id", "job_title"
    ) == [("API_b", "Ops")]


def search_pages(spark, ads_by_page: list[tuple[int | None, list | None]]):
    pages = [
        {
            "page_id": page_id,
            "search_query": "q",
            "payload": None if ads is None else json.dumps({"results": ads}),
        }
        for page_id, ads in ads_by_page
    ]
    return table(spark, schemas.API_PAGES, pages)


def test_out_of_order_pages_match_batch_result(spark, tmp_path):
    rng = random.Random(0)

    # Synthetic ads with randomly missing values.
    def make_ad() -> dict:
        return {
            "id": rng.choice([None, "", *range(25)]),
            "title": rng.choice([None, "", *"ABCDEF"]),
            "company": rng.choice([None, "Acme", "Initech"]),
            "description": rng.choice([None, f"text {rng.random()}"]),
        }

    pages = [
        (page_id, [None, *(make_ad() for _ in range(4))])
        for page_id in (None, *range(20))
    ] + [(20, None), (21, [])]
    rng.shuffle(pages)
    stream = LiveAds(spark, tmp_path / "in", tmp_path / "out")
    ingested_pages = []
    for load in ([], pages[:8], pages[6:12] * 2, pages[12:17], pages[17:], pages[:3]):
        ingested_pages += load
        expected = without_repeats(
            live_feed.normalize_ads(
                live_feed.flatten_pages(search_pages(spark, ingested_pages))
            )
        )
        assert_same_rows(stream.backfill([search_pages(spark, load)]), expected)


def test_micro_batch_scans_existing_ads_once(spark, tmp_path, monkeypatch):
    def make_page(page_id: int, ad_ids: range, title: str):
        return search_pages(
            spark,
            [
                (
                    page_id,
                    [{"id": ad_id, "title": f"{title} {ad_id}"} for ad_id in ad_ids],
                )
            ],
        )

    stream = LiveAds(spark, tmp_path / "in", tmp_path / "out")
    monkeypatch.setattr(
        "vacantia.sources.upserts.KeyedTable._is_due_for_folding", lambda _: False
    )
    stream.backfill(
        [make_page(5, range(40), "Dev"), make_page(6, range(40, 50), "Dev")]
    )

    rows_read = spark.sparkContext.accumulator(0)
    original_read_parquet = type(spark.read).parquet

    @F.udf("boolean")
    def count_read(_page_id):
        rows_read.add(1)
        return True

    def read_parquet_with_counter(reader, *paths):
        df = original_read_parquet(reader, *paths)
        return df.filter(count_read("page_id")) if "/first_ads/" in paths[0] else df

    monkeypatch.setattr(type(spark.read), "parquet", read_parquet_with_counter)
    ads_df = stream.backfill([make_page(1, range(45, 55), "Ops")])
    assert rows_read.value == 50
    assert collect_sorted_tuples(ads_df.groupBy("page_id").count()) == [
        (1, 10),
        (5, 40),
        (6, 5),
    ]


def test_stream_scoring_is_exactly_once_and_matches_batch(
    spark, awkward_data, tmp_path, monkeypatch
):
    model_dir = train_and_save_role_classifier(spark, awkward_data)
    requests_df = read_table(spark, awkward_data, "score_requests")

    def make_stream():
        return RoleScoringStream(spark, tmp_path / "in", tmp_path / "out", model_dir)

    loads = [
        *split_into_loads(requests_df, "request_id"),
        requests_df,
        requests_df.limit(0),
    ]
    stream_scores_df = run_with_crash_and_restart(
        make_stream, loads, monkeypatch, "/role_answers/", committed=True
    )
    batch_scores_df = modelling.score_roles(
        spark, table_path(awkward_data, "score_requests"), model_dir, str(tmp_path)
    )
    assert_same_rows(
        stream_scores_df.drop("received_at"),
        batch_scores_df.filter("status = 'ok'").select(
            "request_id", "predicted_role", "confidence"
        ),
    )

    role_requests = [
        row
        for row in read_input_rows(awkward_data, "score_requests")
        if row["endpoint"] == "role"
    ]
    expected_invalid = sorted(
        {
            (row["request_id"], "job_text is missing")
            for row in role_requests
            if not row["job_text"]
        }
    )
    assert (
        collect_sorted_tuples(make_stream().invalid_requests(), "request_id", "reason")
        == expected_invalid
    )
