"""Tests that input is never silently dropped, duplicated or truncated. All malformed data is synthetic."""

import logging
import time

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate, table, collect_sorted_tuples, utc, write_table
from vacantia.errors import SchemaError
from vacantia.functions import dates, labels, salary, text
from vacantia.operators import cleaning, live_feed
from vacantia.plans import feeds, incremental
from vacantia.sources import schemas
from vacantia.sources.files import read_input

VALID_DESCRIPTION = "a description of enough length"


def write_ads_csv(directory, *lines: str) -> str:
    (directory / "ads.csv").write_text("\n".join(lines))
    return str(directory / "ads.csv")


def test_incremental_merge_adds_new_loads_and_skips_merged_loads(
    spark, tmp_path, caplog
):
    def make_load(row_no: int, title: str):
        return table(
            spark,
            schemas.RAW_POSTINGS,
            [{"row_no": row_no, "title": title, "description": VALID_DESCRIPTION}],
        )

    caplog.set_level(logging.INFO, "vacantia")
    incremental.merge_posting_loads(
        spark, [make_load(5, "a"), make_load(6, "b")], str(tmp_path)
    )
    merged_df = incremental.merge_posting_loads(
        spark, [make_load(7, "c"), make_load(6, "b"), make_load(2, "a")], str(tmp_path)
    )
    assert collect_sorted_tuples(merged_df, "row_no", "job_title") == [
        (2, "a"),
        (6, "b"),
        (7, "c"),
    ]
    assert collect_sorted_tuples(read_input(spark, str(tmp_path)), "row_no") == [
        (2,),
        (6,),
        (7,),
    ]
    assert caplog.text.count("merged already") == 1


def test_preserves_input_column_named_arrival(spark, tmp_path):
    raw_df = read_input(
        spark,
        write_ads_csv(
            tmp_path, "title,description,arrival", f"Cook,{VALID_DESCRIPTION},by bus"
        ),
    )
    assert collect_sorted_tuples(
        cleaning.clean_postings(cleaning.union_sources(raw_df, [])), "row_no", "arrival"
    ) == [(1, "by bus")]


@pytest.mark.parametrize("second", [1, None])
def test_rejects_duplicate_or_null_row_number(spark, tmp_path, second):
    with pytest.raises(SchemaError, match="row_no"):
        read_input(
            spark,
            write_ads_csv(tmp_path, "row_no,title", "1,Cook", f"{second or ''},Baker"),
        )
    with pytest.raises(SchemaError, match="row_no"):
        cleaning.clean_postings(
            table(spark, schemas.RAW_POSTINGS, [{"row_no": 1}, {"row_no": second}])
        )


def test_records_with_extra_fields_are_quarantined_or_raise(spark, tmp_path):
    path = write_ads_csv(
        tmp_path,
        "title,description",
        "Dev,codes, with SQL",
        "Short",
        'Cook,"soup, hot"',
        "Gap,,late",
    )
    with pytest.raises(SchemaError, match="more cells"):
        read_input(spark, path)
    rejects_path = str(tmp_path / "rejects")
    assert collect_sorted_tuples(
        read_input(spark, path, rejects_path=rejects_path), "row_no", "title"
    ) == [(1, "Short"), (2, "Cook")]
    rejected_records = collect_sorted_tuples(
        read_input(spark, rejects_path, ordered=False), "record"
    )
    assert rejected_records == [("Dev,codes, with SQL",), ("Gap,,late",)]


def test_working_set_summary_includes_all_sources(spark, tmp_path):
    rows = [{"job_id": str(i), "source": f"live {i}"} for i in range(25)]
    published = feeds.sample_working_set(
        spark, write_table(tmp_path, "postings", rows), None, str(tmp_path)
    )
    assert published.summary["source"] == {row["source"]: 1 for row in rows}


def test_payloads_are_validated_independently_and_bad_ad_does_not_fail_page(spark):
    payloads = [
        '{"results":[{"id":1}]},"count":5',
        '{"results":[{"id":2}]},"complete":true} junk',
        '{"results":[{"id":3}]},{"seal":""}]}',
        '{"results":[{"id":4,"company":{"a":1,"a":2}},7,{"id":5,"company":"Acme"}]}',
        '{"results":[{"id":6,"company":["x"],"location":[]}]}',
    ]
    pages_df = table(
        spark,
        schemas.API_PAGES,
        [{"search_query": "q", "payload": payload} for payload in payloads],
    )
    assert collect_sorted_tuples(live_feed.unreadable_pages(pages_df)) == [
        (page_id, "malformed_json") for page_id in (1, 2, 3)
    ]
    assert collect_sorted_tuples(
        live_feed.flatten_pages(pages_df), "job_id", "item_no", "company", "location"
    ) == [
        ("API_4", 1, "Unknown Company", "Unknown Location"),
        ("API_5", 3, "Acme", "Unknown Location"),
        ("API_6", 1, "Unknown Company", "Unknown Location"),
    ]


def test_parses_compact_iso_timestamp_formats(spark):
    inputs = [
        "20240301T020000Z",
        "2024-03-01T02:00:00,5Z",
        "20240301T0730+0530",
        "20240301",
        "20241301T020000Z",
    ]
    expected = [
        utc("2024-03-01 02:00"),
        utc("2024-03-01 02:00:00.5"),
        utc("2024-03-01 02:00"),
        utc("2024-03-01"),
        None,
    ]
    assert evaluate(spark, dates.parse_iso_timestamp("text"), inputs) == expected


@pytest.mark.parametrize(
    ("function", "ending", "expected"),
    [
        (salary.salary_in_ad_text, "900000 pa, lacs", (9.0, 9.0, "text_derived")),
        (salary.salary_in_any_currency, "9 lpa", (9.0, 9.0, "lakh")),
        (labels.level_in_ad_text, "5 years exp", "Mid"),
        (lambda column: F.right(text.clean_text(column), F.lit(3)), "end", "end"),
        (lambda column: F.right(text.strip_markup(column), F.lit(3)), "end", "end"),
    ],
)
def test_parses_long_character_runs_in_linear_time(spark, function, ending, expected):
    texts = [f"{character * 300_000} x {ending}" for character in "1,< "]
    start_time = time.monotonic()
    assert evaluate(spark, function(F.col("text")), texts) == [expected] * len(texts)
    assert time.monotonic() - start_time < 20
