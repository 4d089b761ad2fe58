"""End-to-end tests for batch job outputs, summaries and error handling."""

import json
import logging
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_input_rows,
    run_sql,
    table,
    collect_sorted_tuples,
    utc,
    write_table,
)
from vacantia.errors import (
    MissingInputError,
    NoUsableRowsError,
    SchemaError,
    StageError,
)
from vacantia.operators import merging, reports, scopes
from vacantia.plans import dashboard, feeds, incremental, market, refresh
from vacantia.queries import (
    cleaning,
    enrichment_sql,
    feeds_sql,
    reports_sql,
    statistics_sql,
    trends_sql,
)
from vacantia.queries.feeds import working_set_sample
from vacantia.queries.folder import feed_paths, taxonomy_paths
from vacantia.sources import schemas
from vacantia.sources.files import read_input
from vacantia.sources.stored import StoredTable, store
from vacantia.sources.tables import read_table, table_path

AS_OF = date(2025, 3, 31)


def stored(spark, base_dir, name):
    return StoredTable(spark, f"{base_dir}/{name}").read()


def write_text_file(base_dir, name: str, text: str) -> str:
    (base_dir / name).write_text(text)
    return str(base_dir / name)


def test_live_feed_ingests_json_pages_and_quarantines_invalid_pages(spark, tmp_path):
    ad = {
        "id": 123,
        "title": "Analyst",
        "location": {"area": ["West"]},
        "salary_min": 800000,
        "salary_max": "1200000",
    }
    valid_payload = json.dumps({"results": [ad]})
    # The invalid pages are synthetic test data.
    pages = [
        ("analyst", valid_payload),
        (" ", valid_payload),
        ("analyst", valid_payload[:-5]),
        ("analyst", "{}"),
    ]
    lines = [
        json.dumps(
            {
                "page_id": page_id,
                "search_query": query,
                "search_location": "Pune",
                "payload": payload,
            }
        )
        for page_id, (query, payload) in enumerate(pages, 1)
    ]
    published = feeds.ingest_live_feed(
        spark,
        write_text_file(tmp_path, "pages.json", "\n".join(lines * 2)),
        str(tmp_path),
    )

    assert collect_sorted_tuples(
        published.table, "job_id", "location", "salary_min_lpa", "salary_max_lpa"
    ) == [("API_123", "Pune", 8.0, 12.0)]
    assert published.summary["salary_source"] == {"api": 1} and published.summary[
        "experience_source"
    ] == {"missing": 1}
    assert collect_sorted_tuples(stored(spark, tmp_path, feeds.UNREADABLE_PAGES)) == [
        (2, "blank_query"),
        (3, "malformed_json"),
        (4, "no_results_array"),
    ]

    empty_result = feeds.ingest_live_feed(
        spark, write_text_file(tmp_path, "broken.json", lines[2]), str(tmp_path)
    )
    assert (
        empty_result.table.isEmpty()
        and empty_result.table.dtypes == published.table.dtypes
    )


def test_board_export_accepts_header_aliases(spark, tmp_path):
    export_path = write_text_file(
        tmp_path,
        "board.csv",
        " position ,role,employer,pay,date\nIgnored,Dev,Acme,9 LPA,a month ago\nx,,,,\n",
    )
    published = feeds.normalize_board_export(spark, export_path, AS_OF, str(tmp_path))
    assert collect_sorted_tuples(
        published.table,
        "job_id",
        "job_title",
        "company",
        "location",
        "salary_max_lpa",
        "posted_date",
    ) == [
        ("BOARD_000001", "Dev", "Acme", "Unknown Location", 9.0, utc("2025-02-28")),
        (
            "BOARD_000002",
            "Unknown Role",
            "Unknown Company",
            "Unknown Location",
            None,
            utc("2025-03-31"),
        ),
    ]
    assert published.summary == {"salary": {"missing": 1, "stated": 1}}


def test_market_dump_warns_on_missing_columns_and_requires_relevant_rows(
    spark, awkward_data, tmp_path, caplog
):
    term_lists_path = table_path(awkward_data, "term_lists")
    header = "jobId,title,minimumSalary,minimumExperience\n"
    dump_path = write_text_file(
        tmp_path, "dump.csv", header + "7,Analyst,500000,4\n8,Baker,1,x\n"
    )
    published = feeds.normalize_market_dump(
        spark, dump_path, term_lists_path, AS_OF, str(tmp_path)
    )
    assert collect_sorted_tuples(
        published.table, "job_id", "salary_min_lpa", "experience_level"
    ) == [("DUMP_7", 5.0, "Mid")]
    assert published.summary["job_title"] == {"Analyst": 1}
    assert stored(spark, tmp_path, feeds.RELEVANT_DUMP_ROWS).count() == 1
    assert "tags_and_skills" in caplog.text and "minimum_salary" not in caplog.text

    with pytest.raises(NoUsableRowsError):
        feeds.normalize_market_dump(
            spark,
            write_text_file(tmp_path, "none.csv", header + "8,Baker,1,1\n"),
            term_lists_path,
            AS_OF,
            str(tmp_path),
        )
    assert stored(spark, tmp_path, feeds.DUMP_POSTINGS).count() == 1


def test_defaults_to_built_in_term_lists(spark, tmp_path):
    dump_path = write_text_file(
        tmp_path, "dump.csv", "jobId,title\n1,Data Engineer\n2,Storage Clerk\n"
    )
    assert collect_sorted_tuples(
        feeds.normalize_market_dump(spark, dump_path, None, AS_OF, str(tmp_path)).table,
        "job_id",
    ) == [("DUMP_1",)]

    candidates_path = write_text_file(
        tmp_path, "candidates.csv", "target_role,current_skills\nanalyst,M.L.|py\n"
    )
    ads_path = write_text_file(
        tmp_path,
        "ads.csv",
        "posted_date,role_label,skill_tags\nsoon,Analyst,Machine Learning|Python|R\n",
    )
    skills_path = write_text_file(
        tmp_path, "skills.csv", "canonical_skill,category,aliases\nPython,Code,py\n"
    )
    advice_df = dashboard.write_skill_gap_advice(
        spark, candidates_path, ads_path, skills_path, None, str(tmp_path)
    )
    assert dict(collect_sorted_tuples(advice_df, "skill", "priority")) == {
        "Machine Learning": "Already Strong",
        "Python": "Already Strong",
        "R": "Medium",
    }


def test_combine_sources_skips_missing_inputs_and_prioritizes_earlier_sources(
    spark, tmp_path, caplog
):
    schema = "row_no bigint, job_id string, source string, salary_min_lpa double, salary_max_lpa double"
    first_path, second_path, missing_path = (
        str(tmp_path / name) for name in ("first", "second", "absent")
    )
    store(
        table(spark, schema, [{"row_no": 9, "job_id": "A", "source": "first"}]),
        first_path,
    )
    extra_column_rows = [
        {"job_id": job_id, "source": "second", "extra": "x"} for job_id in "AB"
    ]
    store(table(spark, f"{schema}, extra string", extra_column_rows), second_path)

    combined = feeds.combine_sources(
        spark, [missing_path, first_path, second_path, first_path], str(tmp_path)
    )
    assert collect_sorted_tuples(combined.table, "job_id", "source", "extra") == [
        ("A", "first", None),
        ("B", "second", "x"),
    ]
    assert missing_path in caplog.text
    with pytest.raises(MissingInputError):
        feeds.combine_sources(spark, [missing_path], str(tmp_path))
    with pytest.raises(SchemaError, match="job_id"):
        feeds.combine_sources(
            spark,
            [first_path, write_text_file(tmp_path, "no ids.csv", "title\nBaker\n")],
            str(tmp_path),
        )


def eligible_rows(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Return the relevant static postings and all live postings, with truncated descriptions."""
    terms = [
        row["term"].lower()
        for row in read_input_rows(data_dir, "term_lists")
        if row["list_name"] == "sample_relevance"
    ]
    static_rows, live_rows = [], []
    for row in sorted(
        read_input_rows(data_dir, "postings"), key=lambda row: row["row_no"]
    ):
        row["job_description"] = re.sub(r"\s+", " ", row["job_description"] or "")[
            :1200
        ]
        text = " ".join(
            row[column] or ""
            for column in ("job_title", "job_description", "location", "company")
        ).lower()
        if "live" in (row["source"] or "").lower():
            live_rows.append(row | {"origin": "live"})
        elif any(term in text for term in terms if term.strip()):
            static_rows.append(row | {"origin": "static"})
    return static_rows, live_rows


def test_small_working_set_includes_every_eligible_job(spark, data):
    static_rows, live_rows = eligible_rows(data)
    first_row_by_job_id = {
        row["job_id"]: row for row in reversed(static_rows + live_rows)
    }
    expected = sorted(
        (row["row_no"], row["origin"], row["job_description"])
        for row in first_row_by_job_id.values()
    )
    assert (
        collect_sorted_tuples(
            working_set_sample(spark, data), "row_no", "origin", "job_description"
        )
        == expected
    )


def test_sampling_is_uniform_deterministic_and_prioritizes_rows_with_salary(spark):
    df = spark.range(6000).selectExpr(
        "id AS row_no",
        "string(id) AS job_id",
        "if(id < 2000, 'early', 'late') AS source",
        "if(id % 2 = 0, 5.0d, null) AS salary_min_lpa",
        *(
            f"'relevant' AS {column}"
            for column in ("job_title", "job_description", "location", "company")
        ),
    )
    keywords_df = table(spark, "term string", [{"term": "leva"}])
    sample_df = merging.working_set(df, keywords_df)
    assert_same_rows(sample_df, merging.working_set(df.repartition(5), keywords_df))
    assert collect_sorted_tuples(sample_df, "row_no") != collect_sorted_tuples(
        merging.working_set(df, keywords_df, seed=1), "row_no"
    )
    group_counts = Counter(collect_sorted_tuples(sample_df, "source", "salary_min_lpa"))
    assert group_counts.total() == 1000 and group_counts == {
        ("early", 5.0): pytest.approx(333, abs=60),
        ("late", 5.0): pytest.approx(667, abs=60),
    }
    assert Counter(
        collect_sorted_tuples(
            merging.working_set(df, keywords_df, 3500), "salary_min_lpa"
        )
    ) == {(5.0,): 3000, (None,): 500}


def test_market_batch_outputs_match_reference_sql(spark, data, tmp_path):
    base_path = table_path(data, "raw_postings")
    uploads_path = table_path(data, "csv_uploads")
    output_dir = tmp_path / "out"
    summary_df = market.run_market_batch(
        spark, base_path, [uploads_path], taxonomy_paths(data), str(output_dir)
    )

    # Stage the appended rows, and then the processed rows, as input tables for the reference SQL.
    for name in schemas.BY_TABLE:
        write_table(tmp_path, name, read_input_rows(data, name))
    raw_columns = [
        column.split()[0]
        for column in schemas.RAW_POSTINGS.split(", ")
        if "loaded_at" not in column
    ]
    write_table(
        tmp_path,
        "raw_postings",
        collect_dicts(
            cleaning.append_sources(spark, data).drop("origin").toDF(*raw_columns)
        ),
    )
    processed_df = stored(spark, output_dir, market.PROCESSED_POSTINGS)
    expected_enriched = run_sql(tmp_path, enrichment_sql.ENRICH_POSTINGS)
    assert_same_rows(
        processed_df.select(expected_enriched.column_names), expected_enriched
    )

    tagged_df = processed_df.withColumnRenamed("extracted_skills", "skill_tags")
    write_table(
        tmp_path,
        "postings",
        collect_dicts(
            tagged_df.select(
                "row_no", *schemas.POSTING_COLUMNS, "role_label", "skill_tags"
            )
        ),
    )
    sql_by_name = vars(reports_sql) | vars(trends_sql) | vars(statistics_sql)
    assert len(market.OUTPUTS) == summary_df.count() == 17
    for name, row_count, total in collect_sorted_tuples(summary_df):
        rows = collect_dicts(stored(spark, output_dir, name))
        counts = [row.get("mentions", row.get("postings")) for row in rows]
        assert (row_count, total) == (
            len(rows),
            None if None in counts else sum(counts),
        )
        if name.upper() in sql_by_name:
            assert_same_rows(
                stored(spark, output_dir, name),
                run_sql(tmp_path, sql_by_name[name.upper()]),
            )

    assert ("full_text", 0) in collect_sorted_tuples(
        stored(spark, output_dir, market.QUALITY_REPORT), "column_name", "missing_count"
    )
    (metrics_file,) = output_dir.glob("model_metrics/*/model_metrics.json")
    metrics = json.loads(metrics_file.read_text())
    assert (
        metrics["role_classifier"]["train_rows"]
        + metrics["role_classifier"]["test_rows"]
        == processed_df.count()
    )


def test_market_batch_handles_missing_skills_dates_and_salaries(
    spark, small_data, tmp_path, caplog
):
    base_path = write_text_file(
        tmp_path,
        "base.csv",
        "title,description\nBaker,bakes all kinds of bread\nCook,cooks all kinds of soup\n",
    )
    missing_path = str(tmp_path / "absent.csv")

    def run_batch():
        return collect_sorted_tuples(
            market.run_market_batch(
                spark,
                base_path,
                [missing_path],
                taxonomy_paths(small_data),
                str(tmp_path / "out"),
            )
        )

    summary = run_batch()
    assert {
        ("processed_job_postings", 2, None),
        ("role_demand", 1, 2),
        ("top_skills", 0, None),
        ("skill_forecasts", 0, None),
    } < set(summary)
    assert missing_path in caplog.text and "skipping salary_model" in caplog.text
    assert run_batch() == summary


def test_market_batch_fails_fast_on_invalid_input(spark, small_data, tmp_path):
    paths = taxonomy_paths(small_data)
    output_dir = tmp_path / "out"
    with pytest.raises(MissingInputError):
        market.run_market_batch(
            spark, str(tmp_path / "absent.csv"), [], paths, str(output_dir)
        )
    with pytest.raises(SchemaError, match="job_description"):
        market.run_market_batch(
            spark,
            write_text_file(tmp_path, "base.csv", "title\nBaker\n"),
            [],
            paths,
            str(output_dir),
        )
    assert not output_dir.exists()
    assert all(
        df.isEmpty() for df in market.read_outputs(spark, str(output_dir)).values()
    )


def test_refresh_reports_failed_stage_and_completes_on_rerun(
    spark, small_data, tmp_path, caplog
):
    def run_refresh(base_path: str, **options):
        inputs = (feed_paths(small_data), base_path, taxonomy_paths(small_data))
        return collect_sorted_tuples(
            refresh.refresh_all(spark, *inputs, str(tmp_path), **options)
        )

    with pytest.raises(StageError, match="analyse"):
        run_refresh(str(tmp_path / "absent"))
    with caplog.at_level(logging.INFO, "vacantia"):
        combine_stats, sample_stats, analyse_stats = run_refresh(
            table_path(small_data, "raw_postings")
        )

    combined_count = run_sql(small_data, feeds_sql.COMBINE_EXTERNAL_SOURCES).num_rows
    sampled_count = stored(spark, tmp_path, feeds.WORKING_SET).count()
    clean_count = cleaning.clean_postings(spark, small_data).count()
    assert (combine_stats, sample_stats) == (
        (1, "combine", combined_count, combined_count),
        (2, "sample", combined_count, sampled_count),
    )
    assert analyse_stats[:3] == (
        3,
        "analyse",
        sampled_count + len(read_input_rows(small_data, "raw_postings")),
    )
    assert clean_count < analyse_stats[3] <= clean_count + sampled_count
    assert len(re.findall("stage '.*' took", caplog.text)) == 3

    assert run_refresh(
        table_path(small_data, "raw_postings"), first_stage="analyse"
    ) == [combine_stats, sample_stats, analyse_stats]
    assert len(list((tmp_path / feeds.WORKING_SET).glob("v*"))) == 2


def test_read_view_scans_only_files_for_requested_scope(spark, small_data, tmp_path):
    dashboard.publish_views(spark, table_path(small_data, "postings"), str(tmp_path))
    postings_df = read_table(spark, small_data, "postings")
    live_df = dashboard.read_view(spark, str(tmp_path), "source_mix", "live_api")
    assert all("live_api" in file for file in live_df.inputFiles())
    assert_same_rows(
        live_df,
        reports.source_mix(
            scopes.filter_by_scope(postings_df, "live_api"), decimals=None
        ),
    )
    assert_same_rows(
        dashboard.read_view(spark, str(tmp_path), "source_mix", "no such"),
        reports.source_mix(postings_df, decimals=None),
    )
    salaries_df = dashboard.read_view(
        spark, str(tmp_path), "salary_by_role_experience", "real"
    )
    assert {"avg_min_lpa", "avg_max_lpa"} < set(salaries_df.columns)


def test_views_fall_back_to_stored_reports(spark, small_data, tmp_path):
    postings_df = read_table(spark, small_data, "postings")
    report_df = store(reports.top_skills(postings_df), str(tmp_path / "top_skills"))
    store(postings_df.drop("skill_tags"), str(tmp_path / "postings"))
    dashboard.publish_views(spark, str(tmp_path / "postings"), str(tmp_path))
    assert_same_rows(
        dashboard.read_view(spark, str(tmp_path), "top_skills", "real"),
        report_df.select("skill", "mentions"),
    )
    assert dashboard.read_view(spark, str(tmp_path), "skills_by_role", "all").isEmpty()


def test_export_writes_all_matches_and_returns_first_page(
    spark, awkward_data, tmp_path
):
    facets = {"location": ["Pune", "Émbaru"], "role_label": []}
    page_df = dashboard.export_matches(
        spark, table_path(awkward_data, "postings"), facets, str(tmp_path), page_rows=5
    )
    matching_rows = [
        row
        for row in read_input_rows(awkward_data, "postings")
        if row["location"] in facets["location"]
    ]
    expected = sorted(
        (row["row_no"], row["company"] or None, row["job_description"] or None)
        for row in matching_rows
    )
    assert collect_sorted_tuples(page_df, "row_no", "matching_postings") == [
        (row_no, len(matching_rows)) for row_no, *_ in expected[:5]
    ]
    (export_path,) = (tmp_path / dashboard.EXPORTED_POSTINGS).glob("v*")
    assert (
        collect_sorted_tuples(
            read_input(spark, str(export_path)), "row_no", "company", "job_description"
        )
        == expected
    )


def test_incremental_merge_resumes_after_failed_load_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    raw_df = read_table(spark, awkward_data, "raw_postings")
    first_load, second_load, third_load = incremental.split_into_equal_loads(
        raw_df, F.unix_micros("loaded_at"), 3
    )
    failing_load = raw_df.withColumn(
        "source", F.raise_error("lost load").cast("string")
    )
    path = str(tmp_path / "store")

    first_snapshot = incremental.merge_posting_loads(
        spark, [first_load], path
    ).toArrow()
    with pytest.raises(Exception, match="lost load"):
        incremental.merge_posting_loads(spark, [first_load, failing_load], path)
    assert_same_rows(incremental.merge_posting_loads(spark, [], path), first_snapshot)

    merged_df = incremental.merge_posting_loads(
        spark, [first_load, second_load, third_load, second_load], path
    )
    assert_same_rows(
        merged_df,
        incremental.merge_posting_loads(spark, [raw_df], str(tmp_path / "at-once")),
    )
