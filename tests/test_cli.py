"""End-to-end CLI tests, from raw input files to output tables."""

import logging

import pytest

from tests.support import assert_same_rows, run_sql, collect_sorted_tuples
from vacantia.cli import main
from vacantia.queries import cleaning_sql, dashboard_sql, feeds_sql, reports_sql
from vacantia.sources.files import read_input
from vacantia.sources.tables import read_table


@pytest.fixture
def run(spark, small_data, tmp_path, caplog):
    """Provide a CLI runner that fills in the {data} and {out} directory placeholders and returns the exit code."""
    caplog.set_level(logging.INFO, "vacantia")
    return lambda command: main(
        [arg.format(data=small_data, out=tmp_path) for arg in command.split()]
    )


def assert_output_matches_sql(spark, path, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert_same_rows(
        read_input(spark, str(path), ordered=False).select(expected.column_names),
        expected,
    )


def test_feed_commands_consume_upstream_outputs(spark, small_data, tmp_path, run):
    term_lists_option = "--term-lists {data}/term_lists.parquet"
    for command in (
        "normalize-dump --dump {data}/market_dump.parquet --as-of 2026-05-31 "
        + term_lists_option,
        "normalize-board --board {data}/board_feed.parquet --as-of 2026-05-31",
        "ingest-pages --pages {data}/api_pages.parquet",
        "combine --inputs {out}/dump_postings {out}/board_postings {out}/live_postings",
        "sample --input {out}/external_postings --static-rows 7 " + term_lists_option,
        "explore --postings {out}/working_set --where origin=static",
    ):
        assert run(command + " --output {out}") == 0
    assert_output_matches_sql(
        spark,
        tmp_path / "external_postings",
        small_data,
        feeds_sql.COMBINE_EXTERNAL_SOURCES,
    )
    assert (
        collect_sorted_tuples(
            read_input(spark, str(tmp_path / "exported_postings")), "origin"
        )
        == [("static",)] * 7
    )


def test_advise_accepts_candidates_from_csv(spark, small_data, tmp_path, run):
    assert run("to-csv --input {data}/candidates.parquet --output {out}/profiles") == 0
    inputs = "--candidates {out}/profiles --postings {data}/postings.parquet --skills {data}/skill_taxonomy.parquet"
    assert (
        run(
            f"advise {inputs} --term-lists {{data}}/term_lists.parquet --output {{out}}"
        )
        == 0
    )
    assert_output_matches_sql(
        spark, tmp_path / "skill_gap_advice", small_data, dashboard_sql.SKILL_GAP_ADVICE
    )


def test_reports_are_written_from_stored_postings(spark, small_data, tmp_path, run):
    assert (
        run(
            "report --postings {data}/postings.parquet --forecast-periods 2 --output {out}"
        )
        == 0
    )
    assert_output_matches_sql(
        spark, tmp_path / "skills_by_role", small_data, reports_sql.SKILLS_BY_ROLE
    )
    assert (
        read_input(spark, str(tmp_path / "skill_forecasts"), ordered=False).count()
        == 2 * 20
    )


def test_merges_batch_into_posting_store(spark, small_data, tmp_path, run):
    assert (
        run("merge-postings --inputs {data}/raw_postings.parquet --output {out}") == 0
    )
    assert_output_matches_sql(
        spark, tmp_path, small_data, cleaning_sql.INCREMENTAL_POSTING_MERGE
    )


def test_stream_processes_all_files_in_landing_directory(
    spark, small_data, tmp_path, run
):
    read_table(spark, small_data, "postings").repartition(2).write.parquet(
        str(tmp_path / "landing")
    )
    assert (
        run("stream-role-demand --landing {out}/landing --batch-bytes 1 --output {out}")
        == 0
    )
    assert len(list(tmp_path.glob("monthly_role_demand/v*"))) == 2
    assert_output_matches_sql(
        spark,
        tmp_path / "monthly_role_demand",
        small_data,
        reports_sql.MONTHLY_ROLE_DEMAND,
    )


def test_runs_predefined_query_by_name(spark, small_data, tmp_path, run):
    assert run("query --name reports.top_skills --data {data} --output {out}") == 0
    assert_output_matches_sql(
        spark, tmp_path / "top_skills", small_data, reports_sql.TOP_SKILLS
    )
    with pytest.raises(SystemExit):
        run("query --name reports.unheard_of --data {data} --output {out}")


def test_invalid_input_logs_error_and_exits_nonzero(run, caplog):
    assert run("load-uploads --input {out}/absent --output {out}") == 1
    assert "no input at" in caplog.text
    with pytest.raises(SystemExit):
        run(
            "report --postings {data}/postings.parquet --forecast-periods 0 --output {out}"
        )


def test_explore_applies_column_selection_and_page_size(spark, tmp_path, run, capsys):
    assert (
        run(
            "explore --postings {data}/postings.parquet --columns job_id row_no --page-rows 3 --output {out}"
        )
        == 0
    )
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines())
        == 1 + 3
    )
    assert read_input(spark, str(tmp_path / "exported_postings")).columns == [
        "job_id",
        "row_no",
    ]
