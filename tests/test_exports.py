"""Tests for exporting all reports to fixed paths."""

import csv
import json

from tests.support import read_input_rows, table, collect_sorted_tuples
from vacantia.plans import exports
from vacantia.queries.runs import all_reports_export
from vacantia.sources.stored import VersionedOutput, store


def records(csv_dir) -> list[list[str]]:
    all_rows = []
    for path in csv_dir.glob("*.csv"):
        with path.open(newline="") as file:
            header, *rows = csv.reader(file)
        assert header == ["skill", "share"]
        all_rows += rows
    return sorted(all_rows)


def test_export_preserves_values_and_overwrites_previous_export(
    spark, tmp_path, caplog
):
    reports_dir = str(tmp_path / "reports")
    export_dir = tmp_path / "export"
    texts = [' a,"b" ', "line\nbreak\r\nagain", "é\\"]
    df = table(
        spark,
        "skill string, share double",
        [{"skill": text, "share": float("nan")} for text in texts],
    )
    store(df.repartition(3), f"{reports_dir}/top_skills")
    metrics_output = VersionedOutput(spark, f"{reports_dir}/model_metrics")
    metrics_output.publish(
        lambda version_dir: (version_dir / "model_metrics.json").write_json({"r2": 0.5})
    )

    assert exports.export_reports(spark, reports_dir, str(export_dir)) == ["top_skills"]
    assert (
        records(export_dir / "top_skills") == [[text, ""] for text in texts]
        and "role_demand" in caplog.text
    )
    assert json.loads((export_dir / "model_metrics.json").read_text()) == {"r2": 0.5}

    (export_dir / "top_skills" / "notes.txt").write_text("mine")
    for row_count in (1, 0):
        store(df.orderBy("skill").limit(row_count), f"{reports_dir}/top_skills")
        exports.export_reports(spark, reports_dir, str(export_dir))
        assert records(export_dir / "top_skills") == [[texts[0], ""]] * row_count
        assert collect_sorted_tuples(
            exports.compute_export_totals(
                spark, reports_dir, str(export_dir), ["top_skills"]
            )
        ) == [
            ("top_skills", "share", row_count, 0, None),
            ("top_skills", "skill", row_count, row_count, row_count * len(texts[0])),
        ]
    assert (export_dir / "top_skills" / "notes.txt").read_text() == "mine"


def test_exported_posting_totals_match_source_table(spark, awkward_data):
    totals = {
        (report, column): stats
        for report, column, *stats in collect_sorted_tuples(
            all_reports_export(spark, awkward_data)
        )
    }
    assert {report for report, _ in totals} == set(exports.REPORTS) and len(
        exports.REPORTS
    ) == 18
    rows = read_input_rows(awkward_data, "postings")
    for column in ("company", "job_description", "skill_tags"):
        non_empty = [row[column] for row in rows if row[column]]
        assert totals["processed_job_postings", column] == [
            len(rows),
            len(non_empty),
            sum(map(len, non_empty)),
        ]
    assert totals["processed_job_postings", "row_no"] == [len(rows), len(rows), None]
