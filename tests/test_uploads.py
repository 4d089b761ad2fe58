"""Validate CSV upload ingestion against Python's csv module."""

import csv
import io
import os

from tests.support import collect_dicts, read_input_rows, table, collect_sorted_tuples
from vacantia.operators import uploads
from vacantia.plans import feeds
from vacantia.queries import cleaning
from vacantia.sources import schemas
from vacantia.sources.stored import StoredTable

# Accepted header aliases for each column.
HEADERS = {
    "job_title": ("title", "job title", "job_title"),
    "job_description": ("description", "job description", "job_description"),
    "company": ("company", "company_name"),
    "location": ("location", "city"),
    "posted_date": ("posted", "date", "posted_date"),
    "salary_min_lpa": ("salary_min",),
    "salary_max_lpa": ("salary_max",),
}
HEADER_SYNONYMS = {
    header: column for column, headers in HEADERS.items() for header in headers
}
DEFAULTS = {
    "company": "Unknown",
    "location": "Unknown",
    "employment_type": "Unknown",
    "source": "local_csv",
}


def parse_uploads(data_dir: str):
    for upload in sorted(
        read_input_rows(data_dir, "csv_uploads"), key=lambda upload: upload["upload_id"]
    ):
        text = (upload["csv_text"] or "").removeprefix("\ufeff").replace("\r\n", "\n")
        header, *records = [
            record for record in csv.reader(io.StringIO(text)) if record
        ] or [[]]
        columns = [
            HEADER_SYNONYMS.get(field.strip().lower().replace("-", "_"), field)
            for field in header
        ]
        if not columns:
            status = "empty"
        elif not {"job_title", "job_description"} <= set(columns):
            status = "missing_required"
        else:
            status = "ok" if len(set(columns)) == len(columns) else "duplicate_column"
        yield upload["upload_id"], status, columns, records


def expected_records(data_dir: str) -> list[tuple]:
    valid_records = []
    for upload_id, status, columns, records in parse_uploads(data_dir):
        for record_no, record in enumerate(records, 1):
            if status == "ok" and len(record) <= len(columns):
                fields = dict(zip(columns, record))
                values = (
                    fields.get(name) or None if name in columns else DEFAULTS.get(name)
                    for name in schemas.POSTING_COLUMNS
                )
                valid_records.append((upload_id, record_no, *values))
    return valid_records


def test_validation_matches_csv_module(spark, data):
    expected = [
        (
            upload_id,
            status,
            columns,
            len(records),
            sum(len(record) > len(columns) for record in records),
        )
        for upload_id, status, columns, records in parse_uploads(data)
    ]
    assert (
        collect_sorted_tuples(cleaning.csv_upload_validation(spark, data)) == expected
    )


def test_loaded_records_match_csv_module(spark, data):
    assert collect_sorted_tuples(
        cleaning.csv_upload_load(spark, data)
    ) == expected_records(data)


def test_rejects_match_csv_module(spark, data):
    expected = []
    for upload_id, status, columns, records in parse_uploads(data):
        overlong = [
            (record_no, "overlong_record")
            for record_no, fields in enumerate(records, 1)
            if len(fields) > len(columns)
        ]
        expected += [
            (upload_id, *reject)
            for reject in (overlong if status == "ok" else [(None, status)])
        ]
    assert (
        collect_sorted_tuples(
            cleaning.csv_upload_rejects(spark, data), "upload_id", "record_no", "reason"
        )
        == expected
    )


def test_append_sources_numbers_base_rows_first_and_preserves_values(spark, data):
    base_rows = sorted(
        read_input_rows(data, "raw_postings"), key=lambda row: row["row_no"]
    )
    renamed_rows = [
        {HEADER_SYNONYMS.get(name, name): value for name, value in row.items()}
        for row in base_rows
    ]
    rows = [
        ("base", *(row[name] for name in schemas.POSTING_COLUMNS))
        for row in renamed_rows
    ]
    rows += [("external", *record[2:]) for record in expected_records(data)]
    assert collect_sorted_tuples(cleaning.append_sources(spark, data)) == [
        (seq, *row) for seq, row in enumerate(rows, 1)
    ]


def test_very_long_field_is_not_truncated(spark):
    long_field = 'a "quoted", line\n' * 50_000
    text = 'title,description\nt,"' + long_field.replace('"', '""') + '"\n'
    records_df = uploads.read_records(
        table(spark, schemas.CSV_UPLOADS, [{"csv_text": text}])
    )
    assert [
        row["job_description"]
        for row in collect_dicts(uploads.filter_valid_records(records_df))
    ] == [long_field]


def test_load_uploads_parses_each_file_and_quarantines_rejects(spark, tmp_path):
    files = {
        "z first.csv": "title,description,city\nA,one,Pune\nB,two,Goa,surplus\n",
        "second.csv": '\ufeffJob Description,Job Title\r\n"x,\r\ny",C\r\n',
        "third.csv": "position,description\nD,four\n",
        "fourth.csv": "",
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for mtime, (name, text) in enumerate(files.items(), 1):
        (landing_dir / name).write_bytes(text.encode())
        os.utime(landing_dir / name, (mtime, mtime))

    load_result = feeds.load_uploads(spark, str(landing_dir), str(tmp_path / "out"))
    assert collect_sorted_tuples(
        load_result.table, "upload_id", "job_title", "job_description", "location"
    ) == [
        (1, "A", "one", "Pune"),
        (2, "C", "x,\ny", "Unknown"),
    ]
    rejected_df = StoredTable(
        spark, str(tmp_path / "out" / feeds.REJECTED_UPLOADS)
    ).read()
    assert collect_sorted_tuples(rejected_df) == [
        (1, "z first.csv", 2, "overlong_record", "B,two,Goa,surplus"),
        (3, "third.csv", None, "missing_required", None),
        (4, "fourth.csv", None, "empty", None),
    ]
