"""Test helpers for building small tables and comparing results."""

import math
import os
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacantia.sources import schemas


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. Omitted values are null, but a leading bigint column defaults to the 1-based row number."""
    fields = StructType.fromDDL(schema)
    unknown_columns = {name for row in rows for name in row} - set(fields.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    if fields[0].dataType.simpleString() == "bigint":
        rows = [
            {fields[0].name: row_number, **row}
            for row_number, row in enumerate(rows, 1)
        ]
    return pa.Table.from_pylist(rows, to_arrow_schema(fields))


def table(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def postings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(
        spark,
        schemas.POSTINGS,
        [{"job_id": f"J{row_number}", **row} for row_number, row in enumerate(rows, 1)],
    )


def write_table(data_dir, table_name: str, rows: list[dict]) -> str:
    """Write an input table to ``data_dir`` as Parquet and return its path."""
    path = os.path.join(data_dir, f"{table_name}.parquet")
    pq.write_table(arrow_table(schemas.BY_TABLE[table_name], rows), path)
    return path


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only ``columns`` if given."""
    return _sort_rows(
        [
            tuple(row.values())
            for row in collect_dicts(df.select(*columns) if columns else df)
        ]
    )


def evaluate(spark: SparkSession, expression: Column, texts: list[str | None]) -> list:
    """Evaluate the expression for each input, supplied in the ``text`` column. Structs are returned as tuples."""
    df = table(spark, "place bigint, text string", [{"text": text} for text in texts])
    values = [
        row["value"]
        for row in collect_dicts(df.orderBy("place").select(expression.alias("value")))
    ]
    return [
        tuple(value.values()) if isinstance(value, dict) else value for value in values
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in schemas.BY_TABLE:
            path = os.path.join(data_dir, f"{table_name}.parquet")
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 7))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names match in order and rows match in any order, within floating-point tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    actual_rows, expected_rows = (
        _sort_rows([tuple(row.values()) for row in tbl.to_pylist()])
        for tbl in (actual_table, expected_table)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        cells = zip(actual_table.column_names, actual_row, expected_row)
        mismatches = {
            name: (left, right)
            for name, left, right in cells
            if not _values_match(left, right)
        }
        assert (
            not mismatches
        ), f"row {actual_row[:2]} differs (actual, expected): {mismatches}"
    assert len(actual_rows) == len(expected_rows)
