"""Parse and validate uploaded CSV files of postings, with one file per input row.

Spark's CSV reader applies one header to all files. Each upload has its own header, so records are
parsed from the raw text instead, which validates and loads any number of files in a single pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.expressions import ColumnOrName, nested_literal
from vacantia.functions.text import or_empty, trim
from vacantia.operators.cleaning import (
    COLUMN_DEFAULTS,
    HEADER_SYNONYMS,
    REQUIRED_COLUMNS,
)
from vacantia.operators.rows import filter_without_pushdown
from vacantia.sources.schemas import POSTING_COLUMNS

# A quoted cell may contain commas, line breaks and doubled quotes. Possessive quantifiers prevent
# backtracking, so a cell of any length is matched in one pass with constant stack space.
_CELL_PATTERN = r'(?:"[^"]*+")*+[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def split_csv_record(record: ColumnOrName) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )


def _unquote(cell: Column) -> Column:
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def _normalize_column_name(cell: Column) -> Column:
    name = _unquote(cell)
    lookup_key = F.translate(F.lower(trim(name)), "-", "_")
    return F.coalesce(
        F.try_element_at(
            nested_literal(HEADER_SYNONYMS, "map<string,string>"), lookup_key
        ),
        name,
    )


def _parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each file into ``column_names`` and ``data_records``, with a header validation ``status``."""
    text = F.replace(
        F.ltrim(or_empty("csv_text"), F.lit("\ufeff")), F.lit("\r\n"), F.lit("\n")
    )
    parsed = uploads.select(
        "upload_id",
        "file_name",
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("records"),
    )
    column_names = F.col("column_names")
    status = (
        F.when(F.size(column_names) == 0, "empty")
        .when(
            F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), column_names)) > 0,
            "missing_required",
        )
        .when(
            F.size(F.array_distinct(column_names)) < F.size(column_names),
            "duplicate_column",
        )
        .otherwise("ok")
    )
    return parsed.select(
        "upload_id",
        "file_name",
        F.coalesce(
            F.transform(split_csv_record(F.get("records", 0)), _normalize_column_name),
            F.array(),
        ).alias("column_names"),
        F.slice("records", 2, F.size("records")).alias("data_records"),
    ).withColumn("status", status)


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per file with its validation status, normalized header and record counts."""
    overlong_records = F.filter(
        "data_records",
        lambda record: F.size(split_csv_record(record)) > F.size("column_names"),
    )
    return _parse_uploads(uploads).select(
        "upload_id",
        "status",
        "column_names",
        F.size("data_records").cast("long").alias("records"),
        F.size(overlong_records).cast("long").alias("overlong_records"),
    )


def read_records(uploads: DataFrame) -> DataFrame:
    """Parse uploads into the canonical columns, with one row per record of a valid file and one per invalid file.

    ``problem`` is null for a valid record. Otherwise it is the file's status, or ``overlong_record`` if
    the record has more cells than the header, in which case ``record`` holds its raw text.
    """
    is_valid_file = F.col("status") == "ok"
    positions = F.transform(
        F.lit(list(POSTING_COLUMNS)),
        lambda name: F.array_position("column_names", name),
    )
    files = _parse_uploads(uploads).withColumns(
        {"width": F.size("column_names"), "positions": positions.cast("array<int>")}
    )
    records_or_placeholder = F.when(is_valid_file, F.col("data_records")).otherwise(
        F.array(F.lit(None))
    )
    records = files.select(
        "*", F.posexplode(records_or_placeholder).alias("index", "record")
    )
    is_overlong = F.size("cells") > F.col("width")

    def extract_column(column_index: int, name: str) -> Column:
        position = F.col("positions")[column_index]
        cell = F.nullif(_unquote(F.get("cells", position - 1)), F.lit(""))
        return (
            F.when(position > 0, cell).otherwise(COLUMN_DEFAULTS.get(name)).alias(name)
        )

    return records.withColumn("cells", split_csv_record("record")).select(
        "upload_id",
        "file_name",
        F.when(is_valid_file, F.col("index") + 1).alias("record_no"),
        F.when(~is_valid_file, F.col("status"))
        .when(is_overlong, "overlong_record")
        .alias("problem"),
        F.when(is_overlong, F.col("record")).alias("record"),
        *(
            extract_column(column_index, name)
            for column_index, name in enumerate(POSTING_COLUMNS)
        ),
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid postings from the output of ``read_records``."""
    return filter_without_pushdown(records, F.col("problem").isNull()).select(
        "upload_id", "record_no", *POSTING_COLUMNS
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected rows from ``read_records`` with their ``reason``. ``record_no`` is null for a rejected file."""
    rejected = filter_without_pushdown(records, F.col("problem").isNotNull())
    return rejected.select(
        "upload_id",
        "file_name",
        "record_no",
        F.col("problem").alias("reason"),
        "record",
    )


def count_rejections(records: DataFrame) -> dict[str, int]:
    """Count rejected files and records by rejection reason."""
    return dict(rejected_records(records).groupBy("reason").count().collect())
