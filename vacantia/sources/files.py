"""I/O for user-supplied paths: CSV, Parquet, JSON, or a table written by another job."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

from vacantia.errors import MissingInputError, SchemaError
from vacantia.functions.dates import ISO_TIMESTAMP
from vacantia.functions.expressions import exact_column
from vacantia.functions.numbers import nan_to_null
from vacantia.operators.ordering import (
    ARRIVAL,
    POSITION_BITS,
    validate_arrival_key,
    has_arrival_key,
    with_row_numbers,
    position_in_partition,
)
from vacantia.operators.rows import cast_columns
from vacantia.operators.uploads import split_csv_record
from vacantia.sources import schemas
from vacantia.sources.filesystem import Location
from vacantia.sources.scratch import materialize
from vacantia.sources.stored import StoredTable, VersionedOutput, store
from vacantia.sources.upserts import read_current

log = logging.getLogger(__name__)

# Standard CSV: header row, quotes escaped by doubling, multiline fields and preserved whitespace.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def input_exists(spark: SparkSession, path: str) -> bool:
    """Return whether an input exists at ``path``. A table with no committed version counts as missing."""
    versions = VersionedOutput(spark, path)
    return (
        versions.current() is not None
        if versions.last_number()
        else versions.root.exists()
    )


def _require_input(spark: SparkSession, path: str) -> Location:
    if not input_exists(spark, path):
        raise MissingInputError(f"no input at {path}")
    return Location(spark, path)


def _has_format(location: Location, suffix: str) -> bool:
    return location.path.lower().endswith(
        (f".{suffix}", f".{suffix}.gz")
    ) or location.holds(f"[!_.]*.{suffix}*")


def _read_csv(spark: SparkSession, path: str, rejects_path: str | None) -> DataFrame:
    """Read all CSV columns as strings. Files in a directory are read in parallel and must have the same header.

    Spark truncates records to the header width and keeps the raw text only for those with too few or too many fields.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, enforceSchema=False, columnNameOfCorruptRecord="_misfit"
    )
    header = reader.csv(path).schema
    if not header.names:
        return reader.csv(path)
    df = reader.schema(StructType(list(header)).add("_misfit", "string")).csv(path)
    has_last_field = exact_column(header.names[-1]).isNotNull()
    has_extra_fields = F.isnotnull("_misfit") & (
        has_last_field | (F.size(split_csv_record("_misfit")) > len(header))
    )
    rejected_df = df.filter(has_extra_fields).select(
        F.col("_metadata.file_path"), F.col("_misfit").alias("record")
    )
    if first_reject := rejected_df.first():
        if not rejects_path:
            raise SchemaError(
                f"{first_reject.file_path} has a record with more cells than its header: {first_reject.record[:200]}"
            )
        log.warning(
            "records of %s with more cells than its header are set aside in %s",
            path,
            rejects_path,
        )
    if rejects_path and (first_reject or input_exists(spark, rejects_path)):
        store(rejected_df, rejects_path)
    return df.filter(~has_extra_fields).drop("_misfit")


def _add_file_order_column(
    df: DataFrame, output_col: str, is_parquet: bool
) -> DataFrame:
    """Add an integer sort key ordered by file path, then row position. Values have gaps between files.

    Parquet exposes a row index. CSV does not, so its rows are numbered on read and materialized.
    """
    file_col = F.col("_metadata.file_path").alias("_file")
    if is_parquet:
        indexed_df = df.select(
            "*", file_col, F.col("_metadata.row_index").alias("_line")
        )
    else:
        indexed_df = materialize(
            df.select("*", file_col, position_in_partition().alias("_line"))
        )
    files_df = with_row_numbers(
        indexed_df.groupBy("_file").agg(F.min("_line").alias("_first_line")),
        ["_file"],
        "_file_no",
    )
    sort_key = (
        F.shiftleft(F.col("_file_no") - 1, POSITION_BITS)
        + F.col("_line")
        - F.col("_first_line")
        + 1
    )
    return (
        indexed_df.join(files_df, "_file")
        .withColumn(output_col, sort_key)
        .drop("_file", "_line", "_first_line", "_file_no")
    )


def read_input(
    spark: SparkSession,
    path: str,
    schema: str = schemas.ORDERED_ROWS,
    ordered: bool = True,
    rejects_path: str | None = None,
) -> DataFrame:
    """Read a file, a directory or a job's output. Raises MissingInputError if it does not exist.

    Columns in ``schema`` are cast to its types, with invalid values becoming null; other columns are
    unchanged. If ``ordered``, the schema's first column is the sort key, and is generated from file order
    when missing. Raises SchemaError if a supplied ``row_no`` has nulls or duplicates. CSV records with more
    fields than the header are quarantined in a table at ``rejects_path`` if set, and raise SchemaError otherwise.
    """
    location = _require_input(spark, path)
    declared_schema = StructType.fromDDL(schema)
    version = VersionedOutput(spark, path).current()
    is_csv = _has_format(version or location, "csv")
    if is_csv:
        df = _read_csv(spark, (version or location).path, rejects_path)
        if ARRIVAL in df.columns:
            df = df.withColumn(ARRIVAL, F.from_json(ARRIVAL, "array<bigint>"))
    else:
        df = (
            read_current(StoredTable(spark, path))
            if version
            else spark.read.parquet(location.path)
        )

    order_col = declared_schema[0].name
    column_types = {field.name: field.dataType for field in declared_schema}
    if ordered and order_col == "row_no" and has_arrival_key(df):
        validate_arrival_key(cast_columns(df, column_types), path)
    elif ordered and order_col not in df.columns:
        df = _add_file_order_column(df, order_col, is_parquet=not is_csv)
    return cast_columns(df, column_types)


def _read_whole_text_files(
    spark: SparkSession, path: str, pattern: str, id_col: str
) -> DataFrame:
    """Read each matching file as one row with its ``text``, numbered from 1 by modification time, then ``path``.

    Spark lists zero-byte files but returns no rows for them. They are numbered last, with a null ``text``.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    )
    path_without_scheme = F.regexp_replace("path", "^[^/]*/+", "")
    # Convert Spark's file listing to a DataFrame inside the JVM to avoid copying every path to Python.
    listing_df = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(files_df._jdf.inputFiles())).alias("path")
    )
    paths_df = listing_df.withColumn("path", path_without_scheme)
    contents_df = files_df.withColumn("path", F.col("_metadata.file_path")).withColumn(
        "path", path_without_scheme
    )

    metadata_df = paths_df.join(
        contents_df.select("path", "modificationTime"), "path", "left"
    )
    file_ids_df = with_row_numbers(
        metadata_df, [F.asc_nulls_last("modificationTime"), "path"], id_col
    ).select("path", id_col)
    empty_files_df = file_ids_df.join(contents_df, "path", "left_anti")
    text_df = contents_df.join(file_ids_df, "path").withColumn(
        "text", F.col("content").cast("string")
    )
    return text_df.unionByName(empty_files_df, allowMissingColumns=True)


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV uploads as one row per file, from a directory of CSV files or a Parquet uploads table."""
    location = _require_input(spark, path)
    if not _has_format(location, "csv"):
        return spark.read.schema(schemas.CSV_UPLOADS).parquet(location.path)
    return _read_whole_text_files(spark, location.path, "*.csv", "upload_id").select(
        "upload_id",
        F.col("modificationTime").alias("landed_at"),
        F.url_decode(
            F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
        ).alias("file_name"),
        F.col("text").alias("csv_text"),
    )


def _read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each JSON file as one API page. Request fields missing from the partition path are null."""
    files_df = _read_whole_text_files(spark, path, "*.json", "page_id")
    pages_df = files_df.withColumnsRenamed(
        {"modificationTime": "fetched_at", "text": "payload"}
    )
    return pages_df.select(
        [
            (F.col(field.name) if field.name in pages_df.columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schemas.API_PAGES)
        ]
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed API search pages with their request parameters.

    Accepts Parquet, JSON Lines with one page per line, or raw API responses, one per file, in directories
    partitioned by request parameters: ``search_query=analyst/search_location=Pune/1.json``.
    """
    location = _require_input(spark, path)
    if location.holds("{country,search_query}=*/{*,*/*,*/*/*,*/*/*/*}.json"):
        return _read_payload_files(spark, location.path)
    reader = spark.read.schema(schemas.API_PAGES)
    if _has_format(location, "json") or _has_format(location, "jsonl"):
        return reader.json(location.path, mode="FAILFAST")
    return reader.parquet(location.path)


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    """Build a CSV writer. Nested types, which CSV lacks, are serialized as JSON; NaN and null become empty fields."""
    converted_cols = {}
    for field in df.schema:
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            converted_cols[field.name] = F.to_json(exact_column(field.name))
        elif isinstance(field.dataType, DoubleType | FloatType):
            converted_cols[field.name] = nan_to_null(exact_column(field.name))
    flat_df = df.withColumns(converted_cols) if converted_cols else df
    return flat_df.write.options(**CSV_OPTIONS, timestampFormat=ISO_TIMESTAMP)


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with headers to a new version directory under ``path``, and return that directory's path."""
    return (
        VersionedOutput(df.sparkSession, path)
        .publish(lambda version_dir: _csv_writer(df).csv(version_dir.path))
        .path
    )


def replace_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to numbered files in ``path``, starting at ``rows-000000.csv``, each with a header.

    Files are written to a staging directory, then moved over the existing ones. Leftover files from a
    previous write are truncated to the header. Other files in the directory are untouched.
    """
    output_dir = Location(df.sparkSession, path)
    staging_dir = output_dir / f"_staging-{uuid4().hex}"

    def write_to_staging(source_df: DataFrame, name: str) -> list[Location]:
        _csv_writer(source_df).csv((staging_dir / name).path)
        return [
            staging_dir / name / part for part in (staging_dir / name).names("part-*")
        ]

    try:
        part_files = write_to_staging(df, "rows")
        if stale_files := output_dir.names(f"rows-{'[0-9]' * 6}.csv")[
            len(part_files) :
        ]:
            header = write_to_staging(df.limit(0), "header")[0].read_bytes()
            for name in stale_files:
                (output_dir / name).overwrite(header)
        for index, part in enumerate(part_files):
            part.move_onto(output_dir / f"rows-{index:06d}.csv")
    finally:
        staging_dir.remove_own_folder()
