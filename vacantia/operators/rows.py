"""Schema validation, column casting, and filtering on expensive derived columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

from vacantia.errors import SchemaError
from vacantia.functions.dates import ISO_TIMESTAMP


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise a SchemaError if required columns are missing. ``table_name`` identifies the table in the message."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to the given types, skipping absent columns. Values that cannot be cast become null."""
    casts = {}
    for field in df.schema:
        target_type = types.get(field.name, field.dataType)
        if (field.dataType, target_type) == (TimestampType(), StringType()):
            casts[field.name] = F.date_format(field.name, ISO_TIMESTAMP)
        elif target_type != field.dataType:
            casts[field.name] = F.col(field.name).try_cast(target_type)
    return df.withColumns(casts) if casts else df


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on an expensive derived column without evaluating it twice.

    With ``where``, predicate pushdown inlines the column's entire expression into the filter.
    A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
