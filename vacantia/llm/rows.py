"""Helpers for building document keys and adding result columns to DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key() -> Column:
    """Build a composite key from a document's id and a hash of its text.

    The key supports joins on rows with null ids and distinguishes different texts that share an id.
    """
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once per row.

    Spark inlines projected expressions into downstream filters. Using a generator prevents this re-evaluation.
    """
    tmp_col = unused_column_name(df, "fields")
    exploded = df.withColumn(tmp_col, F.explode(F.array(struct_expr)))
    return exploded.withColumns(
        {name: F.col(tmp_col)[name] for name in exploded.schema[tmp_col].dataType.names}
    ).drop(tmp_col)
