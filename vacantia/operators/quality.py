"""Column profiling and completeness metrics for key fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    StructField,
    TimestampType,
)

from vacantia.functions.expressions import nested_literal, exact_column
from vacantia.functions.labels import is_known_level
from vacantia.functions.numbers import nan_to_null, percent
from vacantia.functions.salary import mid_salary
from vacantia.operators.ordering import merge_group

_DIGEST_BYTES = 32

# Theta sketches with 2^14 entries are exact up to that cardinality and have a 0.8% standard error above it.
_SKETCH_BITS = 14


def _fingerprint(field: StructField) -> Column:
    """Return a fingerprint of at most 32 bytes that identifies each distinct value, or null for a missing value."""
    value = exact_column(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        # Adding zero normalizes -0.0 to 0.0.
        value = nan_to_null(value) + 0.0
    elif isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif field.dataType.typeName() in ("array", "map", "struct"):
        value = F.to_json(value)
    encoded = (
        value
        if isinstance(field.dataType, BinaryType)
        else value.cast("string").cast("binary")
    )
    return F.when(F.length(encoded) < _DIGEST_BYTES, encoded).otherwise(
        F.unhex(F.sha2(encoded, 256))
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with its data type, missing count and percentage, and exact distinct count.

    All columns share one scan and one pre-aggregated shuffle. Long values are hashed before the shuffle.
    """
    fields = table.schema.fields
    unpivoted = table.select(
        F.posexplode(F.array(*map(_fingerprint, fields))).alias("column_no", "value")
    )
    value_counts = unpivoted.groupBy("column_no", "value").agg(
        F.count("*").alias("rows")
    )
    # Add a zero-count row per column so that every column is reported even when the table is empty.
    all_columns = table.sparkSession.range(0, len(fields), 1, 1).select(
        F.col("id").alias("column_no")
    )
    counts = (
        value_counts.unionByName(
            all_columns.withColumn("rows", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias(
                "missing_count"
            ),
            F.count("value").alias("unique_values"),
        )
    )
    name_and_type = nested_literal(table.dtypes, "array<array<string>>")[
        F.col("column_no")
    ]
    return counts.select(
        name_and_type[0].alias("column_name"),
        name_and_type[1].alias("data_type"),
        "missing_count",
        percent("missing_count", "rows").alias("missing_pct"),
        "unique_values",
    )


def estimate_profile(table: DataFrame, by: str = "source") -> DataFrame:
    """Return a lightweight profile per group and column, with exact null counts and approximate distinct counts.

    Only sketches are shuffled, and they are merged in two stages so that no single task receives the sketches
    of all partitions. The estimates depend only on the values, not on row order.
    """

    def summarize_column(name: str) -> Column:
        value = exact_column(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("missing_count"),
            F.theta_sketch_agg(
                F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
            ).alias("sketch"),
        )

    grouped = table.withColumn("_group", merge_group()).groupBy(by, "_group")
    partials = grouped.agg(
        F.array(*map(summarize_column, table.columns)).alias("summaries")
    ).select(by, F.inline("summaries"))
    return partials.groupBy(by, "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("missing_count").alias("missing_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "unique_values"
        ),
    )


def field_coverage(postings: DataFrame, *by: str) -> DataFrame:
    """Return salary and experience level coverage as counts and percentages, overall or per group."""
    counts = postings.groupBy(*by).agg(
        F.count("*").alias("postings"),
        F.count(mid_salary()).alias("salary_rows"),
        F.count_if(is_known_level("experience_level")).alias("experience_known_rows"),
    )
    return counts.select(
        *by,
        "postings",
        "salary_rows",
        (F.col("postings") - F.col("salary_rows")).alias("salary_missing_rows"),
        percent("salary_rows", "postings").alias("salary_pct"),
        "experience_known_rows",
        (F.col("postings") - F.col("experience_known_rows")).alias(
            "experience_unknown_rows"
        ),
        percent("experience_known_rows", "postings").alias("experience_pct"),
    )
