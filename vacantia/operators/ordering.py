"""Deduplication, top-k, row numbering and ranking that avoid processing a large group in a single task."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.errors import SchemaError
from vacantia.functions.expressions import ColumnOrName, nested_literal
from vacantia.sources.scratch import materialize

# The arrival key of unioned tables. The name is reserved so that no input column is mistaken for it.
ARRIVAL = "_arrival"

# The columns that uniquely identify a row and define arrival order, for each kind of table.
_ARRIVAL_KEYS = (
    (ARRIVAL,),
    ("row_no",),
    ("page_id", "item_no"),
    ("upload_id", "record_no"),
)

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
POSITION_BITS = 33

# Large per-partition results are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 512


def has_arrival_key(df: DataFrame) -> bool:
    return any(set(key) <= set(df.columns) for key in _ARRIVAL_KEYS)


def arrival_key(df: DataFrame) -> list[str]:
    """Return the columns that uniquely identify rows and order them by arrival."""
    for key in _ARRIVAL_KEYS:
        if set(key) <= set(df.columns):
            return list(key)
    raise SchemaError(
        "the table has no column that orders its rows; add a unique integer row_no"
    )


def validate_arrival_key(df: DataFrame, name: str) -> None:
    """Raise a SchemaError, referring to the table as ``name``, if its arrival key has nulls or duplicates."""
    key = arrival_key(df)
    has_null = F.array_contains(F.array(*map(F.isnull, key)), True)
    if not df.groupBy(key).count().filter((F.col("count") > 1) | has_null).isEmpty():
        raise SchemaError(
            f"{name} has rows whose {', '.join(key)} is blank, no integer or repeated; mend or rename it"
        )


def union_in_order(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, adding an ``ARRIVAL`` key that orders rows by input, then by original key."""

    def with_arrival_key(position: int, df: DataFrame) -> DataFrame:
        key = arrival_key(df)
        original_key = (
            F.col(ARRIVAL) if key == [ARRIVAL] else F.array(*key).cast("array<bigint>")
        )
        return df.withColumn(
            ARRIVAL, F.concat(F.array(F.lit(position).cast("bigint")), original_key)
        )

    keyed_dfs = [with_arrival_key(position, df) for position, df in enumerate(dfs)]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), keyed_dfs
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    k: int | None,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group, or all rows if ``k`` is None, numbered from 1.

    Spark also applies a limit on ``row_number`` before the shuffle, so each task sends at most
    ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = df.withColumn(rank, row_number)
    return ranked if k is None else ranked.filter(F.col(rank) <= k)


def keep_first(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order`` (arrival order by default)."""
    return top_per_group(df, keys, order or arrival_key(df), 1, "_position").drop(
        "_position"
    )


def merge_group() -> Column:
    """Return the intermediate merge group for a row's partition."""
    return F.spark_partition_id() % _MERGE_GROUPS


def take_ordered(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows in ``order`` from a scan with any number of partitions.

    ``orderBy().limit()`` alone sends ``k`` rows from every partition to one task, which is a lot of data
    for a million partitions. Merging in intermediate groups first bounds that task's input.
    """
    grouped = df.withColumn("_group", merge_group())
    candidates = top_per_group(grouped, ["_group"], order, k, "_position").drop(
        "_group", "_position"
    )
    return candidates.orderBy(*order).limit(k)


def rank_top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, rank: str = "rank_no"
) -> DataFrame:
    """Return the first ``k`` rows of an aggregate, numbered from 1. Only these rows are ranked in a single task."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    )


def _range_offsets(ranged: DataFrame, amount: Column) -> tuple[Column, int]:
    """Return the sum of ``amount`` over preceding range partitions, and the total. Collects one value per partition."""
    totals = dict(ranged.groupBy("_range").agg(F.sum(amount)).collect())
    ordered = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    return nested_literal(list(accumulate(ordered, initial=0)), "array<bigint>")[
        F.col("_range")
    ], sum(totals.values())


def position_in_partition() -> Column:
    """Return a row's 0-based position in its partition. It is nondeterministic, so materialize it before use."""
    return F.monotonically_increasing_id().bitwiseAND((1 << POSITION_BITS) - 1)


def with_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], out_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, by a unique ``order``.

    Rows are range-partitioned, sorted and materialized, so their positions are stable even if an executor
    is lost. A row's number is its position plus the sizes of the preceding partitions. Pass a narrow
    DataFrame and join the numbers back.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(
        ordered.withColumns(
            {"_range": F.spark_partition_id(), "_place": position_in_partition()}
        )
    )
    offset, _ = _range_offsets(ranged, F.lit(1))
    return ranged.withColumn(out_col, offset + F.col("_place") + 1).drop(
        "_range", "_place"
    )


def centred_ranks(histogram: DataFrame, value: str, count: str) -> DataFrame:
    """Rank the observations of a histogram, where each row represents ``count`` observations of ``value``.

    Adds ``rank``, the value's average rank minus the mean of all ranks, and ``tied``, the number of
    observations with the value. Even a heavily skewed value takes only a few rows. Each range partition
    is ranked by its own task and offset by the observation count of the preceding partitions.
    """
    ranged = materialize(
        histogram.repartitionByRange(value).withColumn("_range", F.spark_partition_id())
    )
    offset, total_count = _range_offsets(ranged, F.col(count))
    window = Window.partitionBy("_range").orderBy(value)
    running_count = F.sum(count).over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tied = F.sum(count).over(window.rangeBetween(Window.currentRow, Window.currentRow))
    return ranged.withColumns(
        {"rank": offset + running_count - (tied + total_count) / 2, "tied": tied}
    ).drop("_range")
