"""Deterministic train/test splits.

Rows are assigned by a seeded hash of ``row_no``; distinct row numbers never collide. By default, the
quarter of rows with the lowest hashes forms the test set. Only the threshold hash has to be found, so
no stratum needs a full sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.sources.scratch import materialize

TEST_FRACTION = 0.25
SEED = 42


def _lot(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("row_no").cast("long"))


def _compute_split_thresholds(
    df: DataFrame, strata: list[str], test_fraction: float, seed: int
) -> DataFrame:
    """Compute each stratum's ``cut``: the lowest hash left after holding out ``test_fraction`` of rows, rounded up.

    The hashes of n rows are counted in about sqrt(n) equal-width buckets, and only the bucket containing the
    threshold is sorted. Neither step gives a task much more than sqrt(n) rows. The threshold buckets are
    materialised so that the planner sees how few there are and does not shuffle all hashes for the join.
    """
    bucket_bits = 1 + df.count().bit_length() // 2
    hashes = df.select(
        *strata,
        _lot(seed).alias("cut"),
        F.shiftright(_lot(seed), 64 - bucket_bits).alias("range")
    )
    window = Window.partitionBy(*strata)
    bucket_size = F.count("*")
    total = F.sum(bucket_size).over(window)
    offset = F.sum(bucket_size).over(window.orderBy("range")) - bucket_size
    test_count = F.least(F.ceil(total * test_fraction), total - 1)
    buckets = hashes.groupBy(*strata, "range").agg(
        bucket_size.alias("size"), (test_count - offset + 1).alias("place")
    )
    threshold_buckets = materialize(
        buckets.filter(F.col("place").between(1, F.col("size")))
    )
    candidates = hashes.join(threshold_buckets, [*strata, "range"])
    rank = F.row_number().over(Window.partitionBy(*strata, "range").orderBy("cut"))
    return (
        candidates.withColumn("is_cut", rank == F.col("place"))
        .filter("is_cut")
        .select(*strata, "cut")
    )


def _split_name(threshold: Column, seed: int) -> Column:
    return F.when(_lot(seed) < threshold, "test").otherwise("train")


def stratified_split(
    df: DataFrame,
    label_col: str = "role_label",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return labelled rows with ``split_name``, stratified by label. Each label keeps at least one training row."""
    cutoffs = materialize(
        _compute_split_thresholds(df, [label_col], test_fraction, seed)
    )
    return (
        df.join(cutoffs, label_col)
        .withColumn("split_name", _split_name(cutoffs["cut"], seed))
        .drop(cutoffs["cut"])
    )


def random_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``, assigning each row to the training or test set without stratification."""
    cutoffs = _compute_split_thresholds(df, [], test_fraction, seed).collect()
    return df.withColumn(
        "split_name", _split_name(F.lit(cutoffs[0].cut if cutoffs else None), seed)
    )


def training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split_name") == "train")


def held_out_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split_name") == "test")
