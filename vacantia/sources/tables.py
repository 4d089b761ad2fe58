"""Readers for input tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators.ordering import arrival_key, has_arrival_key
from vacantia.sources import schemas
from vacantia.sources.filesystem import Location

# Spark's minimum file split size.
_SMALLEST_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.BY_TABLE[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def _pieces(file: Location) -> int:
    """Return how many tasks can read a file in parallel. Multiline CSV is not splittable."""
    if not file.path.endswith(".parquet"):
        return 1
    return min(file.row_groups(), 1 + file.size() // _SMALLEST_SPLIT_BYTES)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a source DataFrame across all cores if its input splits would use at most half of them.

    Useful before expensive text processing. An input with enough files or row groups is returned
    unchanged, so large inputs do not incur a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # The public inputFiles() makes one Py4J call per path, which is slow for large tables.
    files = df._jdf.inputFiles()
    if not files or 2 * len(files) > num_cores:
        return df
    if (
        2 * len(files) * _pieces(Location(df.sparkSession, unquote(files[0])))
        > num_cores
    ):
        return df
    # Round-robin repartitioning sorts rows first for determinism. Hash partitioning on a unique key avoids the sort.
    return (
        df.repartition(num_cores, *arrival_key(df))
        if has_arrival_key(df)
        else df.repartition(num_cores)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table, repartitioning it if needed for expensive per-row processing."""
    return repartition_for_parallelism(read_table(spark, data_dir, table_name))
