"""Base class and helpers for checkpointed streaming jobs that read a landing directory and write stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


class LandingStream(ABC):
    """Base class for jobs that stream Parquet files from a landing directory using ``schema``.

    The checkpoint is stored in the output directory so that the two stay together. On restart, Spark
    replays the uncommitted micro-batch, so ``absorb`` must be idempotent, even if the batch was
    partially written.
    """

    schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str):
        self.spark = spark
        self.landing_dir = str(landing_dir)
        self.output_dir = str(output_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations ahead of the ``foreachBatch`` sink."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table."""

    def start(
        self,
        trigger_interval: str | None = None,
        max_bytes_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute". By default, process available data and stop."""
        rate_limits = (
            {"maxBytesPerTrigger": max_bytes_per_trigger}
            if max_bytes_per_trigger
            else {}
        )
        stream_df = (
            self.spark.readStream.schema(self.schema)
            .options(**rate_limits)
            .parquet(self.landing_dir)
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.output_dir}/checkpoints/{type(self).__name__}",
            )
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self.absorb)
            .start()
        )

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start().awaitTermination()

    def backfill(self, loads: Iterable[DataFrame]) -> DataFrame:
        """Replay historical loads through the landing directory one at a time and return the output table."""
        columns = StructType.fromDDL(self.schema).names
        for load_df in loads:
            load_df.select(columns).write.mode("append").parquet(self.landing_dir)
            self.catch_up()
        return self.read()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across multiple writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def find_existing_rows(
    stored_df: DataFrame, batch_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the stored rows whose join key appears in a cached batch.

    With the batch on the right side of the semi join, Spark can broadcast it when it is small and avoid
    shuffling the stored table.
    """
    return stored_df.join(batch_df.select(join_key), join_key, "left_semi")


def build_key_range_filter(batch_df: DataFrame, key_col: str) -> Column:
    """Build a range predicate covering all integer keys in a cached batch, for Parquet data skipping.

    Keys are bucketed by the log2 of their distance from the maximum key, which yields at most 65 ranges.
    An isolated old key gets its own range, so it does not force a scan of everything written since.
    """
    max_key = batch_df.agg(F.max(key_col)).first()[0]
    bucket = F.floor(F.log2(F.lit(max_key).cast("decimal(20, 0)") - F.col(key_col) + 1))
    key_ranges = (
        batch_df.filter(F.isnotnull(key_col))
        .groupBy(bucket)
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    return reduce(
        or_,
        (F.col(key_col).between(lower, upper) for _, lower, upper in key_ranges),
        F.lit(False),
    )
