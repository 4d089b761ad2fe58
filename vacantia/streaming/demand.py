"""Streaming monthly demand reports. Late-arriving postings always count toward the month they were posted in."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators import reports
from vacantia.sources.stored import StoredTable
from vacantia.streaming.base import LandingStream, cached, find_existing_rows


def _month_partition() -> Column:
    return F.coalesce("month", F.lit("undated"))


def _collect_month_partitions(df: DataFrame) -> set[str]:
    """Collect the distinct month partitions in ``df``. The result is bounded by the number of calendar months."""
    return {row[0] for row in df.select(_month_partition()).distinct().collect()}


class MonthlyRoleDemand(LandingStream):
    """Counts postings per month and role. Spark's state store holds one running count per group."""

    schema = "posted_date timestamp, role_label string"
    output_mode = "update"

    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str):
        super().__init__(spark, landing_dir, output_dir)
        self._report = StoredTable(spark, f"{output_dir}/monthly_role_demand")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return reports.monthly_role_demand(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's updated totals into the report. Totals only increase, so the maximum is the latest."""
        with cached(batch_df) as new_df:
            old_df = self._report.read(
                _collect_month_partitions(new_df), if_absent=new_df.schema
            )
            df = (
                old_df.unionByName(new_df)
                .groupBy("month", "role_label")
                .agg(F.max("postings").alias("postings"))
            )
            self._report.replace_slices(df, _month_partition())

    def read(self) -> DataFrame:
        return self._report.read()


def _compute_demand_delta(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Compute each job's increment per month and skill: its new mentions, and one posting if not already counted."""
    combined_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
        old_df.withColumn("is_new", F.lit(False))
    )
    by_job = reports.mentions(combined_df, "month", "job_id", "is_new").groupBy(
        "month", "skill", "job_id"
    )
    is_new_job = F.bool_and("is_new") & F.col("job_id").isNotNull()
    return by_job.agg(
        F.count_if("is_new").alias("mentions"),
        is_new_job.cast("long").alias("postings"),
    ).drop("job_id")


class MonthlySkillDemand(LandingStream):
    """Maintains mention counts and exact distinct job counts per month and skill.

    Exact counts require the skills of every job processed so far. This state is unbounded, so it is kept in
    a table partitioned by month rather than in Spark's state store. Each micro-batch reads only the affected
    partitions and explodes stored skills only for jobs that reappear in the batch.
    """

    schema = "job_id string, posted_date timestamp, skill_tags string"

    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str):
        super().__init__(spark, landing_dir, output_dir)
        self._report = StoredTable(spark, f"{output_dir}/monthly_skill_demand")
        self._counted = StoredTable(spark, f"{output_dir}/counted_jobs")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(reports.posted_month(), "job_id", "skill_tags")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the report before recording the jobs as counted, so that a retry identifies the same jobs as new."""
        if self._counted.has_load(batch_id):
            return
        with cached(batch_df) as new_df:
            if not self._report.has_load(batch_id):
                self._report.replace_slices(
                    self._updated_months(new_df), _month_partition(), batch_id
                )
            self._counted.append(new_df, _month_partition(), batch_id)

    def read(self) -> DataFrame:
        return self._report.read()

    def _updated_months(self, new_df: DataFrame) -> DataFrame:
        months = _collect_month_partitions(new_df)
        old_df = find_existing_rows(
            self._counted.read(months, if_absent=new_df.schema), new_df, "job_id"
        )
        delta_df = _compute_demand_delta(new_df, old_df)
        grouped = (
            self._report.read(months, if_absent=delta_df.schema)
            .unionByName(delta_df)
            .groupBy("month", "skill")
        )
        return grouped.agg(
            F.sum("mentions").alias("mentions"), F.sum("postings").alias("postings")
        )
