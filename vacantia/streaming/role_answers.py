"""Streaming inference for role classification requests, with exactly-once output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.models import roles
from vacantia.models.registry import SavedModel
from vacantia.models.scoring import role_requests
from vacantia.session import run_concurrently
from vacantia.sources import schemas
from vacantia.sources.stored import StoredTable
from vacantia.streaming.base import (
    LandingStream,
    cached,
    build_key_range_filter,
    find_existing_rows,
)


class RoleScoringStream(LandingStream):
    """Scores valid requests with the saved classifier, appends the predictions, and quarantines invalid requests.

    Requests are deduplicated against the output tables, so even very late retries add no duplicates and no
    state accumulates in memory.
    """

    schema = schemas.SCORE_REQUESTS

    def __init__(
        self, spark: SparkSession, landing_dir: str, output_dir: str, model_dir: str
    ):
        super().__init__(spark, landing_dir, output_dir)
        self._model = SavedModel(spark, model_dir, roles.NAME).load()
        self._answers = StoredTable(spark, f"{output_dir}/role_answers")
        self._invalid = StoredTable(spark, f"{output_dir}/invalid_requests")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score a micro-batch and append only new request IDs to each table, so that replays are idempotent."""
        with cached(role_requests(batch_df)) as requests_df:
            in_range = build_key_range_filter(requests_df, "request_id")

            def append_new(table: StoredTable, df: DataFrame) -> None:
                seen_df = find_existing_rows(
                    table.read(if_absent=df.schema).filter(in_range),
                    requests_df,
                    "request_id",
                )
                table.append(df.join(seen_df, "request_id", "left_anti"))

            error = F.col("problem")
            scored_df = roles.predict(self._model, requests_df.filter(error.isNull()))
            scored_df = scored_df.select(
                "request_id", "received_at", "predicted_role", "confidence"
            )
            invalid_df = requests_df.filter(error.isNotNull()).select(
                "request_id", "received_at", error.alias("reason")
            )
            run_concurrently(
                self.spark,
                lambda: append_new(self._answers, scored_df),
                lambda: append_new(self._invalid, invalid_df),
            )

    def read(self) -> DataFrame:
        return self._answers.read()

    def invalid_requests(self) -> DataFrame:
        """Return all quarantined requests with their rejection reasons."""
        return self._invalid.read()
