"""Streaming ingestion of search result pages into a deduplicated table of fresh live ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators import live_feed
from vacantia.operators.merging import (
    VACANCY_KEY,
    deduplicate_by_job_id,
    without_repeats,
)
from vacantia.session import run_concurrently
from vacantia.sources import schemas
from vacantia.sources.upserts import REMOVED, REVISION, KeyedTable, MergeRule
from vacantia.streaming.base import LandingStream, cached, find_existing_rows

_ORDER_COLUMNS = ["page_id", "item_no"]

# The columns needed for deduplication.
_KEY_COLUMNS = ["job_id", *_ORDER_COLUMNS, *VACANCY_KEY]


class LiveAds(LandingStream):
    """Deduplicates fresh ads by job ID and then by vacancy, keeping the first regardless of page arrival order.

    ``live_ads`` holds the result. ``first_ads`` retains the first ad for every job ID, including ads dropped as
    duplicates of an earlier ad for the same vacancy. A late-arriving page can replace that earlier ad with one
    for a different vacancy, in which case the duplicate must be promoted to ``live_ads``.
    """

    schema = schemas.API_PAGES

    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str):
        super().__init__(spark, landing_dir, output_dir)
        self._ads = KeyedTable(
            spark,
            f"{output_dir}/live_ads",
            MergeRule(VACANCY_KEY, [REVISION], last_wins=True),
        )
        self._first_ads = KeyedTable(
            spark, f"{output_dir}/first_ads", MergeRule(["job_id"], _ORDER_COLUMNS)
        )
        self._unreadable = KeyedTable(
            spark, f"{output_dir}/unreadable_pages", MergeRule(["page_id"], ["reason"])
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert into ``live_ads`` before ``first_ads``, so that a retry detects the same changes."""
        with cached(live_feed.parse_pages(batch_df)) as pages_df:
            ads_df = live_feed.normalize_ads(
                live_feed.drop_stale_ads(live_feed.flatten_pages(pages_df))
            )
            with cached(deduplicate_by_job_id(ads_df)) as new_df:
                self._update_vacancies(new_df, batch_id)
                run_concurrently(
                    self.spark,
                    lambda: self._first_ads.upsert(new_df),
                    lambda: self._unreadable.upsert(
                        live_feed.unreadable_pages(pages_df)
                    ),
                )

    def read(self) -> DataFrame:
        return self._ads.read()

    def unreadable_pages(self) -> DataFrame:
        """Return all quarantined pages with their failure reasons."""
        return self._unreadable.read()

    def _update_vacancies(self, new_df: DataFrame, batch_id: int) -> None:
        """Upsert the first ad for each changed vacancy, or a tombstone if it has no ads left.

        Stored ads are read in full only when one is promoted because another job moved to a different vacancy.
        """
        old_df = self._first_ads.read_unmerged(if_absent=new_df.schema)
        with (
            cached(self._changed_vacancies(old_df, new_df)) as changes_df,
            cached(changes_df.filter(~F.col("_is_new"))) as vacated_df,
        ):
            live_df = find_existing_rows(new_df, changes_df.filter("_is_new"), "job_id")
            if vacated_df.count():
                live_df = live_df.unionByName(
                    deduplicate_by_job_id(
                        find_existing_rows(old_df, vacated_df, "job_id")
                    )
                )
            tombstones_df = changes_df.filter(F.isnull("job_id")).select(VACANCY_KEY)
            metadata_cols = {
                REMOVED: F.isnull("job_id"),
                REVISION: F.lit(batch_id).cast("long"),
            }
            self._ads.upsert(
                live_df.unionByName(
                    tombstones_df, allowMissingColumns=True
                ).withColumns(metadata_cols)
            )

    @staticmethod
    def _changed_vacancies(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Find vacancies that have a new first ad or lost a job to another vacancy, in one scan of the key columns.

        ``job_id`` identifies the vacancy's first ad, or is null if none remains. ``_is_new`` indicates whether
        that ad comes from the current batch.
        """
        # The join implies the not-null filter. Making it explicit lets both branches reuse the same scan and shuffle.
        old_keys_df = (
            old_df.select(_KEY_COLUMNS)
            .filter(F.isnotnull("job_id"))
            .repartition("job_id")
        )
        sort_key = F.struct(_ORDER_COLUMNS)
        vacancy_key = F.struct(VACANCY_KEY)
        new_keys_df = new_df.select(
            "job_id", sort_key.alias("fresh_order"), vacancy_key.alias("fresh_vacancy")
        )
        has_moved = (F.col("fresh_order") < sort_key) & (
            F.col("fresh_vacancy") != vacancy_key
        )
        vacated_df = (
            old_keys_df.join(new_keys_df, "job_id")
            .filter(has_moved)
            .select(VACANCY_KEY)
            .distinct()
        )

        all_keys_df = old_keys_df.withColumn("_is_new", F.lit(False)).union(
            new_df.select(*_KEY_COLUMNS, F.lit(True))
        )
        df = without_repeats(all_keys_df).join(
            vacated_df.withColumn("_is_vacated", F.lit(True)), VACANCY_KEY, "full"
        )
        return df.filter("_is_new OR _is_vacated").select(
            *VACANCY_KEY, "job_id", "_is_new"
        )
