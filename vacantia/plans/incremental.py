"""Incremental loading: upsert each load into a keyed table without reprocessing earlier loads."""

import logging
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators import cleaning, live_feed
from vacantia.operators.rows import filter_without_pushdown, require_columns
from vacantia.sources.upserts import KeyedTable, MergeRule

log = logging.getLogger(__name__)

# Keep the row with the lowest row_no per ad, and the earliest and latest load times across its duplicates.
_FIRST_AD_MERGE_RULE = MergeRule(
    ["ad_key"], ["row_no"], lowest=["first_loaded_at"], highest=["last_loaded_at"]
)

# Order by fetch time so that a late-arriving page never overwrites a newer response.
_LATEST_RESPONSE_MERGE_RULE = MergeRule(
    ["request_key"], ["fetched_at", "page_id"], last_wins=True
)


def split_into_loads(
    df: DataFrame, split_column: Column, boundaries: Sequence
) -> list[DataFrame]:
    """Split rows into ranges of ``split_column``. Each of the ascending ``boundaries`` starts a new load, inclusive."""
    lower_bound_filters = [
        F.lit(True),
        *(split_column >= boundary for boundary in boundaries),
        F.lit(False),
    ]
    return [
        df.filter(current_filter & ~next_filter)
        for current_filter, next_filter in pairwise(lower_bound_filters)
    ]


def split_into_equal_loads(
    df: DataFrame, split_column: Column, num_loads: int
) -> list[DataFrame]:
    """Split rows into ``num_loads`` loads of roughly equal size, ordered by the integer ``split_column``."""
    quantiles = [i / num_loads for i in range(1, num_loads)]
    boundaries = (
        df.agg(F.percentile_approx(split_column, quantiles)).first()[0]
        if quantiles
        else []
    )
    return split_into_loads(df, split_column, boundaries or [0] * len(quantiles))


def _identity(load: DataFrame) -> str:
    """Fingerprint a load by its content, so that new data at a reused path is treated as a new load."""
    row_hash = F.xxhash64(F.struct("*").cast("string")).cast("decimal(20, 0)")
    return "{}:{}".format(*load.agg(F.count("*"), F.sum(row_hash)).first())


def _upsert_new_loads(
    table: KeyedTable,
    loads: Sequence[DataFrame],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    for load_no, load in enumerate(loads, 1):
        fingerprint = _identity(load)
        if table.has_load(fingerprint):
            log.info("load %d is merged already", load_no)
        else:
            table.upsert(transform(load), fingerprint)


def _prepare_ads_for_store(raw: DataFrame) -> DataFrame:
    """Clean a load's ads for upserting. ``full_text`` is derived on read, as it would double storage and merge cost."""
    require_columns(raw, ("row_no", "loaded_at"), "a load of postings")
    ads = filter_without_pushdown(cleaning.clean_rows(raw), cleaning.is_long_enough())
    load_time_columns = {
        name: F.col("loaded_at")
        for name in (*_FIRST_AD_MERGE_RULE.lowest, *_FIRST_AD_MERGE_RULE.highest)
    }
    return ads.withColumns({"ad_key": cleaning.ad_key(), **load_time_columns}).drop(
        "loaded_at", "full_text"
    )


def merge_posting_loads(
    spark: SparkSession, loads: Sequence[DataFrame], store_path: str
) -> DataFrame:
    """Clean each load of raw postings, upsert it into the table of cleaned ads, and return that table.

    A load identical to one already merged is skipped. Source IDs are
    preserved, since renumbering would touch every stored row.
    """
    ads = KeyedTable(spark, store_path, _FIRST_AD_MERGE_RULE)
    _upsert_new_loads(ads, loads, _prepare_ads_for_store)
    return cleaning.with_full_text(ads.read())


def merge_page_loads(
    spark: SparkSession, loads: Sequence[DataFrame], store_path: str
) -> DataFrame:
    """Upsert the latest valid response per search request, with request and payload, and return the table.

    A load identical to one already merged is skipped.
    """
    responses = KeyedTable(spark, store_path, _LATEST_RESPONSE_MERGE_RULE)
    _upsert_new_loads(responses, loads, live_feed.answered_requests)
    return responses.read()
