"""Full refresh pipeline: combine the feeds, sample the working set, and run the main job on it."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.errors import StageError
from vacantia.plans import feeds, market
from vacantia.session import run_concurrently
from vacantia.sources.files import read_input

log = logging.getLogger(__name__)

STAGES = ("combine", "sample", "analyse")


@dataclass(frozen=True)
class FeedPaths:
    """Paths to the three raw feeds, and the snapshot date of the two static feeds."""

    market_dump: str
    board_export: str
    search_pages: str
    as_of: date


def normalize_feeds(
    spark: SparkSession, paths: FeedPaths, term_lists_path: str | None, output_dir: str
) -> list[feeds.PublishedTable]:
    """Normalize the three feeds concurrently and return them in order of precedence."""
    return run_concurrently(
        spark,
        lambda: feeds.normalize_market_dump(
            spark, paths.market_dump, term_lists_path, paths.as_of, output_dir
        ),
        lambda: feeds.normalize_board_export(
            spark, paths.board_export, paths.as_of, output_dir
        ),
        lambda: feeds.ingest_live_feed(spark, paths.search_pages, output_dir),
    )


def _run_stage(name: str, stage_fn: Callable[[], object]) -> None:
    start_time = time.monotonic()
    try:
        stage_fn()
    except Exception as error:
        raise StageError(name, error) from error
    log.info("stage '%s' took %.1f s", name, time.monotonic() - start_time)


def _count_stage_rows(
    spark: SparkSession, stage: str, input_paths: Sequence[str], output_path: str
) -> DataFrame:
    """Return a single row with the stage's input and output row counts."""
    tagged_paths = [*((path, True) for path in input_paths), (output_path, False)]
    tagged_dfs = (
        read_input(spark, path, ordered=False).select(F.lit(is_input).alias("is_input"))
        for path, is_input in tagged_paths
    )
    return reduce(DataFrame.union, tagged_dfs).agg(
        F.lit(STAGES.index(stage) + 1).alias("stage_no"),
        F.lit(stage).alias("stage"),
        F.count_if("is_input").alias("rows_in"),
        F.count_if(~F.col("is_input")).alias("rows_out"),
    )


def refresh_all(
    spark: SparkSession,
    feed_paths: FeedPaths,
    base_path: str,
    taxonomy_paths: market.TaxonomyPaths,
    output_dir: str,
    first_stage: str = STAGES[0],
) -> DataFrame:
    """Run the combine, sample and analyse stages, each on the previous stage's output.

    Returns input and output row counts per stage. The first failure aborts the run with a StageError.
    Stages are idempotent because outputs are overwritten and sampling is seeded, so the pipeline can be
    rerun from the beginning or resumed from the failed stage with ``first_stage``.
    """
    normalized_paths = [
        f"{output_dir}/{name}"
        for name in (feeds.DUMP_POSTINGS, feeds.BOARD_POSTINGS, feeds.LIVE_POSTINGS)
    ]
    combined_path = f"{output_dir}/{feeds.EXTERNAL_POSTINGS}"
    sample_path = f"{output_dir}/{feeds.WORKING_SET}"

    def normalize_and_combine() -> None:
        normalize_feeds(spark, feed_paths, taxonomy_paths.term_lists, output_dir)
        feeds.combine_sources(spark, normalized_paths, output_dir)

    stage_fns = {
        "combine": normalize_and_combine,
        "sample": lambda: feeds.sample_working_set(
            spark, combined_path, taxonomy_paths.term_lists, output_dir
        ),
        "analyse": lambda: market.run_market_batch(
            spark, base_path, [sample_path], taxonomy_paths, output_dir
        ),
    }
    for stage in STAGES[STAGES.index(first_stage) :]:
        _run_stage(stage, stage_fns[stage])

    return (
        _count_stage_rows(spark, "combine", normalized_paths, combined_path)
        .union(_count_stage_rows(spark, "sample", [combined_path], sample_path))
        .union(
            _count_stage_rows(
                spark,
                "analyse",
                [base_path, sample_path],
                f"{output_dir}/{market.PROCESSED_POSTINGS}",
            )
        )
    )
