"""Input paths and reference data loaders for a data directory."""

from datetime import date

from pyspark.sql import SparkSession

from vacantia.operators.enrichment import Taxonomies
from vacantia.operators.phrases import stop_words_of
from vacantia.plans.market import TaxonomyPaths
from vacantia.plans.refresh import FeedPaths
from vacantia.sources.tables import read_table, table_path

# Snapshot date of the board export and market dump in a data directory.
FEEDS_SNAPSHOT_DATE = date(2026, 5, 31)

# Number of loads to split a stored table into for an incremental job.
NUM_LOADS = 3


def taxonomy_paths(data_dir: str) -> TaxonomyPaths:
    tables = ("skill_taxonomy", "occupation_taxonomy", "term_lists")
    return TaxonomyPaths(*(table_path(data_dir, name) for name in tables))


def feed_paths(data_dir: str) -> FeedPaths:
    tables = ("market_dump", "board_feed", "api_pages")
    return FeedPaths(
        *(table_path(data_dir, name) for name in tables), FEEDS_SNAPSHOT_DATE
    )


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return stop_words_of(read_table(spark, data_dir, "term_lists"))


def load_taxonomies(spark: SparkSession, data_dir: str) -> Taxonomies:
    skills, occupations = (
        read_table(spark, data_dir, name)
        for name in ("skill_taxonomy", "occupation_taxonomy")
    )
    return Taxonomies(skills, occupations, stop_words(spark, data_dir))
