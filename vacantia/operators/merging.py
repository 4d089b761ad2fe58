"""Deduplicate feeds, combine them, and sample a working set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.numbers import nan_to_null
from vacantia.functions.text import collapse_whitespace, join_fields, or_empty
from vacantia.operators.ordering import (
    arrival_key,
    take_ordered,
    keep_first,
    union_in_order,
)
from vacantia.operators.phrases import filter_by_substring
from vacantia.operators.rows import require_columns
from vacantia.sources.scratch import materialize

VACANCY_KEY = ["job_title", "company", "location"]

WORKING_SET_ROWS = 1000
WORKING_SET_DESCRIPTION_CHARS = 1200
WORKING_SET_SEED = 42


def deduplicate_by_job_id(postings: DataFrame) -> DataFrame:
    """Keep the first posting for each job id."""
    return keep_first(postings, ["job_id"])


def deduplicate_by_vacancy(postings: DataFrame) -> DataFrame:
    """Keep the first posting for each title, company and location, regardless of job id."""
    return keep_first(postings, VACANCY_KEY)


def without_repeats(feed: DataFrame) -> DataFrame:
    """Deduplicate by job id and then by vacancy, keeping the first posting each time."""
    return deduplicate_by_vacancy(deduplicate_by_job_id(feed))


def without_stored_repeats(feed: DataFrame) -> DataFrame:
    """Deduplicate like ``without_repeats``, for a feed with long descriptions that is read from a stored table.

    A second, narrow scan selects the rows to keep, so the descriptions are shuffled once instead of twice.
    """
    join_key = F.struct(*arrival_key(feed), "job_id", *VACANCY_KEY)
    deduped_keys = materialize(
        without_repeats(feed).select(join_key.alias("_identity"))
    )
    # Materialized fields are all nullable. A cast inside the join would hide its partitioning from the next step.
    joined = feed.withColumn(
        "_identity", join_key.cast(deduped_keys.schema[0].dataType)
    ).join(deduped_keys, "_identity")
    # Redelivered pages produce exact duplicate rows, which are already in the same partition.
    return keep_first(joined, ["_identity"]).drop("_identity")


def combine_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union normalized feeds, keeping all columns. For duplicate job ids, keep the row from the earliest feed."""
    for feed in feeds:
        require_columns(feed, ("job_id",), "a feed")
    return deduplicate_by_job_id(union_in_order(feeds))


def working_set(
    postings: DataFrame,
    keywords: DataFrame,
    sample_size: int = WORKING_SET_ROWS,
    description_length: int = WORKING_SET_DESCRIPTION_CHARS,
    seed: int = WORKING_SET_SEED,
) -> DataFrame:
    """Return all live ads plus a random sample of relevant static ads, with truncated descriptions.

    Static ads with a salary are sampled first. Sampling takes the smallest seeded hashes of the row
    keys, so it is uniform, reproducible on any cluster, and shuffles only those keys. For duplicate
    job ids, a sampled row takes precedence.
    """
    key = arrival_key(postings)
    truncated = postings.withColumns(
        {
            "source": F.coalesce("source", F.lit("unknown")),
            "job_description": F.substring(
                collapse_whitespace(or_empty("job_description")), 1, description_length
            ),
        }
    )
    is_live = F.lower("source").contains("live")
    is_sampled = F.col("_lot").isNotNull()

    search_text = join_fields("job_title", "job_description", "location", "company")
    relevant = filter_by_substring(truncated.filter(~is_live), search_text, keywords)
    sort_key = F.struct(
        nan_to_null("salary_min_lpa").isNull(), F.xxhash64(F.lit(seed), *key)
    )
    sampled_keys = take_ordered(
        relevant.select(*key, sort_key.alias("_lot")), ["_lot", *key], sample_size
    )

    selected = (
        truncated.join(sampled_keys, key, "left")
        .filter(is_live | is_sampled)
        .select(truncated.columns)
    )
    with_origin = selected.withColumn(
        "origin", F.when(is_live, "live").otherwise("static")
    )
    return keep_first(with_origin, ["job_id"], [is_live, *key])
