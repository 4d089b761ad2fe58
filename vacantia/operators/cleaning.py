"""Schema alignment, cleaning, type parsing and deduplication of raw postings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vacantia.errors import SchemaError
from vacantia.functions.dates import parse_timestamp
from vacantia.functions.labels import UNKNOWN, infer_posting_level
from vacantia.functions.numbers import parse_number
from vacantia.functions.salary import mid_salary
from vacantia.functions.text import (
    WHITE_SPACE,
    clean_text,
    or_empty,
    serial_id,
    title_case,
    trim,
)
from vacantia.operators.ordering import (
    ARRIVAL,
    arrival_key,
    validate_arrival_key,
    keep_first,
    with_row_numbers,
    union_in_order,
)
from vacantia.operators.rows import (
    filter_without_pushdown,
    require_columns,
    cast_columns,
)
from vacantia.sources.schemas import POSTING_COLUMNS
from vacantia.sources.scratch import materialize

# Maps normalised headers (trimmed, lower-cased, "-" replaced with "_") to canonical column names.
HEADER_SYNONYMS = {
    "title": "job_title",
    "job title": "job_title",
    "job_title": "job_title",
    "description": "job_description",
    "job description": "job_description",
    "job_description": "job_description",
    "company": "company",
    "company_name": "company",
    "location": "location",
    "city": "location",
    "posted": "posted_date",
    "date": "posted_date",
    "posted_date": "posted_date",
    "salary_min": "salary_min_lpa",
    "salary_max": "salary_max_lpa",
}
REQUIRED_COLUMNS = ("job_title", "job_description")

# Default values for missing columns. Other missing columns are filled with null.
COLUMN_DEFAULTS = {
    "company": UNKNOWN,
    "location": UNKNOWN,
    "employment_type": UNKNOWN,
    "source": "local_csv",
}

# Rows that match on these columns after cleaning are duplicates.
DEDUP_COLUMNS = ("company", "job_title", "location", "job_description")
SHORT_DESCRIPTION_THRESHOLD = 20

# Duplicates of a posting are spread over this many salt buckets to avoid skew.
_DEDUP_SALT_BUCKETS = 1024


def align_columns(
    raw_df: DataFrame, synonyms: Mapping[str, str] = HEADER_SYNONYMS
) -> DataFrame:
    """Align raw postings to the canonical columns, cast to string. Extra columns pass through.

    Raises SchemaError if title or description is missing, or if two columns map to the same name.
    """
    names = [
        synonyms.get(name.strip(WHITE_SPACE).lower().replace("-", "_"), name)
        for name in raw_df.columns
    ]
    duplicate_names = sorted({name for name in names if names.count(name) > 1})
    if duplicate_names:
        raise SchemaError(
            f"several columns of the postings stand for: {', '.join(duplicate_names)}"
        )
    # Spark column names are case-insensitive, so rename an unrecognised "Source" to avoid a collision with "source".
    names = [
        (
            f"{name}_raw"
            if name != name.lower() and name.lower() in POSTING_COLUMNS
            else name
        )
        for name in names
    ]

    renamed_df = raw_df.toDF(*names)
    require_columns(renamed_df, REQUIRED_COLUMNS, "the postings table")
    missing_cols = (
        F.lit(COLUMN_DEFAULTS.get(name)).alias(name)
        for name in POSTING_COLUMNS
        if name not in names
    )
    return cast_columns(
        renamed_df.select("*", *missing_cols),
        dict.fromkeys(POSTING_COLUMNS, StringType()),
    )


def union_sources(base_df: DataFrame, external_dfs: Sequence[DataFrame]) -> DataFrame:
    """Align the base and external postings to the canonical columns, union them in order and add ``origin``."""
    combined_df = union_in_order([align_columns(df) for df in (base_df, *external_dfs)])
    return combined_df.withColumn(
        "origin", F.when(F.col(ARRIVAL)[0] == 0, "base").otherwise("external")
    )


def arrival_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Return each row's arrival key with a consecutive, 1-based row number."""
    key_cols = arrival_key(df)
    return with_row_numbers(df.select(*key_cols), key_cols, output_col)


def with_full_text(postings: DataFrame) -> DataFrame:
    """Add ``full_text``, the concatenated title and description used for enrichment."""
    return postings.withColumn(
        "full_text", F.trim(F.concat_ws(" ", "job_title", "job_description"))
    )


def clean_texts(postings: DataFrame) -> DataFrame:
    """Clean title and description, and add ``full_text``."""
    return with_full_text(
        postings.withColumns(
            {name: clean_text(name) for name in ("job_title", "job_description")}
        )
    )


def normalize_labels(postings: DataFrame) -> DataFrame:
    """Normalise the categorical columns, and infer blank experience levels from ``full_text``."""
    company, location, employment = (
        F.coalesce(name, F.lit(UNKNOWN))
        for name in ("company", "location", "employment_type")
    )
    is_level_blank = trim(or_empty("experience_level")) == ""
    level = F.when(is_level_blank, infer_posting_level(F.col("full_text"))).otherwise(
        title_case("experience_level")
    )
    return postings.withColumns(
        {
            "company": trim(company),
            "location": title_case(trim(location)),
            "employment_type": title_case(employment),
            "experience_level": level,
            "experience_inferred": is_level_blank,
        }
    )


def parse_values(postings: DataFrame) -> DataFrame:
    """Parse each posted date and salary bound independently, and add the salary midpoint."""
    bounds = {name: parse_number(name) for name in ("salary_min_lpa", "salary_max_lpa")}
    parsed_df = postings.withColumns(
        {"posted_date": parse_timestamp("posted_date"), **bounds}
    )
    return parsed_df.withColumn("salary_mid_lpa", mid_salary())


def clean_rows(raw_df: DataFrame) -> DataFrame:
    """Apply all row-level cleaning steps."""
    return parse_values(normalize_labels(clean_texts(align_columns(raw_df))))


def ad_key() -> Column:
    """Return a SHA-256 hash of ``DEDUP_COLUMNS``, so that duplicates can be found without shuffling the text."""
    key_parts = [
        part
        for name in DEDUP_COLUMNS
        for part in (F.octet_length(name).cast("string"), name)
    ]
    return F.unhex(F.sha2(F.concat_ws(":", *key_parts), 256))


def is_long_enough() -> Column:
    return F.length("job_description") > SHORT_DESCRIPTION_THRESHOLD


def distinct_ads(tidy: DataFrame) -> DataFrame:
    """Drop postings with short descriptions and deduplicate the rest, keeping the first occurrence."""
    return keep_first(filter_without_pushdown(tidy, is_long_enough()), [ad_key()])


def judge_copies(tidy: DataFrame) -> DataFrame:
    """Return each row's deduplication status, with the first row number and size of its duplicate group.

    The deduplication key is salted to avoid skew. Totals are aggregated across salt buckets and joined back
    on key and salt, so even a posting that makes up a third of all rows is spread evenly across tasks.
    """
    salt = F.pmod(F.xxhash64("row_no"), _DEDUP_SALT_BUCKETS).alias("salt")
    salted_df = materialize(
        tidy.select(
            "row_no",
            ad_key().alias("ad_key"),
            salt,
            is_long_enough().alias("long_enough"),
        )
    )
    window = Window.partitionBy("ad_key")
    totals = salted_df.groupBy("ad_key", "salt").agg(
        F.min(F.min("row_no")).over(window).alias("first_row_no"),
        F.sum(F.count("*")).over(window).alias("copies"),
    )
    status = (
        F.when(F.col("row_no") != F.col("first_row_no"), "duplicate")
        .when(F.col("long_enough"), "kept")
        .otherwise("too_short")
    )
    return salted_df.join(totals, ["ad_key", "salt"]).select(
        "row_no", "first_row_no", "copies", status.alias("verdict")
    )


def clean_postings(raw_df: DataFrame, keep_given_ids: bool = False) -> DataFrame:
    """Run the full cleaning stage: clean, filter and deduplicate postings, and assign IDs.

    If any retained posting has no ID, all are renumbered LOCAL000001, LOCAL000002, ... in arrival
    order; with ``keep_given_ids``, only missing IDs are filled. For unioned sources, ``row_no`` is
    set to the row's position among all raw rows.

    The text is cleaned once and materialised. Deduplication and numbering use only the keys, so the
    text is shuffled at most once. Raises SchemaError if a supplied arrival key is null or duplicated.
    """
    key_cols = arrival_key(raw_df)
    cleaned_df = materialize(
        clean_rows(raw_df)
        .drop("full_text")
        .withColumn("_ad", F.when(is_long_enough(), ad_key()))
    )
    keys_df = cleaned_df.select(
        *key_cols, "_ad", F.col("job_id").isNull().alias("_lacks_id")
    )
    if key_cols == [ARRIVAL]:
        cleaned_df = cleaned_df.drop("row_no")
        keys_df = with_row_numbers(keys_df, key_cols, "row_no")
        order_cols = ["row_no"]
    else:
        validate_arrival_key(keys_df, "the postings table")
        order_cols = key_cols
    deduplicated_df = keep_first(
        keys_df.dropna(subset="_ad"), ["_ad"], order_cols
    ).drop("_ad")
    numbered_df = with_row_numbers(deduplicated_df, order_cols, "_number")
    local_id = serial_id("LOCAL", "_number")
    renumber_all = not keep_given_ids and not numbered_df.filter("_lacks_id").isEmpty()
    job_id = local_id if renumber_all else F.coalesce("job_id", local_id)
    with_ids_df = cleaned_df.join(numbered_df, key_cols).withColumn("job_id", job_id)
    return with_full_text(with_ids_df).drop(ARRIVAL, "_ad", "_number", "_lacks_id")
