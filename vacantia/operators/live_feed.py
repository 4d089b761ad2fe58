"""Parse raw job search API response pages into normalized postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import parse_iso_timestamp
from vacantia.functions.expressions import let
from vacantia.functions.labels import UNKNOWN, infer_employment_type, level_in_ad_text
from vacantia.functions.numbers import parse_number, percent
from vacantia.functions.salary import salary_from_amounts, salary_in_ad_text
from vacantia.functions.text import trim_or_default, or_empty, strip_markup, trim
from vacantia.operators.rows import filter_without_pushdown
from vacantia.sources.schemas import POSTING_COLUMNS

SOURCE = "live_api"

# Schema of an API ad. Company, location and category can each be an object with a display_name or a plain string.
AD_SCHEMA = (
    "struct<id string, created string, title string, description string, "
    "company variant, location variant, category variant, contract_time string, contract_type string, "
    "salary_min string, salary_max string, salary_is_predicted string, redirect_url string>"
)

# Columns of a normalized live posting: the canonical columns, followed by provenance columns.
LIVE_COLUMNS = (
    *POSTING_COLUMNS,
    "page_id",
    "item_no",
    "experience_source",
    "salary_source",
    "salary_is_predicted",
    "api_salary_min_raw",
    "api_salary_max_raw",
    "category",
    "source_query",
    "source_location",
    "redirect_url",
)

# An ad without an id gets a content hash, whose input includes this many characters of the description.
_ID_DESCRIPTION_CHARACTERS = 120
_ID_DIGITS = 12

_MICROS_PER_DAY = 86_400_000_000
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def _parse_with_sentinels(element_type: str) -> Column:
    """Parse the payload as the middle element of a ``page`` array, between two sentinels.

    Spark's parser ignores trailing content after a JSON value; wrapping forces it to read the whole payload. The
    sentinels contain the payload's hash, so a malformed payload cannot forge them and close the array itself.
    """
    sentinel = F.concat(F.lit('{"seal":"'), "_seal", F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"page":['),
        sentinel,
        F.lit(","),
        "payload",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.from_json(
        wrapped, f"struct<page array<{element_type}>, damaged string>", _STRICT_JSON
    )


def _is_well_formed(parsed: Column, sentinels: Column) -> Column:
    first_ok, last_ok = (
        F.get(sentinels, index).contains(F.col("_seal")) for index in (0, 2)
    )
    return F.coalesce(
        parsed["damaged"].isNull() & (F.size(sentinels) == 3) & first_ok & last_ok,
        F.lit(False),
    )


def _parse_results_per_item() -> Column:
    """Parse a well-formed payload's mixed-type results. Variants reject duplicate keys, so fall back to strings."""
    from_variants = F.try_variant_get(
        F.try_parse_json("payload"), "$.results", f"array<{AD_SCHEMA}>"
    )
    raw_items = F.from_json("payload", "struct<results array<string>>", _STRICT_JSON)[
        "results"
    ]
    from_strings = F.transform(
        raw_items,
        lambda item: F.when(item.startswith("{"), F.from_json(item, AD_SCHEMA)),
    )
    return F.when(
        F.col("payload").rlike(r"\A\s*\{"), F.coalesce(from_variants, from_strings)
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``results``, with null for non-object items, and a ``problem`` code if the page is invalid.

    One mistyped item fails the fast, typed parse of its whole page. Only those pages are reparsed, item by
    item. Already parsed pages are returned unchanged.
    """
    if {"results", "problem"} <= set(pages.columns):
        return pages
    typed = F.col("_typed")
    untyped = _parse_with_sentinels("string")
    hashed = pages.withColumn("_seal", F.md5("payload"))
    parsed = hashed.withColumn(
        "_typed",
        _parse_with_sentinels(f"struct<seal string, results array<{AD_SCHEMA}>>"),
    )
    typed_ok = _is_well_formed(typed, typed["page"]["seal"])
    checked = parsed.withColumn(
        "_well_formed",
        typed_ok | let(untyped, lambda doc: _is_well_formed(doc, doc["page"])),
    )

    items = F.when(typed_ok, F.get(typed["page"], 1)["results"]).when(
        F.col("_well_formed"), _parse_results_per_item()
    )
    problem = (
        F.when(trim_or_default("search_query").isNull(), "blank_query")
        .when(~F.col("_well_formed"), "malformed_json")
        .when(F.isnull("results"), "no_results_array")
    )
    return (
        checked.withColumn("results", items)
        .withColumn("problem", problem)
        .drop("_seal", "_typed", "_well_formed")
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the id and rejection reason of every invalid page."""
    rejected = filter_without_pushdown(parse_pages(pages), F.col("problem").isNotNull())
    return rejected.select("page_id", F.col("problem").alias("reason")).distinct()


def _display_name(field: str) -> Column:
    """Extract and trim an object's ``display_name`` or a scalar value. Return null for blanks and arrays."""
    as_object = F.col(field).try_cast("struct<display_name variant>")
    scalar = F.when(F.col(field).try_cast("array<variant>").isNull(), F.col(field))
    name = let(
        as_object,
        lambda obj: F.when(obj.isNull(), scalar).otherwise(obj["display_name"]),
    )
    return trim_or_default(name.cast("string"))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per ad, with defaults for blank fields and a stable ``job_id``.

    Redelivered pages produce duplicate ads. Salary and labels are later derived from ``ad_text``.
    """
    valid_results = F.when(F.col("problem").isNull(), F.col("results"))
    items = parse_pages(pages).select(
        "*", F.posexplode(valid_results).alias("index", "ad")
    )
    location = F.coalesce(
        _display_name("ad.location"),
        trim_or_default("search_location", "Unknown Location"),
    )
    flattened = items.filter(F.col("ad").isNotNull()).select(
        "page_id",
        (F.col("index") + 1).alias("item_no"),
        "fetched_at",
        "max_days_old",
        trim_or_default("ad.id").alias("given_id"),
        parse_iso_timestamp("ad.created").alias("posted_date"),
        strip_markup("ad.title").alias("title"),
        strip_markup("ad.description").alias("description"),
        F.coalesce(_display_name("ad.company"), F.lit("Unknown Company")).alias(
            "company"
        ),
        location.alias("location"),
        or_empty(_display_name("ad.category")).alias("category"),
        trim("search_query").alias("source_query"),
        trim(or_empty("search_location")).alias("source_location"),
        trim(or_empty("ad.redirect_url")).alias("redirect_url"),
        "ad.contract_time",
        "ad.contract_type",
        parse_number("ad.salary_min").alias("api_salary_min_raw"),
        parse_number("ad.salary_max").alias("api_salary_max_raw"),
        parse_number("ad.salary_is_predicted").alias("salary_is_predicted"),
    )
    title = F.col("title")
    description = F.col("description")
    content = F.concat_ws(
        "|",
        title,
        "company",
        "location",
        description.substr(1, _ID_DESCRIPTION_CHARACTERS),
    )
    return flattened.withColumns(
        {
            "job_id": F.concat(
                F.lit("API_"),
                F.coalesce("given_id", F.substring(F.md5(content), 1, _ID_DIGITS)),
            ),
            "job_title": F.when(title != "", title).otherwise("Unknown Role"),
            "job_description": F.when(description != "", description).otherwise(title),
            "ad_text": F.lower(F.concat_ws(". ", title, description)),
            "source": F.lit(SOURCE),
        }
    ).drop("given_id", "title", "description")


def _with_salary_range(ads: DataFrame, salary: Column) -> DataFrame:
    fields = {
        "salary_min_lpa": "salary_min_lpa",
        "salary_max_lpa": "salary_max_lpa",
        "salary_source": "rule",
    }
    salary_columns = {name: F.col("_salary")[field] for name, field in fields.items()}
    return ads.withColumn("_salary", salary).withColumns(salary_columns).drop("_salary")


def with_salary_from_text(ads: DataFrame) -> DataFrame:
    """Add ``salary_source`` and the salary range parsed from the ad text."""
    return _with_salary_range(ads, salary_in_ad_text(F.col("ad_text")))


def with_salary(ads: DataFrame) -> DataFrame:
    """Add ``salary_source`` and the salary range from the API amounts, falling back to the ad text."""
    api_salary = salary_from_amounts(
        F.col("api_salary_min_raw"), F.col("api_salary_max_raw")
    )
    return _with_salary_range(
        ads, F.coalesce(api_salary, salary_in_ad_text(F.col("ad_text")))
    )


def with_experience(ads: DataFrame) -> DataFrame:
    """Add ``experience_source`` and the ``experience_level`` inferred from the ad text."""
    level = F.col("experience_level")
    return ads.withColumn(
        "experience_level", level_in_ad_text(F.col("ad_text"))
    ).withColumns(
        {
            "experience_level": F.coalesce(level, F.lit(UNKNOWN)),
            "experience_source": F.when(level.isNull(), "missing").otherwise(
                "text_derived"
            ),
        }
    )


def with_employment_type(ads: DataFrame) -> DataFrame:
    """Add ``employment_type`` from the ad's two contract fields and its text."""
    return ads.withColumn(
        "employment_type",
        infer_employment_type("contract_time", "contract_type", F.col("ad_text")),
    )


def drop_stale_ads(ads: DataFrame) -> DataFrame:
    """Drop ads that were older than their request's ``max_days_old`` at fetch time. Undated ads are kept."""
    age_micros = F.unix_micros("fetched_at") - F.unix_micros("posted_date")
    is_stale = (
        age_micros > F.col("max_days_old").cast("decimal(10,0)") * _MICROS_PER_DAY
    )
    return filter_without_pushdown(ads, ~F.coalesce(is_stale, F.lit(False)))


def normalize_ads(ads: DataFrame) -> DataFrame:
    """Normalize flattened ads to the live posting schema, without deduplicating."""
    return with_employment_type(with_experience(with_salary(ads))).select(*LIVE_COLUMNS)


def query_coverage(fetched_ads: DataFrame, retained_ads: DataFrame) -> DataFrame:
    """Report per search query the ads fetched and retained, and the retained ads' salary and experience coverage."""
    salary_source = F.col("salary_source")
    counts = retained_ads.groupBy("source_query").agg(
        F.count("*").alias("kept"),
        F.count_distinct("company").alias("companies"),
        F.count_distinct("location").alias("locations"),
        F.count_if(salary_source == "api").alias("salary_api"),
        F.count_if(salary_source == "text_derived").alias("salary_text"),
        F.count_if(salary_source == "missing").alias("salary_missing"),
        F.count_if(F.col("experience_level") != UNKNOWN).alias("experience_known"),
    )
    coverage = counts.withColumns(
        {
            "salary_pct": percent(F.col("salary_api") + F.col("salary_text"), "kept"),
            "experience_pct": percent("experience_known", "kept"),
        }
    )
    totals = fetched_ads.groupBy("source_query").agg(F.count("*").alias("fetched"))
    return totals.join(coverage, "source_query", "left").fillna(0)


def answered_requests(pages: DataFrame) -> DataFrame:
    """Return the valid pages, each with the ``request_key`` of its request and its number of ``ads``."""
    query = trim("search_query")
    location = trim(or_empty("search_location"))
    numeric_params = [
        F.col(name).cast("string")
        for name in ("page_no", "results_per_page", "max_days_old")
    ]
    request_key = F.md5(F.concat_ws("|", "country", query, location, *numeric_params))
    valid_pages = filter_without_pushdown(parse_pages(pages), F.col("problem").isNull())
    return valid_pages.select(
        request_key.alias("request_key"), *pages.columns, F.size("results").alias("ads")
    )
