"""Normalize job board exports and market-wide spreadsheet dumps to the postings schema."""

import logging
import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacantia.functions.dates import resolve_posting_age
from vacantia.functions.expressions import exact_column
from vacantia.functions.labels import (
    normalize_board_employment,
    normalize_board_level,
    infer_dump_level,
)
from vacantia.functions.numbers import first_integer, nan_to_null
from vacantia.functions.salary import salary_from_cells, salary_in_any_currency
from vacantia.functions.text import (
    WHITE_SPACE,
    WORD,
    collapse_whitespace,
    join_fields,
    trim_or_default,
    or_empty,
    serial_id,
    trim,
    strip_tags,
)
from vacantia.operators.cleaning import arrival_row_numbers
from vacantia.operators.phrases import filter_by_phrase
from vacantia.sources import schemas

log = logging.getLogger(__name__)

# Accepted header aliases for each board export field, in order of preference.
BOARD_HEADERS = {
    "post_date": ("post_date", "posted_date", "date", "posting_date", "published_date"),
    "company": ("company", "company_name", "employer", "organization"),
    "job_title": ("job_title", "title", "role", "position"),
    "location": ("location", "city", "company_location", "employee_residence"),
    "status": ("status", "employment_type", "job_type", "work_mode"),
    "seniority_level": ("seniority_level", "experience_level", "seniority", "level"),
    "salary": ("salary", "salary_range", "compensation", "pay", "annual_salary"),
    "skills": ("skills", "skill", "required_skills", "technologies"),
    "industry": ("industry", "sector", "domain"),
}

# (sentence template, source column) pairs used to build a job description.
BOARD_DESCRIPTION_TEMPLATES = (
    ("%s role", "job_title"),
    ("requiring skills: %s", "skills"),
    ("seniority level: %s", "experience_level"),
    ("work mode/status: %s", "employment_type"),
    ("company: %s", "company"),
    ("location: %s", "location"),
    ("industry: %s", "industry"),
)
DUMP_DESCRIPTION_TEMPLATES = (
    ("%s role", "job_title"),
    ("Required skills: %s", "tags_and_skills"),
    ("Experience level: %s", "experience_level"),
    ("Employment type: %s", "employment_type"),
    ("Company: %s", "company"),
    ("Location: %s", "location"),
    ("Job description: %s", "job_description"),
)


def _build_description(templates: tuple[tuple[str, str], ...]) -> Column:
    """Render the templates and join them with ". ", skipping any whose column is null."""

    def render_template(template: str, column: str) -> Column:
        prefix, suffix = template.split("%s")
        return F.concat(F.lit(prefix), column, F.lit(suffix))

    return F.concat_ws(". ", *(render_template(*entry) for entry in templates))


def _names_or_fallbacks(company_col: str, title_col: str) -> dict[str, Column]:
    return {
        "company": trim_or_default(company_col, "Unknown Company"),
        "job_title": trim_or_default(title_col, "Unknown Role"),
        "location": trim_or_default("location", "Unknown Location"),
    }


def select_board_fields(export: DataFrame) -> DataFrame:
    """Select each field as a string from its first matching header alias, or null if none matches."""
    headers = {name.strip(WHITE_SPACE): name for name in reversed(export.columns)}

    def resolve_field(aliases: tuple[str, ...]) -> Column:
        matches = (exact_column(headers[name]) for name in aliases if name in headers)
        return next(matches, F.lit(None)).cast("string")

    return export.select(
        "row_no",
        *(resolve_field(aliases).alias(name) for name, aliases in BOARD_HEADERS.items())
    )


def normalize_board_feed(export: DataFrame, as_of: date) -> DataFrame:
    """Convert each export row to a posting, assigning IDs in input order and building a description from its fields."""
    fields = select_board_fields(export).join(
        arrival_row_numbers(export, "line_no"), "row_no"
    )
    parsed = fields.withColumns(
        {
            **_names_or_fallbacks("company", "job_title"),
            "job_id": serial_id("BOARD_", "line_no"),
            "posted_date": resolve_posting_age("post_date", as_of)["posted_date"],
            "employment_type": normalize_board_employment("status"),
            "experience_level": normalize_board_level("seniority_level"),
            "salary": salary_in_any_currency("salary"),
            "skills": trim_or_default("skills"),
            "industry": trim_or_default("industry"),
            "source": F.lit("board_feed"),
        }
    )
    description = F.concat(
        _build_description(BOARD_DESCRIPTION_TEMPLATES), F.lit(".")
    ).alias("job_description")
    return parsed.select("*", "salary.*", description).select(
        "row_no", *schemas.POSTING_COLUMNS
    )


def align_dump_columns(raw_dump: DataFrame) -> DataFrame:
    """Align the dump to its 17 expected columns, accepting header variants such as ``jobId`` and ``job_id``.

    Missing columns are added as nulls and logged in a warning. Extra columns pass through.
    """
    expected = {
        field.name.replace("_", ""): field
        for field in StructType.fromDDL(schemas.MARKET_DUMP)
    }
    matched = {
        name: expected.get(re.sub(r"[\s_]", "", name).lower())
        for name in raw_dump.columns
    }
    renamed = raw_dump.withColumnsRenamed(
        {name: field.name for name, field in matched.items() if field}
    )
    missing = [
        field
        for field in expected.values()
        if field.name not in (*renamed.columns, "row_no")
    ]
    if missing:
        log.warning(
            "the market dump lacks expected columns: %s",
            ", ".join(field.name for field in missing),
        )
    return renamed.select(
        "*", *(F.lit(None).cast(field.dataType).alias(field.name) for field in missing)
    )


def filter_relevant_ads(dump: DataFrame, keywords: DataFrame) -> DataFrame:
    """Keep rows that contain any ``term`` from ``keywords`` as a whole word."""
    search_columns = (
        "title",
        "tags_and_skills",
        "job_description",
        "experience",
        "location",
    )
    return filter_by_phrase(
        dump, join_fields(*map(trim, search_columns)), keywords, WORD
    )


def with_dump_salary(dump: DataFrame) -> DataFrame:
    """Add minimum and maximum salary in LPA, each from its own column with the salary text as a fallback."""
    min_salary, max_salary = salary_from_cells(
        "minimum_salary", "maximum_salary", "salary", "currency"
    )
    return dump.withColumns(
        {"salary_min_lpa": min_salary, "salary_max_lpa": max_salary}
    )


def with_dump_experience(dump: DataFrame) -> DataFrame:
    """Add ``min_years`` from the numeric column, falling back to the text, and derive ``experience_level``."""
    years = F.coalesce(
        nan_to_null(F.col("minimum_experience").try_cast("double")),
        first_integer("experience"),
    )
    level = infer_dump_level("experience", F.col("min_years"))
    return dump.withColumn("min_years", years).withColumn("experience_level", level)


def normalize_dump_rows(dump: DataFrame, as_of: date) -> DataFrame:
    """Convert each dump row to a posting without deduplicating."""
    parsed = with_dump_experience(with_dump_salary(dump)).withColumns(
        {
            **_names_or_fallbacks("company_name", "title"),
            "job_id": F.concat(
                F.lit("DUMP_"),
                trim_or_default(F.col("job_id").cast("string"), "UNKNOWN"),
            ),
            "posted_date": resolve_posting_age("job_uploaded", as_of)["posted_date"],
            "employment_type": F.lit("full_time"),
            "tags_and_skills": trim(or_empty("tags_and_skills")),
            "job_description": strip_tags("job_description"),
            "source": F.lit("market_dump"),
        }
    )
    postings = parsed.withColumn(
        "job_description",
        F.trim(collapse_whitespace(_build_description(DUMP_DESCRIPTION_TEMPLATES))),
    )
    return postings.select("row_no", *schemas.POSTING_COLUMNS)
