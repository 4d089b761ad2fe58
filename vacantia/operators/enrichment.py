"""Enrichment of cleaned postings with skills, roles and model input text to build the processed table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.occupations import assign_roles, validate_occupation_taxonomy
from vacantia.operators.skills import (
    category_features,
    validate_skill_taxonomy,
    extract_skills,
    with_category_columns,
)


@dataclass(frozen=True)
class Taxonomies:
    """Enrichment reference data: skills, occupations and stop words. Both tables are validated on creation."""

    skills: DataFrame
    occupations: DataFrame
    stop_words: list[str]

    def __post_init__(self):
        validate_skill_taxonomy(self.skills)
        validate_occupation_taxonomy(self.occupations)


def with_skills_and_role(postings: DataFrame, taxonomies: Taxonomies) -> DataFrame:
    """Extract skills from ``full_text`` and assign the best-matching role."""
    return assign_roles(
        extract_skills(postings, taxonomies.skills),
        taxonomies.occupations,
        taxonomies.stop_words,
    )


def enrich(postings: DataFrame, taxonomies: Taxonomies) -> DataFrame:
    """Add skills, per-category skill counts, the role and ``text_for_model``. No rows are added or dropped."""
    enriched_df = with_category_columns(
        with_skills_and_role(postings, taxonomies), category_features(taxonomies.skills)
    )
    skills_text = F.replace("extracted_skills", F.lit("|"), F.lit(" "))
    return enriched_df.withColumn(
        "text_for_model", F.concat_ws(" ", "job_title", "job_description", skills_text)
    )


def as_tagged_postings(postings: DataFrame) -> DataFrame:
    """Convert postings to the schema expected by reports and models.

    Populates ``skill_tags`` from the extracted skills, and falls back to the manually assigned
    ``true_role_label`` where ``role_label`` is missing.
    """
    if "extracted_skills" in postings.columns:
        tags_col = (
            "skills.skill" if "skills" in postings.columns else "extracted_skills"
        )
        postings = postings.withColumn("skill_tags", F.col(tags_col))
    if "true_role_label" in postings.columns:
        role_cols = [
            name
            for name in ("role_label", "true_role_label")
            if name in postings.columns
        ]
        postings = postings.withColumn("role_label", F.coalesce(*role_cols))
    return postings
