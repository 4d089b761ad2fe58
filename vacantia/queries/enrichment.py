"""Skill extraction and role assignment queries for job postings and candidate profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators import cleaning, occupations, reports, skills
from vacantia.operators.enrichment import as_tagged_postings, with_skills_and_role
from vacantia.operators.phrases import terms_of
from vacantia.operators.rows import filter_without_pushdown
from vacantia.plans import market
from vacantia.queries.cleaning import tidy_postings
from vacantia.queries.feeds import live_postings
from vacantia.queries.folder import stop_words, load_taxonomies
from vacantia.sources.scratch import scratch_path
from vacantia.sources.tables import read_repartitioned, read_table


def tagged_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every raw posting and add its extracted skills."""
    return skills.extract_skills(
        tidy_postings(spark, data_dir), read_table(spark, data_dir, "skill_taxonomy")
    )


def _assign_posting_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    taxonomy = read_table(spark, data_dir, "occupation_taxonomy")
    return occupations.assign_roles(
        tidy_postings(spark, data_dir), taxonomy, stop_words(spark, data_dir)
    )


def skill_match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills found in each raw description, with the matched alias and its position."""
    raw_postings = read_repartitioned(spark, data_dir, "raw_postings")
    return skills.match_evidence(
        raw_postings, read_table(spark, data_dir, "skill_taxonomy"), "description"
    )


def extract_posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract taxonomy skills from each raw posting's title and description."""
    return tagged_postings(spark, data_dir).select(
        "row_no", "extracted_skills", "skill_count"
    )


def skill_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skill counts with one row per raw posting and category."""
    features = skills.category_features(read_table(spark, data_dir, "skill_taxonomy"))
    return skills.category_counts(tagged_postings(spark, data_dir), features)


def skill_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``skill_category_counts`` in wide format, with one column per category."""
    features = skills.category_features(read_table(spark, data_dir, "skill_taxonomy"))
    wide_counts = skills.with_category_columns(
        tagged_postings(spark, data_dir), features
    )
    return wide_counts.select("row_no", "skill_count", *sorted(set(features.values())))


def skill_taxonomy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare extracted skills with the stored postings' tags and report tags missing from the taxonomy."""
    postings = cleaning.clean_texts(read_repartitioned(spark, data_dir, "postings"))
    return skills.audit_taxonomy(
        postings, read_table(spark, data_dir, "skill_taxonomy")
    )


def occupation_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the role with the most keyword matches to each raw posting that has at least one."""
    taxonomy = read_table(spark, data_dir, "occupation_taxonomy")
    keyword_matches = occupations.assign_by_keywords(
        tidy_postings(spark, data_dir), taxonomy
    )
    return keyword_matches.select(
        "row_no", "role_label", "occupation_family", "hits", "occupation_confidence"
    )


def occupation_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the closest role by TF-IDF similarity to each raw posting with no keyword match."""
    similarity_matches = filter_without_pushdown(
        _assign_posting_roles(spark, data_dir),
        F.col("mapping_method") == "tfidf_similarity",
    )
    return similarity_matches.select(
        "row_no", "role_label", "occupation_family", "occupation_confidence"
    )


def enrich_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return cleaned postings enriched with skills, role and model input text."""
    cleaned = cleaning.clean_postings(
        read_repartitioned(spark, data_dir, "raw_postings")
    )
    processed = market.write_processed(
        cleaned, load_taxonomies(spark, data_dir), scratch_path(spark, "processed")
    )
    return processed.select(
        "row_no",
        "job_id",
        "posted_date",
        "company",
        "job_title",
        "location",
        "experience_level",
        "salary_mid_lpa",
        "extracted_skills",
        "skill_count",
        "role_label",
        "occupation_family",
        "occupation_confidence",
        "mapping_method",
        "core_skills_for_role",
        "text_for_model",
    )


def occupation_mapping_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 40 distinct title-to-role mappings for manual review."""
    return occupations.mapping_review(
        cleaning.distinct_ads(_assign_posting_roles(spark, data_dir))
    )


def occupation_mapping_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure keyword and similarity mapping accuracy against the stored postings' manual role labels."""
    postings = cleaning.clean_texts(read_repartitioned(spark, data_dir, "postings"))
    taxonomy = read_table(spark, data_dir, "occupation_taxonomy")
    return occupations.mapping_accuracy(postings, taxonomy, stop_words(spark, data_dir))


def live_skills_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 skills per role in live ads, computed directly from the raw API pages."""
    cleaned = cleaning.clean_rows(live_postings(spark, data_dir))
    ads = cleaning.distinct_ads(
        with_skills_and_role(cleaned, load_taxonomies(spark, data_dir))
    )
    return reports.skills_by_role_with_size(as_tagged_postings(ads))


def candidate_skills_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each candidate's free-text skills to canonical names, keeping unmatched skills as entered."""
    fallback_aliases = terms_of(
        read_table(spark, data_dir, "term_lists"), "skill_fallback"
    )
    candidates, taxonomy = (
        read_table(spark, data_dir, name) for name in ("candidates", "skill_taxonomy")
    )
    return skills.canonical_skills(candidates, taxonomy, fallback_aliases).select(
        "candidate_id", "entered", "skills"
    )
