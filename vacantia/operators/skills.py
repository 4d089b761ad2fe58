"""Taxonomy-based skill extraction from ads, and normalization of user-entered skills to canonical names."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.errors import TooLargeError
from vacantia.functions.expressions import (
    ColumnOrName,
    nested_literal,
    deduplicate_by_field,
)
from vacantia.functions.text import ASCII_ALPHANUMERIC, fold_case, split_list, trim
from vacantia.operators.lookup import collect_if_small, lookup_each
from vacantia.operators.ordering import arrival_key
from vacantia.operators.phrases import find_phrases, phrase_start
from vacantia.operators.reports import skills_of
from vacantia.operators.rows import require_columns

TAXONOMY_COLUMNS = ("skill_no", "canonical_skill", "category", "aliases")

# Word characters for skill names, so that "C" does not match in "C++".
_NAME_CHARACTERS = ASCII_ALPHANUMERIC + "+#"

# Placeholders that taxonomy exports use for a missing alias.
_MISSING_ALIASES = ("nan", "none", "null")


def validate_skill_taxonomy(taxonomy: DataFrame) -> None:
    require_columns(taxonomy, TAXONOMY_COLUMNS, "the skill taxonomy")


def _explode_aliases(taxonomy: DataFrame) -> DataFrame:
    """Return one row per skill alias, including the canonical name as ``alias_no`` 0."""
    validate_skill_taxonomy(taxonomy)
    aliases = F.concat(F.array(trim("canonical_skill")), split_list("aliases"))
    exploded = taxonomy.select(
        F.col("canonical_skill").alias("skill"),
        "skill_no",
        F.posexplode(aliases).alias("alias_no", "alias"),
        "category",
    )
    return exploded.filter(F.col("alias") != "")


def _with_matches(ads: DataFrame, taxonomy: DataFrame, text_col: str) -> DataFrame:
    """Add ``_matches``, holding the first matching alias in taxonomy order for each skill in the text."""
    phrases = _explode_aliases(taxonomy).withColumn("phrase", F.col("alias"))
    matched = find_phrases(ads, F.col(text_col), phrases, _NAME_CHARACTERS, "_matches")
    return matched.withColumn(
        "_matches", deduplicate_by_field(F.col("_matches"), "skill")
    )


def extract_skills(
    ads: DataFrame, taxonomy: DataFrame, text_col: str = "full_text"
) -> DataFrame:
    """Tag ads with the skills mentioned in their text, sorted by category and name.

    Adds ``skills``, an array of (category, skill); ``extracted_skills``, the names joined by ``|``;
    and ``skill_count``.
    """
    skills = F.arrays_zip("_matches.category", "_matches.skill")
    tagged = (
        _with_matches(ads, taxonomy, text_col)
        .withColumn("skills", F.sort_array(skills))
        .drop("_matches")
    )
    return tagged.withColumns(
        {
            "extracted_skills": F.array_join("skills.skill", "|"),
            "skill_count": F.size("skills"),
        }
    )


def match_evidence(ads: DataFrame, taxonomy: DataFrame, text_col: str) -> DataFrame:
    """Return one row per ad and skill, with the matched alias and the code point offsets of its first match."""
    matched = _with_matches(ads, taxonomy, text_col).withColumn(
        "_folded", fold_case(text_col)
    )

    def build_evidence(match: Column) -> Column:
        return F.struct(
            match["skill"].alias("skill"),
            match["category"].alias("category"),
            match["alias"].alias("matched_alias"),
            phrase_start(F.col("_folded"), match["phrase"], _NAME_CHARACTERS).alias(
                "start_pos"
            ),
        )

    evidence = matched.select(
        *arrival_key(ads), F.inline(F.transform("_matches", build_evidence))
    )
    return evidence.withColumn(
        "end_pos", F.col("start_pos") + F.length("matched_alias")
    )


def category_features(taxonomy: DataFrame) -> dict[str, str]:
    """Map each taxonomy category to its feature column name."""
    validate_skill_taxonomy(taxonomy)
    rows = collect_if_small(taxonomy.select("category").dropna().distinct())
    if rows is None:
        raise TooLargeError(
            "the skill taxonomy has too many categories to count each of them for every ad"
        )
    categories = [row["category"] for row in rows]
    return {
        name: "skillcat_" + re.sub("[^a-z0-9]+", "_", name.lower()).strip("_")
        for name in sorted(categories)
    }


def _count_in_category(category: Column | str) -> Column:
    return F.size("skills") - F.size(F.array_remove("skills.category", category))


def category_counts(tagged_ads: DataFrame, features: dict[str, str]) -> DataFrame:
    """Count ``skills`` per ad and category, including zero counts."""
    categories = F.explode(nested_literal(features, "map<string,string>")).alias(
        "category", "feature_name"
    )
    exploded = tagged_ads.select(*arrival_key(tagged_ads), categories, "skills")
    return exploded.withColumn("skills", _count_in_category(F.col("category")))


def with_category_columns(tagged_ads: DataFrame, features: dict[str, str]) -> DataFrame:
    """Add one count column per feature name, summing categories that map to the same name."""
    columns: dict[str, Column] = {}
    for category, name in features.items():
        columns[name] = (
            columns[name] + _count_in_category(category)
            if name in columns
            else _count_in_category(category)
        )
    return tagged_ads.withColumns(columns) if columns else tagged_ads


def audit_taxonomy(postings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Compare the skills extracted from ``full_text`` with the advertiser-provided ``skill_tags``.

    Returns one row per taxonomy skill, including unused ones, and per lowercased tag that matches no alias.
    Each row counts the postings where it was extracted, tagged and both. A low ``precision_score`` suggests an
    overly broad alias, and a low ``recall_score`` suggests a missing one.
    """
    alias_lookup = _explode_aliases(taxonomy).select(
        F.lower("alias").alias("key"), F.col("skill").alias("value")
    )
    tags = F.array_distinct(F.transform(skills_of(postings), lambda tag: F.lower(tag)))
    matched = _with_matches(postings.withColumn("_tags", tags), taxonomy, "full_text")
    skill_sets = lookup_each(
        matched, arrival_key(postings), F.col("_tags"), alias_lookup, "_meanings"
    ).select(
        F.col("_matches.skill").alias("found"),
        F.flatten(F.array_compact("_meanings")).alias("tagged"),
        F.array_compact(
            F.zip_with(
                "_tags", "_meanings", lambda tag, hits: F.when(hits.isNull(), tag)
            )
        ).alias("other"),
    )

    def build_record(
        skill: Column, in_taxonomy: bool, found: Column | bool, tagged: Column | bool
    ) -> Column:
        fields = {
            "skill": skill,
            "in_taxonomy": in_taxonomy,
            "found": found,
            "tagged": tagged,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def flag_skill(skill: Column) -> Column:
        return build_record(
            skill,
            True,
            F.array_contains("found", skill),
            F.array_contains("tagged", skill),
        )

    unmatched_tags = F.transform(
        "other", lambda tag: build_record(tag, False, False, True)
    )
    observed = skill_sets.select(
        F.inline(
            F.concat(
                F.transform(F.array_union("found", "tagged"), flag_skill),
                unmatched_tags,
            )
        )
    )
    taxonomy_skills = taxonomy.select(
        F.inline(F.array(build_record(F.col("canonical_skill"), True, False, False)))
    )
    found = F.count_if("found")
    tagged = F.count_if("tagged")
    both = F.count_if(F.col("found") & F.col("tagged"))
    return (
        observed.union(taxonomy_skills)
        .groupBy("skill", "in_taxonomy")
        .agg(
            found.alias("found_postings"),
            tagged.alias("tagged_postings"),
            both.alias("both_postings"),
            F.try_divide(both, found).alias("precision_score"),
            F.try_divide(both, tagged).alias("recall_score"),
        )
    )


def _normalize_skill_key(spelling: ColumnOrName) -> Column:
    return F.lower(F.regexp_replace(spelling, r"[^\p{L}\p{N}]+", ""))


def canonical_skills(
    candidates: DataFrame, taxonomy: DataFrame, abbreviations: DataFrame
) -> DataFrame:
    """Add ``skills``, the distinct canonical names for ``current_skills``, and ``entered``, the input entry count.

    Entries are matched on their lowercased letters and digits. If skills share an alias, the last taxonomy row takes
    precedence. ``abbreviations`` (term, maps_to) are only used as a fallback, and unmatched entries are kept as is.
    """
    aliases = _explode_aliases(taxonomy).filter(
        (trim("skill") != "")
        & ((F.col("alias_no") == 0) | ~F.lower("alias").isin(*_MISSING_ALIASES))
    )

    def build_entry(
        key: Column, tier: int, precedence: Column, skill: Column
    ) -> tuple[Column, Column]:
        value = F.struct(
            F.lit(tier).alias("tier"),
            precedence.cast("long").alias("precedence"),
            skill.alias("skill"),
        )
        return key.alias("key"), value.alias("value")

    alias_lookup = aliases.select(
        *build_entry(
            _normalize_skill_key("alias"), 0, -F.col("skill_no"), trim("skill")
        )
    )
    fallback = abbreviations.dropna(subset="maps_to").select(
        *build_entry(F.col("term"), 1, F.lit(0), F.col("maps_to"))
    )

    with_entries = candidates.withColumn("_entries", split_list("current_skills", "|,"))
    lookup_keys = F.transform("_entries", _normalize_skill_key)
    matched = lookup_each(
        with_entries,
        ["candidate_id"],
        lookup_keys,
        alias_lookup.union(fallback),
        "_meanings",
    )
    names = F.zip_with(
        "_entries",
        "_meanings",
        lambda raw_name, hits: F.coalesce(F.array_min(hits)["skill"], raw_name),
    )
    output_columns = {
        "entered": F.size("_entries"),
        "skills": F.sort_array(F.array_distinct(names)),
    }
    return matched.withColumns(output_columns).drop("_entries", "_meanings")
