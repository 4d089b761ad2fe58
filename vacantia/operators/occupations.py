"""Assign ads to occupation taxonomy roles by keyword matching, falling back to TF-IDF similarity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.expressions import keyed_amount, let, sum_by_key
from vacantia.functions.numbers import percent
from vacantia.functions.terms import smoothed_idf, terms, terms_in_vocabulary, words
from vacantia.functions.text import WORD, join_fields, split_list
from vacantia.operators.lookup import collect_if_small, lookup_each
from vacantia.operators.ordering import arrival_key
from vacantia.operators.phrases import find_phrases
from vacantia.operators.rows import filter_without_pushdown, require_columns

# The columns concatenated, in this order, to form a role's profile.
PROFILE_COLUMNS = ("role_label", "occupation_family", "role_keywords", "core_skills")

# Keyword match confidence: base value, increment per matched keyword, and upper bound.
BASE_CONFIDENCE = 0.55
CONFIDENCE_PER_HIT = 0.1
TOP_CONFIDENCE = 0.95

# Similarities within this tolerance are tied, and ties go to the earlier role.
_TIE_TOLERANCE = 1e-12


def validate_occupation_taxonomy(taxonomy: DataFrame) -> None:
    require_columns(taxonomy, ("role_no", *PROFILE_COLUMNS), "the occupation taxonomy")


def _best_role(scores: Column) -> Column:
    """Sum ``keyed_amount`` scores by role and return the top (role_no, score), or null if there are no scores."""

    def break_tie(totals: Column, max_score: Column) -> Column:
        return F.get(
            F.filter(
                totals, lambda total: total["amount"] >= max_score - _TIE_TOLERANCE
            ),
            0,
        )

    def select_best(totals: Column) -> Column:
        return let(
            F.array_max(totals["amount"]),
            lambda max_score: break_tie(totals, max_score),
        )

    return let(sum_by_key(scores), select_best).cast(
        "struct<role_no bigint, score double>"
    )


def _with_keyword_match(ads: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``_keyword_match``: the role with the most keywords in ``full_text``, scored by keyword count."""
    validate_occupation_taxonomy(taxonomy)
    keywords = taxonomy.select(
        "role_no", F.explode(split_list("role_keywords")).alias("phrase")
    )
    matched = find_phrases(ads, F.col("full_text"), keywords, WORD, "_keywords")
    scores = F.transform(
        "_keywords", lambda keyword: keyed_amount(keyword["role_no"], F.lit(1))
    )
    return matched.withColumn("_keyword_match", _best_role(scores)).drop("_keywords")


def _build_profile_index(
    taxonomy: DataFrame, n_roles: int, stop_words: Sequence[str]
) -> DataFrame:
    """Build an inverted index from each profile term to its IDF and its L2-normalized TF-IDF weight per role."""
    profiles = taxonomy.select(
        "role_no", join_fields(*PROFILE_COLUMNS).alias("profile")
    )
    occurrences = profiles.select(
        "role_no", F.explode(terms("profile", stop_words)).alias("term")
    )
    counts = occurrences.groupBy("role_no", "term").count()
    weighted = counts.withColumn(
        "idf",
        smoothed_idf(F.lit(n_roles), F.count("*").over(Window.partitionBy("term"))),
    )
    weight = F.col("count") * F.col("idf")
    scaled = weighted.withColumn(
        "weight",
        weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy("role_no"))),
    )
    by_term = scaled.groupBy("term", "idf").agg(
        F.collect_list(F.struct("role_no", "weight")).alias("roles")
    )
    return by_term.select(
        F.col("term").alias("key"), F.struct("term", "idf", "roles").alias("value")
    )


def _candidate_terms(taxonomy: DataFrame, stop_words: Sequence[str]) -> Column:
    """Return ``full_text`` terms that may match a profile. Most have an out-of-vocabulary word and are never built."""
    profiles = taxonomy.select(join_fields(*PROFILE_COLUMNS).alias("profile"))
    profile_rows = collect_if_small(
        profiles.select(F.array_distinct(words("profile", stop_words)).alias("words"))
    )
    if profile_rows is None:
        return terms("full_text", stop_words)
    return terms_in_vocabulary(
        "full_text",
        stop_words,
        sorted({word for row in profile_rows for word in row["words"]}),
    )


def _vector_norm(occurrences: Column) -> Column:
    """Compute the L2 norm of an ad's TF-IDF vector from the index entry of each term occurrence."""
    weights = sum_by_key(
        F.transform(occurrences, lambda term: keyed_amount(term["term"], term["idf"]))
    )["amount"]
    return F.sqrt(
        F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight * weight)
    )


def _cosine_contributions(occurrences: Column) -> Column:
    """Compute each term occurrence's contribution to the ad's cosine similarity with every role that has the term."""

    def score_term(term: Column, norm: Column) -> Column:
        ad_weight = term["idf"] / norm
        return F.transform(
            term["roles"],
            lambda role: keyed_amount(role["role_no"], ad_weight * role["weight"]),
        )

    def score_all_terms(norm: Column) -> Column:
        return F.flatten(F.transform(occurrences, lambda term: score_term(term, norm)))

    return let(_vector_norm(occurrences), score_all_terms)


def _with_profile_match(
    ads: DataFrame, index: DataFrame, ad_terms: Column
) -> DataFrame:
    """Add ``_profile_match``: the role whose profile is closest to ``ad_terms``, scored by cosine similarity."""
    matched = lookup_each(ads, arrival_key(ads), ad_terms, index, "_terms")
    scores = let(F.flatten(F.array_compact("_terms")), _cosine_contributions)
    return matched.withColumn(
        "_profile_match", F.when(F.col("_terms").isNotNull(), _best_role(scores))
    ).drop("_terms")


def _with_role(ads: DataFrame, taxonomy: DataFrame, role_no: Column) -> DataFrame:
    """Add the label, family and core skills of the taxonomy row ``role_no``."""
    attributes = F.struct(
        "role_label",
        "occupation_family",
        F.col("core_skills").alias("core_skills_for_role"),
    )
    roles = taxonomy.select(
        F.col("role_no").cast("string").alias("key"), attributes.alias("value")
    )
    enriched = lookup_each(
        ads, arrival_key(ads), F.array(role_no.cast("string")), roles, "_role"
    )
    role = F.col("_role")[0][0]
    names = ("role_label", "occupation_family", "core_skills_for_role")
    return enriched.withColumns({name: role[name] for name in names}).drop("_role")


def _keyword_confidence(hits: Column) -> Column:
    return F.round(
        F.least(BASE_CONFIDENCE + CONFIDENCE_PER_HIT * hits, F.lit(TOP_CONFIDENCE)), 2
    )


def assign_by_keywords(ads: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return ads with a keyword match, each assigned the role with the most ``hits``. Ties go to the earlier role."""
    match = F.col("_keyword_match")
    matched = filter_without_pushdown(
        _with_keyword_match(ads, taxonomy), match.isNotNull()
    )
    scores = {
        "hits": match["score"].cast("int"),
        "occupation_confidence": _keyword_confidence(match["score"]),
    }
    return (
        _with_role(matched, taxonomy, match["role_no"])
        .withColumns(scores)
        .drop("_keyword_match")
    )


def assign_roles(
    ads: DataFrame, taxonomy: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Assign a role to every ad, with ``occupation_confidence`` and ``mapping_method``.

    Keyword matches take precedence. Only unmatched ads are compared with the role profiles, and
    an ad that shares no term with any profile defaults to the first role with confidence 0.
    """
    keywords = F.col("_keyword_match")
    profile = F.col("_profile_match")
    matched = _with_keyword_match(ads, taxonomy)
    n_roles, default_role_no = taxonomy.agg(F.count("*"), F.min("role_no")).first()
    unmatched_terms = F.when(keywords.isNull(), _candidate_terms(taxonomy, stop_words))
    scored = _with_profile_match(
        matched, _build_profile_index(taxonomy, n_roles, stop_words), unmatched_terms
    )

    cosine = F.round(F.zeroifnull(profile["score"]), 4)
    mapping_columns = {
        "occupation_confidence": F.when(keywords.isNull(), cosine).otherwise(
            _keyword_confidence(keywords["score"])
        ),
        "mapping_method": F.when(keywords.isNull(), "tfidf_similarity").otherwise(
            "keyword_rules"
        ),
    }
    role_no = F.coalesce(
        keywords["role_no"], profile["role_no"], F.lit(default_role_no)
    )
    return (
        _with_role(scored, taxonomy, role_no)
        .withColumns(mapping_columns)
        .drop("_keyword_match", "_profile_match")
    )


def mapping_review(assigned: DataFrame, limit: int = 40) -> DataFrame:
    """Return the first ``limit`` distinct title-to-role mappings with their posting counts."""
    group_cols = (
        "job_title",
        "role_label",
        "occupation_family",
        "occupation_confidence",
        "mapping_method",
    )
    grouped = assigned.groupBy(*group_cols).agg(
        F.min("row_no").alias("first_row_no"), F.count("*").alias("postings")
    )
    return (
        grouped.orderBy("first_row_no")
        .limit(limit)
        .select("first_row_no", *group_cols, "postings")
    )


def mapping_accuracy(
    ads: DataFrame, taxonomy: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Evaluate the taxonomy against ads with a manually assigned ``role_label``.

    Returns one row per predicted role and method, with the percentage of postings that match the manual
    label. Low agreement suggests keywords that belong to another role.
    """
    labelled = ads.dropna(subset="role_label").withColumnRenamed(
        "role_label", "_chosen"
    )
    grouped = assign_roles(labelled, taxonomy, stop_words).groupBy(
        "role_label", "mapping_method"
    )
    is_correct = F.col("role_label") == F.col("_chosen")
    counts = grouped.agg(
        F.count("*").alias("postings"), F.count_if(is_correct).alias("agreed")
    )
    return counts.withColumn("agreed_pct", percent("agreed", "postings"))
