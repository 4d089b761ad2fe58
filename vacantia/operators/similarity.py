"""Cosine similarity between roles, based on their skill mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.ordering import with_row_numbers, top_per_group
from vacantia.operators.reports import ROW_WEIGHT
from vacantia.operators.summaries import mention_summary

MAX_SHARED_SKILLS = 8

_PAIR_COLUMNS = ["role_a", "role_b"]
_ROLE_BLOCKS = 32


def _pairwise_products(counts: DataFrame) -> DataFrame:
    """Return one row per role pair and shared skill, with the ``product`` of their mention counts.

    Each role's L2 norm is included under a null skill. That row provides the cosine denominator and
    retains pairs with no shared skills. The self-join is salted by role block, so the pairs for a skill
    common to all roles are spread across many tasks.
    """
    norms = counts.groupBy("role").agg(
        F.sqrt(F.sum(F.pow("mentions", 2))).alias("mentions")
    )
    entries = counts.unionByName(norms, allowMissingColumns=True)
    join_condition = F.col("a.skill").eqNullSafe(F.col("b.skill")) & (
        F.col("a.role") < F.col("b.role")
    )
    salted = entries.withColumn("block", F.pmod(F.hash("role"), _ROLE_BLOCKS)).alias(
        "a"
    )
    replicated = entries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(_ROLE_BLOCKS - 1)))
    ).alias("b")
    joined = salted.join(
        replicated, join_condition & (F.col("a.block") == F.col("b.block"))
    )
    return joined.selectExpr(
        "a.role AS role_a",
        "b.role AS role_b",
        "a.skill",
        "a.mentions * b.mentions AS product",
    )


def role_similarity(
    postings: DataFrame, max_shared_skills: int = MAX_SHARED_SKILLS
) -> DataFrame:
    """Rank role pairs by the cosine similarity of their skill mention vectors.

    Postings are first aggregated to a ``mention_summary``, unless the input already is one. The remaining work
    scales with the number of roles and skills rather than postings, and the vectors stay sparse.
    """
    labelled = postings.filter(F.col("role_label").isNotNull())
    products = _pairwise_products(
        mention_summary(labelled).withColumnsRenamed(
            {"role_label": "role", ROW_WEIGHT: "mentions"}
        )
    )

    is_norm = F.col("skill").isNull()
    product = F.col("product")
    cosine = F.sum(F.when(is_norm, 0.0).otherwise(product)) / F.sum(
        F.when(is_norm, product)
    )
    ranked_skills = top_per_group(
        products, _PAIR_COLUMNS, [F.asc_nulls_last("skill")], None, "place"
    )
    shared_skills = F.sort_array(
        F.collect_list(F.when(F.col("place") <= max_shared_skills, F.col("skill")))
    )
    pairs = ranked_skills.groupBy(*_PAIR_COLUMNS).agg(
        F.round(cosine, 4).alias("cosine_similarity"),
        F.array_join(shared_skills, " | ").alias("shared_top_skills"),
    )
    ranked_pairs = with_row_numbers(
        pairs, [F.desc("cosine_similarity"), *_PAIR_COLUMNS], "rank_no"
    )
    return ranked_pairs.withColumn("rank_no", F.col("rank_no").cast("int"))
