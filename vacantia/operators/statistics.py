"""Hypothesis tests on stored postings.

The rank tests avoid ranking individual postings. They build a histogram of postings per distinct salary,
rank it using range partitioning, and aggregate the mean-centred ranks. The sum of squared centred ranks
already includes the standard tie correction.
"""

from collections.abc import Callable
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions import tails
from vacantia.functions.expressions import ColumnOrName, nested_literal
from vacantia.functions.salary import mid_salary
from vacantia.operators.ordering import centred_ranks
from vacantia.operators.reports import (
    mention_sort_order,
    measure_column,
    group_size,
    mention_counts,
    skills_of,
)
from vacantia.operators.summaries import Summaries
from vacantia.session import run_concurrently
from vacantia.sources.scratch import materialize

ALPHA = 0.05
MIN_GROUP_SIZE = 5
PREMIUM_SKILLS = 10

# Use the exact Mann-Whitney test when there are no ties and either sample has at most this many jobs.
_MAX_EXACT_SAMPLE_SIZE = 8

_BITS_PER_NUMBER = 63


def _tail_probability(tail_fn: Callable[..., float], *args: ColumnOrName) -> Column:
    """Apply a ``tails`` function as an Arrow UDF, returning null where the first argument is null."""

    def evaluate(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array(
            [None if row[0] is None else tail_fn(*row) for row in rows], pa.float64()
        )

    return F.arrow_udf(evaluate, "double")(*args)


def _with_test_result(stats: DataFrame, p_value: Column, *columns: str) -> DataFrame:
    p = F.col("p_value")
    result = (
        F.when(p.isNull(), "insufficient_data")
        .when(p < ALPHA, "statistically_significant")
        .otherwise("not_statistically_significant")
    )
    return stats.withColumn("p_value", p_value).select(
        *columns,
        F.round("statistic", 6).alias("statistic"),
        F.round(p, 6).alias("p_value"),
        result.alias("result"),
    )


def _salary_histogram(
    df: DataFrame, group_col: ColumnOrName, salary: Column
) -> DataFrame:
    """Return the frequency (``size``) of each combination of group and non-null ``salary``."""
    return (
        df.filter(salary.isNotNull())
        .groupBy(group_col, salary.alias("salary"))
        .agg(group_size(df).alias("size"))
    )


def _salary_rank_sums(histogram: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's ``size`` and the sum and sum of squares of its centred salary ranks."""
    size, rank = F.col("size"), F.col("rank")
    by_group = centred_ranks(histogram, "salary", "size").groupBy(group_col)
    return by_group.agg(
        F.sum(size).alias("size"),
        F.sum(size * rank).alias("rank_sum"),
        F.sum(size * rank * rank).alias("rank_squares"),
        F.max(F.col("tied") > 1).alias("has_ties"),
    )


def skill_count_correlation(postings: DataFrame) -> DataFrame:
    """Compute Spearman's rho between skill count and salary midpoint.

    Returns no rows if either variable is constant. Also accepts a ``salary_summary`` as ``postings``.
    """
    skill_count = measure_column(postings, "skill_count").alias("skill_count")
    histogram = _salary_histogram(
        postings, skill_count, measure_column(postings, "mid_lpa")
    )
    groups = _salary_rank_sums(histogram, "skill_count")
    # An unpartitioned window is safe: k distinct skill counts require about k * k / 2 mentions, so k stays small.
    count_window = Window.orderBy("skill_count")
    cumulative_size = F.sum("size").over(count_window)
    total_size = F.sum("size").over(
        count_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    size, rank = F.col("size"), F.col("count_rank")
    sum_sq_product = F.sum(size * rank * rank) * F.sum("rank_squares")
    stats = groups.withColumn(
        "count_rank", cumulative_size - (size + total_size) / 2
    ).agg(
        F.sum(size).alias("n"),
        F.try_divide(F.sum(rank * F.col("rank_sum")), F.sqrt(sum_sq_product)).alias(
            "statistic"
        ),
    )
    stats = stats.filter((F.col("n") >= 3) & F.col("statistic").isNotNull())
    return _with_test_result(
        stats, _tail_probability(tails.correlation_two_sided, "statistic", "n"), "n"
    )


def role_salary_difference(postings: DataFrame) -> DataFrame:
    """Run the Kruskal-Wallis test on salary midpoints across roles with at least ``MIN_GROUP_SIZE`` salaries.

    Returns no rows if fewer than two roles qualify. Also accepts a ``salary_summary`` as ``postings``.
    """
    labelled = postings.dropna(subset="role_label")
    histogram = materialize(
        _salary_histogram(labelled, "role_label", measure_column(postings, "mid_lpa"))
    )
    eligible_roles = (
        histogram.groupBy("role_label")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") >= MIN_GROUP_SIZE)
    )
    groups = _salary_rank_sums(
        histogram.join(eligible_roles, "role_label", "left_semi"), "role_label"
    )
    between_sum_sq = F.sum(F.col("rank_sum") * F.col("rank_sum") / F.col("size"))
    stats = groups.agg(
        F.count("*").alias("roles"),
        F.sum("size").alias("n"),
        (
            (F.sum("size") - 1) * F.try_divide(between_sum_sq, F.sum("rank_squares"))
        ).alias("statistic"),
    ).filter(F.col("roles") >= 2)
    return _with_test_result(
        stats,
        _tail_probability(tails.chi_square_upper, "statistic", F.col("roles") - 1),
        "roles",
        "n",
    )


def role_experience_independence(postings: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test of role against experience level, with Yates' correction for 2 x 2 tables.

    The contingency table is sparse. Each empty cell contributes its expected count, so together they contribute
    n minus the expected counts of the non-empty cells. Also accepts a ``role_summary`` as ``postings``.
    """
    labelled = postings.dropna(subset=["role_label", "experience_level"])
    counts = labelled.groupBy("role_label", "experience_level").agg(
        group_size(postings).alias("observed")
    )
    total = F.sum("observed")
    role_total, level_total = (
        total.over(Window.partitionBy(name))
        for name in ("role_label", "experience_level")
    )
    cells = counts.withColumn(
        "expected", role_total.cast("double") * level_total / counts.agg(total).scalar()
    )
    abs_residual = F.abs(F.col("observed") - F.col("expected"))
    table_totals = cells.agg(
        F.sum("observed").alias("n"),
        (
            (F.count_distinct("role_label") - 1)
            * (F.count_distinct("experience_level") - 1)
        ).alias("dof"),
        F.sum(abs_residual * abs_residual / F.col("expected")).alias("occurring"),
        F.greatest(F.sum(F.col("observed") - F.col("expected")), F.lit(0.0)).alias(
            "empty"
        ),
        F.max(abs_residual).alias("gap"),
    ).filter((F.col("dof") >= 1) & (F.col("n") > 0))
    # All cells of a 2 x 2 table have the same absolute residual, so Yates' correction scales the whole statistic.
    yates_factor = F.when(
        F.col("gap") > 0.5, (F.col("gap") - 0.5) / F.col("gap")
    ).otherwise(0.0)
    correction = F.when(F.col("dof") == 1, yates_factor * yates_factor).otherwise(1.0)
    stats = table_totals.withColumn(
        "statistic", (F.col("occurring") + F.col("empty")) * correction
    )
    return _with_test_result(
        stats, _tail_probability(tails.chi_square_upper, "statistic", "dof"), "n", "dof"
    )


def skill_salary_premiums(
    postings: DataFrame, skills: int = PREMIUM_SKILLS, mentions: DataFrame | None = None
) -> DataFrame:
    """Run a Mann-Whitney test for each top skill, comparing salaries of jobs with and without it.

    Postings are deduplicated by ``job_id``, keeping the first non-null salary and the union of their skills.
    Skills are encoded as bitmasks so that all tests share a single ranking. The top skills are taken from
    ``mentions``, the postings' ``mention_summary``, if provided.
    """
    counts = mention_counts(postings if mentions is None else mentions)
    top_skills = [
        row.skill for row in counts.orderBy(*mention_sort_order()).take(skills)
    ]
    bit_lookup = {
        name: [i // _BITS_PER_NUMBER, 1 << i % _BITS_PER_NUMBER]
        for i, name in enumerate(top_skills)
    }
    row_masks = [F.lit(0).cast("long")] * (1 + len(top_skills) // _BITS_PER_NUMBER)
    for name, (mask_index, bit) in bit_lookup.items():
        row_masks[mask_index] += F.when(F.array_contains("tags", name), bit).otherwise(
            0
        )
    tagged_postings = postings.select(
        "job_id",
        "row_no",
        mid_salary().alias("salary"),
        skills_of(postings).alias("tags"),
    )
    jobs = tagged_postings.groupBy("job_id").agg(
        F.min_by("salary", F.when(F.col("salary").isNotNull(), F.col("row_no"))).alias(
            "salary"
        ),
        F.array(*map(F.bit_or, row_masks)).alias("skill_bits"),
    )
    groups = _salary_rank_sums(
        _salary_histogram(jobs, "skill_bits", F.col("salary")), "skill_bits"
    )

    has_skill = F.col("skill_bits")[F.col("bit")[0]].bitwiseAND(F.col("bit")[1]) != 0
    per_skill = groups.select(
        "*",
        F.explode(nested_literal(bit_lookup, "map<string,array<bigint>>")).alias(
            "skill", "bit"
        ),
    )
    sample_totals = per_skill.groupBy("skill").agg(
        F.sum(F.when(has_skill, F.col("size"))).alias("n_with"),
        F.sum(F.when(~has_skill, F.col("size"))).alias("n_without"),
        F.sum(F.when(has_skill, F.col("rank_sum"))).alias("rank_sum"),
        F.sum("rank_squares").alias("rank_squares"),
        F.max("has_ties").alias("has_ties"),
    )
    n_min = F.least("n_with", "n_without")
    n = (F.col("n_with") + F.col("n_without")).cast("double")
    n_pairs = F.col("n_with").cast("double") * F.col("n_without")
    stats = sample_totals.filter(
        (F.col("n_with") >= MIN_GROUP_SIZE) & (F.col("n_without") >= MIN_GROUP_SIZE)
    )
    stats = stats.withColumn("statistic", F.col("rank_sum") + n_pairs / 2)

    exact_u = F.when(
        ~F.col("has_ties") & (n_min <= _MAX_EXACT_SAMPLE_SIZE), F.col("statistic")
    )
    std_dev = F.sqrt(n_pairs * F.col("rank_squares") / (n * (n - 1)))
    z = F.greatest(F.try_divide(F.abs("rank_sum") - 0.5, std_dev), F.lit(0.0))
    exact_p = _tail_probability(
        tails.mann_whitney_exact, exact_u, "n_with", "n_without"
    )
    return _with_test_result(
        stats,
        F.coalesce(exact_p, _tail_probability(tails.normal_two_sided, z)),
        "skill",
        "n_with",
        "n_without",
    )


# Each entry is (test function, name, variables, business question, finding if significant).
_REPORTED_TESTS = (
    (
        skill_count_correlation,
        "Spearman correlation",
        "skill_count vs salary_mid_lpa",
        "Does pay move with the number of skills that an ad asks for?",
        "pay moves with the number of skills",
    ),
    (
        role_salary_difference,
        "Kruskal-Wallis H-test",
        "role_label vs salary_mid_lpa",
        "Are some roles paid differently from others?",
        "pay differs between roles",
    ),
    (
        role_experience_independence,
        "Chi-square independence test",
        "role_label vs experience_level",
        "Does the mix of experience levels depend on the role?",
        "the mix of levels depends on the role",
    ),
    (
        skill_salary_premiums,
        "Mann-Whitney U test",
        "salary_mid_lpa for postings with vs without %s",
        "Are jobs that ask for %s paid differently from the rest?",
        "jobs that ask for %s are paid differently",
    ),
)


def p_value_text(p: Column) -> Column:
    """Format a rounded p-value for display."""
    return (
        F.when(p.isNull(), "N/A")
        .when(p == 0, "< 1e-6")
        .when(p < 0.0001, F.format_string("%.2e", p))
        .otherwise(F.format_string("%.4f", p))
    )


def tests_report(postings: DataFrame, summaries: Summaries | None = None) -> DataFrame:
    """Combine all tests whose preconditions hold (at most 13) into one report with readable interpretations.

    If ``summaries`` is provided, only the skill premium tests read the postings, in a single scan.
    """
    inputs = summaries or Summaries(
        roles=postings, mentions=postings, salaries=postings
    )
    args_by_test = {
        skill_count_correlation: [inputs.salaries],
        role_salary_difference: [inputs.salaries],
        role_experience_independence: [inputs.roles],
        skill_salary_premiums: [postings, PREMIUM_SKILLS, inputs.mentions],
    }

    def build_report_rows(
        test_fn: Callable, name: str, variables: str, question: str, finding: str
    ) -> DataFrame:
        results = test_fn(*args_by_test[test_fn])
        format_args = ["skill"] if "skill" in results.columns else []
        prefix = (
            F.when(
                F.col("result") == "statistically_significant", "The data shows that "
            )
            .when(
                F.col("result") == "insufficient_data", "The data cannot tell whether "
            )
            .otherwise("The data does not show that ")
        )
        return results.select(
            F.lit(name).alias("test_name"),
            F.format_string(variables, *format_args).alias("variables"),
            "statistic",
            "p_value",
            p_value_text(F.col("p_value")).alias("p_value_text"),
            "result",
            F.format_string(question, *format_args).alias("business_question"),
            F.concat(prefix, F.format_string(f"{finding}.", *format_args)).alias(
                "interpretation"
            ),
        )

    test_reports = run_concurrently(
        postings.sparkSession,
        *(partial(build_report_rows, *spec) for spec in _REPORTED_TESTS),
    )
    report = reduce(DataFrame.union, test_reports)
    result_count = (
        F.count("*").over(Window.partitionBy("result")).alias("tests_with_result")
    )
    return report.select(*report.columns[:-2], result_count, *report.columns[-2:])
