"""Validate the hypothesis tests against their textbook formulas applied to ranked rows."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_force import collect_postings
from tests.support import (
    collect_dicts,
    evaluate,
    read_input_rows,
    postings,
    collect_sorted_tuples,
)
from vacantia.functions import tails
from vacantia.operators import statistics
from vacantia.operators.similarity import role_similarity
from vacantia.queries import statistics as queries

SIGNIFICANT = "statistically_significant"
NOT_SIGNIFICANT = "not_statistically_significant"


@pytest.fixture
def frame(data) -> pd.DataFrame:
    return collect_postings(read_input_rows(data, "postings"))


def expected_test_result(statistic: float, p_value: float) -> tuple:
    return (
        pytest.approx(statistic, abs=1e-6),
        pytest.approx(p_value, abs=1e-6),
        SIGNIFICANT if p_value < 0.05 else NOT_SIGNIFICANT,
    )


def tie_correction_term(values: pd.Series) -> float:
    tie_counts = values.value_counts()
    return (tie_counts**3 - tie_counts).sum() / (len(values) ** 3 - len(values))


def test_spearman(spark, data, frame):
    rows = frame.dropna(subset="salary")
    rho = np.corrcoef(rows.skills.map(len).rank(), rows.salary.rank())[0, 1]
    expected = (
        len(rows),
        *expected_test_result(rho, tails.correlation_two_sided(rho, len(rows))),
    )
    assert collect_sorted_tuples(
        queries.skill_count_salary_correlation(spark, data)
    ) == [expected]


def test_kruskal_wallis(spark, data, frame):
    rows = (
        frame.dropna(subset=["salary", "role_label"])
        .groupby("role_label")
        .filter(lambda group: len(group) >= 5)
    )
    n = len(rows)
    ranks = rows.salary.rank().groupby(rows.role_label)
    h = (12 / (n * (n + 1)) * (ranks.sum() ** 2 / ranks.size()).sum() - 3 * (n + 1)) / (
        1 - tie_correction_term(rows.salary)
    )
    expected = (
        len(ranks),
        n,
        *expected_test_result(h, tails.chi_square_upper(h, len(ranks) - 1)),
    )
    assert collect_sorted_tuples(queries.role_salary_difference_test(spark, data)) == [
        expected
    ]


def test_chi_square(spark, data, frame):
    observed = pd.crosstab(frame.role_label, frame.experience_level).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    statistic = ((observed - expected) ** 2 / expected).sum()
    dof = math.prod(dim - 1 for dim in observed.shape)
    expected_row = (
        observed.sum(),
        dof,
        *expected_test_result(statistic, tails.chi_square_upper(statistic, dof)),
    )
    assert collect_sorted_tuples(
        queries.role_experience_independence_test(spark, data)
    ) == [expected_row]


def test_mann_whitney(spark, data, frame):
    mentions = Counter(skill for skills in frame.skills for skill in skills)
    salaries = frame.dropna(subset="salary").groupby("job_id").salary.first()
    expected = []
    for skill in sorted(
        sorted(mentions, key=lambda skill: (-mentions[skill], skill))[:10]
    ):
        has_skill = salaries.index.isin(
            {
                job_id
                for job_id, skills in zip(frame.job_id, frame.skills)
                if skill in skills
            }
        )
        n_with = int(has_skill.sum())
        n_without = int((~has_skill).sum())
        u = salaries.rank()[has_skill].sum() - n_with * (n_with + 1) / 2
        std_dev = math.sqrt(
            n_with
            * n_without
            * (len(salaries) + 1)
            / 12
            * (1 - tie_correction_term(salaries))
        )
        p_value = min(
            1,
            math.erfc((abs(u - n_with * n_without / 2) - 0.5) / std_dev / math.sqrt(2)),
        )
        expected.append((skill, n_with, n_without, *expected_test_result(u, p_value)))
    assert (
        collect_sorted_tuples(queries.skill_salary_premium_tests(spark, data))
        == expected
    )


def test_report_lists_each_test_once(spark, small_data):
    report = collect_dicts(queries.statistical_tests_report(spark, small_data))
    assert (
        len({(row["test_name"], row["variables"]) for row in report})
        == len(report)
        == 13
    )
    result_counts = Counter(row["result"] for row in report)
    assert all(
        row["tests_with_result"] == result_counts[row["result"]] for row in report
    )
    assert all(
        row["business_question"].endswith("?") and row["interpretation"].endswith(".")
        for row in report
    )
    reported_stats = {row["variables"]: row["statistic"] for row in report}
    for test in collect_dicts(queries.skill_salary_premium_tests(spark, small_data)):
        assert (
            reported_stats[
                f"salary_mid_lpa for postings with vs without {test['skill']}"
            ]
            == test["statistic"]
        )


def test_report_is_empty_for_empty_input(spark, empty_data):
    assert queries.statistical_tests_report(spark, empty_data).isEmpty()


def test_chi_square_applies_yates_correction_to_2x2_table(spark):
    cell_counts = {("A", "x"): 10, ("A", "y"): 2, ("B", "y"): 8}
    rows = [
        {"role_label": role, "experience_level": level}
        for (role, level), count in cell_counts.items()
        for _ in range(count)
    ]
    statistic = 20 * (abs(10 * 8 - 2 * 0) - 10) ** 2 / (12 * 8 * 10 * 10)
    expected = (
        20,
        1,
        *expected_test_result(statistic, math.erfc(math.sqrt(statistic / 2))),
    )
    assert collect_sorted_tuples(
        statistics.role_experience_independence(postings(spark, rows))
    ) == [expected]
    assert statistics.role_experience_independence(postings(spark, rows[:12])).isEmpty()


def test_small_samples_without_ties_use_exact_mann_whitney(spark):
    rows = [
        {"salary_min_lpa": float(salary), "skill_tags": "Rare" if salary > 5 else None}
        for salary in range(1, 11)
    ]
    assert collect_sorted_tuples(
        statistics.skill_salary_premiums(postings(spark, rows))
    ) == [("Rare", 5, 5, *expected_test_result(25, 2 / 252))]
    assert statistics.skill_salary_premiums(postings(spark, rows[1:])).isEmpty()


def test_constant_salaries_produce_no_significant_results(spark):
    postings_df = postings(
        spark,
        [
            {"salary_min_lpa": 5.0, "role_label": role, "skill_tags": role}
            for role in ["A", ""] * 6
        ],
    )
    assert statistics.skill_count_correlation(postings_df).isEmpty()
    assert collect_sorted_tuples(statistics.role_salary_difference(postings_df)) == [
        (2, 12, None, None, "insufficient_data")
    ]
    assert collect_sorted_tuples(statistics.skill_salary_premiums(postings_df)) == [
        ("A", 6, 6, 18.0, 1.0, NOT_SIGNIFICANT)
    ]


def test_p_values_are_formatted_for_display(spark):
    formatted = statistics.p_value_text(F.col("text").cast("double"))
    values = [None, "0", "0.000012", "0.0001", "0.01235", "1"]
    assert evaluate(spark, formatted, values) == [
        "N/A",
        "< 1e-6",
        "1.20e-05",
        "0.0001",
        "0.0124",
        "1.0000",
    ]


def test_role_similarity_includes_pairs_without_shared_skills(spark):
    rows = [
        {"role_label": role, "skill_tags": tags}
        for role, tags in (("A", "x|y"), ("B", "x|z"), ("C", "w"), ("D", ""))
    ]
    expected = [("A", "B", 0.5, "x", 1), ("A", "C", 0.0, "", 2), ("B", "C", 0.0, "", 3)]
    assert collect_sorted_tuples(role_similarity(postings(spark, rows))) == expected
