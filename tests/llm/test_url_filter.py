"""Tests for point-in-time URL filtering against block and allow lists. All hosts and list entries are synthetic."""

import random
from collections import Counter
from datetime import timedelta

from tests.llm.corpus import row_multiset, add_conflicting_columns
from tests.support import collect_dicts, table, collect_sorted_tuples, utc
from vacantia.llm.url_filter import ACTIONS, apply_url_rules, validity_intervals


def timestamp_at_hour(hour: int | None):
    return None if hour is None else utc("2024-01-01") + timedelta(hours=hour)


def make_changes_df(spark, rows: list[tuple]):
    records = [
        {
            "list_name": name,
            "entry": url,
            "action": action,
            "effective_at": timestamp_at_hour(hour),
        }
        for name, url, action, hour in rows
    ]
    return table(
        spark,
        "list_name string, entry string, action string, effective_at timestamp",
        records,
    )


def make_captures_df(spark, rows: list[tuple]):
    return table(
        spark,
        "url string, fetched_at timestamp",
        [{"url": url, "fetched_at": timestamp_at_hour(hour)} for url, hour in rows],
    )


def test_builds_validity_intervals_from_change_log(spark):
    rows = [
        ("spam", "A.test", "block", 1),
        ("spam", "a.test.", "remove", 3),
        ("spam", "a.test/", " Allow", 5),
    ]
    rows += [
        ("spam", "a.test", "remove", 1),
        ("spam", "a.test", "block", 1),
        (None, "http://b.test/x/", "block", None),
    ]
    rows += [
        ("spam", None, "block", 1),
        ("spam", "", "block", 1),
        ("spam", "c.test", None, 1),
        ("x", "c.test", "?", 1),
    ]
    actual = collect_sorted_tuples(
        validity_intervals(make_changes_df(spark, rows)),
        "host",
        "path",
        "action",
        "valid_from",
        "valid_until",
    )
    assert actual == [
        ("a.test", "", "allow", timestamp_at_hour(5), None),
        ("a.test", "", "block", timestamp_at_hour(1), timestamp_at_hour(3)),
        ("b.test", "x", "block", utc("1970-01-01"), None),
    ]


def test_verdicts_match_per_capture_replay_of_random_change_log(spark):
    rng = random.Random(4)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    host_paths = [(host, path) for host in hosts for path in paths]
    changes = [
        (
            rng.choice("LM"),
            rng.choice(host_paths),
            rng.choice(ACTIONS),
            rng.randrange(100),
        )
        for _ in range(90)
    ]
    captures = [
        (rng.choice(host_paths), rng.randrange(-2, 110)) for _ in range(600)
    ] + [(host_paths[0], 50)] * 300

    def expected_verdict(host: str, path: str, hour: int) -> str:
        applied_changes = sorted(
            (row for row in changes if row[3] <= hour),
            key=lambda row: (row[3], ACTIONS.index(row[2])),
        )
        latest_actions = {
            (name, *host_path): action for name, host_path, action, _ in applied_changes
        }
        matching_rules = [
            (len(domain), len(path_prefix), action)
            for (_, domain, path_prefix), action in latest_actions.items()
            if action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{path_prefix}/")
        ]
        return f"{max(matching_rules)[2]}ed" if matching_rules else "unlisted"

    result_df = apply_url_rules(
        make_captures_df(
            spark, [(f"http://{host}{path}", hour) for (host, path), hour in captures]
        ),
        make_changes_df(
            spark,
            [
                (name, "".join(host_path), action, hour)
                for name, host_path, action, hour in changes
            ],
        ),
    )
    expected = Counter(
        (
            f"http://{host}{path}",
            timestamp_at_hour(hour),
            expected_verdict(host, path, hour),
        )
        for (host, path), hour in captures
    )
    assert row_multiset(result_df, "url", "fetched_at", "verdict") == expected
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    cases = {
        (" HTTPS://name@WWW.Bad.test.:8080/x?y#z", 1): "blocked",
        ("bad.test?q=1", 1): "blocked",
        (f"http://{'a.' * 20_000}bad.test{'/b' * 20_000}", 1): "blocked",
        ("http://bad.test@good.test/bad.test", 1): "unlisted",
        ("http://[::1]/", 1): "unlisted",
        ("http://bad.test/", -1): "unlisted",
        ("http://bad.test/", None): "undated",
        ("not a url", 1): "invalid",
        ("http://", 1): "invalid",
        ("", 1): "invalid",
        (None, None): "invalid",
    }
    captures_df = add_conflicting_columns(
        make_captures_df(spark, list(cases)),
        "verdict",
        "host",
        "_url",
        "_ruling",
        "action",
    )
    result_df = apply_url_rules(
        captures_df,
        add_conflicting_columns(
            make_changes_df(spark, [("spam", "bad.test", "block", 0)]), "labels", "host"
        ),
    )
    actual = collect_dicts(result_df)
    assert {(row["url"], row["fetched_at"]): row["verdict"] for row in actual} == {
        (url, timestamp_at_hour(hour)): verdict
        for (url, hour), verdict in cases.items()
    }
    for row in actual:
        assert row["host"] == row["_url"] == row["_ruling"] == "mine" and row[
            "kept"
        ] == (row["verdict"] == "unlisted")
        expected_rule = (
            ("spam", "bad.test", timestamp_at_hour(0))
            if row["verdict"] == "blocked"
            else (None, None, None)
        )
        assert (row["list_name"], row["entry"], row["listed_since"]) == expected_rule


def test_handles_empty_changes_or_captures(spark):
    assert collect_sorted_tuples(
        apply_url_rules(
            make_captures_df(spark, [("a.test", 1)]), make_changes_df(spark, [])
        ),
        "verdict",
    ) == [("unlisted",)]
    assert (
        collect_dicts(
            apply_url_rules(
                make_captures_df(spark, []),
                make_changes_df(spark, [("spam", "a.test", "block", 0)]),
            )
        )
        == []
    )
