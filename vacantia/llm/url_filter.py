"""Point-in-time URL filtering against the blocklists and allowlists in effect when each capture was fetched.

Domain ownership changes, so current lists can misclassify old captures. Timestamped list changes are converted to
validity intervals, and an as-of join finds those active at each fetch time.

Only built-in functions are used. The as-of join first finds the intervals for each distinct (entry, day) lookup
key in the captures, then joins on that key. This mitigates skew by spreading a hot host across days, and each
capture joins only to intervals overlapping its day, regardless of the length of the entry's history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.llm.rows import unused_column_name, with_struct_fields
from vacantia.sources.scratch import materialize, release

# In ascending precedence, used to break ties between simultaneous changes and between equally specific entries.
ACTIONS = ("remove", "allow", "block")

# Captures a URL's host and path, skipping the optional scheme, userinfo and port.
_URL_PATTERN = (
    r"(?U)^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#\\]*@)?+)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[\w.-]++)(?::[0-9]*+)?+(?:([/\\][^?#]*+)|(?=[?#])|\s*+$)"
)
_ENTRY_COLUMNS = ("host", "path")


def _parse_url(url_col: str) -> Column:
    """Parse a URL into lowercase host ``labels`` and path ``segments``. Invalid URLs have no labels."""
    labels = F.split(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), r"\.")
    segments = F.split(F.rtrim(F.regexp_extract(url_col, _URL_PATTERN, 2)), r"[/\\]")
    return F.struct(
        F.array_remove(labels, "").alias("labels"),
        F.array_remove(segments, "").alias("segments"),
    )


def _epoch_day(timestamp_col: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / 86_400)


def _precedence(action: Column) -> Column:
    return F.array_position(F.lit(list(ACTIONS)), action)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log (``list_name``, ``entry``, ``action``, ``effective_at``) into validity intervals.

    An entry is a domain with an optional path. ``block`` and ``allow`` apply from ``valid_from`` (inclusive) to
    ``valid_until`` (exclusive), the entry's next change in the same list, or indefinitely if that is null.
    ``remove`` only closes an interval. Also returns ``list_name``, ``host``, ``path`` and ``action``.

    Missing timestamps default to the Unix epoch. For simultaneous changes, ``block`` overrides ``allow``, which
    overrides ``remove``, and duplicates count once. Changes with an unparseable entry or an unknown action are
    ignored. Changes with a null list name are treated as a single list.
    """
    action = F.lower(F.trim("action"))
    effective_at = F.coalesce(
        F.col("effective_at").try_cast("timestamp"), F.timestamp_seconds(F.lit(0))
    )
    parsed = with_struct_fields(
        changes.select("list_name", "entry", "action", "effective_at"),
        _parse_url("entry"),
    )
    valid_changes = parsed.filter((F.array_size("labels") > 0) & action.isin(*ACTIONS))
    states = valid_changes.groupBy(
        "list_name",
        F.array_join("labels", ".").alias("host"),
        F.array_join("segments", "/").alias("path"),
        effective_at.alias("valid_from"),
    ).agg(
        F.element_at(
            F.lit(list(ACTIONS)), F.max(_precedence(action)).cast("int")
        ).alias("action")
    )
    valid_until = F.lead("valid_from").over(
        Window.partitionBy("list_name", *_ENTRY_COLUMNS).orderBy("valid_from")
    )
    return states.withColumn("valid_until", valid_until).filter(
        F.col("action") != "remove"
    )


def _expand_lookup_keys(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into candidate lookup keys, one per combination of host suffix and path prefix.

    Keys are bounded by the host label counts and maximum path depth in the lists, limiting fan-out for deep URLs.
    """
    n_labels = F.size(F.split("host", r"\."))
    depth = F.size(F.array_remove(F.split("path", "/"), ""))
    min_labels, max_labels, max_depth = (
        value or 0
        for value in intervals.agg(
            F.min(n_labels), F.max(n_labels), F.max(depth)
        ).first()
    )
    min_labels = max(min_labels, 1)
    parsed = with_struct_fields(
        captures.select("url", "fetched_at").dropna(), _parse_url("url")
    )
    suffix_lengths = F.sequence(
        F.lit(min_labels), F.least(F.size("labels"), F.lit(max(max_labels, min_labels)))
    )
    prefix_lengths = F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(max_depth)))
    host_suffixes = F.transform(
        suffix_lengths, lambda size: F.array_join(F.slice("labels", -size, size), ".")
    )
    path_prefixes = F.transform(
        prefix_lengths, lambda size: F.array_join(F.slice("segments", 1, size), "/")
    )
    exploded = parsed.filter(F.size("labels") >= min_labels).withColumn(
        "host", F.explode(host_suffixes)
    )
    return exploded.select(
        "url",
        "fetched_at",
        "host",
        F.explode(path_prefixes).alias("path"),
        _epoch_day("fetched_at").alias("day"),
    )


def _resolve_matching_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the highest-priority rule as ``ruling`` for each distinct (``url``, ``fetched_at``) with a match."""
    lookup_keys = _expand_lookup_keys(captures, intervals)
    overlaps_day = F.col("day").between(
        _epoch_day("valid_from"), F.coalesce(_epoch_day("valid_until"), "day")
    )
    daily_intervals = materialize(
        lookup_keys.select(*_ENTRY_COLUMNS, "day")
        .distinct()
        .join(intervals, list(_ENTRY_COLUMNS))
        .filter(overlaps_day)
    )
    fetched_at = F.col("fetched_at")
    is_active = (F.col("valid_from") <= fetched_at) & (
        F.isnull("valid_until") | (fetched_at < F.col("valid_until"))
    )
    rule = F.struct(
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        _precedence(F.col("action")).alias("precedence"),
        "valid_from",
        "list_name",
        "action",
        F.concat_ws("/", "host", F.nullif("path", F.lit(""))).alias("entry"),
    )
    matches = lookup_keys.join(daily_intervals, [*_ENTRY_COLUMNS, "day"]).filter(
        is_active
    )
    best_matches = materialize(
        matches.groupBy("url", "fetched_at").agg(F.max(rule).alias("ruling"))
    )
    release(daily_intervals)
    return best_matches


def apply_url_rules(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``kept`` to each capture (``url``, ``fetched_at``), using the lists as of its fetch time.

    See ``validity_intervals`` for the ``changes`` schema. An entry matches its domain and all subdomains
    case-insensitively, and matches path prefixes on whole segments. Active entries are ranked by longest domain,
    then longest path, then ``block`` over ``allow``, then most recent. The best match is added as ``list_name``,
    ``entry`` and ``listed_since``.

    The verdict is ``blocked``, ``allowed``, ``unlisted``, ``invalid`` (null, empty or unparseable URL) or
    ``undated`` (missing fetch time). ``kept`` is true only for allowed and unlisted captures. All rows are returned,
    including duplicates, and empty input produces empty output. If ``changes`` is empty, no URL is listed. Other
    columns pass through unless an output column of the same name overwrites them.
    """
    intervals = materialize(validity_intervals(changes))
    fetched_at = F.col("fetched_at").try_cast("timestamp")
    url_col, fetched_at_col, rule_col = (
        unused_column_name(captures, name) for name in ("url", "fetched_at", "ruling")
    )
    best_matches = _resolve_matching_rules(
        captures.select("url", fetched_at.alias("fetched_at")), intervals
    ).toDF(url_col, fetched_at_col, rule_col)
    release(intervals)

    rule = F.col(rule_col)
    verdict = (
        F.when(rule["action"] == "block", "blocked")
        .when(rule["action"] == "allow", "allowed")
        .when(F.isnull("url") | (F.size(_parse_url("url")["labels"]) == 0), "invalid")
        .when(fetched_at.isNull(), "undated")
        .otherwise("unlisted")
    )
    joined = captures.join(
        best_matches,
        (F.col("url") == F.col(url_col)) & (fetched_at == F.col(fetched_at_col)),
        "left",
    )
    classified = joined.withColumn("verdict", verdict).withColumns(
        {
            "kept": F.col("verdict").isin("allowed", "unlisted"),
            "list_name": rule["list_name"],
            "entry": rule["entry"],
            "listed_since": rule["valid_from"],
        }
    )
    return classified.drop(url_col, fetched_at_col, rule_col)
