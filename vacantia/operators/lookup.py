"""Look up multiple keys per row in a (key, value) table, such as a taxonomy index.

A join has to explode each row's keys, aggregate the matches and shuffle the wide rows to join them
back, so small lookup tables are inlined in the query plan. Large ones are joined, which requires
``row_key`` to be unique. The order of a key's values is unspecified.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from vacantia.functions.expressions import nested_literal, sql_string_literals
from vacantia.sources.scratch import materialize

# Maximum JSON size of a table inlined in the query plan: about 100,000 aliases, or the profiles of
# several thousand roles. Larger tables are joined.
MAX_INLINE_BYTES = 16 << 20


def collect_if_small(df: DataFrame) -> list[dict] | None:
    """Collect rows as dicts without null fields, or return None as soon as they exceed ``MAX_INLINE_BYTES``."""
    rows, size = [], 0
    for (row_json,) in df.select(F.to_json(F.struct("*"))).toLocalIterator():
        size += len(row_json)
        if size > MAX_INLINE_BYTES:
            return None
        rows.append(json.loads(row_json))
    return rows


def lookup_each(
    df: DataFrame, row_key: Sequence[str], keys: Column, table: DataFrame, out_col: str
) -> DataFrame:
    """Add ``out_col`` with, for each string in the ``keys`` array, an array of its values or null if not found."""
    entries = _collect_entries_if_small(table)
    if entries is None:
        return _lookup_by_join(df, row_key, keys, table, out_col)
    return df.withColumn(
        out_col, lookup_inline(keys, entries, table.schema["value"].dataType)
    )


def lookup_distinct(
    df: DataFrame, row_key: Sequence[str], keys: Column, table: DataFrame, out_col: str
) -> DataFrame:
    """Add ``out_col`` with a flat array of the values for the distinct strings in ``keys``.

    Unknown keys are filtered out first, which is fast when most lookups miss, as with the words of a text.
    """
    entries = _collect_entries_if_small(table)
    if entries is None:
        result = _lookup_by_join(df, row_key, F.array_distinct(keys), table, out_col)
    else:
        key_literals = (
            sql_string_literals(sorted({entry["key"] for entry in entries})) or "NULL"
        )
        known_keys = F.expr(
            f"array_distinct(filter(_keys, key -> key IN ({key_literals})))"
        )
        values = lookup_inline(known_keys, entries, table.schema["value"].dataType)
        result = df.withColumn("_keys", keys).withColumn(out_col, values).drop("_keys")
    return result.withColumn(out_col, F.flatten(F.array_compact(out_col)))


def _collect_entries_if_small(table: DataFrame) -> list[dict] | None:
    return collect_if_small(
        table.select("key", "value", F.hash("key").alias("hash")).dropna(subset="key")
    )


def lookup_inline(keys: Column, entries: list[dict], value_type: DataType) -> Column:
    """Map each of the ``keys`` to its values or null. Each entry has a ``key``, its Spark ``hash`` and a ``value``.

    Map lookups in Spark are linear scans, so the entries are bucketed by hash into many small maps.
    """
    buckets = [{} for _ in range(len(entries) + 1)]
    for entry in entries:
        buckets[entry["hash"] % len(buckets)].setdefault(entry["key"], []).append(
            entry.get("value")
        )
    index = nested_literal(
        buckets, ArrayType(MapType(StringType(), ArrayType(value_type)))
    )
    return F.transform(
        keys,
        lambda key: F.try_element_at(index[F.pmod(F.hash(key), len(buckets))], key),
    )


def _lookup_by_join(
    df: DataFrame, row_key: Sequence[str], keys: Column, table: DataFrame, out_col: str
) -> DataFrame:
    """Look up keys with a join. ``df`` is read twice, so materialize it to avoid doubling upstream work per lookup."""
    df = materialize(df.withColumn("_keys", keys))
    keys = F.col("_keys")
    exploded_keys = df.select(*row_key, F.explode(F.array_distinct(keys)).alias("key"))
    values_by_key = materialize(
        table.groupBy("key").agg(F.collect_list("value").alias("values"))
    )
    matches = exploded_keys.join(values_by_key, "key").groupBy(*row_key)
    matches = matches.agg(
        F.map_from_entries(F.collect_list(F.struct("key", "values"))).alias("_found")
    )
    ordered_values = F.transform(keys, lambda key: F.try_element_at("_found", key))
    return (
        df.join(matches, list(row_key), "left")
        .select(*df.columns, ordered_values.alias(out_col))
        .drop("_keys")
    )
