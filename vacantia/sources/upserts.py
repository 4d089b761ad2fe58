"""Merge-on-read tables with one row per key, maintained by incremental upserts."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacantia.functions.expressions import exact_column
from vacantia.sources.filesystem import Location
from vacantia.sources.stored import StoredTable

# Deltas are compacted into the base once they reach this fraction of its size in bytes.
FOLD_AT_SHARE = 0.25

# Number of recent load IDs to retain. Replaying an older load merges it again, which is idempotent.
REMEMBERED_LOADS = 10_000

# Optional columns hidden from readers: a revision for ordering and a tombstone flag for deleted keys.
REVISION, REMOVED = "_revision", "_removed"


@dataclass(frozen=True)
class MergeRule:
    """Deduplicates on a non-null ``key``, keeping the first row by ``order``, or the last if ``last_wins`` is set.

    Columns in ``lowest`` and ``highest`` are aggregated to their minimum and maximum per key. The result is
    independent of input order, batching and duplicates.
    """

    key: Sequence[str]
    order: Sequence[str]
    last_wins: bool = False
    lowest: Sequence[str] = ()
    highest: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        value_cols = [
            exact_column(name)
            for name in df.columns
            if name not in (*self.key, *self.lowest, *self.highest)
        ]
        merged_df = df.groupBy(*self.key).agg(
            (F.max_by if self.last_wins else F.min_by)(
                F.struct(*value_cols), F.struct(*self.order)
            ).alias("_winner"),
            *(F.min(name).alias(name) for name in self.lowest),
            *(F.max(name).alias(name) for name in self.highest),
        )
        return merged_df.select("*", "_winner.*").select(*map(exact_column, df.columns))


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(REMOVED)) if REMOVED in df.columns else df


def read_current(table: StoredTable, if_absent: StructType | None = None) -> DataFrame:
    """Read the current snapshot of any stored table. For a ``KeyedTable``, merge deltas into the affected base rows."""
    raw_df = table.read(if_absent=if_absent)
    rule_config = table.notes().get("merge")
    if rule_config is None:
        return raw_df
    rule = MergeRule(**rule_config)
    reader = table.spark.read.schema(raw_df.schema)
    base_dir, *delta_dirs = table.folders()
    df = reader.parquet(base_dir)
    if delta_dirs:
        delta_df = reader.parquet(*delta_dirs)
        keys_df = delta_df.select(rule.key)
        merged_df = rule.apply(
            df.join(keys_df, rule.key, "left_semi").unionByName(delta_df)
        )
        df = (
            df.join(keys_df, rule.key, "left_anti")
            .unionByName(merged_df)
            .select(*map(exact_column, raw_df.columns))
        )
    return _drop_tombstones(df).drop(REVISION, REMOVED)


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with load size rather than table size.

    Each load is appended as a delta, and the base is rewritten only when the deltas reach the compaction
    threshold. The merge rule is stored in the table metadata so that every reader applies it.
    """

    def __init__(self, spark: SparkSession, path: str, rule: MergeRule):
        self._table = StoredTable(spark, path)
        self._rule = rule

    def has_load(self, load_id: str) -> bool:
        return load_id in self._table.notes().get("loads", [])

    def upsert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Upsert ``df`` into the table, committing the data and ``load_id`` atomically."""
        load_ids = self._table.notes().get("loads", []) + ([load_id] if load_id else [])
        metadata = {"merge": asdict(self._rule), "loads": load_ids[-REMEMBERED_LOADS:]}
        if self._is_due_for_folding():
            self._table.replace(
                _drop_tombstones(self._rule.apply(self._table.read().unionByName(df))),
                notes=metadata,
            )
        else:
            self._table.append(self._rule.apply(df), notes=metadata)

    def read(self, if_absent: StructType | None = None) -> DataFrame:
        return read_current(self._table, if_absent)

    def read_unmerged(self, if_absent: StructType | None = None) -> DataFrame:
        """Read the base and deltas in a single scan, leaving deduplication to the caller."""
        return self._table.read(if_absent=if_absent)

    def _is_due_for_folding(self) -> bool:
        sizes = [
            Location(self._table.spark, data_dir).size()
            for data_dir in self._table.folders()
        ]
        return len(sizes) > 1 and sum(sizes[1:]) >= FOLD_AT_SHARE * sizes[0]
