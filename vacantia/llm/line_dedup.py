"""Cross-document line deduplication using LSM-style sorted runs of line hashes.

Only built-in functions are used. The runs and joins operate on hashes; the text is shuffled at most once, to join
it with the line numbers to drop. To avoid skew, a line shared by every document is pre-aggregated to one row per
task before the shuffle by hash, and is partitioned by document after that.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.expressions import let, sql_string_literals
from vacantia.llm.rows import document_key, unused_column_name
from vacantia.sources.filesystem import Location
from vacantia.sources.scratch import materialize, release, scratch_path

MIN_KEY_CHARS = 10
BATCHES = 4
MAX_RUNS_PER_LEVEL = 3

# Use 128 bits, because 64-bit hashes would collide among the hundreds of billions of lines in a large corpus.
_HASH_COLUMNS = ("high", "low")
_RUN_SCHEMA = "high bigint, low bigint, owner bigint"


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return a row with the hash of each line whose dedup key has at least ``min_chars`` characters."""
    lines = docs.select(document_key().alias("key"), "text").select(
        "key.*", F.posexplode(_lines())
    )
    stripped = lines.withColumn("col", F.btrim("col", F.lit(" \t\n\x0b\x0c\r"))).filter(
        F.length("col") >= min_chars
    )
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    is_ascii = F.length("col") == F.octet_length("col")
    key = F.when(is_ascii, F.lower("col")).otherwise(
        F.translate("col", ascii_uppercase, ascii_lowercase)
    )
    return stripped.withColumn("col", key).select(
        "doc_id",
        "text_hash",
        F.col("pos").alias("line_no"),
        F.xxhash64("col").alias("high"),
        F.xxhash64(F.lit(1), "col").alias("low"),
    )


def _remove_duplicate_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    """Remove from each document the ``lines`` that ``owners`` does not assign to it."""
    key_col = unused_column_name(docs, "key")
    dropped_col = unused_column_name(docs, "dropped")
    is_owner = [
        lines["doc_id"].eqNullSafe(owners["owner"]),
        *(lines[name] == owners[name] for name in _HASH_COLUMNS),
    ]
    duplicates = lines.join(owners, is_owner, "left_anti")
    to_drop = duplicates.groupBy(F.struct("doc_id", "text_hash").alias(key_col)).agg(
        F.collect_set("line_no").alias(dropped_col)
    )

    def rebuild_text(all_lines: Column) -> Column:
        line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_col
        )
        return F.array_join(
            F.transform(line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    output_columns = {
        "text": F.when(F.isnull(dropped_col), F.col("text")).otherwise(
            let(_lines(), rebuild_text)
        ),
        "n_lines": F.size(_lines()).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("bigint"),
    }
    joined = docs.withColumn(key_col, document_key()).join(
        materialize(to_drop), key_col, "left"
    )
    return joined.withColumns(output_columns).drop(key_col, dropped_col)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table that gives Spark the bucketing metadata, and drop the table on exit."""
    name = f"line_run_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class LineHashIndex:
    """A persistent index from line hash to owning document, covering all batches processed so far.

    A run is a Parquet table, bucketed and sorted by hash, so a batch can be merge-joined without shuffling the run.
    Each batch adds a run to level 0. A level that reaches ``runs_per_level`` is compacted into one run at the
    next level, which keeps the number of runs logarithmic in the number of batches.

    If ``folder`` holds runs from an earlier application, their bucket count overrides ``buckets``. A batch is
    committed once its run manifest is written, and reprocessing it gives the same result. Only one job may use
    a folder at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        runs_per_level: int = MAX_RUNS_PER_LEVEL,
    ):
        if runs_per_level < 2:
            raise ValueError("a compaction merges at least two runs")
        self._spark = spark
        self._folder = Location(spark, folder)
        self._runs_per_level = runs_per_level
        state = {
            "batches": 0,
            "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
            "levels": [],
        }
        if manifests := self._folder.names("runs-*.json"):
            state = (self._folder / manifests[-1]).read_json()
        self.batches: int = state["batches"]
        self.buckets: int = state["buckets"]
        self.levels: list[list[str]] = state["levels"]

    def dedup_batch(self, docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
        """Deduplicate like ``dedup_lines``, but lines from earlier batches keep their owner regardless of id order."""
        lines = materialize(_line_hashes(docs, min_chars))
        result = _remove_duplicate_lines(docs, lines, self.claim(lines))
        release(lines)
        return result

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each distinct hash with its smallest id as ``owner``, unless another document already owns it."""
        candidates = (
            lines.groupBy(*_HASH_COLUMNS)
            .agg(F.min("doc_id").alias("owner"))
            .repartition(self.buckets, *_HASH_COLUMNS)
        )
        for name in (name for level in reversed(self.levels) for name in level):
            run = (
                self._read(name)
                .withColumn("earlier", F.struct("owner"))
                .drop("owner")
                .hint("merge")
            )
            # Spark would push a "left_anti" join below the repartition, and then shuffle the run.
            joined = candidates.join(run, list(_HASH_COLUMNS), "left")
            candidates = joined.filter(
                F.isnull("earlier") | (F.col("earlier") == F.struct("owner"))
            ).drop("earlier")
        return candidates

    def claim(self, lines: DataFrame) -> DataFrame:
        """Commit the ``unseen`` hashes of a batch as a new run, and return that run."""
        new_run = self._write(self.unseen(lines).distinct())
        levels, pending_runs = [], [new_run]
        for level in self.levels:
            level, pending_runs = level + pending_runs, []
            if len(level) >= self._runs_per_level:
                level, pending_runs = [], [
                    self._write(
                        reduce(DataFrame.union, map(self._read, level)).distinct()
                    )
                ]
            levels.append(level)
        if pending_runs:
            levels.append(pending_runs)
        state = {"batches": self.batches + 1, "buckets": self.buckets, "levels": levels}
        (self._folder / f"runs-{state['batches']:010d}-{uuid4().hex}.json").write_json(
            state
        )
        self.batches, self.levels = state["batches"], levels
        return self._read(new_run)

    def _write(self, hashes: DataFrame) -> str:
        with _temporary_table(self._spark) as name:
            writer = (
                hashes.repartition(self.buckets, *_HASH_COLUMNS)
                .write.bucketBy(self.buckets, *_HASH_COLUMNS)
                .sortBy(*_HASH_COLUMNS)
            )
            writer.saveAsTable(name, format="parquet", path=(self._folder / name).uri())
        return name

    def _read(self, run: str) -> DataFrame:
        with _temporary_table(self._spark) as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (high, low) SORTED BY (high, low) "
                f"INTO {self.buckets} BUCKETS LOCATION {sql_string_literals([(self._folder / run).uri()])}"
            )
            return self._spark.table(name)


def _split_by_id_range(lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split the lines into roughly equal batches by ascending ``doc_id`` range. Null ids go in the last batch."""
    fractions = F.lit([batch_no / batches for batch_no in range(1, batches + 1)])
    quantiles = (
        lines.agg(F.percentile_approx("doc_id", fractions, 100)).first()[0] or []
    )
    remaining = lines
    for upper_bound in sorted(set(quantiles[:-1])):
        yield remaining.filter(F.col("doc_id") <= upper_bound)
        remaining = lines.filter((F.col("doc_id") > upper_bound) | F.isnull("doc_id"))
    yield remaining


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, batches: int = BATCHES
) -> DataFrame:
    """Remove from each ``text`` the lines that also appear in a document with a smaller ``doc_id``.

    Texts are split on line feeds. A line's dedup key is the line with ASCII whitespace trimmed and A to Z
    lowercased. Lines whose key has fewer than ``min_chars`` code points are always kept, as are all occurrences
    of a key in the first document that contains it. Adds ``n_lines`` (before deduplication) and ``n_dropped``.

    The input is loaded into a new ``LineHashIndex`` in ``batches`` of ascending ids; the batch count does not affect
    the result. Every row is returned, regardless of length and even if all its lines are dropped. A null or empty
    text counts as one empty line and is unchanged. Rows that share an id count as one document, as do rows with a
    null id, which sort last. Empty input gives empty output. Other columns pass through unless an output column
    has the same name.
    """
    spark = docs.sparkSession
    lines = materialize(_line_hashes(docs, min_chars))
    runs_dir = Location(spark, scratch_path(spark, "line-runs"))
    index = LineHashIndex(spark, runs_dir.path)
    owners = reduce(
        DataFrame.union,
        [index.claim(batch) for batch in _split_by_id_range(lines, batches)],
    )
    result = _remove_duplicate_lines(docs, lines, owners)
    release(lines)
    runs_dir.remove_own_folder()
    return result
