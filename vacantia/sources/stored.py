"""Versioned outputs with atomic commits.

Each write goes to a new version directory and is committed only once its manifest exists. A failed job
therefore leaves the previous version readable, and a job can read the table that it is overwriting.
Nothing is ever deleted; ``StoredTable.unused_folders`` lists the directories a retention job can remove.
"""

from collections.abc import Callable, Collection, Iterable
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacantia.errors import MissingInputError
from vacantia.sources.filesystem import Location

_MANIFEST = "_manifest.json"
_LATEST = "_latest"
_VERSION_DIGITS = 8
_UNPARTITIONED = ""

# Once a partition has this many directories, the next append compacts its small ones together with the new rows.
MAX_FOLDERS_PER_SLICE = 256


def create_literal_table(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from local rows. Uses Arrow so that reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in struct))
        .limit(0)
    )


class VersionedOutput:
    """Manages the numbered versions of an output. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def names(self) -> list[str]:
        """List all version directory names, including uncommitted ones, oldest first."""
        return self.root.names("v" + "[0-9]" * _VERSION_DIGITS)

    def _folder(self, version: int) -> Location:
        return self.root / f"v{version:0{_VERSION_DIGITS}d}"

    def last_number(self) -> int:
        """Return the latest version number, committed or not, or 0 if there are no versions.

        Starts from a pointer file that references a recent version. Falls back to a directory listing only if
        the pointer is missing or being written.
        """
        pointer = self.root / _LATEST
        try:
            version = int(pointer.read_bytes()) if pointer.exists() else 0
        except (Py4JJavaError, ValueError):
            version = 0
        version = version or max((int(name[1:]) for name in self.names()), default=0)
        while self._folder(version + 1).exists():
            version += 1
        return version

    def current(self) -> Location | None:
        """Return the directory of the latest committed version, if any."""
        version_dirs = map(self._folder, range(self.last_number(), 0, -1))
        return next(
            (
                version_dir
                for version_dir in version_dirs
                if (version_dir / _MANIFEST).exists()
            ),
            None,
        )

    def manifest(self) -> dict | None:
        """Return the current version's manifest, or None if nothing has been committed."""
        version_dir = self.current()
        return (version_dir / _MANIFEST).read_json() if version_dir else None

    def publish(self, write_fn: Callable[[Location], dict | None]) -> Location:
        """Call ``write_fn`` on a new version directory, then commit it with the return value as its manifest."""
        version = self.last_number() + 1
        version_dir = self._folder(version)
        manifest = write_fn(version_dir) or {}
        (version_dir / _MANIFEST).write_json(manifest)
        (self.root / _LATEST).overwrite(str(version).encode())
        return version_dir


class StoredTable:
    """A Parquet table with optional named partitions (slices) that can be read and overwritten independently.

    A write can include a monotonically increasing ``load_no`` and ``notes`` metadata. Both are committed
    atomically with the data, so ``has_load`` tells a restarted job exactly which loads were committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionedOutput(spark, path)
        self.path = self._versions.root.path

    def has_load(self, load_no: int) -> bool:
        """Return whether this load or a later one has been committed."""
        last_load_no = self._state()["load_no"]
        return last_load_no is not None and load_no <= last_load_no

    def notes(self) -> dict:
        """Return the metadata recorded by the latest commit."""
        return self._state().get("notes") or {}

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the table's Parquet directories, oldest first within each partition."""
        partition_dirs = self._state()["slices"]
        selected = (
            partition_dirs
            if partitions is None
            else [name for name in partition_dirs if name in partitions]
        )
        return [
            f"{self.path}/{data_dir}"
            for name in selected
            for data_dir in partition_dirs[name]
        ]

    def unused_folders(self) -> list[str]:
        """List older version directories that the current version no longer references."""
        current_dir = self._versions.current()
        referenced = {
            data_dir.split("/")[0]
            for dirs in self._state()["slices"].values()
            for data_dir in dirs
        }
        unreferenced = (
            f"{self.path}/{name}"
            for name in self._versions.names()
            if name not in referenced
        )
        return [
            version_dir
            for version_dir in unreferenced
            if current_dir and version_dir < current_dir.path
        ]

    def read(
        self,
        partitions: Collection[str] | None = None,
        if_absent: StructType | str | None = None,
    ) -> DataFrame:
        """Read the table or the given partitions. A missing table reads as empty if ``if_absent`` provides a schema."""
        manifest = self._versions.manifest()
        if manifest is None and if_absent is None:
            raise MissingInputError(f"no table at {self.path}")
        schema = StructType.fromJson(manifest["schema"]) if manifest else if_absent
        paths = self.folders(partitions) if manifest else []
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_table(self.spark, schema)
        )

    def replace(
        self,
        df: DataFrame,
        slice_by: Column | None = None,
        load_no: int | None = None,
        notes: dict | None = None,
    ) -> "StoredTable":
        """Overwrite the entire table with ``df``."""
        return self._write(df, slice_by, load_no, lambda old, new: new, notes)

    def replace_slices(
        self, df: DataFrame, slice_by: Column, load_no: int | None = None
    ) -> "StoredTable":
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        return self._write(df, slice_by, load_no, lambda old, new: old | new)

    def append(
        self,
        df: DataFrame,
        slice_by: Column | None = None,
        load_no: int | None = None,
        notes: dict | None = None,
    ) -> "StoredTable":
        """Append ``df``, compacting as needed so that repeated appends do not accumulate small files."""
        fragmented = (
            dirs
            for dirs in self._state()["slices"].values()
            if len(dirs) >= MAX_FOLDERS_PER_SLICE
        )
        dirs_to_compact = {
            data_dir for dirs in fragmented for data_dir in self._small_folders(dirs)
        }
        if dirs_to_compact:
            reader = self.spark.read.schema(df.schema)
            df = df.unionByName(
                reader.parquet(
                    *(f"{self.path}/{data_dir}" for data_dir in dirs_to_compact)
                )
            )

        def merge_partition_dirs(old: dict, new: dict) -> dict:
            retained = {
                name: [path for path in dirs if path not in dirs_to_compact]
                for name, dirs in old.items()
            }
            return {
                name: retained.get(name, []) + new.get(name, [])
                for name in retained | new
            }

        return self._write(df, slice_by, load_no, merge_partition_dirs, notes)

    def _small_folders(self, dirs: list[str]) -> list[str]:
        """Select directories to compact, starting at the first that is no larger than all later ones combined."""
        sizes = [(self._versions.root / data_dir).size() for data_dir in dirs]
        return dirs[
            next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -1
            ) :
        ]

    def _state(self) -> dict:
        return self._versions.manifest() or {"slices": {}, "load_no": None}

    def _write(
        self,
        df: DataFrame,
        slice_by: Column | None,
        load_no: int | None,
        merge_fn: Callable[[dict, dict], dict],
        notes: dict | None = None,
    ) -> "StoredTable":
        previous_state = self._state()

        def write_version(version_dir: Location) -> dict:
            return {
                "schema": df.schema.jsonValue(),
                "slices": merge_fn(
                    previous_state["slices"],
                    _write_partitions(df, slice_by, version_dir),
                ),
                "load_no": previous_state["load_no"] if load_no is None else load_no,
                "notes": notes,
            }

        self._versions.publish(write_version)
        return self


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    return StoredTable(df.sparkSession, path).replace(df).read()


def _write_partitions(
    df: DataFrame, slice_by: Column | None, version_dir: Location
) -> dict[str, list[str]]:
    """Write ``df`` and return each partition's directory, relative to the table root."""
    version_name = version_dir.path.rsplit("/", 1)[1]
    if slice_by is None:
        df.write.parquet(version_dir.path)
        return {_UNPARTITIONED: [version_name]}
    # Rebalance to write few files per partition while still splitting large partitions across tasks.
    df.withColumn("slice", slice_by).hint("rebalance", "slice").write.partitionBy(
        "slice"
    ).parquet(version_dir.path)
    return {
        unquote(name.removeprefix("slice=")): [f"{version_name}/{name}"]
        for name in version_dir.names("slice=*")
    }
