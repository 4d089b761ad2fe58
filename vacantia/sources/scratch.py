"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from vacantia.sources.filesystem import Location

_run_folders: dict[tuple[str, str], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    # In local mode all tasks run in one process, so they can all access a local directory.
    return f"file:{tempfile.gettempdir()}"


def _get_run_folder(spark: SparkSession) -> str:
    """Return this application's directory under the scratch root, creating it on first use."""
    app_id = spark.sparkContext.applicationId
    scratch_root = _get_scratch_root(spark)
    if (app_id, scratch_root) not in _run_folders:
        run_dir = Location(spark, scratch_root) / f"vacantia-{uuid4().hex}"
        run_dir.make_temporary_folder()
        _run_folders[app_id, scratch_root] = run_dir.path
    return _run_folders[app_id, scratch_root]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    The result survives executor loss and supports column pruning. The planner knows its actual size,
    so it uses a broadcast join only if the table is small, and otherwise shuffles and splits
    skewed partitions.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    if (scope := _scope.get()) is not None:
        scope.append(Location(spark, path))
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        Location(df.sparkSession, _table_paths.pop(df)).remove_own_folder()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all tables materialized in this context on exit. Job results must be stored elsewhere."""
    scratch_dirs: list[Location] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove_own_folder()
