"""Hadoop FileSystem operations that DataFrame readers and writers do not provide."""

import json
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A path on a local file system, HDFS or an object store, resolved by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this directory that match a glob pattern."""
        matches = self._system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(match.getPath().getName() for match in matches)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return bool(self._system.globStatus((self / pattern)._hadoop_path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def row_groups(self) -> int:
        """Count the row groups in this Parquet file. A row group is the smallest split a task can read."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._hadoop_path, self._system.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRowGroups().size()

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._hadoop_path)
        self._system.deleteOnExit(self._hadoop_path)

    def remove_own_folder(self) -> None:
        """Recursively delete this directory. The caller must have created it in the current application."""
        self._system.delete(self._hadoop_path, True)

    def read_bytes(self) -> bytes:
        with closing(self._system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def read_json(self) -> dict:
        return json.loads(self.read_bytes())

    def overwrite(self, content: bytes) -> None:
        """Overwrite this small file in place. Not atomic: readers may see a partial write."""
        with closing(self._system.create(self._hadoop_path, True)) as stream:
            stream.write(content)

    def move_onto(self, target: "Location") -> None:
        """Move this file to ``target``, overwriting it if it exists."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileUtil.rename(
            self._system, self._hadoop_path, target._hadoop_path, options
        )

    def write_json(self, document: dict) -> None:
        """Write a new JSON file atomically by renaming a temporary file."""
        temp_path = self._hadoop_path.suffix(".draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(json.dumps(document, indent=2).encode())
        if not self._system.rename(temp_path, self._hadoop_path):
            raise OSError(f"could not write {self.path}")
