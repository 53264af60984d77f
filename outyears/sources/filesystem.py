"""File system utilities for local, HDFS and object store paths."""

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SharedPath:
    """A file system path accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def absolute(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def qualified(self) -> str:
        """Return the path with its scheme and host, so it resolves identically on every node."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def file_sizes(self) -> Iterator[int]:
        """Lazily yield the size in bytes of this file, or of every file under this directory."""
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            yield files.next().getLen()

    def size(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new text file. Fails if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def create_temporary_folder(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def new_folder(self) -> Iterator[None]:
        """Create this directory, which must not exist, and delete it when the context exits."""
        self.create_temporary_folder()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)

    def __str__(self) -> str:
        return self._path.toString()


def resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, for use on executors."""
    return FileSystem.from_uri(quote(qualified_path, safe=":/@"))


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``file_path`` of each zero-byte file under a folder, using executors."""
    root = SharedPath(spark, folder).qualified().rstrip("/")
    arrow_schema = pa.schema({"file_path": pa.string(), "is_file": pa.bool_()})

    def expand_dirs(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root_path = resolve_filesystem(root)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                listing = [entry]
                if not entry["is_file"]:
                    selector = FileSelector(
                        root_path + entry["file_path"], recursive=recursive
                    )
                    listing = [
                        {
                            "file_path": info.path[len(root_path) :],
                            "is_file": info.is_file,
                        }
                        for info in fs.get_file_info(selector)
                        if not info.size
                    ]
                yield pa.RecordBatch.from_pylist(listing, arrow_schema)

        return entries.mapInArrow(list_entries, "file_path string, is_file boolean")

    root_entry = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path", "false AS is_file"
    )
    children = expand_dirs(root_entry, False).repartition(
        spark.sparkContext.defaultParallelism
    )
    files = expand_dirs(children, True).filter("is_file")
    return files.selectExpr("substr(file_path, 2) AS file_path")
