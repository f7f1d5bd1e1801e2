"""File operations not covered by DataFrame readers and writers, for any Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def iter_data_files(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the files at or under ``location`` that Spark would read, or nothing if it does not exist."""
    return (file for file, _ in _walk_data_files(spark, location))


def get_file_stats(spark: SparkSession, location: str) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of each file from ``iter_data_files``, keyed and sorted by path."""
    return dict(
        sorted(
            (file, (status.getLen(), status.getModificationTime()))
            for file, status in _walk_data_files(spark, location)
        )
    )


def _walk_data_files(spark: SparkSession, location: str) -> Iterator[tuple]:
    file_system, path = _resolve_hadoop_path(spark, location)
    listing = file_system.listStatusIterator(path) if file_system.exists(path) else None
    while listing is not None and listing.hasNext():
        status = listing.next()
        entry_path = status.getPath().toString()
        if not entry_path.rpartition("/")[2].startswith(("_", ".")):
            yield from (
                _walk_data_files(spark, entry_path)
                if status.isDirectory()
                else [(entry_path, status)]
            )


def parquet_layout(spark: SparkSession, file: str) -> str:
    """Return the schema in a Parquet file's footer as a string. Unlike schema inference, this runs no Spark job."""
    parquet_package = "org.apache.parquet.hadoop"
    path = _resolve_hadoop_path(spark, file)[1]
    hadoop_conf = spark._jsc.hadoopConfiguration()
    input_file = getattr(
        spark._jvm, f"{parquet_package}.util.HadoopInputFile"
    ).fromPath(path, hadoop_conf)
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )
    with closing(
        getattr(spark._jvm, f"{parquet_package}.ParquetFileReader").open(
            input_file, options
        )
    ) as reader:
        return reader.getFileMetaData().getSchema().toString()


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def set_modification_time(spark: SparkSession, file: str, mtime_ms: int) -> None:
    """Set a file's modification time, which file streams use for ordering. Object stores ignore this."""
    file_system, path = _resolve_hadoop_path(spark, file)
    file_system.setTimes(path, mtime_ms, -1)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a folder, or 0 if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


class TemporaryFolder:
    """A new, randomly named folder that is deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/larder-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def size_bytes(self) -> int:
        """Return the total size of the files in the folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
