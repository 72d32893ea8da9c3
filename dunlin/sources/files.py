"""File system and size estimation helpers for operations that have no public PySpark API."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's entry names on any Hadoop file system, or return an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    # Fetch the listing as one string, "{directory/a,directory/b}", to avoid a JVM round trip per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    paths_str = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return (
        f",{paths_str[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        if len(paths)
        else []
    )


def folder_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def modification_times(spark: SparkSession, directory: str) -> dict[str, float]:
    """Return each directory entry's modification time in epoch seconds, according to the file system's clock."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    return {
        entry.getPath().getName(): entry.getModificationTime() / 1000
        for entry in file_system.listStatus(path)
    }


class _TemporaryPath:
    """A uniquely named temporary file or directory, deleted on `close()` or at application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.location = f"{parent_dir}/{self.name}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        self.touch()
        self._file_system.deleteOnExit(self._path)

    def touch(self) -> None:
        raise NotImplementedError

    def close(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)


class TemporaryFolder(_TemporaryPath):
    def touch(self) -> None:
        self._file_system.mkdirs(self._path)


class TemporaryFile(_TemporaryPath):
    def touch(self) -> None:
        """Create or overwrite the empty file. Unlike setting its modification time, this works on object stores too."""
        self._file_system.create(self._path, True).close()


def write_file_atomically(
    spark: SparkSession, directory: str, name: str, content: bytes
) -> None:
    """Write a small new file under a name Spark ignores, then rename it so readers never see a partial write."""
    (file_system, temp_path), (_, final_path) = _resolve_hadoop_path(
        spark, f"{directory}/_{uuid4().hex}"
    ), _resolve_hadoop_path(spark, f"{directory}/{name}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    if not file_system.rename(temp_path, final_path):
        raise OSError(f"could not publish {directory}/{name}")


def input_bytes(df: DataFrame) -> int:
    """Estimate the stored bytes of a DataFrame's inputs without running a job. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
