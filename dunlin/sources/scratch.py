"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from dunlin.session import is_single_machine
from dunlin.sources.files import TemporaryFolder, qualify_path

CHECKPOINT_DIR = "spark.checkpoint.dir"


class _Scopes(threading.local):
    """Thread-local stack of open scratch scopes. It pickles as empty, so task closures never capture a scope."""

    def __init__(self) -> None:
        self.open: list[ExitStack] = []

    def __reduce__(self) -> tuple[type, tuple]:
        return type(self), ()


_scopes = _Scopes()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only single-machine sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dunlin-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory that is kept until the application exits, and return its path."""
    return TemporaryFolder(spark, scratch_root(spark), purpose).location


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage like `checkpoint()`, but the copy is columnar and has size statistics. It is kept until
    the enclosing `scratch_scope` exits or, without one, until the application exits.
    """
    return _copy_to(
        _create_scoped_folder(rows.sparkSession).location, rows, partition_by
    )


def materialize_in_buckets(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Materialize a DataFrame bucketed by `key`, so later joins and aggregations on that key need no further shuffle.

    Spark reads bucketing metadata only from the catalog, so the copy is temporarily registered as an external table
    in the current database.
    """
    spark = rows.sparkSession
    folder = _create_scoped_folder(rows.sparkSession)
    table_name = f"dunlin_{folder.name}".replace("-", "_")
    writer = rows.repartition(buckets, key).write
    try:
        writer.bucketBy(buckets, key).saveAsTable(
            table_name, "parquet", path=qualify_path(spark, folder.location)
        )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Scope materialized data to a unit of work, such as a load or a micro-batch, and delete it on exit."""
    with ExitStack() as scope:
        _scopes.open.append(scope)
        scope.callback(_scopes.open.pop)
        yield


@contextmanager
def materialized(
    rows: DataFrame, parquet_options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame for a `with` block, so that long-running applications don't accumulate scratch data."""
    with closing(
        TemporaryFolder(rows.sparkSession, scratch_root(rows.sparkSession), "rows")
    ) as folder:
        yield _copy_to(folder.location, rows, **parquet_options or {})


def _create_scoped_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, scratch_root(spark), "rows")
    if _scopes.open:
        _scopes.open[-1].callback(folder.close)
    return folder


def _copy_to(
    folder: str, rows: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    rows.write.options(**options).mode("append").parquet(
        folder, partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
