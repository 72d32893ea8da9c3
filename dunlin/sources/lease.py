"""Single-writer table locking across threads, applications and machines, using only the shared file system.

A writer creates its own lease file in a directory, then checks for other leases and aborts if it finds one. Of two
concurrent writers, at least the later one sees the other, so they never both proceed and no atomic rename is needed.
A lease is renewed while its writer is running. A lease left by a crashed application is ignored once it has expired.
"""

import time
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from contextvars import ContextVar
from threading import Event, Thread

from pyspark.sql import SparkSession

from dunlin.sources.files import TemporaryFile, modification_times

LEASE_SECONDS = "spark.dunlin.writerLeaseSeconds"


class WriterConflict(RuntimeError):
    """Raised when another writer holds the table's lease, or may have acquired it after this one expired."""


class _Lease:
    def __init__(self, spark: SparkSession, lease_dir: str):
        self._spark, self._folder = spark, lease_dir
        self._seconds = float(spark.conf.get(LEASE_SECONDS, "600"))
        self._valid_until = time.time() + self._seconds
        self._claim = TemporaryFile(spark, lease_dir, spark.sparkContext.applicationId)
        self._released = Event()
        self._renewer = Thread(
            target=self._keep_renewing, name="writer-lease", daemon=True
        )
        self._renewer.start()

    def check_alone(self) -> None:
        # All timestamps come from the file system, so clock skew between writers doesn't matter.
        lease_mtimes = modification_times(self._spark, self._folder)
        now = lease_mtimes.pop(self._claim.name)
        if conflicts := sorted(
            name for name, mtime in lease_mtimes.items() if now - mtime < self._seconds
        ):
            raise WriterConflict(f"another writer holds {self._folder}/{conflicts[0]}")

    def check_valid(self) -> None:
        if time.time() >= self._valid_until:
            raise WriterConflict(
                f"the claim in {self._folder} expired before it could be renewed"
            )

    def close(self) -> None:
        self._released.set()
        self._renewer.join()
        self._claim.close()

    def _keep_renewing(self) -> None:
        while (
            not self._released.wait(self._seconds / 4)
            and (now := time.time()) < self._valid_until
        ):
            self._claim.touch()
            self._valid_until = now + self._seconds


_held_leases: ContextVar[Mapping[str, _Lease]] = ContextVar("held_leases")


@contextmanager
def sole_writer(spark: SparkSession, root: str, table: str) -> Iterator[None]:
    """Hold a table's writer lease for a `with` block, or raise `WriterConflict`. Reentrant within a thread."""
    lease_dir = f"{root}/_writers/{table}"
    held_leases = _held_leases.get({})
    if lease_dir in held_leases:
        held_leases[lease_dir].check_valid()
        yield
        return
    with closing(_Lease(spark, lease_dir)) as lease:
        lease.check_alone()
        token = _held_leases.set({**held_leases, lease_dir: lease})
        try:
            yield
        finally:
            _held_leases.reset(token)
