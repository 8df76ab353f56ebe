"""A stored table with one current row per key, kept from run to run.

Every merge adds a folder with the rows it brought and a ledger of what it
did. The ledger is written last, and its commit switches the table to the next
version: readers see all of a merge or nothing. A merge that was stopped leaves
a folder that is never read, so the next run starts from the last version.
Earlier rows are not rewritten, so a merge costs what it brings, not what is
stored. One run may merge at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators.core import top_per_key
from leadflow.sources.store import _fs


class KeyedStore:
    """The table at ``folder``: per ``key``, the row with the greatest ``version``."""

    def __init__(self, spark: SparkSession, folder: str, key: str | Sequence[str], version: str) -> None:
        self.spark, self.folder, self.key, self.version = spark, folder.rstrip("/"), key, version

    def merges(self) -> list[str]:
        """Folders of the committed merges, oldest first."""
        fs, path = _fs(self.spark, f"{self.folder}/merge-*/ledger/_SUCCESS")
        return sorted(str(found.getPath().getParent().getParent()) for found in fs.globStatus(path) or [])

    def _read(self, part: str) -> DataFrame | None:
        merges = self.merges()
        return self.spark.read.parquet(*[f"{merge}/{part}" for merge in merges]) if merges else None

    def rows(self, columns: Sequence[str] | None = None) -> DataFrame | None:
        """The current rows, or None before the first merge."""
        brought = self._read("rows")
        return None if brought is None else top_per_key(brought, self.key, [self.version], payload=columns)

    def ledger(self) -> DataFrame | None:
        """What all merges did, or None before the first one."""
        return self._read("ledger")

    def merge(self, rows: DataFrame, ledger: Callable[[DataFrame], DataFrame]) -> None:
        """Add ``rows`` and then the ledger that ``ledger`` makes of the written rows."""
        folder = f"{self.folder}/merge-{len(self.merges()):06d}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{folder}/rows")
        ledger(self.spark.read.parquet(f"{folder}/rows")).coalesce(1).write.parquet(f"{folder}/ledger")
