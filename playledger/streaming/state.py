"""Small tables that a continuous load keeps up to date, one written copy after each batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from playledger.plans.loads import stage
from playledger.plans.warehouse import Warehouse


class KeptTable:
    """A table that each batch of a stream changes, under a folder of its own.

    Copies are numbered by batch. A batch that runs again after a stop starts from the copy before it and
    leaves a finished copy alone, so nothing is lost or counted twice. Older copies stay until someone removes them.
    """

    def __init__(self, wh: Warehouse, root: str):
        self.wh, self.root = wh, root.rstrip("/")

    def _path(self, place: int) -> str:
        return f"{self.root}/copy={place:010d}"

    def begin(self, first: Callable[[], DataFrame]) -> None:
        """Write the table as it is before any batch, unless an earlier start has done so."""
        if not self.wh.exists(f"{self._path(0)}/_SUCCESS"):
            stage(first(), self._path(0), self.wh)

    def change(self, batch_id: int, update: Callable[[DataFrame], DataFrame]) -> None:
        """Write the table as it is after the batch."""
        path = self._path(batch_id + 1)
        if not self.wh.exists(f"{path}/_SUCCESS"):
            stage(update(self.read(batch_id)), path, self.wh)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest finished copy, or the newest one from before batch ``before``."""
        places = [int(name.removeprefix("copy=")) for name in self.wh.finished(self.root, "copy=")]
        newest = max(p for p in places if before is None or p <= before)
        return self.wh.spark.read.parquet(self._path(newest))
