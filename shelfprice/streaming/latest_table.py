"""A merge-on-read table for streaming upserts that keeps the latest change per product."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfprice.operators.changes import get_latest_changes
from shelfprice.sources.location import Location
from shelfprice.sources.outputs import publish, get_snapshot_and_change_paths
from shelfprice.sources.tables import create_empty_table


@dataclass(frozen=True)
class MergeOnReadTable:
    """A snapshot plus subsequent change batches, merged at read time.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table.
    Every ``compact_after`` batches, it compacts the table into a new snapshot instead. The merge
    keeps the latest row by change time, so stale or replayed batches have no effect.
    """

    folder: Location
    schema: StructType
    compact_after: int = 16

    def read(self) -> DataFrame:
        return get_latest_changes(self._rows(self._live_parts())).select(
            *self.schema.names
        )

    def upsert(self, updates: DataFrame) -> None:
        paths = self._live_parts()
        with publish(self.folder) as version:
            if len(paths) < self.compact_after:
                updates.write.parquet((version / "changes").path)
            else:
                merged = get_latest_changes(updates.unionByName(self._rows(paths)))
                merged.write.parquet((version / "snapshot").path)

    def _live_parts(self) -> list[str]:
        snapshot_path, change_paths = get_snapshot_and_change_paths(self.folder)
        return change_paths if snapshot_path is None else [*change_paths, snapshot_path]

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_table(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)
