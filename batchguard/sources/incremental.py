"""Parquet tables written incrementally in numbered loads, such as streaming micro-batches.

Loads are written to the open generation's folder. When it is full, they are compacted into a
snapshot. Snapshots merge like carries in a binary counter: snapshot 4 also covers generations 1 to
3, and snapshot 6 also covers 5. A reader lists one generation and opens at most one snapshot per
bit of the generation number, regardless of the table's age.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchguard.sources.folders import (
    list_committed_versions,
    new_version_path,
    get_latest_version,
)

LOAD = "load"
LOADS_PER_GENERATION = 16


@dataclass(frozen=True)
class IncrementalTable:
    """An append-only table written in loads with increasing IDs.

    Upserts append newer rows for the same ``keys``, so a failure cannot corrupt existing data.
    The latest load may be retried, which replaces its previous attempt. Compaction keeps only
    the latest row per key, or every row if there are no keys.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()

    def last_load(self, before: int | None = None) -> int | None:
        """Return the latest committed load ID (below ``before``, if given), or ``None``."""
        load_ids = (load_id for load_id, _ in self._newest_first())
        return next(
            (load_id for load_id in load_ids if before is None or load_id < before),
            None,
        )

    def has_load(self, load_id: int) -> bool:
        """Return whether the load has been committed."""
        return self.last_load(before=load_id + 1) == load_id

    def next_load(self) -> int:
        """Return the ID after the latest committed load, starting at 1."""
        return (self.last_load() or 0) + 1

    def write(self, df: DataFrame, load_id: int) -> None:
        """Write a load. A new load first triggers compaction if the open generation is full."""
        generation = self._open_generation()
        loads = self._loads_in(generation)
        if len(loads) >= LOADS_PER_GENERATION and load_id > max(loads):
            self._compact(generation)
            generation += 1
        version_path = new_version_path(
            f"{self.path}/generation={generation}/{LOAD}={load_id}"
        )
        df.withColumn(LOAD, F.lit(load_id)).write.parquet(version_path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the committed loads, including the ``load`` ID column."""
        df = self._read(self._folders(self._open_generation()))
        return df if before is None else df.where(F.col(LOAD) < before)

    def read_load(self, load_id: int) -> DataFrame:
        """Read one committed load. The lookup is fastest for recent loads."""
        found_id, folder = next(
            ((n, f) for n, f in self._newest_first() if n <= load_id), (None, None)
        )
        return self._read([folder] if found_id == load_id else []).drop(LOAD)

    def current(self) -> DataFrame:
        """Return the latest row per key (all rows if there are no keys), with its load ID."""
        return self._current(self._folders(self._open_generation()))

    def _compact(self, generation: int) -> None:
        df = self._current(self._folders(generation, after=generation & generation - 1))
        df.hint("rebalance").write.parquet(new_version_path(self._snapshot(generation)))

    def _current(self, folders: list[str]) -> DataFrame:
        df = self._read(folders)
        if not self.keys or len(folders) == 1:
            return df
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(LOAD))
        )
        return df.withColumn("_age", row_num).where(F.col("_age") == 1).drop("_age")

    def _folders(self, generation: int, after: int = 0) -> list[str]:
        """Return the paths of a generation's loads and of the snapshots of earlier generations."""
        folders = list(self._loads_in(generation).values())
        snapshot_id = generation - 1
        while snapshot_id > after:
            folders.append(get_latest_version(self.spark, self._snapshot(snapshot_id)))
            snapshot_id &= snapshot_id - 1
        return folders

    def _open_generation(self) -> int:
        """Find the first generation without a snapshot, using binary search to avoid a listing."""

        def is_open(generation: int) -> bool:
            return not list_committed_versions(self.spark, self._snapshot(generation))

        upper_bound = 1
        while not is_open(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_open
        )

    def _newest_first(self) -> Iterator[tuple[int, str]]:
        for generation in range(self._open_generation(), 0, -1):
            yield from sorted(self._loads_in(generation).items(), reverse=True)

    def _loads_in(self, generation: int) -> dict[int, str]:
        """Map each load ID in a generation to the path of its latest committed version."""
        versions = list_committed_versions(
            self.spark, f"{self.path}/generation={generation}/{LOAD}=*"
        )
        return {
            int(path.split("/")[-2].removeprefix(f"{LOAD}=")): path for path in versions
        }

    def _snapshot(self, generation: int) -> str:
        return f"{self.path}/snapshot={generation}"

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"no such load has finished in {self.path}")
        return self.spark.read.parquet(*folders)
