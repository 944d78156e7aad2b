"""Update stored profiles incrementally as rows arrive, without reprofiling unchanged batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from batchguard.operators.batching import position_to_batch_id
from batchguard.operators.detector import trim_outliers
from batchguard.operators.joins import semi_join_on_key
from batchguard.operators.ordering import number_rows
from batchguard.operators.profiling import profile_batches
from batchguard.operators.scaling import assemble_features
from batchguard.operators.walk_forward import validate_with_accepted_history
from batchguard.runtime import materialize
from batchguard.settings import ForestSettings
from batchguard.sources.incremental import LOAD, IncrementalTable
from batchguard.sources.tables import store_table


@dataclass(frozen=True)
class BatchHistory:
    """Profiles of a feed's fixed-size batches, which can span multiple loads.

    If a load ends with a partial batch, its rows are stored alongside the profiles. The next load
    combines them with the new rows and reprofiles that batch.
    """

    spark: SparkSession
    folder: str
    columns: Sequence[str]
    batch_size: int = 100

    def add(self, rows: DataFrame) -> None:
        """Ingest rows above the ``row_id`` high-water mark, skipping the rest as duplicates."""
        profiles = self._profiles()
        partial_batches = IncrementalTable(self.spark, f"{self.folder}/unfinished")
        load_id = profiles.next_load()
        pending = rows.select("row_id", *self.columns)
        offset = 0
        last_batch = self._last_batch(load_id - 1)
        if last_batch is not None:
            pending = pending.where(F.col("row_id") > last_batch.last_row_id)
            if pending.isEmpty():
                return
            pending = pending.unionByName(partial_batches.read_load(load_id - 1))
            offset = (
                last_batch.batch_id + last_batch.n_rows // self.batch_size
            ) * self.batch_size

        n_partial_rows = pending.count() % self.batch_size
        partial_batches.write(
            pending.orderBy(F.desc("row_id")).limit(n_partial_rows), load_id
        )
        batch_id = position_to_batch_id(F.col("position") + offset, self.batch_size)
        batched = number_rows(pending, ["row_id"], "position").select("*", batch_id)
        last_row_id = F.max("row_id").alias("last_row_id")
        profiles.write(
            profile_batches(batched, self.columns, also=[last_row_id]), load_id
        )

    def read(self) -> DataFrame:
        """Return the latest profile for each batch, with the ``load`` that wrote it."""
        return self._profiles().current().drop("last_row_id")

    def _last_batch(self, load_id: int) -> Row | None:
        if load_id < 1:
            return None
        batches = self._profiles().read_load(load_id).orderBy(F.desc("batch_id"))
        return batches.select("batch_id", "n_rows", "last_row_id").first()

    def _profiles(self) -> IncrementalTable:
        return IncrementalTable(self.spark, f"{self.folder}/profiles", ["batch_id"])


@dataclass(frozen=True)
class IncrementalProfiles:
    """Profiles grouped by a non-null key, such as a day or delivery, allowing late-arriving rows.

    Exact distinct counts cannot be updated from a profile alone, so merged rows are retained in a
    ledger table and each merge reprofiles only the affected keys.

    Attributes:
        base: Rows that existed before the first merge. They stay in their own table, and their
            ``row_id`` values are independent of those of merged rows.
    """

    spark: SparkSession
    folder: str
    key: str
    columns: Sequence[str]
    base: DataFrame | None = None

    def store_base(self) -> None:
        """Write the profiles of the base rows as load 0, unless that load already exists."""
        if not self.profiles.has_load(0):
            self.profiles.write(
                self._profile(self._marked(self.base, is_merged=False)), 0
            )

    def merge(self, rows: DataFrame, load_id: int | None = None) -> None:
        """Merge rows with a unique ``row_id`` into the profiles, skipping any already merged."""
        ledger = IncrementalTable(self.spark, f"{self.folder}/ledger")
        load_id = self.profiles.next_load() if load_id is None else load_id
        has_prior_loads = ledger.last_load(before=load_id) is not None
        new_rows = rows.select("row_id", self.key, *self.columns)
        if has_prior_loads:
            new_rows = materialize(new_rows)
            existing_rows = semi_join_on_key(
                ledger.read(before=load_id), new_rows, self.key
            )
            new_rows = materialize(new_rows.join(existing_rows, "row_id", "left_anti"))
            if new_rows.isEmpty():
                return
        ledger.write(new_rows, load_id)

        affected = self._marked(ledger.read(before=load_id + 1), is_merged=True)
        if self.base is not None:
            affected = affected.unionByName(self._marked(self.base, is_merged=False))
        if has_prior_loads or self.base is not None:
            affected = semi_join_on_key(affected, ledger.read_load(load_id), self.key)
        self.profiles.write(self._profile(affected), load_id)

    def read(self) -> DataFrame:
        """Return one profile per key; ``merge_action`` shows if rows are base, merged or both."""
        return self.profiles.current().drop(LOAD)

    @property
    def profiles(self) -> IncrementalTable:
        """The profiles table. A merge is committed once its load is fully written here."""
        return IncrementalTable(self.spark, f"{self.folder}/profiles", [self.key])

    def _marked(self, rows: DataFrame, is_merged: bool) -> DataFrame:
        return rows.select(
            self.key, *self.columns, F.lit(is_merged).alias("_is_merged")
        )

    def _profile(self, tagged_rows: DataFrame) -> DataFrame:
        action = (
            F.when(F.bool_and("_is_merged"), "inserted")
            .when(F.bool_or("_is_merged"), "updated")
            .otherwise("kept")
        )
        return profile_batches(
            tagged_rows, self.columns, [self.key], also=[action.alias("merge_action")]
        )


def trim_history(
    profiles: DataFrame,
    features: Sequence[str],
    history_path: str,
    key: str = "batch_id",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Remove outliers from an unvalidated history, save the rest, and return all results."""
    profiles = materialize(profiles)
    results = trim_outliers(profiles, features, key, settings)
    store_table(profiles.join(results.where("removed"), key, "left_anti"), history_path)
    return results


def build_accepted_history(
    profiles: DataFrame,
    features: Sequence[str],
    history_path: str,
    key: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Validate profiles in key order, save the accepted ones, and return all results."""
    profiles = materialize(profiles)
    vectors = materialize(
        number_rows(assemble_features(profiles, features), [key], "position")
    )
    results = validate_with_accepted_history(vectors, settings=settings)
    store_table(
        profiles.join(results.where("admitted"), key, "left_semi"), history_path
    )
    return results
