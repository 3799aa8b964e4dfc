"""Type 2 slowly changing dimensions (SCD2).

A history table has one row per version of an entity, valid from `start_date` through `end_date`
inclusive. The current version has a null `end_date` and is the only one with `is_current` true.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import Constraints, find_violations
from tallyhouse.operators.joins import salted_join


@dataclass(frozen=True)
class Scd2:
    """An SCD2 definition: a change in any `tracked` column starts a new version of `key`."""

    key: str
    tracked: Sequence[str]

    def apply_snapshot(
        self, history: DataFrame, snapshot: DataFrame, snapshot_date: date
    ) -> DataFrame:
        """Merge a snapshot into the history, expiring and inserting versions in one step.

        A changed entity's current version ends the day before `snapshot_date`. New and changed
        entities get a version starting on that date, with nulls in columns the snapshot lacks.
        Entities missing from the snapshot stay current. Expired versions are not shuffled.
        """
        incoming = snapshot.withColumns(
            {"start_date": F.lit(snapshot_date), "is_current": F.lit(True)}
        )
        incoming = history.limit(0).unionByName(incoming, allowMissingColumns=True)
        row_struct = F.struct(*history.columns)
        joined = (
            history.where("is_current")
            .select(self.key, row_struct.alias("old"))
            .join(incoming.select(self.key, row_struct.alias("new")), self.key, "full")
        )
        old, new = F.col("old"), F.col("new")
        is_new_version = new.isNotNull() & (
            old.isNull() | (self._state(old) != self._state(new))
        )
        expired = old.withField("end_date", F.date_sub(F.lit(snapshot_date), 1))
        expired = expired.withField("is_current", F.lit(False))
        versions = F.array(
            F.when(is_new_version, expired).otherwise(old), F.when(is_new_version, new)
        )
        merged = (
            joined.select(F.explode(versions).alias("version"))
            .where(F.col("version").isNotNull())
            .select("version.*")
        )
        return history.where("NOT is_current").unionByName(merged)

    def from_states(
        self, states: DataFrame, state_date: Column, count_as: str | None = None
    ) -> DataFrame:
        """Build the full history from one row per entity and `state_date`.

        Consecutive rows with equal tracked values collapse into one version, which takes its
        columns from the first of them. `count_as` optionally names a column for their row count.
        Each window partition has one row per observed day, so the date range bounds its size.
        """
        window = self._timeline()
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        state = F.struct(*self.tracked)
        changes = (
            states.withColumn("start_date", state_date)
            .withColumns(
                {
                    "_changed": ~state.eqNullSafe(F.lag(state).over(window)),
                    "_position": F.row_number().over(window),
                    "_observed": F.count("*").over(unbounded_window),
                }
            )
            .where("_changed")
        )
        next_start = F.lead("start_date").over(window)
        columns = {
            "end_date": F.date_sub(next_start, 1),
            "is_current": next_start.isNull(),
        }
        if count_as:
            next_position = F.coalesce(
                F.lead("_position").over(window), F.col("_observed") + 1
            )
            columns[count_as] = next_position - F.col("_position")
        return changes.withColumns(columns).drop("_changed", "_position", "_observed")

    def compare(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Diff two histories, returning `old` and `new` structs and a `change_type` per version.

        Versions are joined on key and start date. A matched version is `changed` if a tracked value
        or its end date differs, and otherwise `kept`. Unmatched versions are `added` or `removed`.
        """
        join_keys = [self.key, "start_date"]
        old, new = F.col("old"), F.col("new")
        is_unchanged = (self._state(old) == self._state(new)) & old[
            "end_date"
        ].eqNullSafe(new["end_date"])
        change_type = (
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .when(is_unchanged, "kept")
        )
        return (
            old_df.select(*join_keys, F.struct(*old_df.columns).alias("old"))
            .join(
                new_df.select(*join_keys, F.struct(*new_df.columns).alias("new")),
                join_keys,
                "full",
            )
            .withColumn("change_type", change_type.otherwise("changed"))
        )

    def beside_current(self, snapshot: DataFrame, history: DataFrame) -> DataFrame:
        """Left join each snapshot row to its current version in the history."""
        return snapshot.join(history.where("is_current"), self.key, "left")

    def as_of(
        self, facts: DataFrame, history: DataFrame, as_of_date: Column
    ) -> DataFrame:
        """Left join each fact to the version valid on its `as_of_date` (point-in-time join)."""
        is_effective = as_of_date.between(
            F.col("start_date"), F.coalesce("end_date", F.lit(date.max))
        )
        return salted_join(facts, history, [self.key], "left", is_effective)

    def constraints(
        self, surrogate: str | None = None, required: Sequence[str] = ()
    ) -> Constraints:
        """Build the history table's uniqueness, not-null and date continuity constraints."""
        surrogate_keys = [surrogate] if surrogate else []
        checks = {
            "a change is dated on or before the current version's start": "end_date >= start_date",
            "is_current disagrees with end_date": "is_current = (end_date IS NULL)",
        }
        return Constraints(
            unique=[[name] for name in surrogate_keys],
            required=[
                *surrogate_keys,
                self.key,
                *self.tracked,
                *required,
                "start_date",
                "is_current",
            ],
            checks=checks,
            audits=[self.timeline_violations],
            named_by=[self.key, "start_date"],
        )

    def timeline_violations(self, history: DataFrame) -> DataFrame:
        """Find versions with duplicate start dates, gaps, overlaps or a wrong `is_current` flag."""
        versions = history.withColumn(
            "next_start", F.lead("start_date").over(self._timeline())
        )
        days_to_next = F.datediff("next_start", "end_date")
        violation_conditions = {
            f"({self.key}, start_date) is repeated": F.expr("next_start = start_date"),
            "only the last version must be current": F.expr(
                "is_current != (next_start IS NULL)"
            ),
            "versions leave a gap": days_to_next > 1,
            "versions overlap": days_to_next < 1,
        }
        return find_violations(versions, [self.key, "start_date"], violation_conditions)

    def _timeline(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy("start_date")

    def _state(self, version: Column) -> Column:
        """Pack the tracked values into a struct for null-safe comparison."""
        return F.struct(*(version[name].alias(name) for name in self.tracked))


def with_surrogate_ids(
    df: DataFrame, id_col: str, existing_df: DataFrame | None = None
) -> DataFrame:
    """Fill `id_col` with unique surrogate ids.

    If `existing_df` is given, only null ids are filled, with values above its maximum id.
    Ids are unique by construction, whereas 64-bit hashes would collide among billions of rows, and
    need no shuffle. They are not consecutive, and are stable only once the rows are written.
    """
    new_id = F.monotonically_increasing_id() + 1
    if existing_df is None:
        return df.withColumn(id_col, new_id)
    max_id = existing_df.agg(F.max(id_col)).first()[0] or 0
    return df.withColumn(id_col, F.coalesce(id_col, new_id + max_id))
