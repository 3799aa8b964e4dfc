"""Unique, not-null and foreign key checks as queries, since Parquet enforces no constraints."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.rows import union_all, filter_not_null


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's constraints."""


@dataclass(frozen=True)
class Constraints:
    """The constraints that a table's rows must satisfy.

    `unique` lists unique keys, with nulls treated as equal. `checks` maps a violation message to
    a SQL condition that must not be false for any row. Each function in `audits` checks a
    multi-row rule and returns the same schema as `find_violations`. `named_by` lists the columns
    that identify a violating row and defaults to the first unique key.
    """

    unique: Sequence[Sequence[str]] = ()
    required: Sequence[str] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    audits: Sequence[Callable[[DataFrame], DataFrame]] = ()
    named_by: Sequence[str] = ()

    @classmethod
    def primary_key(cls, *key_cols: str, required: Sequence[str] = ()) -> "Constraints":
        """Create constraints for a unique, non-null key and any other non-null columns."""
        return cls(unique=[key_cols], required=[*key_cols, *required])

    def __bool__(self) -> bool:
        return bool(self.unique or self.required or self.checks or self.audits)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one (`problem`, `key`) row per violated constraint and offending key."""
        conditions = {f"{name} is null": F.col(name).isNull() for name in self.required}
        conditions |= {
            problem: ~F.expr(check) for problem, check in self.checks.items()
        }
        violation_dfs = [audit(df) for audit in self.audits]
        if conditions:
            id_cols = self.named_by or next(iter(self.unique), df.columns)
            violation_dfs.append(find_violations(df, id_cols, conditions))
        for key_cols in self.unique:
            duplicate_check = {
                f"({', '.join(key_cols)}) is repeated": F.col("row_count") > 1
            }
            violation_dfs.append(
                find_violations(
                    _count_rows_per_key(df, key_cols), key_cols, duplicate_check
                )
            )
        return union_all(violation_dfs)

    def enforce(self, df: DataFrame, table_name: str) -> None:
        """Validate all rows and raise `ConstraintViolation` listing any violated constraints."""
        violations = self.violations(df)
        # Sorting forces a single parallel pass; `isEmpty` would scan a few partitions at a time.
        if violations.orderBy("problem").take(1):
            summary = (
                violations.groupBy("problem").agg(F.count("*"), F.min("key")).collect()
            )
            details = [
                f"{problem} ({count} times, as at {key})"
                for problem, count, key in summary
            ]
            raise ConstraintViolation(f"{table_name}: {'; '.join(sorted(details))}")


def find_violations(
    df: DataFrame, key_cols: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the first matching `problem` and the `key` as JSON for each violating row."""
    problem = F.coalesce(
        *(F.when(condition, F.lit(name)) for name, condition in conditions.items())
    )
    key_json = F.to_json(F.struct(*key_cols), {"ignoreNullFields": "false"})
    return df.where(problem.isNotNull()).select(
        problem.alias("problem"), key_json.alias("key")
    )


def key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that contain nulls or are duplicated, with their `violation` and `row_count`."""
    has_null = F.array_contains(
        F.array(*(F.col(name).isNull() for name in key_cols)), True
    )
    violation = F.when(has_null, "null_key").when(
        F.col("row_count") > 1, "duplicate_key"
    )
    return filter_not_null(
        _count_rows_per_key(df, key_cols).withColumn("violation", violation),
        "violation",
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return non-null `column` values missing from `parent_df`, with their child `row_count`."""
    child_counts = _count_rows_per_key(filter_not_null(child_df, column), [column])
    return child_counts.join(parent_df.select(column).distinct(), column, "anti")


def _count_rows_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_cols).agg(F.count("*").alias("row_count"))
