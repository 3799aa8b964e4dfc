"""Date lists, which represent an entity's activity as an ascending array of distinct dates.

List size is bounded by the number of calendar days regardless of event volume, so it is a safe
summary even for high-traffic users or hosts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_date_list(date_col: Column | str) -> Column:
    """Aggregate dates into a sorted, deduplicated array."""
    return F.sort_array(F.collect_set(date_col))


def union_date_lists(dates: Column | str) -> Column:
    """Aggregate date lists into their sorted union, treating null lists as empty."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(dates))))


def to_date_keys(dates: Column) -> Column:
    """Convert dates to ascending yyyyMMdd integer keys, treating a null list as empty."""
    return F.transform(
        F.array_sort(_coalesce_to_empty(dates)),
        lambda day: F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day),
    )


def pair_with_next_date(dates: Column) -> Column:
    """Pair each `day` with the `next_day` in the list, which is null for the last element."""
    return F.transform(
        dates,
        lambda day, i: F.struct(
            day.alias("day"), F.get(dates, i + 1).alias("next_day")
        ),
    )


def streaks(dates: Column) -> Column:
    """Return maximal runs of consecutive dates as (`first_day`, `length`) structs, oldest first."""

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            dates,
            lambda day, i: ~F.date_add(day, offset).eqNullSafe(
                F.get(dates, i + offset)
            ),
        )

    def build_streak(first: Column, last: Column) -> Column:
        return F.struct(
            first.alias("first_day"), (F.datediff(last, first) + 1).alias("length")
        )

    return F.zip_with(find_boundaries(-1), find_boundaries(1), build_streak)


def collect_activity_bitmask(
    date_col: Column, end_date: Column, num_days: int
) -> Column:
    """Aggregate dates into a `num_days`-bit mask; bit k marks activity k days before `end_date`."""
    if not 0 < num_days < 64:
        raise ValueError(f"a bit mask holds 1 to 63 days, not {num_days}")
    days_ago = F.datediff(end_date, date_col)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), days_ago)
    return F.bit_or(F.when(days_ago.between(0, num_days - 1), bit).otherwise(0))


def is_active_within(bitmask: Column, num_days: int) -> Column:
    """Check a mask from `collect_activity_bitmask` for activity in its latest `num_days` days."""
    return bitmask.bitwiseAND(2**num_days - 1) != 0


def _coalesce_to_empty(dates: Column) -> Column:
    return F.coalesce(dates, F.array().cast("array<date>"))
