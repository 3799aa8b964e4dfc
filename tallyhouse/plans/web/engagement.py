"""Engagement reports: rolling active users, growth accounting, cohorts, streaks and gaps.

Each report first aggregates hits into one date list per user or host. That is the only large
shuffle; later steps compare adjacent dates within each list and sum small date-level aggregates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import datelists
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.plans.web.hits import filter_valid_hits
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import materialize

WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}
BITMASK_DAYS = 32


def active_days(events: DataFrame, key_col: str) -> DataFrame:
    """Return one row per non-null value of `key_col`, with its activity dates in `days`."""
    hits = filter_not_null(filter_valid_hits(events), key_col)
    return hits.groupBy(key_col).agg(
        datelists.collect_date_list("event_date").alias("days")
    )


def compute_rolling_active_users(users: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users per date from `active_days` output.

    Each active date counts the user as active until their next active date or the end of the
    window, whichever comes first. A user's spans never overlap, so a sum gives the distinct count.
    """
    max_window_days = max(WINDOW_DAYS.values())
    spans = materialize(
        users.select(F.inline(datelists.pair_with_next_date(F.col("days"))))
        .groupBy(
            "day",
            F.least(F.datediff("next_day", "day"), F.lit(max_window_days)).alias(
                "span"
            ),
        )
        .agg(F.count("*").alias("users"))
    )
    exploded_spans = spans.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    counts = {
        f"{name}_users": F.when(F.col("age") < days, F.col("users"))
        for name, days in WINDOW_DAYS.items()
    }
    return _sum_per_calendar_day(
        spans, exploded_spans, F.date_add("day", "age"), counts
    )


def compute_growth_accounting(users: DataFrame) -> DataFrame:
    """Count new, retained, resurrected and churned users per date from `active_days` output."""
    visits = users.select(
        F.get("days", 0).alias("first_day"),
        F.inline(datelists.pair_with_next_date(F.col("days"))),
    )
    date_pairs = materialize(
        visits.groupBy("day", "next_day").agg(
            F.count("*").alias("users"),
            F.count_if(F.col("day") == F.col("first_day")).alias("newcomers"),
        )
    )
    next_calendar_day = F.date_add("day", 1)
    is_retained = next_calendar_day.eqNullSafe(F.col("next_day"))

    def build_transition(
        state: str, effective_date: Column, user_count: Column
    ) -> Column:
        return F.struct(
            F.lit(state).alias("kind"),
            effective_date.alias("on"),
            user_count.alias("users"),
        )

    transitions = F.array(
        build_transition("new", F.col("day"), F.col("newcomers")),
        build_transition(
            "retained", next_calendar_day, F.when(is_retained, F.col("users"))
        ),
        build_transition(
            "resurrected", F.col("next_day"), F.when(~is_retained, F.col("users"))
        ),
        build_transition(
            "churned", next_calendar_day, F.when(~is_retained, F.col("users"))
        ),
    )
    counts = {"active_users": F.when(F.col("kind") != "churned", F.col("users"))}
    for state in ["new", "retained", "resurrected", "churned"]:
        counts[f"{state}_users"] = F.when(F.col("kind") == state, F.col("users"))
    return _sum_per_calendar_day(
        date_pairs, date_pairs.select(F.inline(transitions)), F.col("on"), counts
    )


def compute_retention_cohorts(users: DataFrame) -> DataFrame:
    """Compute retention by weekly cohort and elapsed week from `active_days` output."""
    week_starts = F.array_distinct(
        F.transform("days", lambda day: F.trunc(day, "week"))
    )
    cohort_activity = materialize(
        users.select(
            F.trunc(F.get("days", 0), "week").alias("cohort_week"),
            F.explode(week_starts).alias("week"),
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_users"))
    )
    elapsed_weeks = (F.datediff("last_week", "cohort_week") / 7).cast("int")
    cohort_grid = (
        cohort_activity.where("week = cohort_week")
        .select("cohort_week", F.col("active_users").alias("cohort_users"))
        .withColumn("last_week", cohort_activity.agg(F.max("week")).scalar())
        .withColumn("weeks_since", F.explode(F.sequence(F.lit(0), elapsed_weeks)))
        .withColumn("week", F.date_add("cohort_week", F.col("weeks_since") * 7))
    )
    active_users = F.coalesce("active_users", F.lit(0))
    return cohort_grid.join(cohort_activity, ["cohort_week", "week"], "left").select(
        "cohort_week",
        "weeks_since",
        "cohort_users",
        active_users.alias("active_users"),
        (active_users / F.col("cohort_users")).alias("retention_rate"),
    )


def compute_activity_streaks(users: DataFrame) -> DataFrame:
    """Return each user's activity range and longest streak, breaking ties by earliest start."""
    sortable_streaks = F.transform(
        "streaks",
        lambda streak: F.struct(
            (-streak["length"]).alias("rank"), streak.alias("streak")
        ),
    )
    return (
        users.withColumn("streaks", datelists.streaks(F.col("days")))
        .withColumn("longest", F.array_min(sortable_streaks)["streak"])
        .select(
            "user_id",
            F.array_min("days").alias("first_date"),
            F.array_max("days").alias("last_date"),
            F.size("days").alias("active_days"),
            F.size("streaks").alias("streak_count"),
            F.col("longest.length").alias("longest_streak"),
            F.col("longest.first_day").alias("longest_streak_start"),
        )
    )


def find_inactivity_gaps(hosts: DataFrame) -> DataFrame:
    """Find the gaps between each host's active dates from `active_days` output."""
    return (
        hosts.select("host", F.inline(datelists.pair_with_next_date(F.col("days"))))
        .select(
            "host",
            F.date_add("day", 1).alias("quiet_from"),
            F.date_sub("next_day", 1).alias("quiet_to"),
            (F.datediff("next_day", "day") - 1).alias("quiet_days"),
        )
        .where("quiet_days > 0")
    )


def build_activity_bitmasks(events: DataFrame, report_date: date) -> DataFrame:
    """Build a trailing 32-day activity bitmask per user and device, with `report_date` as bit 0."""
    hits = filter_not_null(filter_valid_hits(events), "user_id", "device_id")
    mask = datelists.collect_activity_bitmask(
        F.col("event_date"), F.lit(report_date), BITMASK_DAYS
    )
    bits = F.col("activity_bits")
    flags = {
        f"is_{name}_active": datelists.is_active_within(bits, days)
        for name, days in WINDOW_DAYS.items()
    }
    return (
        hits.where(F.col("event_date") <= report_date)
        .groupBy("user_id", "device_id")
        .agg(mask.alias("activity_bits"))
        .withColumns({"active_days": F.bit_count(bits), **flags})
    )


def active_users_rolling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report exact daily, weekly and monthly active users for every day."""
    return compute_rolling_active_users(
        active_days(read_source(spark, sf_dir, "web_events"), "user_id")
    )


def user_growth_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each day's change in active users by growth accounting state."""
    return compute_growth_accounting(
        active_days(read_source(spark, sf_dir, "web_events"), "user_id")
    )


def user_retention_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how many users of each weekly cohort return in later weeks."""
    return compute_retention_cohorts(
        active_days(read_source(spark, sf_dir, "web_events"), "user_id")
    )


def user_activity_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each user's longest streak of consecutive active days across all devices."""
    return compute_activity_streaks(
        active_days(read_source(spark, sf_dir, "web_events"), "user_id")
    )


def host_quiet_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in each host's traffic, which may indicate outages or missed loads."""
    return find_inactivity_gaps(
        active_days(read_source(spark, sf_dir, "web_events"), "host")
    )


def user_activity_bitmask(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the activity bitmask and active flags per user and device as of 2023-03-11."""
    return build_activity_bitmasks(
        read_source(spark, sf_dir, "web_events"), date(2023, 3, 11)
    )


def _sum_per_calendar_day(
    activity: DataFrame, df: DataFrame, date_col: Column, counts: dict[str, Column]
) -> DataFrame:
    """Sum `counts` over `df` by `date_col`, zero-filled across the full range of `activity.day`."""
    date_spine = activity.agg(
        F.sequence(F.min("day"), F.max("day")).alias("dates")
    ).select(F.explode("dates").alias("activity_date"))
    return (
        date_spine.join(
            df.withColumn("activity_date", date_col), "activity_date", "left"
        )
        .groupBy("activity_date")
        .agg(*(sum_or_zero(count).alias(name) for name, count in counts.items()))
    )
