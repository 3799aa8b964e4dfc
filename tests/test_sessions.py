"""Test batch sessionization against a sequential reference implementation."""

from datetime import datetime, timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators.sessions import Sessionizer
from tallyhouse.plans.sessions import reports, visits
from tests.compare import collect_sorted_rows
from tests.datasets import MALFORMED_MESSAGES, create_dataframe, message

START_TIME = datetime(1969, 12, 31, 23, 59, 45)

events_near_slice_edges = st.lists(
    st.tuples(
        st.sampled_from([None, "", "a"]),
        st.builds(
            lambda seconds, micros: START_TIME
            + timedelta(seconds=seconds, microseconds=micros),
            st.integers(0, 30),
            st.sampled_from([-1, 0, 1, 500_000]),
        ),
    ),
    max_size=40,
)


def reference_sessions(events, gap):
    sessions = []
    for key, time in sorted(events, key=lambda event: (event[0] is not None, *event)):
        if sessions and sessions[-1][0] == key and time <= sessions[-1][2]:
            sessions[-1] = (key, sessions[-1][1], time + gap, sessions[-1][3] + 1)
        else:
            sessions.append((key, time, time + gap, 1))
    return sessions


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(events=events_near_slice_edges, gap_seconds=st.sampled_from([1, 2.5, 3]))
@example(
    events=[("a", START_TIME + timedelta(seconds=s)) for s in (0, 3, 6.000001)],
    gap_seconds=3,
)
def test_sessions_match_reference_implementation(spark, events, gap_seconds):
    gap = timedelta(seconds=gap_seconds)
    events_df = create_dataframe(spark, events, "key string, time timestamp_ntz")
    sessions = Sessionizer(["key"], "time", gap).sessions(
        events_df, {"events": (F.sum, F.lit(1))}
    )
    assert collect_sorted_rows(sessions) == reference_sessions(events, gap)


def test_numbers_events_in_order_with_many_duplicate_timestamps(spark, at_scale):
    times = (
        [START_TIME] * 5
        + [START_TIME + timedelta(seconds=200)] * 200
        + [START_TIME + timedelta(seconds=450)]
    )
    events = [("a", time, n) for n, time in enumerate(times)]
    events_df = create_dataframe(spark, events, "k string, t timestamp_ntz, n int")
    numbered_df = Sessionizer(["k"], "t", timedelta(minutes=5)).number_events(
        events_df, tie_break="n"
    )
    expected_gaps_ms = [None, 0, 0, 0, 0, 200_000, *[0] * 199, 250_000]
    assert collect_sorted_rows(
        numbered_df, "n", "session_start", "event_number", "millis_since_previous"
    ) == [(n, START_TIME, n + 1, gap_ms) for n, gap_ms in enumerate(expected_gaps_ms)]


def test_backfill_counts_dropped_messages_and_is_idempotent(spark, warehouse):
    noon = datetime(2023, 3, 1, 12)
    values = [
        message(noon),
        message(noon + timedelta(minutes=5), url=None),
        *MALFORMED_MESSAGES,
    ]
    messages = create_dataframe(
        spark, [(n, 0, noon, value) for n, value in enumerate(values)], "web_stream"
    )
    assert visits.backfill_sessions(messages.where("msg_id > 1"), warehouse) == len(
        MALFORMED_MESSAGES
    )
    for _ in range(2):
        assert visits.backfill_sessions(messages, warehouse) == len(MALFORMED_MESSAGES)
    sessions = warehouse.table(visits.SESSIONS).read()
    assert collect_sorted_rows(sessions) == [
        ("a", "h", noon, noon + timedelta(minutes=10), 1)
    ]
    assert collect_sorted_rows(
        reports.compute_avg_session_size(sessions, "%.elsewhere")
    ) == [(None,)]
