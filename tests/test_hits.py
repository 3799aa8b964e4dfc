"""Tests for finding the last event date in a web log."""

from datetime import date

import pytest

from tallyhouse.plans.web.hits import get_last_event_date
from tests.datasets import create_dataframe


# The malformed timestamps are synthetic test data.
@pytest.mark.parametrize(
    ("times", "expected"),
    [
        (
            ["2023-03-02 10:00:00.5", "2023-03-02 junk", "2023-03-01 00:00:00"],
            date(2023, 3, 2),
        ),
        (
            ["2023-02-27 10:00:00", "2023-02-30 10:00:00", "yesterday", None],
            date(2023, 2, 27),
        ),
        (["0001-01-01 00:00:00", "2023-03-02 25:00:00", "9999-12-31"], date.min),
        (["2023-03-02", ""], None),
        ([], None),
    ],
)
def test_last_event_date_ignores_invalid_timestamps(spark, times, expected):
    assert (
        get_last_event_date(
            create_dataframe(
                spark, [(event_time,) for event_time in times], "event_time string"
            )
        )
        == expected
    )
