"""Tests that approximate aggregations stay within their stated error bounds."""

import math

import pytest

from tallyhouse.plans.sessions import reports
from tallyhouse.plans.sessions.duckdb_sql import SORTED_SESSION_SIZES
from tallyhouse.plans.web import duckdb_sql, sketches
from tests.compare import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["large_source", "awkward_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, key_length):
    values_by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_monthly_visitors(spark, source):
    exact = index_by_key(fetch_sql_rows(source, duckdb_sql.EXACT_MONTHLY_VISITORS), 2)
    estimated = index_by_key(
        collect_sorted_rows(sketches.host_monthly_visitors_approx(spark, source)), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (hits, visitors) in exact.items():
        assert estimated[key] == (
            hits,
            pytest.approx(visitors, rel=0.05, abs=min(visitors, 2)),
        )


def test_audience_overlap(spark, source):
    exact = index_by_key(fetch_sql_rows(source, duckdb_sql.EXACT_AUDIENCE_OVERLAP), 2)
    estimated = index_by_key(
        collect_sorted_rows(sketches.host_audience_overlap_approx(spark, source)), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (union_size, intersection_size) in exact.items():
        assert estimated[key] == pytest.approx(
            (union_size, intersection_size), abs=max(0.03 * union_size, 2)
        )


def test_hot_keys(spark, source):
    ((total_rows,),) = fetch_sql_rows(source, "SELECT count(*) FROM web_events")
    exact = index_by_key(fetch_sql_rows(source, duckdb_sql.EXACT_VALUE_COUNTS), 2)
    estimated = index_by_key(
        collect_sorted_rows(sketches.hot_keys_approx(spark, source)), 2
    )
    assert {
        key for key, (row_count,) in exact.items() if 100 * row_count >= total_rows
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert 200 * exact[key][0] >= total_rows
        assert estimate == pytest.approx(exact[key], abs=0.005 * total_rows)


def test_session_size_quantiles(spark, source):
    exact = index_by_key(fetch_sql_rows(source, SORTED_SESSION_SIZES), 1)
    estimated = index_by_key(
        collect_sorted_rows(reports.session_quantiles_approx(spark, source)), 1
    )
    assert estimated.keys() == exact.keys()
    for host, (count, *quantiles) in estimated.items():
        (sizes,) = exact[host]
        assert count == len(sizes) and quantiles == sorted(quantiles)
        for probability, size in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            assert (
                size in sizes[min_rank - 1 : math.ceil((probability + 0.005) * count)]
            )
