"""Test model accuracy on holdout data, data leakage, and handling of dirty or empty input."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.learning.evaluation import evaluate_classifier
from tallyhouse.learning.linear import LinearModel
from tallyhouse.learning.store import ModelStore
from tallyhouse.plans.actors.ratings import film_rating_prediction
from tallyhouse.plans.arena import styles
from tallyhouse.plans.arena.outcomes import match_win_prediction
from tallyhouse.plans.sessions import bots
from tallyhouse.plans.sessions.duckdb_sql import SESSIONS
from tallyhouse.plans.sessions.machines import machine_address_prediction
from tallyhouse.plans.web.churn import user_churn_prediction
from tallyhouse.plans.web.duckdb_sql import HITS
from tallyhouse.plans.web.forecast import forecast_week, host_hits_forecast
from tallyhouse.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from tests.datasets import (
    generate_dirty_tables,
    create_dataframe,
    message,
    write_source,
)

# Maps each job to its prediction column, that column's valid range, and SQL for the other columns.
MODELS = {
    user_churn_prediction: (
        "churn_probability",
        (0, 1),
        f"""
        SELECT user_id, NOT bool_or(day BETWEEN '2023-02-26' AND '2023-03-11') AS churned
        FROM ({HITS}) WHERE user_id IS NOT NULL
        GROUP BY user_id HAVING bool_or(day BETWEEN '2023-01-29' AND '2023-02-25')
        """,
    ),
    host_hits_forecast: (
        "predicted_hits",
        (0, 1e9),
        f"""
        SELECT host, forecast_date, count(*) FILTER (day = forecast_date) AS actual_hits,
               count(*) FILTER (day = forecast_date - 7) AS baseline_hits
        FROM (SELECT *, DATE '2023-03-05' + unnest(range(7))::INT AS forecast_date FROM ({HITS}))
        WHERE host IS NOT NULL GROUP BY host, forecast_date HAVING min(day) < '2023-03-05'
        """,
    ),
    film_rating_prediction: (
        "predicted_rating",
        (1, 10),
        """
        SELECT filmid, count(DISTINCT actorid) AS cast_size, avg(rating) AS actual_rating
        FROM actor_films WHERE year = 2023 GROUP BY filmid
        """,
    ),
    match_win_prediction: (
        "team0_win_probability",
        (0, 1),
        """
        SELECT match_id, count(*) FILTER (team = 0 AND did_win) > 0 AS team0_won
        FROM match_details JOIN arena_matches USING (match_id)
        WHERE is_team_game AND completion_date >= '2023-02-01'
        GROUP BY match_id HAVING bool_or(team = 0) AND bool_or(team = 1)
        """,
    ),
    styles.player_style_clusters: (
        "style_id",
        (0, 3),
        """
        SELECT player_gamertag, count(*) AS games_played, avg(player_total_kills) AS avg_kills,
               avg(player_total_deaths) AS avg_deaths, avg(player_total_assists) AS avg_assists,
               avg(player_total_headshots) AS avg_headshots
        FROM match_details WHERE COLUMNS('player_.*') IS NOT NULL
        GROUP BY player_gamertag HAVING count(*) >= 5
        """,
    ),
}


def area_under_roc(scores, labels):
    ranks, positives = scores.rank(), labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Return a factory for dirty sources with altered post-cutoff data, to detect leakage."""
    tables = generate_dirty_tables()
    train_match_ids = {
        row[0]
        for row in tables["arena_matches"]
        if row[4] and row[4] < datetime(2023, 2, 1)
    }
    tables["match_details"] = [
        row if row[0] in train_match_ids else (*row[:3], 50, 0, 9, 9, not row[7])
        for row in tables["match_details"]
    ]
    tables["actor_films"] = [
        (*row[:5], 1, Decimal("2.0")) if row[4] is None or row[4] >= 2023 else row
        for row in tables["actor_films"]
    ]

    def create_source(cutoff_date):
        past_events = [
            row for row in tables["web_events"] if (row[4] or "") < cutoff_date
        ]
        return write_source(
            tmp_path_factory.mktemp("future"), {**tables, "web_events": past_events}
        )

    return create_source


@pytest.mark.parametrize("tables", ["awkward_source", "empty_source"])
@pytest.mark.parametrize("run", MODELS, ids=lambda run: run.__name__)
def test_every_row_has_prediction_in_range(spark, request, run, tables):
    source, (prediction_col, (min_value, max_value), sql) = (
        request.getfixturevalue(tables),
        MODELS[run],
    )
    result = run(spark, source)
    assert_matches_sql(result.drop(prediction_col), source, sql)
    assert all(
        min_value <= value <= max_value
        for (value,) in collect_sorted_rows(result, prediction_col)
    )


@pytest.mark.parametrize(
    ("run", "key", "first_unknown_day"),
    [
        (user_churn_prediction, ["user_id"], "2023-02-26"),
        (host_hits_forecast, ["host", "forecast_date"], "2023-03-05"),
        (film_rating_prediction, ["filmid"], ""),
        (match_win_prediction, ["match_id"], ""),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_source, other_future, run, key, first_unknown_day
):
    columns = [*key, MODELS[run][0]]
    predictions = collect_sorted_rows(run(spark, awkward_source), *columns)
    assert predictions
    assert predictions == collect_sorted_rows(
        run(spark, other_future(first_unknown_day)), *columns
    )


def test_churn_model_meets_auc_threshold_and_is_calibrated(spark, large_source):
    users = user_churn_prediction(spark, large_source).toPandas()
    assert area_under_roc(users.churn_probability, users.churned) >= 0.85
    assert users.churn_probability.mean() == pytest.approx(
        users.churned.mean(), abs=0.05
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_source):
    forecast = host_hits_forecast(spark, large_source).toPandas()
    error = (forecast.predicted_hits - forecast.actual_hits).abs().sum()
    assert error <= 0.8 * (forecast.baseline_hits - forecast.actual_hits).abs().sum()


def test_forecast_learns_weekly_seasonality_from_full_history(spark):
    forecast_start = date(2023, 3, 5)
    older_rows = [
        ("h", forecast_start - timedelta(weeks=week), 700) for week in range(13, 41)
    ]
    recent_rows = [
        ("h", forecast_start - timedelta(days=days_ago), 100)
        for days_ago in range(1, 85)
    ]
    rows = [("h", date(1900, 1, 1), 1), *older_rows, *recent_rows]
    daily_df = create_dataframe(
        spark, rows, "host string, event_date date, hits bigint"
    )
    forecast = collect_sorted_rows(
        forecast_week(daily_df, forecast_start), "forecast_date", "predicted_hits"
    )
    assert [hits for _, hits in forecast] == pytest.approx([700] + [0] * 6, abs=1)


@pytest.mark.parametrize(
    ("run", "model"),
    [
        (user_churn_prediction, "user_churn"),
        (host_hits_forecast, "host_hits"),
        (film_rating_prediction, "film_rating"),
        (match_win_prediction, "match_win"),
    ],
)
def test_holdout_report_is_stored(
    spark, warehouse, small_source, monkeypatch, run, model
):
    monkeypatch.setattr(Warehouse, "fresh", lambda _: warehouse)
    run(spark, small_source)
    assert any(ModelStore(warehouse, model).latest_report().values())


def test_rating_model_beats_global_mean_baseline(spark, large_source):
    films = film_rating_prediction(spark, large_source).toPandas().dropna()
    ((mean,),) = fetch_sql_rows(
        large_source, "SELECT avg(rating) FROM actor_films WHERE year < 2023"
    )
    error = np.linalg.norm(films.predicted_rating - films.actual_rating)
    assert error <= 0.75 * np.linalg.norm(mean - films.actual_rating)


def test_match_win_model_meets_auc_threshold(spark, large_source):
    matches = match_win_prediction(spark, large_source).toPandas()
    assert area_under_roc(matches.team0_win_probability, matches.team0_won) >= 0.75


def test_player_styles_have_low_within_cluster_variance(spark, large_source):
    players = styles.player_style_clusters(spark, large_source).toPandas()
    features = players[list(styles.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(players.style_id).transform("mean")
    assert set(players.style_id) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.3 * (standardized**2).to_numpy().sum()


def test_auc_gives_half_credit_for_tied_scores(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False)]
    metrics = evaluate_classifier(
        create_dataframe(spark, rows, "p double, outcome boolean"), "p", "outcome"
    )
    assert metrics == dict(
        rows=4, area_under_roc=0.875, mean_probability=0.5, share_true=0.5
    )


def test_flags_synthetic_bots_but_not_humans(spark, warehouse):
    start = datetime(2023, 3, 1)
    values = [
        message(
            start + timedelta(hours=visit * 5, seconds=40 * page),
            f"person-{n}",
            f"/{page}",
        )
        for n in range(80)
        for visit in range(1 + n % 4)
        for page in range(1 + n % 7)
    ]
    values += [
        message(start + timedelta(minutes=20 * n), "slow-monitor") for n in range(200)
    ]
    values += [
        message(start + timedelta(seconds=n), "crawler", f"/{n}") for n in range(900)
    ]
    values += [message(start, ip=None), None]
    messages = create_dataframe(
        spark, [(n, 0, start, value) for n, value in enumerate(values)], "web_stream"
    )
    profiles = bots.build_ip_profiles(messages)
    bots.fit_signal_baseline(profiles, warehouse)
    predictions = bots.score_ip_profiles(profiles, warehouse)
    assert collect_sorted_rows(predictions.where("is_bot"), "ip") == [
        ("crawler",),
        ("slow-monitor",),
    ]
    sessions = create_dataframe(
        spark, [("crawler",), ("person-1",), (None,)], "ip string"
    )
    assert collect_sorted_rows(bots.exclude_bot_sessions(sessions, predictions)) == [
        (None,),
        ("person-1",),
    ]


def test_machine_address_model_meets_auc_threshold(spark, large_source):
    predictions = machine_address_prediction(spark, large_source)
    holdout = predictions.where("held_out AND is_machine IS NOT NULL").toPandas()
    assert area_under_roc(holdout.machine_probability, holdout.is_machine) > 0.9


def test_machine_probability_defaults_to_half_without_labels(
    spark, awkward_source, empty_source
):
    predictions = machine_address_prediction(spark, awkward_source)
    assert collect_sorted_rows(
        predictions.select("machine_probability", "is_machine").distinct()
    ) == [(0.5, None)]
    assert machine_address_prediction(spark, empty_source).isEmpty()


def test_detects_monitoring_bot_in_sample_traffic(spark, large_source, empty_source):
    predictions = bots.session_bot_detection(spark, large_source).toPandas()
    assert predictions.is_bot[predictions.total_hits.idxmax()]
    assert predictions.is_bot.mean() < 0.005
    assert bots.session_bot_detection(spark, empty_source).isEmpty()


def test_filtered_host_report_excludes_only_bot_sessions(spark, small_source):
    bots_df = bots.session_bot_detection(spark, small_source).where("is_bot")
    ((total_sessions,),) = fetch_sql_rows(
        small_source, f"SELECT count(*) FROM ({SESSIONS})"
    )
    counts = [
        sum(count for (count,) in collect_sorted_rows(df, "total_sessions"))
        for df in (bots_df, bots.session_hosts_without_bots(spark, small_source))
    ]
    assert all(counts) and sum(counts) == total_sessions


def test_model_store_returns_latest_model_and_report(warehouse):
    store = ModelStore(warehouse, "example")
    with pytest.raises(FileNotFoundError):
        store.load(LinearModel)
    for weight in (1.0, 2.0):
        store.save(LinearModel(0.5, {"x": weight}))
        store.report({"error": weight})
    assert store.load(LinearModel) == LinearModel(0.5, {"x": 2.0})
    assert store.latest_report() == {"error": 2.0}
