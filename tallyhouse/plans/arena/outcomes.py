"""Estimate player strength from past matches and predict the winning team."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.learning.evaluation import evaluate_classifier
from tallyhouse.learning.linear import LinearModel, fit_logistic
from tallyhouse.learning.store import ModelStore
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import TableSpec
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "match_win"

# Player strength features: the SQL expression per performance, and the number of average games
# used as a smoothing prior. Wins say less about an individual, so they need a stronger prior.
STRENGTH_FEATURES = {
    "kills": ("player_total_kills", 2),
    "deaths": ("player_total_deaths", 2),
    "assists": ("player_total_assists", 2),
    "headshots": ("player_total_headshots", 2),
    "wins": ("IF(is_team_game, INT(did_win), NULL)", 10),
}

# Per player, the game count and each feature's total deviation from the global mean.
PLAYER_CAREER_STATS = TableSpec(
    f"models/{MODEL_NAME}/player_records",
    ", ".join(
        [
            "player_gamertag string",
            *(f"career_{n} double" for n in ["games", *STRENGTH_FEATURES]),
        ]
    ),
)


def train_win_model(
    details: DataFrame, matches: DataFrame, warehouse: Warehouse
) -> None:
    """Store player career stats over `matches`, then fit and save a logistic regression on them.

    To prevent target leakage, each training match's own stats are subtracted from its players'
    career totals (leave-one-out).
    """
    stat_cols = ["games", *STRENGTH_FEATURES]
    feature_exprs = [
        f"{expr} AS {name}" for name, (expr, _) in STRENGTH_FEATURES.items()
    ]
    participant_key = ["match_id", "is_team_game", "team", "player_gamertag"]
    career_table = warehouse.table(PLAYER_CAREER_STATS)
    with Scratch(warehouse.spark) as scratch:
        performances = salted_join(
            details, matches.select("match_id", "is_team_game"), ["match_id"]
        )
        performances = scratch.keep(
            performances.selectExpr(*participant_key, "did_win", *feature_exprs)
        )
        global_means = performances.agg(
            *(F.avg(name).alias(name) for name in STRENGTH_FEATURES)
        ).first()
        centered_sums = [
            sum_or_zero(F.col(name) - global_means[name]).alias(name)
            for name in STRENGTH_FEATURES
        ]
        participants = scratch.keep(
            performances.groupBy(*participant_key).agg(
                F.bool_or("did_win").alias("did_win"),
                F.count("*").alias("games"),
                *centered_sums,
            )
        )
        by_player = filter_not_null(participants, "player_gamertag").groupBy(
            "player_gamertag"
        )
        career_table.overwrite(
            by_player.agg(*(F.sum(name).alias(f"career_{name}") for name in stat_cols))
        )
        leave_one_out_stats = {
            f"career_{name}": F.col(f"career_{name}") - F.col(name)
            for name in stat_cols
        }
        team_participants = participants.where("is_team_game")
        lineups = salted_join(
            team_participants, career_table.read(), ["player_gamertag"], "left"
        )
        training_df = _build_matchup_features(lineups.withColumns(leave_one_out_stats))
        model = fit_logistic(training_df, list(STRENGTH_FEATURES), "team0_won")
    ModelStore(warehouse, MODEL_NAME).save(model)


def predict_wins(
    details: DataFrame, matches: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the saved model's win probability and the actual result per team game in `matches`.

    Predictions use only the lineups. Guests and unseen players are treated as average.
    """
    team_games = matches.where("is_team_game").select("match_id")
    participants = details.select("match_id", "team", "player_gamertag", "did_win")
    participants = salted_join(participants, team_games, ["match_id"])
    participants = participants.groupBy("match_id", "team", "player_gamertag").agg(
        F.bool_or("did_win").alias("did_win")
    )
    hot_keys = find_hot_keys(details, ["player_gamertag"])
    career_stats = warehouse.table(PLAYER_CAREER_STATS).read()
    lineups = salted_join(
        participants, career_stats, ["player_gamertag"], "left", hot=hot_keys
    )
    probability = ModelStore(warehouse, MODEL_NAME).load(LinearModel).probability()
    return _build_matchup_features(lineups).select(
        "match_id", probability.alias("team0_win_probability"), "team0_won"
    )


def match_win_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the matches before February 2023 and predict the team games from then on."""
    details = read_source(spark, sf_dir, "match_details")
    warehouse = Warehouse.fresh(spark)
    matches = read_source(spark, sf_dir, "arena_matches")
    is_training = F.col("completion_date") < timestamp_literal(datetime(2023, 2, 1))
    train_win_model(details, matches.where(is_training), warehouse)
    predictions = predict_wins(details, matches.where(~is_training), warehouse)
    predictions = warehouse.write_report("match_win_predictions", predictions)
    metrics = evaluate_classifier(predictions, "team0_win_probability", "team0_won")
    ModelStore(warehouse, MODEL_NAME).report(metrics)
    return predictions


def _build_matchup_features(lineups: DataFrame) -> DataFrame:
    """Return mean feature differences (team 0 - team 1) and the label per match with both teams."""

    def mask_by_team(team: int, value: Column) -> Column:
        return F.when(F.col("team") == team, value)

    def compute_team_diff(name: str, prior_games: int) -> Column:
        smoothed_mean = F.col(f"career_{name}") / (F.col("career_games") + prior_games)
        strength = F.coalesce(smoothed_mean, F.lit(0.0))
        return (
            F.avg(mask_by_team(0, strength)) - F.avg(mask_by_team(1, strength))
        ).alias(name)

    team_diffs = [
        compute_team_diff(name, prior_games)
        for name, (_, prior_games) in STRENGTH_FEATURES.items()
    ]
    label = (F.count_if(mask_by_team(0, F.col("did_win"))) > 0).alias("team0_won")
    return filter_not_null(
        lineups.groupBy("match_id").agg(*team_diffs, label), *STRENGTH_FEATURES
    )
