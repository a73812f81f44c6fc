"""Learned models over plays and facts, trained and scored with Spark ML.

Every model marks one game in five as held out by a hash of ``game_id`` (all
plays of a game fall on one side, so no game leaks into its own evaluation),
trains on the other games, and scores every row. The ``held_out`` column lets
the caller measure accuracy on data the model never saw. Training runs on the
executors (Spark ML's distributed optimisers); nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.expressions import nan_to_null, ratio
from huddle.operators.quality import latest_injury_status

HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def is_holdout(game_id: Column | str) -> Column:
    gid = F.col(game_id) if isinstance(game_id, str) else game_id
    return F.pmod(F.xxhash64(gid), F.lit(HOLDOUT_BUCKETS)) == 0


def _probability(pred: DataFrame, name: str) -> DataFrame:
    return (pred.withColumn(name, vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def completion_probability(plays: DataFrame) -> DataFrame:
    """Probability a targeted pass is completed, from depth, field position, down
    and distance; every targeted pass with its predicted probability.

    A missing measure counts as the mean one, a missing down as a case of its own."""
    rows = (plays.where((F.col("pass") == 1) & F.col("receiver_player_id").isNotNull()
                        & (F.col("play_type") == "pass"))
            .select("game_id", "play_id", "season",
                    nan_to_null("air_yards").alias("air_yards"),
                    nan_to_null("yardline_100").alias("yardline_100"),
                    nan_to_null("down").alias("down"),
                    nan_to_null("ydstogo").alias("ydstogo"),
                    nan_to_null("complete_pass").alias("label"))
            .withColumn("down_code", F.coalesce(F.least(F.greatest("down", F.lit(1.0)), F.lit(4.0)),
                                                F.lit(0.0)))
            .withColumn("held_out", is_holdout("game_id")))
    measures = ["air_yards", "yardline_100", "ydstogo"]
    model = Pipeline(stages=[
        OneHotEncoder(inputCols=["down_code"], outputCols=["down_vec"], handleInvalid="keep"),
        Imputer(inputCols=measures, outputCols=[f"{c}_known" for c in measures]),
        VectorAssembler(inputCols=[*(f"{c}_known" for c in measures), "down_vec"],
                        outputCol="features"),
        LogisticRegression(labelCol="label", maxIter=50, regParam=1e-4),
    ]).fit(rows.where(~F.col("held_out") & F.col("label").isNotNull()))
    scored = model.transform(rows)
    return (_probability(scored, "completion_prob")
            .select("game_id", "play_id", "season", "air_yards", "yardline_100", "down",
                    "ydstogo", F.col("label").alias("complete_pass"), "completion_prob",
                    "held_out"))


def _final_scores(schedules: DataFrame) -> DataFrame:
    one = (schedules.distinct().groupBy("game_id")
           .agg(F.count(F.lit(1)).alias("_v"),
                F.first(nan_to_null("home_score")).alias("home_score"),
                F.first(nan_to_null("away_score")).alias("away_score"))
           .where((F.col("_v") == 1) & F.col("home_score").isNotNull()
                  & F.col("away_score").isNotNull() & (F.col("home_score") != F.col("away_score"))))
    return one.select("game_id", (F.col("home_score") > F.col("away_score"))
                      .cast("double").alias("home_win"))


def win_probability(plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """The home team's chance of winning from the game state before each play,
    learned from games with a published winner; every play of known state with its
    predicted probability. ``home_win`` is NULL for other games."""
    home_ball = F.col("posteam_type") == "home"
    sign = F.when(home_ball, F.lit(1.0)).otherwise(F.lit(-1.0))
    remaining = nan_to_null("game_seconds_remaining")
    state = (plays.where(F.col("posteam").isNotNull() & F.col("posteam_type").isNotNull())
             .select("game_id", "play_id", "season",
                     (nan_to_null("score_differential") * sign).alias("home_margin"),
                     remaining.alias("seconds_left"),
                     (nan_to_null("yardline_100")).alias("yardline_100"),
                     home_ball.cast("double").alias("home_has_ball"))
             .dropna()
             # The margin matters more as the clock runs down.
             .withColumn("margin_x_time",
                         F.col("home_margin") / F.sqrt(F.col("seconds_left") / 60 + 1)))
    rows = (state.join(_final_scores(schedules), "game_id", "left")
            .withColumn("held_out", is_holdout("game_id")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["home_margin", "seconds_left", "yardline_100",
                                   "home_has_ball", "margin_x_time"], outputCol="features"),
        LogisticRegression(labelCol="home_win", maxIter=100, regParam=1e-4),
    ]).fit(rows.where(~F.col("held_out") & F.col("home_win").isNotNull()))
    scored = model.transform(rows)
    return (_probability(scored, "home_win_prob")
            .select("game_id", "play_id", "season", "home_margin", "seconds_left",
                    "yardline_100", "home_has_ball", "home_win", "home_win_prob", "held_out"))


def weekly_usage(kpis: DataFrame) -> DataFrame:
    """Per player and week: points, targets, rush attempts, pass attempts and shares."""
    return (kpis.where(F.col("player_id").isNotNull())
            .groupBy("player_id", "season", "week")
            .agg(F.sum("fantasy_points_ppr").alias("points"),
                 F.sum("game_targets").alias("targets"),
                 F.sum("game_rush_attempts").alias("rush_attempts"),
                 F.sum("game_pass_attempts").alias("pass_attempts"),
                 F.avg("rec_target_share").alias("target_share"),
                 F.avg("rush_attempt_share").alias("rush_share"))
            .fillna(0.0, subset=["targets", "rush_attempts", "pass_attempts", "target_share",
                                 "rush_share"]))


def next_week_forecast(kpis: DataFrame, injuries: DataFrame) -> DataFrame:
    """Forecast each player's points in the next week they play, or may play.

    Features are the player's recent form (mean points over the last three
    weeks played, the season-to-date mean) and usage (targets, rush and pass
    attempts, shares). A linear model is trained on the players not held out;
    every player-week is returned with the forecast and the naive forecast
    (last week's points). For a player's latest week of a season the target is the
    week after it, whose ``next_points`` are not known (NULL). A player whose latest
    report for the target week is 'Out' is forecast 0 points.
    """
    weekly = weekly_usage(kpis)
    order = Window.partitionBy("player_id", "season").orderBy("week")
    recent = order.rowsBetween(-2, 0)
    to_date = order.rowsBetween(Window.unboundedPreceding, 0)
    feats = (weekly
             .withColumn("form3", F.avg("points").over(recent))
             .withColumn("season_avg", F.avg("points").over(to_date))
             .withColumn("targets3", F.avg("targets").over(recent))
             .withColumn("rush3", F.avg("rush_attempts").over(recent))
             .withColumn("pass3", F.avg("pass_attempts").over(recent))
             .withColumn("next_week", F.coalesce(F.lead("week").over(order), F.col("week") + 1))
             .withColumn("next_points", F.lead("points").over(order)))
    out_reports = (latest_injury_status(injuries).where(F.col("report_status") == "Out")
                   .select(F.col("gsis_id").alias("player_id"), "season",
                           F.col("week").alias("next_week")).distinct()
                   .withColumn("ruled_out", F.lit(True)))
    rows = (feats.join(out_reports, ["player_id", "season", "next_week"], "left")
            .withColumn("ruled_out", F.coalesce("ruled_out", F.lit(False)))
            .withColumn("held_out",
                        F.pmod(F.xxhash64("player_id"), F.lit(HOLDOUT_BUCKETS)) == 0))
    inputs = ["form3", "season_avg", "targets3", "rush3", "pass3", "target_share",
              "rush_share", "points"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LinearRegression(labelCol="next_points", regParam=1e-3),
    ]).fit(rows.where(~F.col("held_out") & F.col("next_points").isNotNull()))
    scored = model.transform(rows)
    return scored.select(
        "player_id", "season", "week", "next_week", "points", "next_points", "ruled_out",
        F.when(F.col("ruled_out"), F.lit(0.0)).otherwise(F.col("prediction"))
        .alias("forecast_points"),
        F.col("points").alias("naive_forecast"), "held_out")


ARCHETYPE_FEATURES = ["target_share", "rush_share", "rec_yards_pg", "rush_yards_pg",
                      "pass_yards_pg", "points_pg"]


def player_season_usage(kpis: DataFrame) -> DataFrame:
    """Per player-season: mean shares and per-game yards and points."""
    per = (kpis.where(F.col("player_id").isNotNull()).groupBy("player_id", "season")
           .agg(F.count_distinct("game_id").alias("games"),
                F.avg("rec_target_share").alias("target_share"),
                F.avg("rush_attempt_share").alias("rush_share"),
                F.sum("game_rec_yards").alias("rec_yards"),
                F.sum("game_rush_yards").alias("rush_yards"),
                F.sum("game_pass_yards").alias("pass_yards"),
                F.sum("fantasy_points_ppr").alias("points")))
    return (per.fillna(0.0, subset=["target_share", "rush_share", "rec_yards", "rush_yards",
                                    "pass_yards"])
            .withColumn("rec_yards_pg", ratio("rec_yards", "games"))
            .withColumn("rush_yards_pg", ratio("rush_yards", "games"))
            .withColumn("pass_yards_pg", ratio("pass_yards", "games"))
            .withColumn("points_pg", ratio("points", "games"))
            .select("player_id", "season", "games", *ARCHETYPE_FEATURES))


def archetype_clusters(kpis: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Group player-seasons into ``k`` usage archetypes with k-means on
    standardised shares, per-game yards and points; each row carries its cluster
    and its distance to the cluster centre."""
    usage = player_season_usage(kpis).where(F.col("games") > 0)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=ARCHETYPE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40),
    ]).fit(usage)
    centers = model.stages[-1].clusterCenters()
    assigned = model.transform(usage)
    spark = kpis.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster int, centre array<double>")
    return (assigned.join(F.broadcast(centre_df), "cluster")
            .withColumn("distance", F.sqrt(F.aggregate(
                F.zip_with(vector_to_array("features"), "centre", lambda a, b: (a - b) * (a - b)),
                F.lit(0.0), lambda acc, x: acc + x)))
            .select("player_id", "season", "games", *ARCHETYPE_FEATURES, "cluster", "distance"))
