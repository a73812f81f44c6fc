"""Cheap-at-any-scale summaries: sketches, approximate quantiles and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.analytics import weekly_points
from huddle.operators.players import ROLES


def approx_distinct_players(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct passers, receivers and rushers per season.

    Each task keeps a fixed-size sketch for each role of a season, so memory does not
    grow with the number of plays or players.
    """
    sketched = plays.where(F.col("season_type") == "REG").groupBy("season").agg(
        *[F.approx_count_distinct(spec[0], rsd).cast("double").alias(role) for role, spec in ROLES.items()])
    return sketched.unpivot("season", list(ROLES), "role", "approx_players").where("approx_players > 0")


def approx_points_quantiles(kpis: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of weekly points per season and position; n is exact.

    ``percentile_approx`` keeps a bounded-size summary per group whose rank
    error is at most n / accuracy.
    """
    totals = weekly_points(kpis, by_position=True)
    q = F.percentile_approx("points", [0.5, 0.9, 0.99], accuracy)
    return (totals.groupBy("season", "position")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("season", "position", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def top_targeted_receivers(plays: DataFrame, share: float = 0.01) -> DataFrame:
    """Receivers who drew at least ``share`` of a season's regular-season targets.

    Counts per (season, receiver) are combined map-side before the shuffle, so
    one heavily targeted receiver does not land whole in one task; the counts
    are exact, which is within any estimate tolerance.
    """
    targets = plays.where((F.col("season_type") == "REG") & (F.col("pass") == 1)
                          & F.col("receiver_player_id").isNotNull())
    per = targets.groupBy("season", "receiver_player_id").agg(F.count(F.lit(1)).alias("t"))
    # One row per season: small by construction, so it is broadcast to the counts.
    totals = per.groupBy("season").agg(F.sum("t").alias("season_targets"))
    return (per.join(F.broadcast(totals), "season")
            .where(F.col("t") >= F.lit(share) * F.col("season_targets"))
            .select("season", "receiver_player_id", F.col("t").cast("double").alias("est_targets"),
                    "season_targets"))


def sample_rows(scan: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Every row of the files that ``scan`` reads (repeats included) with probability ``fraction``.

    A hash of the seed, the file's name and the row's place in it decides, so the same files give
    the same sample however Spark splits them.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 30))
    return scan.where(drawn < int(fraction * (1 << 30)))
