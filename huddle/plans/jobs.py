"""Named jobs over a folder of raw tables.

Every job takes ``(spark, data_dir)`` plus optional parameters, reads the raw
tables it needs from ``data_dir`` and returns a lazy DataFrame (jobs that store
data write first and return the stored result read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators import (analytics, approx, credits, drives, fantasy, games, identities, models, players, quality,
                              ratings, staging, teams)
from huddle.plans.storage_jobs import player_facts, unique_play_credits, unique_plays
from huddle.schemas import PLAYS
from huddle.sources.feeds import Feeds, conform, read_raw


# ---------------------------------------------------------------- team lines

def team_passing_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offensive passing per team and regular-season game (special teams excluded)."""
    return teams.team_passing_games(Feeds(spark, data_dir).plays())


def team_rushing_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offensive rushing per team and regular-season game (special teams excluded)."""
    return teams.team_rushing_games(Feeds(spark, data_dir).plays())


def team_fumble_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fumbles and fumbles lost by the team with the ball, special teams included."""
    return teams.team_fumble_games(Feeds(spark, data_dir).plays())


def team_pressure_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sacks and quarterback hits suffered by each offence per regular-season game."""
    return teams.team_pressure_games(Feeds(spark, data_dir).plays())


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own and opponent offence per team and regular-season game, published as ``team_game_stats``."""
    return staging.publish_view(teams.team_game_stats(Feeds(spark, data_dir).plays()), "team_game_stats")


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals of each team's offence from the team game table."""
    return teams.team_season_summary(team_game_stats(spark, data_dir))


def team_scoring_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each team's points came about per regular-season game."""
    return teams.team_scoring_games(unique_plays(spark, data_dir))


def team_defense_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sacks, hits, takeaways, touchdowns and points allowed per defence and regular-season game."""
    return teams.team_defense_games(unique_plays(spark, data_dir))


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's regular season game by game, with days of rest and running record."""
    return games.team_game_log(Feeds(spark, data_dir).schedules())


# -------------------------------------------------------------- player lines

def defensive_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tackles, sacks, quarterback hits and interceptions per player and regular-season game."""
    return credits.defensive_player_games(unique_plays(spark, data_dir), unique_play_credits(spark, data_dir))


def special_teams_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kicking, punting and return line per player and regular-season game."""
    return credits.special_teams_games(unique_plays(spark, data_dir), unique_play_credits(spark, data_dir))


def player_receiving_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiving line per receiver and regular-season game."""
    return players.player_receiving_games(Feeds(spark, data_dir).plays())


def player_rushing_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rushing line per rusher and regular-season game."""
    return players.player_rushing_games(Feeds(spark, data_dir).plays())


def player_passing_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing line per passer and regular-season game."""
    return players.player_passing_games(Feeds(spark, data_dir).plays())


def player_game_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player fact table, stored by season and rebuilt when the feeds have changed."""
    return player_facts(spark, data_dir)


def _latest_season(df: DataFrame) -> int | None:
    row = df.agg(F.max("season").alias("s")).first()
    return None if row is None or row["s"] is None else int(row["s"])


# ------------------------------------------------------------------- staging

def stage_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the plays, publish them as the view ``stg_plays`` and return its main columns."""
    view = staging.publish_view(staging.stage_plays(Feeds(spark, data_dir).plays()), "stg_plays")
    return view.select([F.col(f"`{c}`") for c in staging.STAGED_PLAY_OUTPUT])


def stage_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the rosters and publish them as the view ``stg_rosters``."""
    return staging.publish_view(staging.stage_rosters(Feeds(spark, data_dir).rosters()),
                                "stg_rosters")


def stage_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the injury reports with their unit and publish them as ``stg_injuries``."""
    return staging.publish_view(staging.stage_injuries(Feeds(spark, data_dir).injuries()),
                                "stg_injuries")


def game_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (game_id, season, week) once, over all season types."""
    return staging.game_index(Feeds(spark, data_dir).plays())


# ------------------------------------------------------------------- quality

def dedupe_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (game_id, play_id): the latest delivered version, values as delivered."""
    return quality.play_output(quality.dedupe_plays(Feeds(spark, data_dir).plays()))


def latest_injury_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current report per (season, week, team, gsis_id): the latest modified wins."""
    return quality.latest_injury_status(Feeds(spark, data_dir).injuries())


def injury_status_play_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often players listed on an injury report still played that week, and what they scored."""
    return analytics.injury_status_play_rate(Feeds(spark, data_dir).injuries(), player_facts(spark, data_dir))


def match_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player with all ids of the roster rows that shared ids connect."""
    return identities.match_player_ids(Feeds(spark, data_dir).rosters())


def injury_counts_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players ruled out per season, week, team and unit (offence, defence, special teams)."""
    return quality.injury_counts_by_unit(Feeds(spark, data_dir).injuries())


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player id: identity from the latest season's roster row and career span."""
    return quality.player_directory(Feeds(spark, data_dir).rosters())


def roster_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players listed two or more times in one season's rosters, with their teams."""
    return quality.roster_duplicate_audit(Feeds(spark, data_dir).rosters())


def players_missing_from_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """(season, player_id) named in regular-season plays with no roster row that season."""
    feeds = Feeds(spark, data_dir)
    return quality.players_missing_from_roster(feeds.plays(), feeds.rosters())


def reconcile_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled games whose published score disagrees with their plays, with the reason."""
    feeds = Feeds(spark, data_dir)
    return quality.reconcile_game_scores(feeds.schedules(), feeds.plays())


def late_play_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games with rows delivered more than ``hours`` after game day (midnight UTC)."""
    return quality.late_play_audit(Feeds(spark, data_dir).plays())


# --------------------------------------------------------------------- games

def drive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (game, drive, team with the ball): plays, yards, touchdowns, first and last play."""
    return games.drive_summary(Feeds(spark, data_dir).plays())


def team_play_tendencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offence, season and down: plays, pass rate and mean yards gained."""
    return games.team_play_tendencies(Feeds(spark, data_dir).plays())


def venue_scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue in the plays: games, plays and mean combined points, with roof and surface."""
    feeds = Feeds(spark, data_dir)
    return games.venue_scoring_summary(feeds.plays(), feeds.venues())


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season wins, losses, ties and points per team from published scores."""
    return games.season_standings(Feeds(spark, data_dir).schedules())


# ------------------------------------------------------------ player reports

def scrimmage_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rushing line, receiving yards and total scrimmage yards per player and game."""
    return players.scrimmage_yards(Feeds(spark, data_dir).plays())


def role_yardage_counts(spark: SparkSession, data_dir: str, role: str | None = None
                        ) -> DataFrame:
    """Plays that carry a yardage, and the yards, per role, player and game."""
    return players.role_yardage_counts(Feeds(spark, data_dir).plays(),
                                       [role] if role else None)


def receiver_game_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiving lines with season-average yards per game and share of team targets."""
    return analytics.receiver_game_facts(player_receiving_games(spark, data_dir))


def top_receiver_games(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k biggest receiving games by yards, ranked 1..k."""
    return analytics.top_receiver_games(player_receiving_games(spark, data_dir), k)


def top_fantasy_games(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k highest-scoring player games, ranked 1..k."""
    return analytics.top_fantasy_games(player_facts(spark, data_dir), k)


def slice_player_facts(spark: SparkSession, data_dir: str, season: int | None = None,
                       week: int | None = None, position: str | None = None,
                       player_id: str | None = None) -> DataFrame:
    """Dashboard slice; without a season the latest season in the plays is used."""
    if season is None:
        season = _latest_season(Feeds(spark, data_dir).plays().where(F.col("season_type") == "REG"))
    return analytics.slice_facts(player_facts(spark, data_dir), season, week, position, player_id)


DEFAULT_NAME_FRAGMENT = "ar"


def find_player(spark: SparkSession, data_dir: str, text: str = DEFAULT_NAME_FRAGMENT
                ) -> DataFrame:
    """Distinct (player_id, player_name) whose name contains ``text``, ignoring case."""
    return analytics.find_player(player_facts(spark, data_dir), text)


def player_weekly_points(spark: SparkSession, data_dir: str, player_id: str | None = None
                         ) -> DataFrame:
    """One player's weekly points; without an id, the season's top scorer is shown."""
    facts = player_facts(spark, data_dir)
    if player_id is None:
        top = (facts.where(F.col("player_id").isNotNull()).groupBy("player_id")
               .agg(F.sum("fantasy_points_ppr").alias("p"))
               .orderBy(F.desc("p"), F.asc("player_id")).first())
        player_id = top["player_id"] if top else ""
    return analytics.player_weekly_points(facts, player_id)


def points_by_week_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per (season, week, position) plus whole-season rows (week NULL)."""
    return analytics.points_by_week_position(player_facts(spark, data_dir))


def points_distribution(spark: SparkSession, data_dir: str, by: str = "position",
                        width: float = 5.0) -> DataFrame:
    """Histogram of weekly points per season and position (or player)."""
    return analytics.points_distribution(player_facts(spark, data_dir), by, width)


def points_vs_target_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season: games, total points, targets and mean target share."""
    return analytics.points_vs_target_share(player_facts(spark, data_dir))


def target_points_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, Pearson correlation of season targets and season points."""
    return analytics.target_points_correlation(points_vs_target_share(spark, data_dir))


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players who scored more or fewer points in a season than their targets explain."""
    return analytics.volume_outliers(points_vs_target_share(spark, data_dir))


def weekly_position_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players within (season, week, position) by weekly points; ties share a rank."""
    return analytics.weekly_position_rankings(player_facts(spark, data_dir))


def points_allowed_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points each defence allowed to each position per season, with games and per game."""
    return analytics.points_allowed_by_position(player_facts(spark, data_dir))


def rolling_target_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target share averaged over the current and previous ``games - 1`` games of the season."""
    return analytics.rolling_target_share(player_facts(spark, data_dir))


def week_over_week_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's weekly points beside the previous week they played, with the change."""
    return analytics.week_over_week_points(player_facts(spark, data_dir))


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals per player: games, points and yardage by role."""
    return analytics.player_season_totals(player_facts(spark, data_dir))


# ---------------------------------------------------------------- estimates

def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct passers, receivers and rushers per season."""
    return approx.approx_distinct_players(Feeds(spark, data_dir).plays())


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of weekly points per season and position; n is exact."""
    return approx.approx_points_quantiles(player_facts(spark, data_dir))


def approx_top_targeted_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers who drew at least ``share`` of a season's regular-season targets."""
    return approx.top_targeted_receivers(Feeds(spark, data_dir).plays())


def sample_plays_by_season(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                           seed: int = 7) -> DataFrame:
    """The same share of every season's plays, each row drawn on its own; repeatable by its seed."""
    scan = read_raw(spark, Feeds(spark, data_dir).path("plays"))
    return quality.play_output(conform(approx.sample_rows(scan, fraction, seed), PLAYS))


# ------------------------------------------------------------------- ratings

def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo after each team's last game of every season, carried across seasons."""
    return ratings.team_elo_ratings(Feeds(spark, data_dir).schedules())


def team_power_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) per season over loser -> winner edges of regular-season games."""
    return ratings.team_power_rank(Feeds(spark, data_dir).schedules())


def team_srs_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple rating system per season: margin adjusted for opponents' ratings."""
    return ratings.team_srs_ratings(Feeds(spark, data_dir).schedules())


# ------------------------------------------------------------ models, usage

def injured_teammate_target_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a receiver's target share moves in weeks a leading teammate is ruled out."""
    return analytics.injured_teammate_target_share(player_facts(spark, data_dir),
                                                   Feeds(spark, data_dir).injuries())


def completion_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a targeted pass is completed, from depth, field position, down and distance."""
    return models.completion_probability(Feeds(spark, data_dir).plays())


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home team's chance of winning at each play, from the state of the game before it."""
    feeds = Feeds(spark, data_dir)
    return models.win_probability(feeds.plays(), feeds.schedules())


def next_week_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's points in the week after each one they played, the latest included."""
    return models.next_week_forecast(player_facts(spark, data_dir), Feeds(spark, data_dir).injuries())


def player_archetype_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Group player-seasons into ``k`` usage archetypes by their shares, yards and points."""
    return models.archetype_clusters(player_facts(spark, data_dir), k)


def player_points_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How steady a player's weekly points are over a season."""
    return analytics.player_points_consistency(player_facts(spark, data_dir))


def red_zone_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red-zone targets, carries, pass attempts and touchdowns per player and game."""
    return players.red_zone_usage(Feeds(spark, data_dir).plays())


# ------------------------------------------------- points by play, without repeats

def _point_credits(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    return fantasy.play_credits(unique_plays(spark, data_dir), ["game_id", "season", *also])


def draft_value_board(spark: SparkSession, data_dir: str, replacement_ranks: dict[str, int] | None = None
                      ) -> DataFrame:
    """Players ranked across positions by their season's points beyond those of a freely available player."""
    return fantasy.draft_value_board(_point_credits(spark, data_dir), player_directory(spark, data_dir),
                                     replacement_ranks)


def teammate_points_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which teammates' points rise and fall together over a season."""
    return fantasy.teammate_points_correlation(_point_credits(spark, data_dir, "posteam"))


def defence_matchup_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points each defence adds to or takes from what its opponents at a position usually score."""
    return fantasy.defence_matchup_effects(_point_credits(spark, data_dir, "defteam"), player_directory(spark, data_dir))


def expected_drive_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points an offence can expect from the rest of its drive, by down, distance and field position."""
    return drives.expected_drive_points(unique_plays(spark, data_dir))


def injury_status_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the injury report said about each player at kick-off, and whether it changed afterwards."""
    feeds = Feeds(spark, data_dir)
    return quality.injury_status_at_kickoff(feeds.injuries(), feeds.plays())
