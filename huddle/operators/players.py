"""Per-player, per-game lines and the player fact table.

All three role lines (rusher, receiver, passer) come from one scan of the plays:
each play is expanded into at most one row per role it credits, and a single
grouped aggregation computes every measure. Spark splits that aggregation into
a map-side partial step and a final step, so only one row per player-game and
task crosses the shuffle. The fact table's joins between role lines all stay
within one (game, player), so they are done inside one grouping by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.expressions import fantasy_points_ppr, nan_to_null, ratio
from huddle.operators.filters import regular_season

# Role -> (id column, name column, flag column, yardage column, second EPA column).
ROLES = {
    "rusher": ("rusher_player_id", "rusher_player_name", "rush", "rushing_yards", None),
    "receiver": ("receiver_player_id", "receiver_player_name", "pass", "receiving_yards", "yac_epa"),
    "passer": ("passer_player_id", "passer_player_name", "pass", "passing_yards", "air_epa"),
}

GAME_KEYS = ["game_id", "player_id", "player_name", "team", "season", "week"]


def _role_entry(role: str) -> F.Column:
    id_col, name_col, flag, yards, epa2 = ROLES[role]
    entry = F.struct(
        F.lit(role).alias("role"),
        F.col(id_col).alias("player_id"),
        F.col(name_col).alias("player_name"),
        nan_to_null(yards).alias("yards"),
        (nan_to_null(epa2) if epa2 else F.lit(None).cast("double")).alias("epa2"),
    )
    return F.when(F.col(id_col).isNotNull() & (F.col(flag) == 1), entry)


def role_plays(plays: DataFrame, roles: list[str], regular_only: bool = True) -> DataFrame:
    """One row per (play, credited role): the play's measures plus the role's
    player id, name and yardage. A play credits a role when the role's id is set
    and its flag (rush for rushers, pass otherwise) equals 1."""
    src = regular_season(plays) if regular_only else plays
    entries = F.filter(F.array(*[_role_entry(r) for r in roles]), lambda e: e.isNotNull())
    return (src.select(
        "game_id", F.col("posteam").alias("team"), "season", "week", "td_player_id",
        *[nan_to_null(c).alias(c) for c in ("complete_pass", "interception", "fumble_lost",
                                            "epa", "cpoe")],
        F.explode(entries).alias("r"))
        .select("r.role", "game_id", "r.player_id", "r.player_name", "team", "season", "week",
                "r.yards", "td_player_id", "complete_pass", "interception", "fumble_lost",
                "epa", "r.epa2", "cpoe"))


def role_game_lines(plays: DataFrame, roles: list[str], group_keys: list[str] | None = None
                    ) -> DataFrame:
    """Aggregate credited plays per role and player-game with role-neutral names."""
    keys = group_keys or GAME_KEYS
    return (role_plays(plays, roles).groupBy("role", *keys).agg(
        F.sum("yards").alias("yards"),
        F.count("yards").alias("plays_with_yards"),
        F.count("td_player_id").alias("tds"),
        F.count(F.lit(1)).alias("n"),
        F.sum("complete_pass").alias("completions"),
        F.sum("interception").alias("ints"),
        F.avg("epa").alias("epa"),
        F.avg("epa2").alias("epa2"),
        F.avg("cpoe").alias("cpoe"),
        F.sum("fumble_lost").alias("fumbles_lost"),
    ))


def _receiving(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("role") == "receiver").select(
        *GAME_KEYS,
        F.col("yards").alias("game_rec_yards"),
        F.col("tds").alias("game_rec_tds"),
        F.col("completions").alias("game_recs"),
        F.col("n").alias("game_targets"),
        F.col("epa").alias("avg_play_rec_epa"),
        F.col("epa2").alias("avg_play_rec_yac_epa"),
        F.col("fumbles_lost").alias("rec_fumbles_lost"))


def _rushing(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("role") == "rusher").select(
        *GAME_KEYS,
        F.col("tds").alias("game_rush_tds"),
        F.col("yards").alias("game_rush_yards"),
        F.col("n").alias("game_rush_attempts"),
        F.col("epa").alias("avg_play_rush_epa"),
        F.col("fumbles_lost").alias("rush_fumbles_lost"))


def _passing(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("role") == "passer").select(
        *GAME_KEYS,
        F.col("yards").alias("game_pass_yards"),
        F.col("tds").alias("game_pass_tds"),
        F.col("n").alias("game_pass_attempts"),
        F.col("completions").alias("game_pass_completions"),
        F.col("ints").alias("game_ints"),
        F.col("epa").alias("avg_pass_play_epa"),
        F.col("epa2").alias("avg_air_epa"),
        F.col("cpoe").alias("avg_cpoe"),
        F.col("fumbles_lost").alias("pass_fumbles_lost"))


def player_receiving_games(plays: DataFrame) -> DataFrame:
    """Receiving line per receiver and regular-season game.

    Groups by game, receiver id and name, team, season and week; a name spelled
    two ways in a game gives two rows. Touchdowns count ``td_player_id``
    whoever scored; targets count rows.
    """
    return _receiving(role_game_lines(plays, ["receiver"]))


def player_rushing_games(plays: DataFrame) -> DataFrame:
    """Rushing line per rusher and regular-season game."""
    return _rushing(role_game_lines(plays, ["rusher"]))


def player_passing_games(plays: DataFrame) -> DataFrame:
    """Passing line per passer and regular-season game."""
    return _passing(role_game_lines(plays, ["passer"]))


LINE_FIELDS = ["role", "player_name", "team", "season", "week", "yards", "plays_with_yards",
               "tds", "n", "completions", "ints", "epa", "epa2", "cpoe", "fumbles_lost"]


def player_line_groups(plays: DataFrame, roles: list[str]) -> DataFrame:
    """One row per (game_id, player_id) with the list of that player's role lines.

    A list holds one entry per role and spelling/team variant of the player in
    the game, so it stays a handful of entries however large the data grows.
    """
    lines = role_game_lines(plays, roles)
    return lines.groupBy("game_id", "player_id").agg(
        F.collect_list(F.struct(*[F.col(c) for c in LINE_FIELDS])).alias("lines"))


def _role(name: str):
    return F.filter("lines", lambda x: x["role"] == name)


def _or_null(arr: F.Column, null: F.Column) -> F.Column:
    return F.when(F.size(arr) > 0, arr).otherwise(F.array(null))


def _full_match_rows(groups: DataFrame, with_passing: bool) -> DataFrame:
    """Rows of (rushing FULL JOIN receiving) [FULL JOIN passing on the rushing keys].

    Within one (game, player) the joins reduce to: with a rushing line, every
    rushing line pairs with every receiving line (or none) and every passing
    line (or none); without one, receiving and passing lines stand alone.
    """
    elem = groups.schema["lines"].dataType.elementType
    null = F.lit(None).cast(elem)
    u, c, s = _role("rusher"), _role("receiver"), _role("passer")
    if not with_passing:
        s = F.array().cast(groups.schema["lines"].dataType)
    cn, sn = _or_null(c, null), _or_null(s, null)
    with_u = F.flatten(F.transform(u, lambda a: F.flatten(F.transform(cn, lambda b: F.transform(
        sn, lambda d: F.struct(a.alias("u"), b.alias("c"), d.alias("s")))))))
    without_u = F.concat(
        F.transform(c, lambda b: F.struct(null.alias("u"), b.alias("c"), null.alias("s"))),
        F.transform(s, lambda d: F.struct(null.alias("u"), null.alias("c"), d.alias("s"))))
    combos = F.when(F.size(u) > 0, with_u).otherwise(without_u)
    return groups.select("game_id", "player_id", F.explode(combos).alias("m"))


def _identity(order: list[str]) -> list[F.Column]:
    out = []
    for k in IDENTITY:
        if k in ("game_id", "player_id"):
            out.append(F.col(k))
        else:
            out.append(F.coalesce(*[F.col(f"m.{side}.{k}") for side in order]).alias(k))
    return out


def _measures(side: str, mapping: dict[str, str]) -> list[F.Column]:
    return [F.col(f"m.{side}.{src}").alias(dst) for dst, src in mapping.items()]


RUSH_FROM_LINE = {"game_rush_tds": "tds", "game_rush_yards": "yards", "game_rush_attempts": "n",
                  "avg_play_rush_epa": "epa", "rush_fumbles_lost": "fumbles_lost"}
REC_FROM_LINE = {"game_rec_yards": "yards", "game_rec_tds": "tds", "game_recs": "completions",
                 "game_targets": "n", "avg_play_rec_epa": "epa", "avg_play_rec_yac_epa": "epa2",
                 "rec_fumbles_lost": "fumbles_lost"}
PASS_FROM_LINE = {"game_pass_yards": "yards", "game_pass_tds": "tds", "game_pass_attempts": "n",
                  "game_pass_completions": "completions", "avg_pass_play_epa": "epa",
                  "avg_air_epa": "epa2", "avg_cpoe": "cpoe", "game_ints": "ints",
                  "pass_fumbles_lost": "fumbles_lost"}


def combined_player_lines(plays: DataFrame) -> DataFrame:
    """Rushing, receiving and passing lines joined as the fact table defines them.

    Rushing and receiving are fully outer-joined on game and player id;
    passing is then fully outer-joined on the *rushing* side's game and player
    id only, so a player who passes and is targeted but never rushes keeps two
    rows. Identity takes the first non-NULL of rushing, passing, receiving.
    All three lines come from one scan and the joins happen inside one
    grouping by (game_id, player_id), with no join shuffles.
    """
    rows = _full_match_rows(player_line_groups(plays, ["rusher", "receiver", "passer"]), True)
    return rows.select(*_identity(["u", "s", "c"]), *_measures("u", RUSH_FROM_LINE),
                       *_measures("c", REC_FROM_LINE), *_measures("s", PASS_FROM_LINE))


def scrimmage_yards(plays: DataFrame) -> DataFrame:
    """Rushing line, receiving yards and total scrimmage yards per player and game.

    Rushing and receiving lines are fully outer-joined on game and player id;
    identity comes from the rushing side, else the receiving side.
    ``total_yards`` is NULL unless the player has both. Sorted by rush
    attempts ascending, NULL first.
    """
    rows = _full_match_rows(player_line_groups(plays, ["rusher", "receiver"]), False)
    ident = [F.coalesce(F.col("m.u.player_name"), F.col("m.c.player_name")).alias("player_name"),
             F.col("player_id"), F.col("game_id"),
             F.coalesce(F.col("m.u.team"), F.col("m.c.team")).alias("team"),
             F.coalesce(F.col("m.u.season"), F.col("m.c.season")).alias("season")]
    rush = {k: v for k, v in RUSH_FROM_LINE.items() if k != "rush_fumbles_lost"}
    return (rows.select(*ident, *_measures("u", rush),
                        F.col("m.c.yards").alias("game_rec_yards"),
                        (F.col("m.u.yards") + F.col("m.c.yards")).alias("total_yards"))
            .orderBy(F.asc_nulls_first("game_rush_attempts")))


def role_yardage_counts(plays: DataFrame, roles: list[str] | None = None) -> DataFrame:
    """Per role, player and game (grouped without week): plays carrying a yardage
    value and the yards. ``roles`` defaults to all three."""
    chosen = roles or ["receiver", "rusher", "passer"]
    keys = ["game_id", "player_id", "player_name", "team", "season"]
    return role_game_lines(plays, chosen, group_keys=keys).select(
        "role", *keys, "plays_with_yards", "yards")


RUSH_MEASURES = ["game_rush_tds", "game_rush_yards", "game_rush_attempts", "avg_play_rush_epa",
                 "rush_fumbles_lost"]
REC_MEASURES = ["game_rec_yards", "game_rec_tds", "game_recs", "game_targets", "avg_play_rec_epa",
                "avg_play_rec_yac_epa", "rec_fumbles_lost"]
PASS_MEASURES = ["game_pass_yards", "game_pass_tds", "game_pass_attempts", "game_pass_completions",
                 "avg_pass_play_epa", "avg_air_epa", "avg_cpoe", "game_ints", "pass_fumbles_lost"]
IDENTITY = ["player_name", "player_id", "game_id", "team", "season", "week"]

KPI_COLUMNS = (["fantasy_points_ppr"] + IDENTITY + RUSH_MEASURES + REC_MEASURES + PASS_MEASURES
               + ["position", "opp_team", "rec_target_share", "rush_attempt_share"])


def player_game_kpis(plays: DataFrame, rosters: DataFrame, team_games: DataFrame) -> DataFrame:
    """The player fact table: one row per player and regular-season game.

    ``team_games`` is the team game table (see ``teams.team_game_stats``).
    Adds the roster position (every roster row of that player id and season
    gives a row, so a player listed twice is doubled), the opponent and the
    target and rush-attempt shares from the team row of the same game and team,
    and the PPR score. Shares are NULL when an operand is NULL or the divisor 0.
    """
    players = combined_player_lines(plays)
    roster = rosters.select(F.col("gsis_id").alias("r_gsis_id"),
                            F.col("season").alias("r_season"), "position")
    with_pos = players.join(roster, (F.col("player_id") == F.col("r_gsis_id"))
                            & (F.col("season") == F.col("r_season")), "left")
    ctx = team_games.select(F.col("game_id").alias("t_game_id"), F.col("team").alias("t_team"),
                            "opp_team", "team_pass_attempts", "team_rush_attempts")
    joined = with_pos.join(ctx, (F.col("game_id") == F.col("t_game_id"))
                           & (F.col("team") == F.col("t_team")), "left")
    return joined.select(
        fantasy_points_ppr().alias("fantasy_points_ppr"),
        *IDENTITY, *RUSH_MEASURES, *REC_MEASURES, *PASS_MEASURES,
        "position", "opp_team",
        ratio("game_targets", "team_pass_attempts").alias("rec_target_share"),
        ratio("game_rush_attempts", "team_rush_attempts").alias("rush_attempt_share"))


RED_ZONE_YARDS = 20.0


def red_zone_usage(plays: DataFrame, line: float = RED_ZONE_YARDS) -> DataFrame:
    """Per player and regular-season game: targets, carries and pass attempts on
    plays starting within ``line`` yards of the opponent's goal, and the
    touchdowns the player scored on them as receiver or rusher.

    Same one-pass role expansion as the game lines; grouped by game, player id
    and name, team, season and week.
    """
    near = plays.where(nan_to_null("yardline_100") <= line)
    credited = role_plays(near, ["receiver", "rusher", "passer"])
    role = F.col("role")
    scored = (role != "passer") & (F.col("td_player_id") == F.col("player_id"))
    return credited.groupBy(*GAME_KEYS).agg(
        F.count(F.when(role == "receiver", 1)).alias("rz_targets"),
        F.count(F.when(role == "rusher", 1)).alias("rz_carries"),
        F.count(F.when(role == "passer", 1)).alias("rz_pass_attempts"),
        F.count(F.when(scored, 1)).alias("rz_touchdowns"))
