"""Feed hygiene: de-duplication, corrections, validation and audits.

Latest-version selection uses ``max`` over a struct whose first field is the
version time and whose remaining fields are the row's columns in table order.
Struct ordering compares field by field with NULL lowest, which is exactly
"latest wins, then the greater row wins". Being an ordinary aggregate, it is
computed partially on the map side, so exact repeats and superseded versions
collapse before the shuffle even when one key is very hot.

Such an aggregate sorts and moves whole rows. Most plays are delivered once, so
those are told first by a count over their keys' hashes, and stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.functions.expressions import moment, nan_to_null, position_unit, utc_midnight_or_null
from huddle.schemas import PLAY_OUTPUT_COLUMNS, PLAYS

PLAY_KEY = ["game_id", "play_id"]


def _latest(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]
            ) -> DataFrame:
    """Per key, the row greatest by ``order`` then by all ``columns`` in order."""
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(f"`{c}`").alias(c) for c in columns]
    return (df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_w"))
            .select(*[F.col(f"_w.`{c}`").alias(c) for c in columns]))


#: Hashes of repeated keys are cut to this range. Each is one bit, and 64 of them lie in one row, so that
#: every task can hold all of them.
REPEAT_MARKS = 1 << 29


def split_repeated(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose play comes once, rows that may share their play with others).

    A row whose mark equals that of a repeated play is among the second, too. The range of marks is wide, so
    that these stay few when plays grow.
    """
    mark = lambda key_hash: F.pmod(key_hash, F.lit(REPEAT_MARKS))
    group = lambda key_hash: F.shiftright(mark(key_hash), 6)
    place = lambda key_hash: F.pmod(mark(key_hash), F.lit(64)).cast("int")
    key_hash, one = F.xxhash64(*PLAY_KEY), F.lit(1).cast("long")
    repeated = rows.groupBy(key_hash.alias("_hash")).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    marks = F.broadcast(repeated.groupBy(group(F.col("_hash")).alias("_group")).agg(
        F.bit_or(F.call_function("shiftleft", one, place(F.col("_hash")))).alias("_marks")))
    marked = (group(key_hash) == F.col("_group")) & (F.getbit("_marks", place(key_hash)) == 1)
    return rows.join(marks, marked, "left_anti"), rows.join(marks, marked, "left_semi")


def _latest_plays(rows: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """``_latest`` per play, where only rows that may share their play with others are compared."""
    single, several = split_repeated(rows)
    return single.select(*[F.col(f"`{c}`") for c in columns]).unionAll(_latest(several, PLAY_KEY, order, columns))


def dedupe_plays(plays: DataFrame) -> DataFrame:
    """One row per (game_id, play_id): the latest delivered version, values as delivered."""
    return _latest_plays(plays, [F.col("loaded_at")], plays.columns)


def merge_play_revisions(plays: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the corrections feed into the plays.

    Per (game_id, play_id) the latest ``loaded_at`` wins; on a tie a revision
    beats a plays row, 'delete' beats other changes, then the greater row wins.
    A winning 'delete' removes the play. Returns every play column (no
    ``change_type``). Merging the same revisions again changes nothing.
    """
    base = plays.select(*[F.col(f"`{c}`") for c in plays.columns],
                        F.lit(None).cast("string").alias("change_type"),
                        F.lit(0).alias("_rev"))
    revs = revisions.select(*[F.col(f"`{c}`") for c in plays.columns],
                            F.col("change_type"), F.lit(1).alias("_rev"))
    both = base.unionByName(revs)
    order = [F.col("loaded_at"), F.col("_rev"),
             F.coalesce(F.col("change_type") == "delete", F.lit(False))]
    won = _latest_plays(both, order, plays.columns + ["change_type"])
    return (won.where(F.col("change_type").isNull() | (F.col("change_type") != "delete"))
            .drop("change_type"))


def apply_revisions(unique_plays: DataFrame, revisions: DataFrame) -> DataFrame:
    """``merge_play_revisions`` for plays already reduced to one row per key.

    Only plays that the revisions name are moved and compared; the rest pass through untouched.
    """
    return merge_play_revisions(unique_plays, revisions)


def play_output(df: DataFrame) -> DataFrame:
    return df.select([F.col(f"`{c}`") for c in PLAY_OUTPUT_COLUMNS])


FLAG_COLUMNS = ["pass", "rush", "special", "pass_attempt", "rush_attempt", "complete_pass",
                "incomplete_pass", "interception", "sack", "qb_hit", "fumble", "fumble_lost",
                "touchdown", "pass_touchdown", "rush_touchdown", "penalty", "first_down",
                "shotgun"]


def play_failures(plays: DataFrame) -> Column:
    """Array of the names of the checks a play row fails (empty when clean)."""
    doubles = [f.name for f in PLAYS.fields if f.dataType.typeName() == "double"
               and f.name in plays.columns]
    nan_any = F.lit(False)
    for c in doubles:
        nan_any = nan_any | F.coalesce(F.isnan(F.col(f"`{c}`")), F.lit(False))
    bad_flag = F.lit(False)
    for c in FLAG_COLUMNS:
        col = F.col(f"`{c}`")
        bad_flag = bad_flag | (col.isNotNull() & ~F.coalesce(col.isin(0.0, 1.0), F.lit(False)))
    pos, de = F.col("posteam"), F.col("defteam")
    bad_team = ((pos.isNotNull() & ~F.coalesce((pos == F.col("home_team"))
                                               | (pos == F.col("away_team")), F.lit(False)))
                | (de.isNotNull() & F.coalesce(de == pos, F.lit(False))))
    bad_type = ~F.coalesce(F.col("season_type").isin("REG", "POST"), F.lit(False))
    parsed = utc_midnight_or_null("game_date")
    checks = [
        ("missing_key", F.col("game_id").isNull() | F.col("play_id").isNull()),
        ("nan_value", nan_any),
        ("bad_flag", bad_flag),
        ("bad_team", bad_team),
        ("bad_season_type", bad_type),
        ("bad_date", parsed.isNull()),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def split_valid_plays(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, failing rows with a ``failed_checks`` array)."""
    tagged = plays.withColumn("failed_checks", play_failures(plays))
    clean = tagged.where(F.size("failed_checks") == 0).drop("failed_checks")
    failed = tagged.where(F.size("failed_checks") > 0)
    return clean, failed


def failure_report(failed: DataFrame) -> DataFrame:
    """One row per failing play row and failed check."""
    return failed.select("game_id", "play_id", "loaded_at",
                         F.explode("failed_checks").alias("check"))


def latest_injury_status(injuries: DataFrame) -> DataFrame:
    """Current report per (season, week, team, gsis_id): the latest modified wins."""
    keys = ["season", "week", "team", "gsis_id"]
    won = _latest(injuries.where(F.col("gsis_id").isNotNull()), keys,
                  [F.col("date_modified")], injuries.columns)
    return won.select(*keys, "full_name", "position", "report_status", "report_primary_injury",
                      "practice_status", "date_modified")


def injury_status_at_kickoff(injuries: DataFrame, plays: DataFrame) -> DataFrame:
    """The last report on each player before a game's first play, and whether its status changed later.

    Games whose plays tell no time are left out, and so are players first reported after kick-off. One
    grouping finds both the last report before kick-off and the last of all.
    """
    game = ["game_id", "season", "week"]
    games = (plays.groupBy(*game).agg(F.min(moment("time_of_day")).alias("kickoff"),
                                      F.array_union(F.collect_set("home_team"), F.collect_set("away_team")).alias("teams"))
             .where(F.col("kickoff").isNotNull()).select(*game, "kickoff", F.explode("teams").alias("team")))
    report = F.struct(F.col("date_modified").alias("reported_at"), F.struct(*injuries.columns).alias("row"))
    reports = injuries.where(F.col("gsis_id").isNotNull()).select("season", "week", "team", "gsis_id", report.alias("report"))
    known = F.when(F.col("report.reported_at") <= F.col("kickoff"), F.col("report"))
    return (reports.join(games, ["season", "week", "team"]).groupBy(*game, "team", "gsis_id", "kickoff")
            .agg(F.max(known).alias("known"), F.max("report").alias("last")).where(F.col("known").isNotNull())
            .select(*game, "team", "gsis_id", "kickoff", "known.row.report_status", "known.row.practice_status",
                    "known.reported_at",
                    (~F.col("known.row.report_status").eqNullSafe(F.col("last.row.report_status"))).alias("changed_later")))


def injury_counts_by_unit(injuries: DataFrame) -> DataFrame:
    """Players ruled out per season, week, team and unit (offence, defence, special teams)."""
    out = latest_injury_status(injuries).where(F.col("report_status") == "Out")
    return (out.withColumn("off_def", position_unit("position"))
            .groupBy("season", "week", "team", "off_def")
            .agg(F.count(F.lit(1)).alias("players_out")))


def player_directory(rosters: DataFrame) -> DataFrame:
    """One row per player id: identity from the latest season's roster row and career span."""
    known = rosters.where(F.col("gsis_id").isNotNull())
    latest = F.max(F.struct(*[F.col(c) for c in ["season"] + rosters.columns]))
    return (known.groupBy("gsis_id").agg(
        latest.alias("_w"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("season").alias("seasons"),
        F.count_distinct("team").alias("teams"))
        .select("gsis_id", F.col("_w.full_name").alias("full_name"),
                F.col("_w.position").alias("position"), F.col("_w.team").alias("team"),
                "first_season", "last_season", "seasons", "teams"))


def roster_duplicate_audit(rosters: DataFrame) -> DataFrame:
    """Players listed two or more times in one season's rosters, with their teams."""
    return (rosters.where(F.col("gsis_id").isNotNull())
            .groupBy("gsis_id", "season")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.array_sort(F.collect_set("team")).alias("teams"))
            .where(F.col("entries") >= 2))


def players_missing_from_roster(plays: DataFrame, rosters: DataFrame) -> DataFrame:
    """(season, player_id) named in regular-season plays with no roster row that season."""
    ids = F.array_distinct(F.filter(F.array("passer_player_id", "receiver_player_id",
                                            "rusher_player_id"), lambda x: x.isNotNull()))
    named = (plays.where(F.col("season_type") == "REG")
             .select("season", F.explode(ids).alias("player_id"))
             .groupBy("season", "player_id").agg(F.count(F.lit(1)).alias("plays")))
    listed = (rosters.where(F.col("gsis_id").isNotNull())
              .select(F.col("gsis_id").alias("player_id"), "season").distinct())
    return named.join(listed, ["season", "player_id"], "left_anti")


def reconcile_game_scores(schedules: DataFrame, plays: DataFrame) -> DataFrame:
    """Scheduled games whose published score disagrees with their plays, with the reason."""
    versions = (schedules.distinct().groupBy("game_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.first(nan_to_null("home_score")).alias("home_score"),
        F.first(nan_to_null("away_score")).alias("away_score")))
    reached = plays.groupBy(F.col("game_id").alias("p_game_id")).agg(
        F.max(nan_to_null("total_home_score")).alias("plays_home"),
        F.max(nan_to_null("total_away_score")).alias("plays_away"))
    j = versions.join(reached, F.col("game_id") == F.col("p_game_id"), "left")
    issue = (F.when(F.col("versions") >= 2, "duplicate_versions")
             .when(F.col("p_game_id").isNull(), "no_plays")
             .when(F.col("home_score").isNull() | F.col("away_score").isNull(), "no_score")
             .when(~F.col("home_score").eqNullSafe(F.col("plays_home"))
                   | ~F.col("away_score").eqNullSafe(F.col("plays_away")), "mismatch"))
    dup = F.col("versions") >= 2
    return (j.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("game_id",
                    F.when(~dup, F.col("home_score")).alias("home_score"),
                    F.when(~dup, F.col("away_score")).alias("away_score"),
                    "plays_home", "plays_away", "issue"))


LATE_HOURS = 48.0


def late_play_audit(plays: DataFrame, hours: float = LATE_HOURS) -> DataFrame:
    """Games with rows delivered more than ``hours`` after game day (midnight UTC).

    A row whose game_date is not a valid date cannot be judged late and is
    left out (``validate_plays`` reports it).
    """
    kickoff_day = utc_midnight_or_null("game_date")
    delay_h = (F.unix_micros("loaded_at") - F.unix_micros(kickoff_day)) / 3.6e9
    return (plays.select("game_id", "season", delay_h.alias("delay"))
            .where(F.col("delay") > hours)
            .groupBy("game_id").agg(F.max("season").alias("season"),
                                    F.count(F.lit(1)).alias("late_rows"),
                                    F.max("delay").alias("max_delay_hours")))
