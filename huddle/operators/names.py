"""Find players by names that are spelt wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(length: Column, number: Column, parts: int) -> tuple[Column, Column]:
    """Where a part of a text of ``length`` characters starts (from 0), and its length."""
    start = F.floor(length * number / parts).cast("int")
    return start, F.floor(length * (number + 1) / parts).cast("int") - start


def _own_parts(text: Column, edits: int) -> Column:
    """A text cut into one part more than there are edits, each with the text's length and its number."""
    def part(i: Column) -> Column:
        start, size = _part(F.length(text), i, edits + 1)
        return F.struct(F.length(text).alias("length"), i.alias("part"), F.substring(text, start + 1, size).alias("piece"))
    return F.transform(F.sequence(F.lit(0), F.lit(edits)), part)


def _possible_parts(text: Column, edits: int) -> Column:
    """All parts that a text within ``edits`` of this one can share with it, in the form of ``_own_parts``."""
    def parts(length: Column) -> Column:
        def part(i: Column) -> Column:
            start, size = _part(length, i, edits + 1)
            places = F.filter(F.transform(F.sequence(F.lit(-edits), F.lit(edits)), lambda by: start + by),
                              lambda at: (at >= 0) & (at + size <= F.length(text)))
            return F.transform(places, lambda at: F.struct(
                length.alias("length"), i.alias("part"), F.substring(text, at + 1, size).alias("piece")))
        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(edits)), part))
    lengths = F.sequence(F.greatest(F.length(text) - edits, F.lit(0)), F.length(text) + edits)
    return F.array_distinct(F.flatten(F.transform(lengths, parts)))


def match_misspelt_names(listed: DataFrame, rosters: DataFrame, edits: int = 2) -> DataFrame:
    """For each ``listed_name`` the rosters' full names with the fewest edits, and their player ids.

    An edit adds, drops or replaces one character; case doesn't matter. Names that need more than
    ``edits`` don't match, and all that tie do. Of a name cut into ``edits`` + 1 parts, one part stays
    whole within so many edits, near its old place. So only names that share such a part are compared.
    Names take little space but many comparisons, so both they and their parts are dealt to a fixed number of tasks.
    """
    tasks = int(rosters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = rosters.where(F.col("full_name").isNotNull()).groupBy("full_name").agg(
        F.array_sort(F.collect_set("gsis_id")).alias("player_ids"))
    wanted = listed.where(F.col("listed_name").isNotNull()).select("listed_name").repartition(tasks, "listed_name").distinct()
    parts = known.select("full_name", F.explode(_own_parts(F.lower("full_name"), edits)).alias("shared"))
    asked = wanted.select("listed_name", F.explode(_possible_parts(F.lower("listed_name"), edits)).alias("shared"))
    pairs = asked.repartition(tasks, "shared").join(parts.repartition(tasks, "shared"), "shared")
    needed = F.levenshtein(F.lower("listed_name"), F.lower("full_name"), edits)  # -1 if there are more
    near = pairs.select("listed_name", "full_name", needed.alias("edits")).where(F.col("edits") >= 0).distinct()
    best = near.groupBy("listed_name").agg(F.min(F.struct("edits")).alias("least"), F.collect_list(
        F.struct("edits", "full_name")).alias("found"))
    ties = F.filter("found", lambda f: f["edits"] == F.col("least.edits"))
    return (best.select("listed_name", F.inline(ties)).join(known, "full_name")
            .select("listed_name", "full_name", "edits", "player_ids"))
