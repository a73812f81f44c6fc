"""Corrected facts and players matched across id systems."""

from __future__ import annotations

from pyspark.sql import functions as F

from huddle.operators import quality
from huddle.operators.identities import LISTED, match_player_ids
from huddle.plans import storage_jobs
from huddle.sources.feeds import Feeds

from helpers import spark_rows


def test_corrections_change_the_stored_facts_once(spark, small_dir, scratch):
    lake = f"{scratch}/lake"
    changed = spark_rows(storage_jobs.apply_stat_corrections(spark, small_dir, lake))
    feeds = Feeds(spark, small_dir)
    merged = quality.merge_play_revisions(feeds.plays(), feeds.play_revisions())
    before, after = (storage_jobs.facts_from_plays(p, feeds.rosters()).toPandas()
                     for p in (quality.dedupe_plays(feeds.plays()), merged))
    stored = spark_rows(storage_jobs.read_player_facts(spark, lake))
    assert len(stored) == len(after)

    keys = ["player_id", "season", "week"]
    old, new = (f.groupby(keys)["fantasy_points_ppr"].sum().to_dict() for f in (before, after))
    expected = {k for k in old.keys() | new.keys()
                if k not in old or k not in new or abs(old[k] - new[k]) > 0.001}
    assert changed and {r[:3] for r in changed} == expected
    assert all(abs(r[5] - (new.get(r[:3], 0) - old.get(r[:3], 0))) < 1e-5 for r in changed)

    assert spark_rows(storage_jobs.apply_stat_corrections(spark, small_dir, lake)) == changed
    assert spark_rows(storage_jobs.read_player_facts(spark, lake)) == stored


def test_plays_that_share_a_mark_stay_apart(spark, small_dir, monkeypatch):
    feeds = Feeds(spark, small_dir)
    unique = lambda: [spark_rows(quality.dedupe_plays(feeds.plays())),
                      spark_rows(quality.merge_play_revisions(feeds.plays(), feeds.play_revisions()))]
    found = unique()
    monkeypatch.setattr(quality, "REPEAT_MARKS", 2)
    assert unique() == found and len(found[0]) == feeds.plays().select(*quality.PLAY_KEY).distinct().count()


def test_players_are_matched_through_chains_of_ids(spark):
    rows = [(2001, "A. One", "g1", "e1", None, "y1", None), (2002, "A. One", " ", "e1", "s1", None, "f1"),
            (2003, "Al One", None, "", "s1", "y1", None), (2003, "Al One", None, "", "s1", "y1", None),
            (2001, "B. Two", "e1", None, None, None, None), (2001, "No Ids", None, " ", None, "y1", None)]
    rosters = spark.createDataFrame(rows, "season long, full_name string, " + ", ".join(f"{c} string" for c in LISTED))
    found = {tuple(r["gsis_ids"]): r for r in match_player_ids(rosters).collect()}
    assert set(found) == {("g1",), ("e1",)}
    one = found["g1",]
    assert (one["espn_ids"], one["sportradar_ids"], one["yahoo_ids"]) == (["e1"], ["s1"], ["y1"])
    assert (one["full_names"], one["fantasy_data_ids"]) == (["A. One", "Al One"], ["f1"])
    assert (one["first_season"], one["last_season"], one["entries"], one["entries_without_id"]) == (2001, 2003, 4, 3)
    assert match_player_ids(rosters.where(F.lit(False))).count() == 0
