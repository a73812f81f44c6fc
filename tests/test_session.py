"""Session helpers: shared work folder, fresh paths and package shipping."""

from __future__ import annotations

from huddle.session import checkpointed, fresh_path, ship_package, shared_dir


def test_fresh_paths_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = fresh_path(spark, "lake"), fresh_path(spark, "lake")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_checkpointed_frame_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    cut = checkpointed(df)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    assert "Aggregate" not in cut._jdf.queryExecution().optimizedPlan().toString()


def test_ship_package_runs_once(spark):
    ship_package(spark)
    assert spark.conf.get("spark.huddle.package.shipped") == "true"
    ship_package(spark)


def test_command_line_lists_every_job():
    from huddle.__main__ import available
    jobs = available()
    assert "player_game_kpis" in jobs and "refresh_season" in jobs
    assert len(jobs) >= 70


def test_command_line_run_writes_a_result(spark, small_dir, scratch):
    import os
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(scratch, "standings")
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-m", "huddle", "run", "season_standings",
                           "--data", small_dir, "--out", out], env=env, cwd=root,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).count() > 0
