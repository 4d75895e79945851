"""Refresh laws: any split of the input into batches, late or repeated, gives the batch result."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rollwise.operators import activity, epidemic, retention
from rollwise.operators.tables import null_safe_join
from rollwise.plans import epidemic as epidemic_plans
from rollwise.plans import maintained
from rollwise.sources import tables
from rollwise.streaming.maintained import MaintainedTable
from rollwise.streaming.refresh import last_load, refresh_loaded_until
from tests.builders import frame, play_rows, wager_rows
from tests.conftest import data_dir


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def load_marks(source, count):
    """Whole hours that split the loads into similar parts, and the newest load."""
    hours = source.select(F.date_trunc("hour", "loaded_at").cast("timestamp_ntz").alias("h")).orderBy("h").collect()
    return [str(hours[len(hours) * part // count][0]) for part in range(1, count)] + [last_load(source)]


def loaded_until(rows, mark):
    return rows.where(F.col("loaded_at") <= F.lit(mark).cast("timestamp_ntz"))


def test_late_play_withdraws_old_first_play(spark, scratch_dir):
    table = maintained.retention_table(spark, os.path.join(scratch_dir, "ret"))
    first = [r for r in play_rows() if r["gp_id"] == 1]
    table.refresh(frame(spark, "game_sessions", first), "b0")
    late = dict(first[0], aggregated_at=dt.datetime(2023, 12, 31), loaded_at=dt.datetime(2024, 2, 1))
    out = table.refresh(frame(spark, "game_sessions", [late]), "b1").collect()
    assert len(out) == 1
    row = out[0]
    assert row["aggregated_at"] == dt.datetime(2023, 12, 31)
    flags = [n for n in retention.RETENTION_OFFSETS if row[retention.flag_name(n)]]
    assert flags == [1, 2]


def test_late_wager_relabels_later_months(spark, scratch_dir):
    table = maintained.activity_table(spark, os.path.join(scratch_dir, "act"))
    p4 = [r for r in wager_rows() if r["gp_id"] == 4]
    table.refresh(frame(spark, "wager_stats", p4), "b0")
    late = dict(p4[0], aggregated_at=dt.datetime(2023, 2, 15, 12))
    out = table.refresh(frame(spark, "wager_stats", [late]), "b1").orderBy("aggregated_at").collect()
    assert [r["user_classification"] for r in out] == [
        activity.NEW_USER, activity.NEW_USER, activity.NEW_RETURNED,
        activity.EXISTING_RETURNED, activity.EXISTING_RETURNED]


def test_batches_and_replays_equal_batch_result(spark, scratch_dir):
    plays = frame(spark, "game_sessions", play_rows())
    expected = rows_of(retention.new_user_retention(plays))
    table = maintained.retention_table(spark, os.path.join(scratch_dir, "ret"))
    parts = plays.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts):
        table.refresh(part, f"p{i}")
    table.refresh(parts[1], "p1")
    assert rows_of(table.table()) == expected


def test_loaded_time_refreshes_equal_batch_result(spark, scratch_dir):
    folder = data_dir("sf0.001")
    wagers = tables.wager_stats(spark, folder)
    table = maintained.activity_table(spark, os.path.join(scratch_dir, "act"))
    marks = load_marks(wagers, 3)
    assert len(marks) == 3 and marks == sorted(marks)
    for mark in marks:
        refresh_loaded_until(table, wagers, mark)
        assert rows_of(table.table()) == rows_of(activity.user_activity(loaded_until(wagers, mark)))
    refresh_loaded_until(table, wagers, marks[-1])
    assert rows_of(table.table()) == rows_of(activity.user_activity(wagers))


def test_each_loaded_time_refresh_equals_retention_of_rows_loaded_so_far(spark, scratch_dir):
    folder = data_dir("sf0.001")
    plays = tables.game_sessions(spark, folder)
    table = maintained.retention_table(spark, os.path.join(scratch_dir, "ret"))
    marks = load_marks(plays, 3)
    for mark in marks:
        refresh_loaded_until(table, plays, mark)
        assert rows_of(table.table()) == rows_of(retention.new_user_retention(loaded_until(plays, mark)))
    assert table.watermark() == marks[-1]
    refresh_loaded_until(table, plays, marks[-1])
    assert rows_of(table.table()) == rows_of(retention.new_user_retention(plays))


def test_defining_a_table_writes_nothing(spark, scratch_dir):
    root = os.path.join(scratch_dir, "lazy")
    MaintainedTable(spark, "lazy_table", retention.new_user_retention, ["gp_id"], root)
    assert not os.path.exists(root)


def test_stream_survives_restart_and_matches_batch(spark, scratch_dir):
    folder = data_dir("sf0.001")
    wagers = tables.wager_stats(spark, folder)
    source = os.path.join(scratch_dir, "source")
    marks = load_marks(wagers, 4)
    lows = [None, *marks[:-1]]

    def write_part(i):
        cond = F.col("loaded_at") <= F.lit(marks[i]).cast("timestamp_ntz")
        if lows[i]:
            cond = cond & (F.col("loaded_at") > F.lit(lows[i]).cast("timestamp_ntz"))
        wagers.where(cond).coalesce(1).write.parquet(os.path.join(source, "wager_stats.parquet", f"part{i}"))

    table = maintained.daily_rollup_table(spark, os.path.join(scratch_dir, "daily"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    nested = os.path.join(source, "wager_stats.parquet")
    for i in range(2):
        write_part(i)
    stream = spark.readStream.schema(tables.WAGER_STATS).option("recursiveFileLookup", "true").parquet(nested)
    table.keep_fresh(stream, checkpoint, trigger={"availableNow": True}).awaitTermination()
    for i in range(2, 4):
        write_part(i)
    stream = spark.readStream.schema(tables.WAGER_STATS).option("recursiveFileLookup", "true").parquet(nested)
    table.keep_fresh(stream, checkpoint, trigger={"availableNow": True}).awaitTermination()
    assert rows_of(table.table()) == rows_of(activity.daily_rollup(wagers))


def test_rows_of_a_failed_refresh_count_once(spark, scratch_dir, monkeypatch):
    wagers = frame(spark, "wager_stats", wager_rows())
    root = os.path.join(scratch_dir, "act")
    rows = [r for r in wager_rows() if r["gp_id"] in (1, 4)]
    maintained.activity_table(spark, root).refresh(frame(spark, "wager_stats", rows[:1]), "b0")
    failing = maintained.activity_table(spark, root)
    monkeypatch.setattr(failing, "_commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing.refresh(frame(spark, "wager_stats", rows[1:2]), "b1")
    out = maintained.activity_table(spark, root).refresh(frame(spark, "wager_stats", rows[1:]), "b2")
    assert rows_of(out) == rows_of(activity.user_activity(wagers.where("gp_id in (1, 4)")))


def test_stream_job_goes_on_from_its_root_and_other_sessions_read_the_table(spark, scratch_dir):
    folder, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "daily")
    wagers = frame(spark, "wager_stats", wager_rows())
    wagers.coalesce(1).write.parquet(f"{folder}/wager_stats.parquet")
    assert rows_of(maintained.daily_rollup_stream(spark, folder, root)) == rows_of(activity.daily_rollup(wagers))
    wagers.coalesce(1).write.mode("append").parquet(f"{folder}/wager_stats.parquet")
    maintained.daily_rollup_stream(spark, folder, root)
    expected = rows_of(activity.daily_rollup(wagers.union(wagers)))
    assert rows_of(spark.newSession().table(maintained.DAILY_ROLLUP_TABLE)) == expected


def test_case_reports_that_arrive_later_reach_views_and_the_vaccination_stream(spark, scratch_dir):
    folder, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "vaccinations")
    source = data_dir("sf0.001")
    cases, doses = tables.case_reports(spark, source), tables.vaccination_reports(spark, source)

    def add(rows, name):
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    early = F.col("date") < F.lit("2021-03-01").cast("timestamp_ntz")
    add(cases.where(early), "case_reports")
    add(doses.where("location < 'M'"), "vaccination_reports")
    epidemic_plans.global_daily_view(spark, folder)
    epidemic_plans.vaccination_view(spark, folder)
    maintained.running_vaccinations_stream(spark, folder, root)
    add(cases.where(~early), "case_reports")
    add(doses.where("location >= 'M'"), "vaccination_reports")
    expected = rows_of(epidemic.running_vaccinations(cases, doses))
    assert rows_of(maintained.running_vaccinations_stream(spark, folder, root)) == expected
    assert rows_of(spark.table(epidemic_plans.VACCINATION_VIEW)) == expected
    assert rows_of(spark.table(epidemic_plans.GLOBAL_DAILY_VIEW)) == rows_of(epidemic.global_daily_totals(cases))


def test_a_corrected_batch_replaces_its_old_rows(spark, scratch_dir):
    rows = {r["gp_id"]: r for r in wager_rows()}
    for number, make in enumerate((maintained.activity_table, maintained.daily_rollup_table)):
        table = make(spark, os.path.join(scratch_dir, f"t{number}"))
        table.refresh(frame(spark, "wager_stats", [rows[1], rows[2]]), "b1")
        table.refresh(frame(spark, "wager_stats", [rows[1], rows[3]]), "b2")
        out = table.refresh(frame(spark, "wager_stats", [rows[4]]), "b1")
        left = frame(spark, "wager_stats", [rows[1], rows[3], rows[4]])
        assert rows_of(out) == rows_of(table.state.result(activity.daily_rollup(left)))
        assert table.manifest().source_rows == 3
        assert rows_of(make(spark, table.root).read()) == rows_of(out)


def test_a_refresh_picks_the_rows_of_its_keys_once(spark, scratch_dir):
    given = []

    def definition(rows):
        given.append((rows, rows.storageLevel.useDisk, rows.storageLevel.useMemory))
        counts = rows.groupBy("id").agg(F.count("*").alias("copies"))
        return null_safe_join(rows.distinct(), counts, ["id"])

    def batch(*rows):
        return spark.createDataFrame(rows, "id long, value string")

    table = MaintainedTable(spark, "copies_by_id", definition, ["id"], os.path.join(scratch_dir, "copies"), buckets=2)
    table.refresh(batch((1, "a"), (None, "n"), (2, None)), "b0")
    found = table.refresh(batch((1, "a"), (None, "n"), (None, None)), "b1")
    assert rows_of(found) == sorted([(1, "a", 2), (2, None, 1), (None, "n", 3), (None, None, 3)], key=repr)
    assert rows_of(table.refresh(batch((3, "c"), (1, "b")), "b1")) == sorted([(1, "a", 2), (1, "b", 2), (2, None, 1), (3, "c", 1), (None, "n", 1)], key=repr)
    assert rows_of(table.refresh(batch(), "b2")) == rows_of(table.refresh(batch(), "b2")) == rows_of(table.table())
    # The first load reads stored files; later ones keep what they picked on disk until the result is written.
    assert [(disk, memory) for _, disk, memory in given] == [(False, False)] + [(True, False)] * 4
    assert not any(rows.storageLevel.useDisk for rows, _, _ in given)


def test_state_holds_only_what_can_still_matter(spark, scratch_dir):
    first = [r for r in play_rows() if r["gp_id"] == 1]
    table = maintained.retention_table(spark, os.path.join(scratch_dir, "ret"))
    table.refresh(frame(spark, "game_sessions", first), "b0")
    for month in range(3, 13):  # months of play that no first play can reach
        rows = [dict(first[0], aggregated_at=dt.datetime(2024, month, day)) for day in range(1, 29)]
        table.refresh(frame(spark, "game_sessions", rows), f"m{month}")
    versions = table.manifest().versions
    state = table._stored("state", versions, retention.plays_that_matter(frame(spark, "game_sessions", [])).schema)
    assert state.count() == len(first)
    assert rows_of(table.read()) == rows_of(retention.new_user_retention(frame(spark, "game_sessions", first)))


def add_files(spark, folder, name, rows):
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def player_tables_match(spark, folder, report):
    plays, wagers = tables.game_sessions(spark, folder), tables.wager_stats(spark, folder)
    expected = {maintained.RETENTION_TABLE: (plays, retention.new_user_retention(plays)),
                maintained.ACTIVITY_TABLE: (wagers, activity.user_activity(wagers))}
    for row in report.collect():
        source, rows = expected.pop(row.table_name)
        assert rows_of(spark.newSession().table(row.table_name)) == rows_of(rows)
        assert (row.source_rows, row.stored_rows) == (source.count(), rows.count())
        assert row.loaded_through == source.agg(F.max("loaded_at")).first()[0]
    assert not expected


def test_catch_up_takes_in_new_files_whatever_time_they_carry(spark, scratch_dir, monkeypatch):
    folder, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "tables")
    plays, wagers = (tables.read_table(spark, data_dir("odd"), name) for name in ("game_sessions", "wager_stats"))
    # The newest loads come first, so later files carry older times.
    late = F.col("loaded_at") < F.lit("2023-09-01").cast("timestamp_ntz")
    add_files(spark, folder, "game_sessions", plays.where(~late))
    add_files(spark, folder, "wager_stats", wagers.where(~late))
    player_tables_match(spark, folder, maintained.player_tables_catch_up(spark, folder, root))
    add_files(spark, folder, "game_sessions", plays.where(late))
    add_files(spark, folder, "wager_stats", wagers.where(late))
    with monkeypatch.context() as broken:
        broken.setattr(activity, "label_daily", lambda rows: 1 / 0)  # the run fails midway, with one table done
        with pytest.raises(ZeroDivisionError):
            maintained.player_tables_catch_up(spark, folder, root)
    assert spark.table(maintained.ACTIVITY_TABLE).count() == activity.user_activity(wagers.where(~late)).count()
    player_tables_match(spark, folder, maintained.player_tables_catch_up(spark, folder, root))
    before = {path for path, _, names in os.walk(root) for _ in names}
    player_tables_match(spark, folder, maintained.player_tables_catch_up(spark, folder, root))
    assert {path for path, _, names in os.walk(root) for _ in names} == before
    plays.where("gp_id % 2 = 0").coalesce(1).write.mode("overwrite").parquet(f"{folder}/game_sessions.parquet")
    player_tables_match(spark, folder, maintained.player_tables_catch_up(spark, folder, root))


def test_catch_up_of_empty_sources(spark, scratch_dir):
    report = maintained.player_tables_catch_up(spark, scratch_dir, os.path.join(scratch_dir, "tables"))
    assert [tuple(row)[1:] for row in report.collect()] == [(0, None, 0)] * 2
