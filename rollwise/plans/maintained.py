"""Maintained-table jobs: stored results kept fresh by batch, incremental or stream refresh.

Each job stores its table under ``root`` and publishes it under the table's name in the
catalog. Run again with the same root, the incremental and stream jobs take in only what is
new; without a root, a job starts a table in a fresh folder of the warehouse. The refresh machinery is in
``rollwise.streaming``; here each table is given its definition and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.columns import day_start
from rollwise.operators import activity, cleaning, epidemic, losses, retention
from rollwise.session import apply_recommended_conf, new_run_dir
from rollwise.sources import tables
from rollwise.streaming.closes import close_months
from rollwise.streaming.maintained import KeyState, MaintainedTable
from rollwise.streaming.refresh import last_load, refresh_loaded_until, take_in_new_files

RETENTION_TABLE = "new_user_retention"
ACTIVITY_TABLE = "user_activity_daily"
DAILY_ROLLUP_TABLE = "wager_daily_rollup"
VACCINATION_TABLE = "running_vaccinations"
CLEAN_SALES_TABLE = "parcel_sales_clean"
CLOSED_MONTHS = "monthly_revenue_closed"
LOSS_ALERTS = "loss_limit_alerts"


def retention_table(spark: SparkSession, root: str | None = None, **options) -> MaintainedTable:
    """Retention of new players, keyed by (player, game): only the plays of the first weeks are kept of each."""
    state = KeyState(retention.plays_that_matter, retention.plays_that_matter, retention.new_user_retention)
    return MaintainedTable(spark, RETENTION_TABLE, state, ["gp_id", "game_type"], root or new_run_dir(spark, RETENTION_TABLE), **options)


def activity_table(spark: SparkSession, root: str | None = None, since: str = activity.DEFAULT_SINCE,
                   **options) -> MaintainedTable:
    """Daily player totals with lifecycle labels, keyed by player, whose daily totals are kept in place of wagers."""
    state = KeyState(lambda rows: activity.daily_rollup(rows, since), activity.add_up_days, activity.label_daily)
    return MaintainedTable(spark, ACTIVITY_TABLE, state, ["gp_id"], root or new_run_dir(spark, ACTIVITY_TABLE), **options)


def daily_rollup_table(spark: SparkSession, root: str | None = None, since: str = activity.DEFAULT_SINCE
                       ) -> MaintainedTable:
    """Daily wager totals keyed by (player, day): a late row only re-adds its own day."""
    state = KeyState(lambda rows: activity.daily_rollup(rows, since), activity.add_up_days, lambda rows: rows)
    return MaintainedTable(spark, DAILY_ROLLUP_TABLE, state,
                           {"gp_id": F.col("gp_id"), "aggregated_at": day_start("aggregated_at")},
                           root or new_run_dir(spark, DAILY_ROLLUP_TABLE))


def vaccination_table(spark: SparkSession, folder: str, root: str | None = None) -> MaintainedTable:
    """Running vaccination totals keyed by location, joined to the case reports as each refresh finds them."""
    return MaintainedTable(spark, VACCINATION_TABLE,
                           lambda rows: epidemic.running_vaccinations(tables.case_reports(spark, folder), rows, sort=False),
                           ["location"], root or new_run_dir(spark, VACCINATION_TABLE), recompute_all=True)


def clean_sales_table(spark: SparkSession, root: str | None = None) -> MaintainedTable:
    """Cleaned sales keyed by parcel: filling and deduplication never cross parcels."""
    return MaintainedTable(spark, CLEAN_SALES_TABLE, cleaning.clean_sales, ["ParcelID"],
                           root or new_run_dir(spark, CLEAN_SALES_TABLE))


def new_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Define the retention table (loads nothing), run its first refresh, return the published table."""
    apply_recommended_conf(spark)
    table = retention_table(spark)
    return table.refresh_full(tables.game_sessions(spark, folder))


def user_activity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Define the daily activity table, run its first refresh, return it sorted by day."""
    apply_recommended_conf(spark)
    table = activity_table(spark)
    return table.refresh_full(tables.wager_stats(spark, folder)).orderBy("aggregated_at", "gp_id", "game_type")


def _catch_up(table: MaintainedTable, source: DataFrame, until: str | None) -> DataFrame:
    until = until or last_load(source)
    return refresh_loaded_until(table, source, until) if until else table.refresh_full(source)


def retention_incremental_refresh(spark: SparkSession, folder: str, root: str | None = None,
                                  until: str | None = None) -> DataFrame:
    """Bring the retention table up to the newest load, or to the loaded time ``until``.

    Only plays loaded since the last refresh of the table stored at ``root`` are taken in.
    """
    apply_recommended_conf(spark)
    return _catch_up(retention_table(spark, root), tables.game_sessions(spark, folder), until)


def activity_incremental_refresh(spark: SparkSession, folder: str, root: str | None = None,
                                 until: str | None = None) -> DataFrame:
    """Bring the daily activity table up to the newest load, or to the loaded time ``until``."""
    apply_recommended_conf(spark)
    return _catch_up(activity_table(spark, root), tables.wager_stats(spark, folder), until)


def player_tables_catch_up(spark: SparkSession, folder: str, root: str | None = None, buckets: int = 16) -> DataFrame:
    """Hourly job: bring the retention and the activity table stored at ``root`` up to date, and report their state.

    A run takes in the source files that came since the last successful one, so rows that arrive late or
    twice count as they do in a full run. Each table is published on its own when it's done; if a
    run fails, the next one goes on from there. Returns each table's source rows, latest loaded time and stored rows.
    """
    apply_recommended_conf(spark)
    root = (root or new_run_dir(spark, "player_tables")).rstrip("/")
    jobs = [(retention_table, RETENTION_TABLE, "game_sessions"), (activity_table, ACTIVITY_TABLE, "wager_stats")]
    reports = []
    for make, name, source in jobs:
        table = make(spark, f"{root}/{name}", buckets=buckets, keep_batches=False)
        take_in_new_files(table, folder, source)
        reports.append((name, table.manifest().source_rows, table.watermark(), table.publish().count()))
    return (spark.createDataFrame(reports, "table_name string, source_rows long, loaded_through string, stored_rows long")
            .withColumn("loaded_through", F.col("loaded_through").cast("timestamp_ntz")))


def _consume(table: MaintainedTable, stream: DataFrame) -> DataFrame:
    # The stream's position is kept beside the table, so a later run on the same root goes on from there.
    query = table.keep_fresh(stream, f"{table.root}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return table.table()


def retention_stream_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the retention table current from game_sessions read as a file stream."""
    apply_recommended_conf(spark)
    return _consume(retention_table(spark, root), tables.read_stream(spark, folder, "game_sessions"))


def activity_stream_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the daily activity table current from wager_stats read as a file stream."""
    apply_recommended_conf(spark)
    return _consume(activity_table(spark, root), tables.read_stream(spark, folder, "wager_stats"))


def daily_rollup_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Maintain daily wager totals from the wager stream; late rows land in their own day."""
    apply_recommended_conf(spark)
    return _consume(daily_rollup_table(spark, root), tables.read_stream(spark, folder, "wager_stats"))


def running_vaccinations_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Maintain running vaccination totals from the vaccination report stream."""
    apply_recommended_conf(spark)
    return _consume(vaccination_table(spark, folder, root), tables.read_stream(spark, folder, "vaccination_reports"))


def monthly_revenue_close(spark: SparkSession, folder: str, root: str | None = None, close_day: int = 6) -> DataFrame:
    """Close the months whose time has come, and return revenue per month, brand and currency.

    Rows that arrive after their month's close are booked in the next open month, so closed figures never change.
    """
    apply_recommended_conf(spark)
    root = (root or new_run_dir(spark, CLOSED_MONTHS)).rstrip("/")
    return close_months(spark, tables.wager_stats(spark, folder), root, CLOSED_MONTHS, close_day)


def loss_alerts_table(spark: SparkSession, root: str | None = None, limit: int = 200, **options) -> MaintainedTable:
    """Loss alerts keyed by player. Repeated rows count once, so a player's different wagers are kept."""
    state = KeyState(losses.counted_wagers, lambda rows: rows.distinct(), lambda rows: losses.loss_alerts(rows, limit))
    return MaintainedTable(spark, LOSS_ALERTS, state, ["gp_id"], root or new_run_dir(spark, LOSS_ALERTS), **options)


def loss_limit_alerts(spark: SparkSession, folder: str, root: str | None = None, limit: int = 200) -> DataFrame:
    """Alerts for players who lose ``limit`` or more within 24 hours, kept current from the wager stream."""
    apply_recommended_conf(spark)
    return _consume(loss_alerts_table(spark, root, limit), tables.read_stream(spark, folder, "wager_stats"))


# Reference SQL over a table named wager_stats.

MONTHLY_REVENUE_CLOSE_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', t) AS month FROM (SELECT aggregated_at AS t FROM wager_stats
                                                                   UNION ALL SELECT loaded_at FROM wager_stats
                                                                   UNION ALL SELECT loaded_at - INTERVAL 5 DAY FROM wager_stats)),
booked AS (SELECT w.*, date_trunc('month', aggregated_at) AS own,
             (SELECT min(month) FROM months WHERE month >= date_trunc('month', aggregated_at)
                AND month + INTERVAL 1 MONTH + INTERVAL 5 DAY > loaded_at) AS month FROM wager_stats w)
SELECT CAST(month AS TIMESTAMP) AS month, brand_id, currency, coalesce(sum(bet) FILTER (own = month), 0) AS bet,
       coalesce(sum(ggr) FILTER (own = month), 0) AS ggr, coalesce(sum(bet) FILTER (own < month), 0) AS late_bet,
       coalesce(sum(ggr) FILTER (own < month), 0) AS late_ggr, count(*) FILTER (own < month) AS late_rows
FROM booked GROUP BY ALL"""

LOSS_LIMIT_ALERTS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM wager_stats WHERE gp_id IS NOT NULL AND ggr IS NOT NULL AND requested_exchange_rate IS NOT NULL),
sums AS (SELECT gp_id, aggregated_at AS t, sum(ggr * requested_exchange_rate) OVER (
           PARTITION BY gp_id ORDER BY aggregated_at RANGE BETWEEN INTERVAL '86399.999999' SECOND PRECEDING AND CURRENT ROW) AS loss FROM rows),
over_limit AS (SELECT DISTINCT gp_id, t, loss FROM sums WHERE loss >= 200)
SELECT gp_id, t AS alert_at, CAST(round(loss, 2) AS DECIMAL(38,2)) AS loss FROM over_limit
QUALIFY coalesce(t - lag(t) OVER (PARTITION BY gp_id ORDER BY t) >= INTERVAL 24 HOUR, true)"""
