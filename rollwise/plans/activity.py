"""Wagering activity jobs: each reads ``wager_stats`` from a folder.

The lifecycle jobs all start from the daily rollup since the cutoff (2023-01-01 by
default), so activity before the cutoff never makes a player "existing".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollwise.operators import activity as ops
from rollwise.operators import revenue
from rollwise.sources import tables

# Last calendar month the transition report covers.
LAST_REPORT_MONTH = "2024-06-01"


def _wagers(spark: SparkSession, folder: str) -> DataFrame:
    return tables.wager_stats(spark, folder)


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_rollup(_wagers(spark, folder))


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder)


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.monthly_activity(_daily(spark, folder))


def lifecycle_label(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lifecycle_label(_daily(spark, folder))


def new_or_existing_label(spark: SparkSession, folder: str) -> DataFrame:
    return ops.new_or_existing_label(_daily(spark, folder))


def lifecycle_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lifecycle_monthly_summary(ops.user_activity(_wagers(spark, folder)))


def lifecycle_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lifecycle_transitions(ops.user_activity(_wagers(spark, folder)), LAST_REPORT_MONTH)


def lifecycle_steady_state(spark: SparkSession, folder: str) -> DataFrame:
    """Long-run share of players per lifecycle state from the summed monthly transitions.

    Spark reduces the transitions to at most one count per pair of states (25 rows for
    five states); only that matrix reaches the driver for the fixed-point iteration.
    """
    transitions = ops.lifecycle_transitions(ops.user_activity(_wagers(spark, folder)), LAST_REPORT_MONTH)
    counts = [(r["from_state"], r["to_state"], int(r["players"]))
              for r in transitions.groupBy("from_state", "to_state")
              .agg(F.sum("players").alias("players")).collect()]
    seen = {s for s, _, _ in counts} | {t for _, t, _ in counts}
    states = [s for s in ops.LIFECYCLE_STATES if s in seen] + sorted(seen - set(ops.LIFECYCLE_STATES))
    shares = ops.steady_state(counts, states)
    schema = T.StructType([T.StructField("state", T.StringType()), T.StructField("share", T.DoubleType())])
    return spark.createDataFrame([(s, shares[s]) for s in states], schema)


def daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_active_players(_wagers(spark, folder))


def monthly_hold_by_game(spark: SparkSession, folder: str) -> DataFrame:
    """Players, stakes, revenue and hold percentage per month and general game type since 2023."""
    return ops.monthly_hold_by_game(_wagers(spark, folder))


def daily_active_players_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_active_players_approx(_wagers(spark, folder))


def bet_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.bet_quantiles(_wagers(spark, folder))


def top_spenders_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_spenders(_wagers(spark, folder))


# Reference SQL over wager_stats. Months are numbers (months since year 0), and a player's
# history is a list of them, from which each month's first and latest earlier one are read.

DAILY_ROLLUP_SQL = """
SELECT CAST(CAST(aggregated_at AS DATE) AS TIMESTAMP) AS aggregated_at, gp_id, brand_id, site_id, nickname,
       MAX(requested_exchange_rate) AS requested_exchange_rate, category_id, general_game_type, game_type,
       SUM(ggr) AS ggr, SUM(bet) AS bet, CAST(SUM(bet_count) AS BIGINT) AS bet_count
FROM wager_stats WHERE aggregated_at >= TIMESTAMP '2023-01-01 00:00:00'
GROUP BY 1, gp_id, brand_id, site_id, nickname, category_id, general_game_type, game_type"""

_HISTORY = """SELECT gp_id, unnest(played) AS number, played[1] AS earliest,
         unnest(list_prepend(NULL, played[:-2])) AS latest_before
  FROM (SELECT gp_id, list_sort(list(DISTINCT 12 * year(aggregated_at) + month(aggregated_at) - 1)) AS played
        FROM wager_stats WHERE aggregated_at >= TIMESTAMP '2023-01-01 00:00:00' GROUP BY gp_id)"""


def _month_start(number: str) -> str:
    return f"CAST(make_date({number} // 12, {number} % 12 + 1, 1) AS TIMESTAMP)"


MONTHLY_ACTIVITY_SQL = f"""
SELECT gp_id, {_month_start('number')} AS month, {_month_start('earliest')} AS first_play_month,
       {_month_start('latest_before')} AS previous_month_play
FROM ({_HISTORY})"""

_STAGE = """CASE number - earliest WHEN 0 THEN 'New User' WHEN 1 THEN 'Previous Month’s New Users - Returned'
       ELSE IF(number - latest_before = 1, 'Previous Month’s Existing Users - Returned', 'Re-Engaged Users') END"""
_NOVELTY = "IF(number = earliest, 'New User', 'Existing User')"


def _labelled(*labels: str) -> str:
    return f"""
SELECT daily.*, {', '.join(labels)}
FROM ({DAILY_ROLLUP_SQL}) AS daily, ({_HISTORY}) AS history
WHERE daily.gp_id = history.gp_id AND 12 * year(daily.aggregated_at) + month(daily.aggregated_at) - 1 = number"""


LIFECYCLE_LABEL_SQL = _labelled(f"{_STAGE} AS user_classification")
NEW_OR_EXISTING_LABEL_SQL = _labelled(f"{_NOVELTY} AS identifying_new_users")
USER_ACTIVITY_TABLE_SQL = _labelled(f"{_STAGE} AS user_classification", f"{_NOVELTY} AS identifying_new_users")

LIFECYCLE_MONTHLY_SUMMARY_SQL = f"""
WITH a AS ({USER_ACTIVITY_TABLE_SQL})
SELECT CAST(date_trunc('month', aggregated_at) AS TIMESTAMP) AS month, user_classification,
       COUNT(DISTINCT gp_id) AS players, COUNT(*) AS rows,
       CAST(SUM(ggr) AS DECIMAL(38,2)) AS ggr, CAST(SUM(bet) AS DECIMAL(38,2)) AS bet
FROM a GROUP BY 1, 2"""

LIFECYCLE_TRANSITIONS_SQL = f"""
WITH a AS ({USER_ACTIVITY_TABLE_SQL}),
l AS (SELECT DISTINCT gp_id, CAST(date_trunc('month', aggregated_at) AS TIMESTAMP) AS month,
             user_classification FROM a),
f AS (SELECT gp_id, MIN(month) AS first_month FROM l GROUP BY gp_id),
cal AS (SELECT gp_id, CAST(unnest(generate_series(first_month, TIMESTAMP '2024-06-01', INTERVAL 1 MONTH))
               AS TIMESTAMP) AS month FROM f),
s AS (SELECT cal.gp_id, cal.month, COALESCE(l.user_classification, 'Inactive') AS state
      FROM cal LEFT JOIN l ON cal.gp_id = l.gp_id AND cal.month = l.month),
t AS (SELECT month, LAG(state) OVER (PARTITION BY gp_id ORDER BY month) AS from_state, state AS to_state FROM s)
SELECT month, from_state, to_state, COUNT(*) AS players FROM t WHERE from_state IS NOT NULL GROUP BY 1, 2, 3"""

DAILY_ACTIVE_PLAYERS_SQL = """
SELECT CAST(aggregated_at AS DATE) AS day, brand_id, COUNT(DISTINCT gp_id) AS active_players,
       SUM(bet) AS bet, SUM(ggr) AS ggr
FROM wager_stats WHERE aggregated_at >= TIMESTAMP '2023-01-01 00:00:00' AND gp_id IS NOT NULL
GROUP BY 1, 2"""


MONTHLY_HOLD_BY_GAME_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', aggregated_at) AS TIMESTAMP) AS month, general_game_type,
         COUNT(DISTINCT gp_id) AS players, CAST(SUM(bet) AS DECIMAL(38,2)) AS bet,
         CAST(SUM(ggr) AS DECIMAL(38,2)) AS ggr
  FROM wager_stats WHERE aggregated_at >= TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1, 2)
SELECT month, general_game_type, players, bet, ggr,
       CAST(ggr AS DOUBLE) / NULLIF(CAST(bet AS DOUBLE), 0) * 100 AS hold_pct
FROM g"""


def churn_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn each player's chance of not wagering next month and score every active player-month."""
    from rollwise.operators import models

    return models.churn_risk_model(_wagers(spark, folder), tables.game_sessions(spark, folder))


def lifecycle_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and stakes of each first-month cohort by activity month and lifecycle label."""
    return ops.lifecycle_cohort_revenue(ops.user_activity(_wagers(spark, folder)))


LIFECYCLE_COHORT_REVENUE_SQL = f"""
WITH a AS ({USER_ACTIVITY_TABLE_SQL}),
m AS (SELECT *, CAST(date_trunc('month', aggregated_at) AS TIMESTAMP) AS month FROM a),
c AS (SELECT gp_id, MIN(month) AS cohort_month FROM m GROUP BY gp_id)
SELECT c.cohort_month, m.month, m.user_classification, COUNT(DISTINCT m.gp_id) AS players,
       CAST(SUM(m.ggr) AS DECIMAL(38,2)) AS ggr, CAST(SUM(m.bet) AS DECIMAL(38,2)) AS bet
FROM m JOIN c ON m.gp_id = c.gp_id GROUP BY 1, 2, 3"""


def revenue_in_reporting_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly stakes and revenue per brand in one currency."""
    return revenue.revenue_in_reporting_currency(_wagers(spark, folder))


REVENUE_IN_REPORTING_CURRENCY_SQL = """
WITH rates AS (SELECT currency AS c, aggregated_at AS t, max(requested_exchange_rate) AS r FROM wager_stats
               WHERE requested_exchange_rate IS NOT NULL GROUP BY 1, 2),
rows AS (SELECT date_trunc('month', aggregated_at) AS month, brand_id, bet, ggr, coalesce(requested_exchange_rate, r) AS rate
         FROM wager_stats ASOF LEFT JOIN rates ON currency = c AND aggregated_at >= t WHERE aggregated_at >= TIMESTAMP '2023-01-01')
SELECT month, brand_id, CAST(round(sum(bet * rate), 2) AS DECIMAL(38,2)) AS bet, CAST(round(sum(ggr * rate), 2) AS DECIMAL(38,2)) AS ggr,
       count(*) FILTER (WHERE rate IS NULL) AS unconverted_rows
FROM rows GROUP BY 1, 2"""
