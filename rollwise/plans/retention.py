"""New-player retention jobs: each reads ``game_sessions`` (and, for stakes, ``wager_stats``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwise.operators import components
from rollwise.operators import retention as ops
from rollwise.sources import tables


def _plays(spark: SparkSession, folder: str) -> DataFrame:
    return tables.game_sessions(spark, folder)


def player_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long new players stay, by the game they began with."""
    return ops.player_survival(_plays(spark, folder))


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Player accounts grouped by shared devices, so that further accounts of one person aren't taken for new players."""
    return components.linked_accounts(tables.player_logins(spark, folder))


def first_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.first_activity(_plays(spark, folder))


def new_user_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return ops.new_user_cohort(_plays(spark, folder))


def retention_flags_per_first_play(spark: SparkSession, folder: str) -> DataFrame:
    return ops.retention_flags_per_first_play(_plays(spark, folder))


def retention_day_grain(spark: SparkSession, folder: str) -> DataFrame:
    return ops.retention_day_grain(_plays(spark, folder))


def retention_rates_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return ops.retention_rates_by_cohort(ops.retention_flags_per_first_play(_plays(spark, folder)))


def network_retention_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return rates per network and brand; only the summarised offsets' flags are computed."""
    flags = ops.retention_flags_per_first_play(_plays(spark, folder), ops.SUMMARY_OFFSETS)
    return ops.network_retention_summary(flags)


def retention_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return rates per player country and game; only the summarised offsets' flags are computed."""
    flags = ops.retention_flags_per_first_play(_plays(spark, folder), ops.SUMMARY_OFFSETS)
    return ops.retention_by_country(flags)


def new_players_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.new_players_per_day(_plays(spark, folder))


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's new players (per game) who play again on each of the next 30 days."""
    return ops.retention_curve(_plays(spark, folder))


def game_first_play_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """New players per game and month, those back on day 7, and their first-month stakes."""
    flags = ops.retention_flags_per_first_play(_plays(spark, folder), (7,))
    return ops.first_play_funnel(flags, tables.wager_stats(spark, folder))


# Reference SQL over game_sessions (and wager_stats). Returns are stated the way the
# original report states them, as one left join (or EXISTS test) per offset.

_OFFSETS = (1, 2, 3, 7, 14, 30)

FIRST_ACTIVITY_SQL = """
SELECT gp_id, game_type, MIN(aggregated_at) AS first_game_play FROM game_sessions GROUP BY 1, 2"""

NEW_USER_COHORT_SQL = """
SELECT g.aggregated_at, g.network, g.brand_id, g.site_id, g.gp_id, g.country_id, g.game_type,
       TRUE AS is_new_user_for_game
FROM game_sessions g
JOIN (SELECT gp_id, game_type, MIN(aggregated_at) AS first_game_play FROM game_sessions
      WHERE gp_id IS NOT NULL AND game_type IS NOT NULL GROUP BY 1, 2) f
  ON g.gp_id = f.gp_id AND g.game_type = f.game_type AND g.aggregated_at = f.first_game_play"""

_RETURN = """r.gp_id = c.gp_id AND r.game_type = c.game_type AND r.network = c.network
    AND r.aggregated_at = c.aggregated_at + INTERVAL {n} DAY"""

# Plays on each later day are counted once for each first play; a row then stands as often as
# its counts combine.
NEW_USER_RETENTION_SQL = (
    f"WITH c AS ({NEW_USER_COHORT_SQL}),\n"
    "plays AS (SELECT gp_id, game_type, network, aggregated_at, COUNT(*) AS n FROM game_sessions GROUP BY ALL),\n"
    "returns AS (SELECT first.gp_id, first.game_type, first.network, first.aggregated_at, "
    + ", ".join(f"COALESCE(SUM(plays.n) FILTER (plays.aggregated_at = first.aggregated_at + INTERVAL {n} DAY), 0) AS n{n}"
                for n in _OFFSETS)
    + "\n  FROM (SELECT DISTINCT gp_id, game_type, network, aggregated_at FROM c) first"
      " JOIN plays USING (gp_id, game_type, network) GROUP BY ALL)\n"
      "SELECT c.*, " + ", ".join(f"COALESCE(n{n}, 0) > 0 AS day{n}_retention_from_aggregated_at" for n in _OFFSETS)
    + "\nFROM c LEFT JOIN returns USING (gp_id, game_type, network, aggregated_at), "
      "LATERAL unnest(range(CAST(" + " * ".join(f"GREATEST(COALESCE(n{n}, 0), 1)" for n in _OFFSETS) + " AS BIGINT)))")

RETENTION_FLAGS_PER_FIRST_PLAY_SQL = (
    f"WITH c AS ({NEW_USER_COHORT_SQL})\nSELECT c.*, "
    + ", ".join(f"EXISTS (SELECT 1 FROM game_sessions r WHERE {_RETURN.format(n=n)}) "
                f"AS day{n}_retention_from_aggregated_at" for n in _OFFSETS)
    + "\nFROM c")

RETENTION_DAY_GRAIN_SQL = (
    f"WITH c AS ({NEW_USER_COHORT_SQL})\nSELECT c.aggregated_at, c.network, c.gp_id, c.game_type, "
    + ", ".join(f"EXISTS (SELECT 1 FROM game_sessions r WHERE r.gp_id = c.gp_id AND r.game_type = c.game_type "
                f"AND r.network = c.network AND CAST(r.aggregated_at AS DATE) = CAST(c.aggregated_at AS DATE) + {n}) "
                f"AS day{n}_retention" for n in _OFFSETS)
    + "\nFROM c")

RETENTION_RATES_BY_COHORT_SQL = (
    f"WITH f AS ({RETENTION_FLAGS_PER_FIRST_PLAY_SQL}),\n"
    "p AS (SELECT gp_id, game_type, CAST(MIN(aggregated_at) AS DATE) AS first_play_day, "
    + ", ".join(f"bool_or(day{n}_retention_from_aggregated_at) AS r{n}" for n in _OFFSETS)
    + " FROM f GROUP BY 1, 2)\n"
    "SELECT first_play_day, game_type, COUNT(*) AS new_players, "
    + ", ".join(f"CAST(SUM(CAST(r{n} AS INTEGER)) AS DOUBLE) / COUNT(*) AS rate_d{n}" for n in _OFFSETS)
    + " FROM p GROUP BY 1, 2")

NETWORK_RETENTION_SUMMARY_SQL = (
    f"WITH f AS ({RETENTION_FLAGS_PER_FIRST_PLAY_SQL})\n"
    "SELECT network, brand_id, COUNT(*) AS first_plays, "
    + ", ".join(f"AVG(CAST(day{n}_retention_from_aggregated_at AS DOUBLE)) AS rate_d{n}" for n in (1, 7, 30))
    + " FROM f GROUP BY 1, 2")

RETENTION_BY_COUNTRY_SQL = (
    f"WITH f AS ({RETENTION_FLAGS_PER_FIRST_PLAY_SQL}),\n"
    "p AS (SELECT country_id, game_type, gp_id, "
    + ", ".join(f"MAX(CAST(day{n}_retention_from_aggregated_at AS INTEGER)) AS r{n}" for n in (1, 7, 30))
    + " FROM f GROUP BY 1, 2, 3)\n"
    "SELECT country_id, game_type, COUNT(*) AS new_players, "
    + ", ".join(f"CAST(SUM(r{n}) AS DOUBLE) / COUNT(*) AS rate_d{n}" for n in (1, 7, 30))
    + " FROM p GROUP BY 1, 2")

NEW_PLAYERS_PER_DAY_SQL = """
SELECT CAST(first_game_play AS DATE) AS first_play_day, game_type, COUNT(DISTINCT gp_id) AS approx_new_players
FROM (SELECT gp_id, game_type, MIN(aggregated_at) AS first_game_play FROM game_sessions
      WHERE gp_id IS NOT NULL AND game_type IS NOT NULL GROUP BY 1, 2) GROUP BY 1, 2"""

GAME_FIRST_PLAY_FUNNEL_SQL = f"""
WITH f AS ({RETENTION_FLAGS_PER_FIRST_PLAY_SQL}),
p AS (SELECT gp_id, game_type, date_trunc('month', MIN(aggregated_at)) AS cohort_month,
             bool_or(day7_retention_from_aggregated_at) AS r7 FROM f GROUP BY 1, 2)
SELECT cohort_month, game_type, COUNT(*) AS new_players,
       CAST(SUM(CAST(r7 AS INTEGER)) AS BIGINT) AS retained_d7,
       CAST(COALESCE(SUM((SELECT SUM(w.bet) FROM wager_stats w WHERE w.gp_id = p.gp_id
            AND w.game_type = p.game_type AND date_trunc('month', w.aggregated_at) = p.cohort_month)), 0)
            AS DECIMAL(38,2)) AS first_month_bet
FROM p GROUP BY 1, 2"""

RETENTION_CURVE_SQL = """
WITH k AS (SELECT * FROM game_sessions
           WHERE gp_id IS NOT NULL AND game_type IS NOT NULL AND aggregated_at IS NOT NULL),
f AS (SELECT gp_id, game_type, CAST(MIN(aggregated_at) AS DATE) AS first_play_day FROM k GROUP BY 1, 2),
a AS (SELECT DISTINCT gp_id, game_type, CAST(aggregated_at AS DATE) AS d FROM k),
n AS (SELECT first_play_day, game_type, COUNT(*) AS new_players FROM f GROUP BY 1, 2),
c AS (SELECT f.first_play_day, f.game_type, CAST(a.d - f.first_play_day AS INTEGER) AS day_offset,
             COUNT(*) AS active_players
      FROM f JOIN a ON f.gp_id = a.gp_id AND f.game_type = a.game_type
      WHERE a.d - f.first_play_day BETWEEN 0 AND 30 GROUP BY 1, 2, 3)
SELECT c.first_play_day, c.game_type, c.day_offset, n.new_players, c.active_players,
       CAST(c.active_players AS DOUBLE) / n.new_players AS active_share
FROM c JOIN n ON c.first_play_day = n.first_play_day AND c.game_type = n.game_type"""

PLAYER_SURVIVAL_SQL = """
WITH k AS (SELECT * FROM game_sessions WHERE gp_id IS NOT NULL AND game_type IS NOT NULL),
e AS (SELECT max(aggregated_at) - INTERVAL 60 DAY AS over FROM k),
p AS (SELECT min({'t': aggregated_at, 'g': game_type}) AS f, max(aggregated_at) AS l FROM k GROUP BY gp_id),
d AS (SELECT f.g AS first_game, CAST(floor(epoch(least(l, over) - f.t) / 86400) AS INTEGER) AS days, l <= over AS gone
      FROM p, e WHERE f.t <= over),
c AS (SELECT first_game, days, count(*) AS n, count(*) FILTER (WHERE gone) AS lapsed FROM d GROUP BY 1, 2),
r AS (SELECT first_game, days, CAST(sum(n) OVER (PARTITION BY first_game ORDER BY days DESC) AS BIGINT) AS at_risk, lapsed FROM c)
SELECT *, product(1 - lapsed / at_risk) OVER (PARTITION BY first_game ORDER BY days) AS surviving_share FROM r WHERE lapsed > 0"""
