"""Daily wagering rollups and monthly player lifecycle labels.

``daily_rollup`` reduces raw wager rows since a cutoff to one row per day and seven
dimensions. Lifecycle labels then depend only on each player's set of active months:
the first active month F, and the latest active month P before the row's month m.

Plan shape: the rollup is a partially aggregated ``groupBy``. Month history is taken
from the distinct (player, month) pairs, which hold at most one row per month of the
reporting period per player, so the per-player windows over them stay small even for a
house account holding a third of all wager rows. Labels are attached with an equi-join
on (player, month), which adaptive execution can split when one key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwise.functions.columns import day_start, month_number, month_start, percent

# Default start of the reporting period.
DEFAULT_SINCE = "2023-01-01 00:00:00"
# Dimensions of the daily rollup, after the day itself.
DAILY_KEYS = ("gp_id", "brand_id", "site_id", "nickname", "category_id", "general_game_type", "game_type")
DAILY_COLUMNS = ("aggregated_at", "gp_id", "brand_id", "site_id", "nickname", "requested_exchange_rate",
                 "category_id", "general_game_type", "game_type", "ggr", "bet", "bet_count")

# Lifecycle labels, in rule order (the apostrophes are U+2019).
NEW_USER = "New User"
NEW_RETURNED = "Previous Month’s New Users - Returned"
EXISTING_RETURNED = "Previous Month’s Existing Users - Returned"
RE_ENGAGED = "Re-Engaged Users"
EXISTING_USER = "Existing User"
INACTIVE = "Inactive"
LIFECYCLE_STATES = (NEW_USER, NEW_RETURNED, EXISTING_RETURNED, RE_ENGAGED, INACTIVE)


def since_filter(since: str = DEFAULT_SINCE):
    return F.col("aggregated_at") >= F.lit(since).cast("timestamp_ntz")


def daily_rollup(wagers: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Daily totals per player, brand, site, nickname, category and game since ``since``.

    The exchange rate is the day's largest; amounts are summed as stored (the rate is
    never applied). NULL is a key value of its own; repeated rows count each time.
    """
    return (wagers.where(since_filter(since))
            .groupBy(day_start("aggregated_at").alias("aggregated_at"), *DAILY_KEYS)
            .agg(F.max("requested_exchange_rate").alias("requested_exchange_rate"),
                 F.sum("ggr").alias("ggr"), F.sum("bet").alias("bet"),
                 F.sum("bet_count").alias("bet_count"))
            .select(*DAILY_COLUMNS))


def add_up_days(daily: DataFrame) -> DataFrame:
    """Daily totals that may have several rows for a day, as rows of ``daily_rollup``."""
    kinds = dict(daily.dtypes)
    return (daily.groupBy("aggregated_at", *DAILY_KEYS)
            .agg(F.max("requested_exchange_rate").alias("requested_exchange_rate"),
                 *[F.sum(c).cast(kinds[c]).alias(c) for c in ("ggr", "bet", "bet_count")])
            .select(*DAILY_COLUMNS))


def monthly_activity(daily: DataFrame) -> DataFrame:
    """One row per player and active month with the first and the previous active month."""
    months = daily.select("gp_id", month_start("aggregated_at").alias("month")).distinct()
    player = Window.partitionBy("gp_id")
    return months.select(
        "gp_id", "month",
        F.min("month").over(player).alias("first_play_month"),
        F.lag("month").over(player.orderBy("month")).alias("previous_month_play"))


def month_history(daily: DataFrame) -> DataFrame:
    """Per (player, month number): the first active month number and the previous one."""
    months = (daily.where(F.col("gp_id").isNotNull())
              .select("gp_id", month_number("aggregated_at").alias("_m")).distinct())
    player = Window.partitionBy("gp_id")
    return months.select("gp_id", "_m", F.min("_m").over(player).alias("_first"),
                         F.lag("_m").over(player.orderBy("_m")).alias("_prev"))


def lifecycle_expr(m="_m", first="_first", prev="_prev"):
    """The lifecycle label from month numbers: the first matching rule wins."""
    m, first, prev = F.col(m), F.col(first), F.col(prev)
    return (F.when(first == m, F.lit(NEW_USER))
            .when(first == m - 1, F.lit(NEW_RETURNED))
            .when((prev == m - 1) & (first < m - 1), F.lit(EXISTING_RETURNED))
            .otherwise(F.lit(RE_ENGAGED)))


def new_or_existing_expr(m="_m", first="_first"):
    return F.when(F.col(first) == F.col(m), F.lit(NEW_USER)).otherwise(F.lit(EXISTING_USER))


def label_daily(daily: DataFrame, lifecycle: bool = True, new_or_existing: bool = True) -> DataFrame:
    """Daily rows of known players with the requested labels attached."""
    known = daily.where(F.col("gp_id").isNotNull()).withColumn("_m", month_number("aggregated_at"))
    labelled = known.join(month_history(daily), ["gp_id", "_m"], "inner")
    cols = [*DAILY_COLUMNS]
    if lifecycle:
        labelled = labelled.withColumn("user_classification", lifecycle_expr())
        cols.append("user_classification")
    if new_or_existing:
        labelled = labelled.withColumn("identifying_new_users", new_or_existing_expr())
        cols.append("identifying_new_users")
    return labelled.select(*cols)


def lifecycle_label(daily: DataFrame) -> DataFrame:
    return label_daily(daily, lifecycle=True, new_or_existing=False)


def new_or_existing_label(daily: DataFrame) -> DataFrame:
    return label_daily(daily, lifecycle=False, new_or_existing=True)


def user_activity(wagers: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Daily player totals since ``since`` with both lifecycle labels (unsorted)."""
    return label_daily(daily_rollup(wagers, since))


def lifecycle_monthly_summary(activity: DataFrame) -> DataFrame:
    """Players, rows, revenue and stakes per month and lifecycle label."""
    return (activity.groupBy(month_start("aggregated_at").alias("month"), "user_classification")
            .agg(F.countDistinct("gp_id").alias("players"), F.count(F.lit(1)).alias("rows"),
                 F.sum("ggr").cast("decimal(38,2)").alias("ggr"),
                 F.sum("bet").cast("decimal(38,2)").alias("bet")))


def monthly_states(activity: DataFrame, last_month: str) -> DataFrame:
    """Per player and calendar month from the first active month to ``last_month``: the state.

    The state is the month's lifecycle label when the player was active, else Inactive.
    The activity rows are first reduced to one row per player and active month (with
    partial aggregation, so a player holding many rows sends one row per month). A
    window over those rows finds the next active month, and each active month expands
    into itself plus the inactive months before the next one, so no calendar is joined
    back. Players first active after ``last_month`` have no months in the period.
    """
    end = month_number(F.lit(last_month).cast("date"))
    labels = (activity.select("gp_id", month_number("aggregated_at").alias("_m"), "user_classification")
              .distinct())
    player = Window.partitionBy("gp_id").orderBy("_m")
    spans = (labels.withColumn("_next", F.lead("_m").over(player))
             .where(F.col("_m") <= end)
             .withColumn("_stop", F.least(F.coalesce("_next", end + 1), end + 1) - 1))
    months = spans.select("gp_id", "_m", "user_classification",
                          F.explode(F.sequence("_m", "_stop")).alias("_k"))
    return months.select(
        "gp_id",
        F.make_date(F.floor(F.col("_k") / 12).cast("int"), (F.col("_k") % 12 + 1).cast("int"), F.lit(1))
        .cast("timestamp_ntz").alias("month"),
        F.when(F.col("_k") == F.col("_m"), F.col("user_classification")).otherwise(F.lit(INACTIVE))
        .alias("state"))


def lifecycle_transitions(activity: DataFrame, last_month: str = "2024-06-01") -> DataFrame:
    """Players moving from each state to each state between consecutive calendar months.

    The previous month's state comes from a ``lag`` over the player's months, which are
    already clustered by player, so no self-join is needed.
    """
    states = monthly_states(activity, last_month)
    player = Window.partitionBy("gp_id").orderBy("month")
    return (states.select("month", F.lag("state").over(player).alias("from_state"),
                          F.col("state").alias("to_state"))
            .where(F.col("from_state").isNotNull())
            .groupBy("month", "from_state", "to_state")
            .agg(F.count(F.lit(1)).alias("players")))


def steady_state(counts: Sequence[tuple[str, str, int]], states: Sequence[str],
                 tol: float = 1e-12, max_steps: int = 1_000_000) -> dict[str, float]:
    """Long-run shares of a Markov chain given transition counts (from, to, count).

    Starts from equal shares and applies the transition matrix until no share changes by
    more than ``tol``. A state without outgoing counts keeps its share.
    """
    import numpy as np

    idx = {s: i for i, s in enumerate(states)}
    k = len(states)
    c = np.zeros((k, k))
    for s, t, n in counts:
        c[idx[s], idx[t]] += n
    rows = c.sum(axis=1)
    p = np.where(rows[:, None] > 0, c / np.where(rows[:, None] > 0, rows[:, None], 1), np.eye(k))
    x = np.full(k, 1.0 / k)
    for _ in range(max_steps):
        nxt = x @ p
        if np.max(np.abs(nxt - x)) <= tol:
            return {s: float(nxt[idx[s]]) for s in states}
        x = nxt
    raise ValueError(f"the shares still change after {max_steps} steps")


def daily_active_players(wagers: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Exact distinct players per day and brand with their stakes and revenue."""
    return (wagers.where(since_filter(since) & F.col("gp_id").isNotNull())
            .groupBy(F.to_date("aggregated_at").alias("day"), "brand_id")
            .agg(F.countDistinct("gp_id").alias("active_players"),
                 F.sum("bet").alias("bet"), F.sum("ggr").alias("ggr")))


def monthly_hold_by_game(wagers: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Per month and general game type since ``since``: players, stakes, revenue and hold.

    Hold is gross gaming revenue as a percentage of stakes (NULL when nothing was staked),
    the margin a casino keeps per unit wagered. Rows of unknown players still count
    towards stakes and revenue but not towards players.
    """
    return (wagers.where(since_filter(since))
            .groupBy(month_start("aggregated_at").alias("month"), "general_game_type")
            .agg(F.countDistinct("gp_id").alias("players"),
                 F.sum("bet").cast("decimal(38,2)").alias("bet"),
                 F.sum("ggr").cast("decimal(38,2)").alias("ggr"))
            .withColumn("hold_pct", percent("ggr", "bet")))


def daily_active_players_approx(wagers: DataFrame, since: str = DEFAULT_SINCE, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per day and game from a HyperLogLog++ sketch.

    Sketches merge across tasks, so a day with a very large player count costs a
    fixed-size buffer per task instead of a shuffle of distinct ids.
    """
    return (wagers.where(since_filter(since) & F.col("gp_id").isNotNull() & F.col("game_type").isNotNull())
            .groupBy(F.to_date("aggregated_at").alias("day"), "game_type")
            .agg(F.approx_count_distinct("gp_id", rsd).alias("approx_players")))


def bet_quantiles(wagers: DataFrame, since: str = DEFAULT_SINCE, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of a player's daily stake per month and game family."""
    stakes = (daily_rollup(wagers, since).where(F.col("gp_id").isNotNull())
              .groupBy("aggregated_at", "gp_id", "brand_id", "site_id", "general_game_type")
              .agg(F.sum("bet").alias("stake")))
    q = F.percentile_approx("stake", [0.5, 0.99], accuracy)
    return (stakes.groupBy(month_start("aggregated_at").alias("month"), "general_game_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("month", "general_game_type", "n", F.col("_q")[0].cast("decimal(28,2)").alias("p50_bet"),
                    F.col("_q")[1].cast("decimal(28,2)").alias("p99_bet")))


def top_spenders(wagers: DataFrame, k: int = 100, since: str = DEFAULT_SINCE) -> DataFrame:
    """The ``k`` players with the largest monthly stake in each month (exact stakes).

    ``row_number() <= k`` is planned with a per-task group limit before the shuffle, so
    each task sends at most ``k`` players per month to the final ranking.
    """
    stakes = (wagers.where(since_filter(since) & F.col("gp_id").isNotNull())
              .groupBy(month_start("aggregated_at").alias("month"), "gp_id")
              .agg(F.sum("bet").alias("est_bet")))
    w = Window.partitionBy("month").orderBy(F.desc("est_bet"), F.asc("gp_id"))
    return (stakes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", "rank", "gp_id", F.col("est_bet").cast("decimal(28,2)").alias("est_bet")))


def lifecycle_cohort_revenue(activity_rows: DataFrame) -> DataFrame:
    """Players, revenue and stakes per first-active-month cohort, activity month and lifecycle label.

    Shows what each monthly cohort of new players is worth as it ages. The cohort of a
    player is the first month with activity since the cutoff. Rows are summed per player
    and month first (partially aggregated), so the cohort window sees one row per
    player and active month however many rows a player holds.
    """
    per_month = (activity_rows
                 .groupBy("gp_id", month_start("aggregated_at").alias("month"), "user_classification")
                 .agg(F.sum("ggr").alias("_ggr"), F.sum("bet").alias("_bet")))
    cohorts = per_month.withColumn("cohort_month", F.min("month").over(Window.partitionBy("gp_id")))
    return (cohorts.groupBy("cohort_month", "month", "user_classification")
            .agg(F.count("gp_id").alias("players"),
                 F.sum("_ggr").cast("decimal(38,2)").alias("ggr"),
                 F.sum("_bet").cast("decimal(38,2)").alias("bet")))
