"""New-player retention: first plays of each player and game, and day-N returns.

A player's first play of a game is the earliest ``aggregated_at`` over all networks; the
first-play rows are every row at that time (ties and repeats kept). A return at offset n
is a row of the same player, game and (non-NULL, exact) network exactly n calendar days
later at the same time of day.

Plan shape: nothing here partitions a window by player. First plays are a grouped ``min``
(partially aggregated in every task), one row for each player and game. The plays meet
them in two equi-joins: on (player, game, timestamp) to pick the first-play rows, and on
(player, game, time of day) to find the returns, of which only the counts move on. Every
shuffle key includes a time or is pre-aggregated, so a house account holding a third of
all rows is spread over tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwise.functions.columns import add_days, day_start, month_start

# Return offsets in days reported by the retention table.
RETENTION_OFFSETS = (1, 2, 3, 7, 14, 30)
# Offsets shown by the network and country retention summaries.
SUMMARY_OFFSETS = (1, 7, 30)
PLAYER, GAME, NETWORK, TS = "gp_id", "game_type", "network", "aggregated_at"
COHORT_COLUMNS = ("aggregated_at", "network", "brand_id", "site_id", "gp_id", "country_id", "game_type")


def flag_name(n: int) -> str:
    return f"day{n}_retention_from_aggregated_at"


def first_activity(plays: DataFrame) -> DataFrame:
    """Earliest play time per (player, game), across networks; NULL keys form their own groups."""
    return plays.groupBy(PLAYER, GAME).agg(F.min(TS).alias("first_game_play"))


def _known(plays: DataFrame) -> DataFrame:
    return plays.where(F.col(PLAYER).isNotNull() & F.col(GAME).isNotNull() & F.col(TS).isNotNull())


def play_slots(plays: DataFrame) -> DataFrame:
    """Rows per (player, game, network, time) among rows with a known player, game and time.

    First plays are read from this partially aggregated table.
    """
    return _known(plays).groupBy(PLAYER, GAME, NETWORK, TS).agg(F.count(F.lit(1)).alias("_m"))


def _first_plays(slots: DataFrame) -> DataFrame:
    return slots.groupBy(PLAYER, GAME).agg(F.min(TS).alias(TS))


def _cohort_rows(plays: DataFrame, firsts: DataFrame) -> DataFrame:
    return (_known(plays).join(firsts, [PLAYER, GAME, TS], "left_semi")
            .select(*COHORT_COLUMNS, F.lit(True).alias("is_new_user_for_game")))


def new_user_cohort(plays: DataFrame) -> DataFrame:
    """Every row at a player's first play of a game, flagged as new for that game."""
    return _cohort_rows(plays, _first_plays(play_slots(plays)))


def _return_counts(plays: DataFrame, firsts: DataFrame, offsets: Sequence[int], grain: str) -> DataFrame:
    """Per (player, game, known network, first time): returns at each offset.

    ``grain="exact"`` matches the same time of day;
    ``grain="day"`` accepts any time on the day, counted per calendar day.
    """
    visits = _known(plays).where(F.col(NETWORK).isNotNull())
    if grain == "exact":
        visits = visits.select(PLAYER, GAME, NETWORK, F.col(TS).alias("_at"), F.lit(1).alias("_m"))
        base = F.col(TS)
    else:
        visits = visits.groupBy(PLAYER, GAME, NETWORK, day_start(TS).alias("_at")).agg(F.count(F.lit(1)).alias("_m"))
        base = day_start(TS)
    # A return has the time of day of the first play; as a join key it spreads a player's plays over tasks.
    found = (visits.withColumn("_time", F.col("_at") - day_start("_at"))
             .join(firsts.withColumn("_time", base - day_start(TS)), [PLAYER, GAME, "_time"])
             .withColumn("_n", F.datediff("_at", TS))
             .where(F.col("_n").isin(*offsets) & (F.col("_at") == add_days(base, F.col("_n")))))
    return (found.groupBy(PLAYER, GAME, NETWORK, TS)
            .agg(*[F.sum(F.when(F.col("_n") == n, F.col("_m"))).alias(f"_m{n}") for n in offsets]))


def retention_flags(plays: DataFrame, offsets: Sequence[int] = RETENTION_OFFSETS, grain: str = "exact",
                    fan_out: bool = True, flag=flag_name) -> DataFrame:
    """First-play rows with a boolean per offset telling whether the player came back.

    With ``fan_out`` each first-play row is repeated once per combination of one
    matching return (or none) per offset, the product over offsets of max(1, matches),
    which is how a chain of left joins to the returns multiplies rows. Without it there
    is exactly one row per first-play row.
    """
    firsts = _first_plays(play_slots(plays))
    cohort = _cohort_rows(plays, firsts)
    counts = _return_counts(plays, firsts, offsets, grain)
    joined = cohort.join(counts, [PLAYER, GAME, NETWORK, TS], "left")
    flags = {flag(n): F.coalesce(F.col(f"_m{n}") > 0, F.lit(False)) for n in offsets}
    out = joined.withColumns(flags)
    if fan_out:
        times = F.lit(1).cast("bigint")
        for n in offsets:
            times = times * F.greatest(F.coalesce(F.col(f"_m{n}"), F.lit(0)), F.lit(1))
        out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), times)))
    return out.select(*COHORT_COLUMNS, "is_new_user_for_game", *flags)


def new_user_retention(plays: DataFrame, offsets: Sequence[int] = RETENTION_OFFSETS) -> DataFrame:
    """First-play rows with exact-time return flags, rows multiplied per matching return."""
    return retention_flags(plays, offsets, fan_out=True)


def plays_that_matter(plays: DataFrame, offsets: Sequence[int] = RETENTION_OFFSETS) -> DataFrame:
    """Plays that retention can still depend on: up to the last offset after a player's first play of a game.

    A play that turns up late can only move a first play earlier, so later plays never matter again.
    """
    known = _known(plays).select(*COHORT_COLUMNS)
    until = known.groupBy(PLAYER, GAME).agg(add_days(F.min(TS), max(offsets)).alias("_until"))
    return known.join(until, [PLAYER, GAME]).where(F.col(TS) <= F.col("_until")).select(*COHORT_COLUMNS)


def retention_flags_per_first_play(plays: DataFrame, offsets: Sequence[int] = RETENTION_OFFSETS) -> DataFrame:
    """Exact-time return flags with one row per first-play row, for rate calculations."""
    return retention_flags(plays, offsets, fan_out=False)


def retention_day_grain(plays: DataFrame, offsets: Sequence[int] = RETENTION_OFFSETS) -> DataFrame:
    """Return flags that accept any play on the calendar day n days after the first play's day."""
    out = retention_flags(plays, offsets, grain="day", fan_out=False, flag=lambda n: f"day{n}_retention")
    return out.select(TS, NETWORK, PLAYER, GAME, *[f"day{n}_retention" for n in offsets])


def _retained_players(flags: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """One row per new (player, game): first play time and whether any first-play row returned."""
    return (flags.groupBy(PLAYER, GAME)
            .agg(F.min(TS).alias("_first"),
                 *[F.max(F.col(flag_name(n)).cast("int")).alias(f"_r{n}") for n in offsets]))


def retention_rates_by_cohort(flags: DataFrame, offsets: Sequence[int] = RETENTION_OFFSETS) -> DataFrame:
    """Share of new players per (first-play day, game) who came back after each offset."""
    players = _retained_players(flags, offsets)
    return (players.groupBy(F.to_date("_first").alias("first_play_day"), GAME)
            .agg(F.count(F.lit(1)).alias("new_players"),
                 *[(F.sum(f"_r{n}") / F.count(F.lit(1))).cast("double").alias(f"rate_d{n}")
                   for n in offsets]))


def network_retention_summary(flags: DataFrame, offsets: Sequence[int] = SUMMARY_OFFSETS) -> DataFrame:
    """Fraction of first-play rows with a return at each offset, per network and brand."""
    return (flags.groupBy(NETWORK, "brand_id")
            .agg(F.count(F.lit(1)).alias("first_plays"),
                 *[F.avg(F.col(flag_name(n)).cast("double")).alias(f"rate_d{n}") for n in offsets]))


def retention_by_country(flags: DataFrame, offsets: Sequence[int] = SUMMARY_OFFSETS) -> DataFrame:
    """Share of new players per (player country, game) who came back after each offset.

    A player's country is the ``country_id`` of their first-play rows; a player whose
    first-play rows carry two countries counts once in each. The per-player step is a
    grouped ``max`` (partially aggregated), so a player with many first-play rows adds
    one row per task to the shuffle, not all of them.
    """
    players = (flags.groupBy("country_id", GAME, PLAYER)
               .agg(*[F.max(F.col(flag_name(n)).cast("int")).alias(f"_r{n}") for n in offsets]))
    return (players.groupBy("country_id", GAME)
            .agg(F.count(F.lit(1)).alias("new_players"),
                 *[(F.sum(f"_r{n}") / F.count(F.lit(1))).cast("double").alias(f"rate_d{n}")
                   for n in offsets]))


def new_players_per_day(plays: DataFrame) -> DataFrame:
    """Distinct new players per (first-play day, game).

    After the first-play aggregate every (player, game) appears exactly once, so an
    exact count costs no more than a distinct-count sketch would.
    """
    firsts = first_activity(_known(plays))
    return (firsts.groupBy(F.to_date("first_game_play").alias("first_play_day"), GAME)
            .agg(F.count(F.lit(1)).alias("approx_new_players")))


def retention_curve(plays: DataFrame, days: int = 30) -> DataFrame:
    """Per first-play day and game: the share of new players with any play on each day 0..``days`` after.

    Day 0 is the first-play day itself (every new player is active on it). Only days
    with at least one active player get a row. The plays are reduced to distinct
    (player, game, day) rows before they meet the one-row-per-(player, game) first
    plays, so a player with many rows adds at most one row per day to the join.
    """
    active = _known(plays).select(PLAYER, GAME, F.to_date(TS).alias("_day")).distinct()
    # The first-play day is the earliest play day, so both sides come from one distinct table.
    firsts = active.groupBy(PLAYER, GAME).agg(F.min("_day").alias("first_play_day"))
    offsets = (firsts.join(active, [PLAYER, GAME], "inner")
               .withColumn("day_offset", F.datediff("_day", "first_play_day"))
               .where(F.col("day_offset").between(0, days)))
    active_counts = (offsets.groupBy("first_play_day", GAME, "day_offset")
                     .agg(F.count(F.lit(1)).alias("active_players")))
    cohort_sizes = firsts.groupBy("first_play_day", GAME).agg(F.count(F.lit(1)).alias("new_players"))
    return (active_counts.join(cohort_sizes, ["first_play_day", GAME], "inner")
            .select("first_play_day", GAME, "day_offset", "new_players", "active_players",
                    (F.col("active_players") / F.col("new_players")).alias("active_share")))


def first_play_funnel(flags: DataFrame, wagers: DataFrame) -> DataFrame:
    """Per cohort month and game: new players, those back on day 7, and their first-month stakes."""
    players = _retained_players(flags, (7,)).withColumn("cohort_month", month_start("_first"))
    stakes = (wagers.where(F.col(PLAYER).isNotNull() & F.col(GAME).isNotNull())
              .groupBy(PLAYER, GAME, month_start(TS).alias("cohort_month"))
              .agg(F.sum("bet").alias("_bet")))
    return (players.join(stakes, [PLAYER, GAME, "cohort_month"], "left")
            .groupBy("cohort_month", GAME)
            .agg(F.count(F.lit(1)).alias("new_players"),
                 F.sum("_r7").cast("bigint").alias("retained_d7"),
                 F.coalesce(F.sum("_bet"), F.lit(0)).cast("decimal(38,2)").alias("first_month_bet")))


def player_survival(plays: DataFrame, lapse_days: int = 60) -> DataFrame:
    """How long new players stay, per game they began with: the share still there after each number of days.

    Observation ends ``lapse_days`` before the latest play. Who plays after that is still active and counts
    up to the end only; everyone else has lapsed with their last play of any game. Plays are reduced to one row
    for each player, and players to one for each game and number of days, before anything is put in order.
    """
    known = plays.where(F.col(PLAYER).isNotNull() & F.col(GAME).isNotNull())
    latest = known.agg(F.max(TS)).first()[0]
    end = add_days(F.lit(latest).cast("timestamp_ntz"), -lapse_days)
    players = (known.groupBy(PLAYER).agg(F.min(F.struct(TS, GAME)).alias("first"), F.max(TS).alias("last"))
               .where(F.col(f"first.{TS}") <= end))
    days = F.timestamp_diff("DAY", F.col(f"first.{TS}"), F.least("last", end)).cast("int")
    counted = (players.groupBy(F.col(f"first.{GAME}").alias("first_game"), days.alias("days"))
               .agg(F.count("*").alias("players"), F.count_if(F.col("last") <= end).alias("lapsed")))
    game = Window.partitionBy("first_game")
    return (counted.withColumn("at_risk", F.sum("players").over(game.orderBy(F.desc("days")))).where("lapsed > 0")
            .select("first_game", "days", "at_risk", "lapsed",
                    F.product(1 - F.col("lapsed") / F.col("at_risk")).over(game.orderBy("days")).alias("surviving_share")))
