"""Approximate reports stay within their stated error bounds of the exact answers."""

import math
from decimal import Decimal

import pytest

from rollwise.plans import activity, cleaning, retention
from tests.conftest import data_dir
from tests.oracle import duckdb_rows

FOLDERS = ["sf0.01", "odd"]


def _rank_ok(values_sorted, got, q):
    """True when ``got`` occurs at a rank within 0.01 n of ceil(q n)."""
    n = len(values_sorted)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values_sorted) if v == got]
    return any(abs(r - target) <= max(0.01 * n, 1) for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sale_price_quantiles(spark, folder):
    path = data_dir(folder)
    _, rows = duckdb_rows("""
        SELECT LandUse, CAST(year(SaleDate) AS INTEGER), list(SalePrice ORDER BY SalePrice)
        FROM parcel_sales WHERE SalePrice IS NOT NULL GROUP BY 1, 2""", path)
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = cleaning.sale_price_quantiles_approx(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["LandUse"], r["sale_year"])]
        assert r["n"] == len(values)
        assert _rank_ok(values, r["p50_price"], 0.5) and _rank_ok(values, r["p90_price"], 0.9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bet_quantiles(spark, folder):
    path = data_dir(folder)
    _, rows = duckdb_rows("""
        WITH d AS (
          SELECT CAST(aggregated_at AS DATE) AS day, gp_id, brand_id, site_id, general_game_type, SUM(bet) AS stake
          FROM wager_stats WHERE aggregated_at >= TIMESTAMP '2023-01-01' AND gp_id IS NOT NULL
          GROUP BY 1, 2, 3, 4, 5)
        SELECT CAST(date_trunc('month', day) AS TIMESTAMP), general_game_type, list(stake ORDER BY stake)
        FROM d GROUP BY 1, 2""", path)
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = activity.bet_quantiles_approx(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["month"], r["general_game_type"])]
        assert r["n"] == len(values)
        assert _rank_ok(values, r["p50_bet"], 0.5) and _rank_ok(values, r["p99_bet"], 0.99)


def _within(approx, exact):
    return abs(approx - exact) <= (1 if exact < 20 else 0.05 * exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_active_players_approx(spark, folder):
    path = data_dir(folder)
    _, rows = duckdb_rows("""
        SELECT CAST(aggregated_at AS DATE), game_type, COUNT(DISTINCT gp_id) FROM wager_stats
        WHERE aggregated_at >= TIMESTAMP '2023-01-01' AND gp_id IS NOT NULL AND game_type IS NOT NULL
        GROUP BY 1, 2""", path)
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = activity.daily_active_players_approx(spark, path).collect()
    assert len(got) == len(exact)
    assert all(_within(r["approx_players"], exact[(r["day"], r["game_type"])]) for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_players_per_day(spark, folder):
    path = data_dir(folder)
    _, rows = duckdb_rows(retention.NEW_PLAYERS_PER_DAY_SQL, path)
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = retention.new_players_per_day_approx(spark, path).collect()
    assert len(got) == len(exact)
    assert all(_within(r["approx_new_players"], exact[(r["first_play_day"], r["game_type"])]) for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_spenders(spark, folder):
    path = data_dir(folder)
    _, rows = duckdb_rows("""
        SELECT CAST(date_trunc('month', aggregated_at) AS TIMESTAMP), gp_id, SUM(bet)
        FROM wager_stats WHERE aggregated_at >= TIMESTAMP '2023-01-01' AND gp_id IS NOT NULL GROUP BY 1, 2""", path)
    stakes = {}
    for month, player, s in rows:
        stakes.setdefault(month, {})[player] = s
    got = activity.top_spenders_approx(spark, path).collect()
    listed = {}
    for r in got:
        listed.setdefault(r["month"], []).append(r)
    assert set(listed) == set(stakes)
    for month, players in stakes.items():
        ranked = sorted(players.values(), reverse=True)
        t = ranked[min(100, len(ranked)) - 1]
        out = listed[month]
        assert len(out) == min(100, len(players))
        assert sorted(r["rank"] for r in out) == list(range(1, len(out) + 1))
        ids = {r["gp_id"] for r in out}
        for r in out:
            s = players[r["gp_id"]]
            assert s >= Decimal("0.99") * t
            assert abs(r["est_bet"] - s) <= abs(s) * Decimal("0.01")
        assert all(p in ids for p, s in players.items() if s >= Decimal("1.01") * t)
        ordered = sorted(out, key=lambda r: r["rank"])
        assert all(a["est_bet"] >= b["est_bet"] for a, b in zip(ordered, ordered[1:]))
