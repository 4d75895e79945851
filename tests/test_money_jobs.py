"""Month closes, loss alerts and the value of renovations: reference SQL on whole tables, laws, and hand-worked rows."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from rollwise.operators import losses, prices
from rollwise.plans import cleaning, maintained
from rollwise.streaming.closes import close_months
from tests.builders import frame
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [(maintained.monthly_revenue_close, maintained.MONTHLY_REVENUE_CLOSE_SQL),
         (maintained.loss_limit_alerts, maintained.LOSS_LIMIT_ALERTS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder)) > 0


# -- month closes ----------------------------------------------------------------------------
def wager(played, loaded, bet="1.00", ggr="0.50", **values):
    return dict(aggregated_at=played, loaded_at=loaded, brand_id=1, currency="EUR", bet=Decimal(bet), ggr=ggr and Decimal(ggr)) | values


def test_late_rows_go_to_the_next_open_month(spark, scratch_dir):
    january, close = dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 6)
    rows = [wager(january, january), wager(january, close - dt.timedelta(microseconds=1), "2.00", None), wager(january, close, "4.00"),
            wager(dt.datetime(2023, 5, 1), dt.datetime(2024, 3, 5, 23), "8.00"), wager(dt.datetime(2024, 2, 9), dt.datetime(2024, 2, 9), "16.00")]
    found = close_months(spark, frame(spark, "wager_stats", rows), scratch_dir, "closed_by_hand").orderBy("month").collect()
    assert [tuple(row) for row in found] == [
        (dt.datetime(2024, 1, 1), 1, "EUR", Decimal(3), Decimal("0.50"), Decimal(0), Decimal(0), 0),
        (dt.datetime(2024, 2, 1), 1, "EUR", Decimal(16), Decimal("0.50"), Decimal(12), Decimal(1), 2)]
    assert [row.month.month for row in spark.table("closed_by_hand").collect()] == [1]  # February is still open


def test_later_runs_add_months_and_leave_closed_ones(spark, scratch_dir):
    rng, start = random.Random(4), dt.datetime(2023, 1, 1)
    rows = []
    for _ in range(400):
        played = start + dt.timedelta(hours=rng.randrange(24 * 300))
        rows.append(wager(played, played + dt.timedelta(days=rng.choice([0, 0, 1, 9, 70])), f"{rng.randrange(99)}.00", brand_id=rng.randrange(3)))
    rows.sort(key=lambda row: row["loaded_at"])
    closed, files = [], set()
    for count in (1, 90, 90, 250, 400):
        found = close_months(spark, frame(spark, "wager_stats", rows[:count]), f"{scratch_dir}/steps", "closed_in_steps")
        assert sum(row.bet + row.late_bet for row in found.collect()) == sum(row["bet"] for row in rows[:count])
        now = sorted(map(tuple, spark.table("closed_in_steps").collect()))
        assert set(closed) <= set(now) and files <= set(spark.table("closed_in_steps").inputFiles())
        closed, files = now, set(spark.table("closed_in_steps").inputFiles())
    whole = close_months(spark, frame(spark, "wager_stats", rows), f"{scratch_dir}/whole", "closed_at_once")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))
    with pytest.raises(ValueError, match="close on day 6"):
        close_months(spark, frame(spark, "wager_stats", rows), f"{scratch_dir}/whole", "closed_at_once", close_day=3)
    assert close_months(spark, frame(spark, "wager_stats", []), f"{scratch_dir}/none", "closed_none").count() == 0


# -- loss alerts -----------------------------------------------------------------------------
def plain_alerts(rows, limit):
    """Add up every player's last 24 hours anew at each time."""
    day, alerts = dt.timedelta(days=1), []
    rows = {tuple(row.items()): row for row in rows if None not in (row["gp_id"], row["ggr"], row["requested_exchange_rate"])}.values()
    for player in {row["gp_id"] for row in rows}:
        own = [(row["aggregated_at"], row["ggr"] * row["requested_exchange_rate"]) for row in rows if row["gp_id"] == player]
        lost = {at: sum(loss for time, loss in own if at - day < time <= at) for at, _ in own}
        over = [at for at in lost if lost[at] >= limit]
        alerts += [(player, at, round(lost[at], 2)) for at in over if not any(at - day < other < at for other in over)]
    return sorted(alerts)


def made_up_losses(seed, count=400):
    rng, start = random.Random(seed), dt.datetime(2024, 1, 1)
    return [dict(gp_id=rng.choice([1, 1, 1, 2, 3, None]), aggregated_at=start + dt.timedelta(hours=rng.randrange(24 * 40)), bet_count=rng.randrange(2),
                 ggr=rng.choice([None, *map(Decimal, ("60.00", "90.00", "-40.00", "200.00"))]),
                 requested_exchange_rate=rng.choice([None, Decimal("1.000000"), Decimal("0.500000"), Decimal("1.000000")])) for _ in range(count)]


def test_alerts_equal_a_plain_count(spark):
    rows = made_up_losses(1)
    found = losses.loss_alerts(losses.counted_wagers(frame(spark, "wager_stats", rows * 2)), 200).collect()
    assert sorted(map(tuple, found)) == plain_alerts(rows, 200) and len(found) > 10


def test_batches_in_any_order_give_the_same_alerts(spark, scratch_dir):
    rows = made_up_losses(2, 150)
    table = maintained.loss_alerts_table(spark, scratch_dir, buckets=4)
    for number, part in enumerate((rows[100:], rows[:60], rows[50:110], rows[50:110])):  # some rows come twice, one batch again
        table.refresh(frame(spark, "wager_stats", part), f"b{min(number, 2)}")
    assert sorted(map(tuple, table.read().collect())) == plain_alerts(rows, 200)


# -- renovations -----------------------------------------------------------------------------
def test_works_belong_to_the_sales_around_them(spark):
    def sale(number, day, price, parcel="A"):
        return dict(UniqueID=number, ParcelID=parcel, SaleDate=dt.datetime(2020, 1, day), SalePrice=Decimal(price))

    sales = frame(spark, "parcel_sales", [sale(1, 5, 10), sale(3, 9, 40), sale(2, 9, 20), sale(4, 20, 80), sale(5, 15, 0), sale(6, 5, 7, None), sale(7, 1, 5, "B")])
    works = [("A", dt.datetime(2020, 1, 5), "roof"), ("A", dt.datetime(2020, 1, 5, 1), "pool"), ("A", dt.datetime(2020, 1, 9), "roof"),
             ("A", dt.datetime(2020, 1, 9, 0, 0, 1), "roof"), ("A", dt.datetime(2020, 1, 21), "roof"), ("A", None, "roof"), ("A", dt.datetime(2020, 1, 12), None),
             ("B", dt.datetime(2020, 1, 9), "roof"), (None, dt.datetime(2020, 1, 7), "roof")]
    found = prices.sales_around_works(sales, spark.createDataFrame(works, "ParcelID string, issued_at timestamp_ntz, work string")).orderBy("day").collect()
    assert [(row.days, row.works) for row in found] == [(4, {"pool": 1, "roof": 1}), (11, {"roof": 1})]
    assert [math.exp(row.growth) for row in found] == pytest.approx([2, 2])


def test_effects_equal_plain_least_squares(spark):
    rng, sales, works, columns, growths = random.Random(3), [], [], [], []
    kinds = ["bath", "pool", "roof"]
    for parcel in range(60):
        days, done = rng.randrange(100, 2000), [rng.choice(kinds) for _ in range(rng.randrange(4))]
        growth = 0.0001 * days + sum({"bath": 0.1, "pool": -0.05, "roof": 0.3}[kind] for kind in done) + rng.gauss(0, 0.1)
        later = round(100_000 * math.exp(growth))
        sales += [(2 * parcel, f"P{parcel}", dt.datetime(2010, 1, 1), 100_000), (2 * parcel + 1, f"P{parcel}", dt.datetime(2010, 1, 1) + dt.timedelta(days=days), later)]
        both = ["twin one", "twin two"] if parcel < 5 else []  # always together, so neither's effect is determined
        works += [(f"P{parcel}", dt.datetime(2010, 2, 1), kind) for kind in [*done, *both]]
        columns.append([days, *(done.count(kind) for kind in kinds), bool(both)])
        growths.append(math.log(later / 100_000))
    best = np.linalg.lstsq(np.array(columns, float), np.array(growths), rcond=None)[0]
    asked = spark.createDataFrame(works, "ParcelID string, issued_at timestamp_ntz, work string")
    for factor in (1, 7):  # multiplying all prices changes nothing
        table = frame(spark, "parcel_sales", [dict(UniqueID=a, ParcelID=b, SaleDate=c, SalePrice=Decimal(d * factor)) for a, b, c, d in sales])
        found = {row.work: (row.permits, row.premium_percent) for row in prices.renovation_value(table, asked).collect()}
        assert [found[kind][1] for kind in kinds] == pytest.approx([100 * math.expm1(effect) for effect in best[1:4]])
        assert found["twin one"] == found["twin two"] == (5, None)
    assert prices.renovation_value(table.limit(0), asked).count() == 0


def test_renovation_value_of_whole_tables(spark):
    found = cleaning.renovation_value(spark, data_dir("odd")).collect()
    assert found and all(row.permits > 0 for row in found)
