"""Sale imports, permits, logins and the reports on them: reference SQL on whole tables, and hand-worked rows."""

import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rollwise.operators import components, epidemic, imports, matching, prices, revenue
from rollwise.operators import retention as ops
from rollwise.plans import activity, cleaning, retention
from rollwise.plans import epidemic as epidemic_plans
from rollwise.sources import tables
from tests.builders import frame
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (cleaning.sales_import_load, cleaning.SALES_IMPORT_LOAD_SQL),
    (cleaning.match_permits_to_parcels, cleaning.MATCH_PERMITS_TO_PARCELS_SQL),
    (cleaning.suspect_sale_prices, cleaning.SUSPECT_SALE_PRICES_SQL),
    (activity.revenue_in_reporting_currency, activity.REVENUE_IN_REPORTING_CURRENCY_SQL),
    (epidemic_plans.epidemic_waves, epidemic_plans.EPIDEMIC_WAVES_SQL),
    (epidemic_plans.clean_epidemic_reports, epidemic_plans.CLEAN_EPIDEMIC_REPORTS_SQL),
    (retention.player_survival, retention.PLAYER_SURVIVAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert assert_same_rows(job(spark, data_dir(folder)), sql, data_dir(folder)) > 0


# -- sale imports ----------------------------------------------------------------------------
def import_line(number, **values):
    """A readable line, made up for the tests, with some values changed."""
    good = dict(line_no=number, UniqueID=str(number), LandUse="CONDO", SaleDate="2020-01-05", LegalReference="L1", SalePrice="100")
    return good | values


def test_each_form_and_the_first_failing_column(spark):
    days = {"2020-04-09": 9, "4/9/2020": 9, "04/09/2020": 9, "APRIL 9, 2020": 9, "april 09, 2020": 9, "2020-02-30": None, "Apr 9, 2020": None,
            "9.4.2020": None, "13/1/2020": None, "2020-4-9": None, "": None}
    amounts = {"$240,000": "240000", "1,240,000.5": "1240000.5", "240.55": "240.55", "24,00": None, "1.234": None, "TBD": None, "-5": None,
               "12345678901234567": None, "$": None, "5\n": None}
    lines = [import_line(number, SaleDate=text) for number, text in enumerate(days)]
    lines += [import_line(100 + number, SalePrice=text) for number, text in enumerate(amounts)]
    lines += [import_line(200, LandUse=" ", SalePrice="x"), import_line(201, Acreage="1.5", TotalValue="1,000", YearBuilt="99999999999"),
              import_line(202, UniqueID="007", OwnerName="  "), import_line(203, UniqueID="7", SalePrice=None)]
    found = {row.line_no: row for row in imports.read_sales(frame(spark, "sale_imports", lines)).collect()}
    for number, (text, day) in enumerate(days.items()):
        assert found[number].sale.SaleDate == (day and dt.datetime(2020, 4, day)), text
        assert found[number].failing_column == (None if day else "SaleDate"), text
    for number, (text, amount) in enumerate(amounts.items(), 100):
        assert found[number].sale.SalePrice == (amount and Decimal(amount)), text
        assert found[number].failing_column == (None if amount else "SalePrice"), text
    assert [found[number].failing_column for number in (200, 201, 202, 203)] == ["LandUse", "YearBuilt", None, None]
    sales, rejected = imports.import_sales(frame(spark, "sale_imports", lines))
    assert [row.SalePrice for row in sales.where("UniqueID = 7").collect()] == [None]  # the later line replaces the others


def test_loaded_replaced_and_rejected_lines_add_up(spark):
    lines = tables.sale_imports(spark, data_dir("odd"))
    sales = cleaning.sales_import_load(spark, data_dir("odd"), "imported_a", "rejected_a")
    rejected = spark.table("rejected_a")
    assert sales.schema.names == tables.PARCEL_SALES.names and sales.select("UniqueID").distinct().count() == sales.count()
    assert rejected.drop("failing_column").exceptAll(lines).isEmpty() and rejected.where("failing_column is null").isEmpty()
    readable = imports.read_sales(lines).where("failing_column is null")
    replaced = readable.count() - readable.select("sale.UniqueID").distinct().count()
    assert sales.count() + replaced + rejected.count() == lines.count()


# -- permits ---------------------------------------------------------------------------------
@pytest.mark.parametrize("edits", [0, 1, 2, 3, 5])
def test_pieces_find_all_addresses_within_the_edits(spark, edits):
    rng = random.Random(edits)

    def slip(text):
        for _ in range(rng.randrange(edits + 2)):
            place = rng.randrange(len(text) + 1)
            text = text[:place] + rng.choice(["", "A", "B", " "]) + text[place + rng.randrange(2):]
        return text

    streets = ["".join(rng.choice("AB") for _ in range(rng.choice([0, 1, 2, 5, 9, 14]))) for _ in range(50)]
    parcels = [(f"P{number % 40}", f"{number % 2} {street}") for number, street in enumerate(streets)]
    permits = [(number, f"{number % 2}, {slip(rng.choice(streets))}.") for number in range(80)] + [(900, None), (901, "?!"), (902, "1")]
    sales = frame(spark, "parcel_sales", [dict(ParcelID=parcel, PropertyAddress=address) for parcel, address in parcels])
    asked = spark.createDataFrame(permits, "permit_id long, address string")
    every = (asked.select("permit_id", matching.plain_address("address").alias("a")).where("a != ''")
             .crossJoin(sales.select("ParcelID", matching.plain_address("PropertyAddress").alias("p")))
             .where("substring_index(a, ' ', 1) = substring_index(p, ' ', 1)").withColumn("d", F.levenshtein("a", "p")).where(F.col("d") <= edits)
             .groupBy("permit_id", "ParcelID").agg(F.min("d").alias("d")).collect())
    found = matching.match_addresses(asked, sales, edits).collect()
    assert len(found) == len(permits)
    for row in found:
        near = sorted((each.d, each.ParcelID) for each in every if each.permit_id == row.permit_id)
        alone = [each for each in near if each[0] == near[0][0]]
        assert row.candidates == len(near)
        assert (row.distance, row.ParcelID) == (alone[0] if len(alone) == 1 else (None, None))


def test_pieces_of_addresses_are_not_broadcast(spark, capsys):
    sales = frame(spark, "parcel_sales", [dict(ParcelID="P", PropertyAddress="1 A ST")])
    asked = spark.createDataFrame([(1, "1 B St")], "permit_id long, address string")
    matching.match_addresses(asked, sales).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [house" in plan and "BroadcastHashJoin [house" not in plan


# -- prices ----------------------------------------------------------------------------------
def test_medians_of_any_group(spark):
    rng = random.Random(1)
    groups = {"even": [1, 2, 3, 10], "odd": [5, 5, 1], None: [7], "same": [4] * 100, "below": [-3, 0, 0, 9],
              "large": [rng.randrange(1, 10**6) for _ in range(2000)]}
    rows = spark.createDataFrame([(name, float(value)) for name, values in groups.items() for value in values], "g string, v double")
    found = {row.g: (row.rows, row.low, row.high) for row in prices.exact_medians(rows, ["g"], "v").collect()}
    assert found == {name: (len(values), sorted(values)[(len(values) - 1) // 2], sorted(values)[len(values) // 2])
                     for name, values in groups.items()}


def sold(number, parcel, year, price, month=1):
    return dict(UniqueID=number, ParcelID=parcel, SaleDateConverted=dt.date(year, month, 1), SalePrice=Decimal(price), LandUse="X",
                PropertySplitCity=f"T{number}")


def test_prices_that_double_each_year_give_such_an_index(spark):
    rows = [sold(1, "a", 2013, 100), sold(2, "a", 2014, 200), sold(3, "a", 2014, 50, 6), sold(4, "a", 2016, 200), sold(5, "b", 2013, 10),
            sold(6, "b", 2016, 80), sold(7, "c", 2018, 5), sold(8, "c", 2019, 10), sold(9, None, 2014, 1), sold(10, "d", 2014, 0)]
    kinds = "UniqueID long, ParcelID string, SaleDateConverted date, SalePrice decimal(18,2), LandUse string, PropertySplitCity string"
    table = spark.createDataFrame([tuple(row.values()) for row in rows], kinds)
    found = {row.sale_year: (row.n_pairs, row.price_index) for row in prices.repeat_sales_index(table).collect()}
    assert {year: count for year, (count, _) in found.items()} == {2013: 2, 2014: 2, 2016: 2, 2018: 1, 2019: 1}
    assert [found[year][1] for year in (2013, 2014, 2016)] == pytest.approx([100, 200, 800])
    assert found[2018][1] is None and found[2019][1] is None  # no chain of pairs connects them with 2013
    assert prices.repeat_sales_index(table.limit(0)).count() == 0


# -- revenue ---------------------------------------------------------------------------------
def test_last_known_rates(spark):
    def wager(day, currency, rate, bet="1.00", hour=0, ggr=None):
        return dict(aggregated_at=dt.datetime(2023, 1, day, hour), brand_id=1, currency=currency, bet=Decimal(bet), ggr=ggr,
                    requested_exchange_rate=rate and Decimal(rate))

    rows = [dict(wager(1, "EUR", "2"), aggregated_at=dt.datetime(2022, 12, 1)), wager(1, "EUR", None), wager(3, "EUR", "5", hour=2),
            wager(3, "EUR", "4", hour=2), wager(3, "EUR", None, hour=2), wager(3, "EUR", None, hour=1), wager(9, "EUR", None), wager(9, "eur", None),
            wager(1, "USD", None), wager(2, "USD", "0.005", ggr=Decimal("-1.00"))]
    (found,) = revenue.revenue_in_reporting_currency(frame(spark, "wager_stats", rows)).collect()
    assert tuple(found) == (dt.datetime(2023, 1, 1), 1, Decimal("23.01"), Decimal("-0.01"), 2)  # 2 + 5 + 4 + 5 + 2 + 5 + 0.005


# -- accounts --------------------------------------------------------------------------------
def plain_groups(logins):
    """Join the groups of each device's players one after the other."""
    group = {player: {player} for player, _, _ in logins}
    devices = {}
    for player, device, _ in logins:
        if device:
            devices.setdefault(device, set()).add(player)
    for players in devices.values():
        merged = set().union(*(group[player] for player in players))
        group.update(dict.fromkeys(merged, merged))
    first = {}
    for player, _, time in logins:
        first[player] = min(time, first.get(player, time))
    return {player: (min(members), len(members), player == min((first[other], other) for other in members)[1]) for player, members in group.items()}


def test_chains_and_a_device_with_very_many_players(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    logins = [(number, f"chain{number // 2}", start) for number in range(60)] + [(number + 1, f"chain{number // 2}b", start) for number in range(60)]
    logins += [(1000 + number, "public", start - dt.timedelta(hours=number % 7)) for number in range(400)]
    logins += [(rng.randrange(5000, 5100), rng.choice([None, "", f"d{rng.randrange(60)}"]), start + dt.timedelta(hours=rng.randrange(9))) for _ in range(200)]
    table = frame(spark, "player_logins", [dict(zip(("gp_id", "device_id", "logged_in_at"), row)) for row in logins * 2])
    found = {row.gp_id: tuple(row)[1:] for row in components.linked_accounts(table).collect()}
    assert found == plain_groups(logins)


def test_expected_size_of_components_does_not_grow_with_the_steps(spark, capsys):
    edges = spark.range(100).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    found = components.connected_components(edges)
    found.explain("cost")
    sizes = re.findall(r"sizeInBytes=([^,)]*)", capsys.readouterr().out)
    assert sizes and all(re.fullmatch(r"[0-9.]+ (B|KiB)", size) for size in sizes)
    assert found.count() == 101 and found.select("label").distinct().count() == 1


def test_linked_accounts_of_whole_tables(spark):
    for folder in ("sf0.001", "odd"):
        logins = [tuple(row) for row in tables.player_logins(spark, data_dir(folder)).distinct().collect()]
        first = {}
        for player, device, time in logins:
            first[player, device] = min(time, first.get((player, device), time))
        found = retention.linked_accounts(spark, data_dir(folder)).collect()
        assert {row.gp_id: tuple(row)[1:] for row in found} == plain_groups([(*key, time) for key, time in first.items()])


def test_active_players_are_not_taken_for_lost_ones(spark):
    def play(player, day, game="slots"):
        return dict(gp_id=player, game_type=game, aggregated_at=dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day))

    rows = [play(1, 0), play(1, 10.9), play(2, 0), play(2, 40), play(3, 5), play(3, 100), play(4, 0, "poker"), play(4, 0), play(5, 90), play(None, 500)]
    found = [tuple(row) for row in ops.player_survival(frame(spark, "game_sessions", rows * 2)).orderBy("first_game", "days").collect()]
    # Observation ends on day 40: player 3 is still active then, and player 5 came later.
    assert found == [("poker", 0, 1, 1, 0.0), ("slots", 10, 3, 1, pytest.approx(2 / 3)), ("slots", 40, 1, 1, 0.0)]
    assert ops.player_survival(frame(spark, "game_sessions", [])).count() == 0


# -- waves -----------------------------------------------------------------------------------
def test_gaps_of_14_and_15_days(spark):
    def report(day, new_cases):
        return dict(continent="X", location="A", date=dt.datetime(2021, 1, 1) + dt.timedelta(days=day), population=100_000.0, new_cases=new_cases,
                    new_deaths="1")

    # 60 cases keep the incidence up for 7 days; the next wave begins 14 days after the last of them, or 15.
    for gap, waves in ((14, 1), (15, 2)):
        rows = [report(day, 60.0 if day in (0, 6 + gap) else 0.0) for day in range(40)]
        found = epidemic.epidemic_waves(frame(spark, "case_reports", rows * 2), frame(spark, "vaccination_reports", [])).orderBy("start_day").collect()
        assert len(found) == waves
        assert found[0].peak_day == dt.date(2021, 1, 1) and sum(row.cases for row in found) == 120
        assert found[0].deaths == (7 if waves == 2 else 13 + gap)


def test_unknown_totals_lie_between_known_ones(spark):
    def on(day, **values):
        return dict(location="A", date=dt.datetime(2021, 1, day), continent="X") | values

    cases = [on(2, total_deaths="n/a", population=None), on(3, total_cases=10.0, total_deaths="5"), on(7, total_cases=30.0, population=9.0, total_deaths=""),
             on(8, continent="Y"), on(1, continent=None, total_cases=1.0)]
    doses = [on(1, total_vaccinations="100"), on(5, total_vaccinations=" 500 "), on(9, total_vaccinations="1.5"), on(10, total_vaccinations="1000")]
    found = epidemic.clean_reports(frame(spark, "case_reports", cases * 2), frame(spark, "vaccination_reports", doses * 2)).orderBy("day").collect()
    assert [row.day.day for row in found] == [2, 3, 4, 5, 6, 7, 8]
    assert [row.total_cases for row in found] == [0, 10, 15, 20, 25, 30, 30] and [row.new_cases for row in found] == [0, 10, 5, 5, 5, 5, 0]
    assert [row.total_deaths for row in found] == [0, 5, 5, 5, 5, 5, 5]
    assert [row.total_doses for row in found] == [200, 300, 400, 500, 600, 700, 800] and found[0].new_doses == 200
    assert [row.estimated for row in found] == [True] * 7  # doses of the first two days are, too
    assert {row.population for row in found} == {9.0} and [row.continent for row in found] == ["X"] * 6 + ["Y"]


def test_places_of_reports_without_known_totals_or_names(spark):
    def on(day, location, **values):
        return dict(location=location, date=dt.datetime(2021, 1, day), continent="X") | values

    cases = [on(1, None, total_cases=4.0), on(3, None, total_cases=8.0, population=5.0), on(1, "B"), on(2, "B", total_deaths="n/a")]
    found = epidemic.clean_reports(frame(spark, "case_reports", cases * 2), frame(spark, "vaccination_reports", [])).orderBy("location", "day").collect()
    assert [(row.location, row.day.day, row.population, row.total_cases, row.total_deaths, row.new_cases, row.estimated) for row in found] == [
        (None, 1, 5.0, 4, 0, 4, False), (None, 2, 5.0, 6, 0, 2, True), (None, 3, 5.0, 8, 0, 2, False), ("B", 1, None, 0, 0, 0, False), ("B", 2, None, 0, 0, 0, False)]
    assert epidemic.clean_reports(frame(spark, "case_reports", []), frame(spark, "vaccination_reports", [])).isEmpty()


def test_filling_reports_takes_one_pass_over_a_place(spark):
    whole = epidemic.clean_reports(frame(spark, "case_reports", []), frame(spark, "vaccination_reports", []))
    plan = whole._jdf.queryExecution().optimizedPlan().toString()
    # Spark goes over a frame that ends with the partition once for each row.
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
