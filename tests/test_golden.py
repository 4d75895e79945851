"""Hand-worked expected results on small built inputs, including the odd rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from rollwise.operators import activity, cleaning, epidemic, retention
from tests.builders import case_rows, day, frame, play_rows, sale_rows, vaccination_rows, wager_rows


@pytest.fixture()
def cases(spark):
    return frame(spark, "case_reports", case_rows())


@pytest.fixture()
def vaccinations(spark):
    return frame(spark, "vaccination_reports", vaccination_rows())


def test_case_fatality_rate(cases):
    rows = epidemic.case_fatality_rate(cases).collect()
    assert [r["DeathPercentage"] for r in rows] == [None, 9.0, 5.0]


def test_peak_infection_rate_order(cases):
    rows = epidemic.peak_infection_rate(cases).collect()
    assert [(r["location"], r["HighestInfectionCount"], r["PercentPopulationInfected"]) for r in rows] == [
        ("Arden", 150.0, 30.0), ("United States", 200.0, 20.0)]


def test_death_counts_are_numeric(cases):
    assert [tuple(r) for r in epidemic.deaths_by_country(cases).collect()] == [("United States", 10), ("Arden", 6)]
    assert [tuple(r) for r in epidemic.deaths_by_aggregate_row(cases).collect()] == [("X", 16)]
    assert [tuple(r) for r in epidemic.deaths_by_continent(cases).collect()] == [("X", 10)]


def test_global_daily_totals(cases):
    rows = [tuple(r)[1:] for r in epidemic.global_daily_totals(cases).collect()]
    assert rows == [(0.0, 0, None), (250.0, 15, 6.0), (100.0, 1, 1.0)]


def test_running_and_percent_vaccinated(cases, vaccinations):
    rows = epidemic.running_vaccinations(cases, vaccinations).collect()
    assert [(r["location"], r["RollingPeopleVaccinated"]) for r in rows] == [
        ("Arden", 20), ("United States", None), ("United States", 50), ("United States", 50)]
    pct = sorted((r["Location"], r["PercentVaccinated"]) for r in
                 epidemic.percent_vaccinated(cases, vaccinations).collect()
                 if r["PercentVaccinated"] is not None)
    assert pct == [("Arden", 4.0), ("United States", 5.0), ("United States", 5.0)]


def test_vaccination_milestones(cases, vaccinations):
    rows = {r["Location"]: r for r in epidemic.vaccination_milestones(cases, vaccinations, (4, 5)).collect()}
    assert (rows["Arden"]["first_date_4pct"], rows["Arden"]["first_date_5pct"]) == (day(2), None)
    assert (rows["United States"]["first_date_4pct"], rows["United States"]["first_date_5pct"]) == (day(2), day(2))
    assert set(rows) == {"Arden", "United States"}


def test_weekly_case_totals(spark):
    def r(cont, loc, d, nc, nd):
        return dict(continent=cont, location=loc, date=day(d), population=100.0, total_cases=None,
                    new_cases=nc, total_deaths=None, new_deaths=nd)
    rows = [r("X", "A", 1, 10.0, "1"), r("X", "A", 3, 10.0, ""), r("X", "A", 3, 10.0, ""),
            r("X", "A", 8, 30.0, "2"), r("X", "A", 22, 5.0, "0"), r(None, "X", 8, 99.0, "9")]
    out = epidemic.weekly_case_totals(frame(spark, "case_reports", rows)).orderBy("week_start").collect()
    got = [(r["location"], r["week_start"].day, r["report_days"], r["new_cases"], r["new_deaths"],
            r["previous_week_new_cases"], r["new_cases_change_pct"]) for r in out]
    # The repeated January 3 row counts once; the week of January 15 is missing, so the last change is NULL.
    assert got == [("A", 1, 2, 20.0, 1, None, None), ("A", 8, 1, 30.0, 2, 20.0, 50.0),
                   ("A", 22, 1, 5.0, 0, None, None)]


def test_case_reporting_gaps(spark):
    def r(cont, loc, d):
        return dict(continent=cont, location=loc, date=day(d, hour=d % 3), population=100.0, total_cases=None,
                    new_cases=1.0, total_deaths=None, new_deaths="0")
    rows = [r("X", "A", d) for d in (1, 2, 2, 5, 6, 10)] + [r("X", "B", 3), r(None, "X", 1), r(None, "X", 9)]
    out = {r["location"]: r for r in epidemic.case_reporting_gaps(frame(spark, "case_reports", rows)).collect()}
    a = out["A"]
    # January 3-4 and 7-9 are missing; the repeated January 2 report counts once.
    assert (a["first_report"].day, a["last_report"].day, a["report_days"], a["missing_days"],
            a["longest_gap_days"]) == (1, 10, 5, 5, 3)
    assert (out["B"]["report_days"], out["B"]["missing_days"], out["B"]["longest_gap_days"]) == (1, 0, 0)
    assert set(out) == {"A", "B"}


def test_staged_keeps_blocs_with_exact_decimals(cases, vaccinations):
    rows = epidemic.staged_vaccination_rows(cases, vaccinations).withColumn(
        "p", epidemic.exact_percent("RollingPeopleVaccinated", "Population")).collect()
    assert len(rows) == 5
    bloc = [r for r in rows if r["Location"] == "X"][0]
    assert bloc["p"] == Decimal("4.666667")


def test_running_total_skips_leading_nulls_and_shares_dates(spark):
    cases = frame(spark, "case_reports", [
        dict(continent="X", location="L", date=day(1), population=10.0),
        dict(continent="X", location="L", date=day(2), population=10.0),
        dict(continent="X", location="L", date=day(2), population=10.0)])
    vacc = frame(spark, "vaccination_reports", [
        dict(location="L", date=day(1), new_vaccinations=None),
        dict(location="L", date=day(2), new_vaccinations="")])
    rows = epidemic.running_vaccinations(cases, vacc).collect()
    assert [r["RollingPeopleVaccinated"] for r in rows] == [None, 0, 0]


@pytest.fixture()
def sales(spark):
    return frame(spark, "parcel_sales", sale_rows())


def test_fill_takes_lowest_donor_and_skips_null_parcels(sales):
    filled = {r["UniqueID"]: r["PropertyAddress"] for r in cleaning.fill_from_group(sales).collect()}
    assert filled[2] == "1 OAK ST, ALTON"
    assert filled[3] is None and filled[4] is None
    assert filled[7] == "2 FIR LN, COVE"
    assert filled[8] == "3 FIR LN, APT 4, COVE"
    assert filled[10] is None


def test_property_split(sales):
    out = {r["UniqueID"]: (r["PropertySplitAddress"], r["PropertySplitCity"])
           for r in cleaning.split_first(sales).collect()}
    assert out[1] == ("1 OAK ST", " ALTON")
    assert out[5] == (None, "9 ELM RD")
    assert out[6] == ("3 FIR LN", " APT 4, COVE")
    assert out[2] == (None, None)


def test_owner_split(sales):
    out = {r["UniqueID"]: (r["OwnerSplitAddress"], r["OwnerSplitCity"], r["OwnerSplitState"])
           for r in cleaning.split_from_right(sales).collect()}
    assert out[1] == ("1 OAK ST", " ALTON", " TN")
    assert out[2] == (" ELM RD", " BRAY", " TN")
    assert out[3] == (None, "COVE", " TN")
    assert out[4] == ("1 OAK ST", None, " TN")
    assert out[5] == (None, None, None)


def test_recode_and_counts(sales):
    out = {r["UniqueID"]: r["SoldAsVacant"] for r in cleaning.recode_values(sales).collect()}
    assert [out[i] for i in range(1, 11)] == ["Yes", "Yes", "No", "Yes", "No", "maybe", None, " no", "No ", "No"]
    counts = {r["SoldAsVacant"]: r["n"] for r in cleaning.value_counts(sales).collect()}
    assert counts[None] == 0 and counts["No"] == 2 and counts["No "] == 1


def test_clean_chain_order(sales):
    kept = sorted(r["UniqueID"] for r in cleaning.clean_sales(sales).collect())
    assert kept == [1, 3, 5, 6, 7, 8, 9, 10]
    # Without truncation and filling first, sale 2 survives deduplication.
    assert sorted(r["UniqueID"] for r in cleaning.deduplicate(sales).collect()) == [1, 2, 3, 5, 6, 7, 8, 9, 10]


def test_owner_occupied_share(spark):
    def r(uid, parcel, addr, owner):
        return dict(UniqueID=uid, ParcelID=parcel, LandUse="SINGLE FAMILY", PropertyAddress=addr,
                    SaleDate=dt.datetime(2020, 1, 5), SalePrice=Decimal("100.00"), LegalReference=f"L{uid}",
                    SoldAsVacant="No", OwnerAddress=owner, TaxDistrict="D")
    rows = [r(1, "P1", "1 OAK ST, ALTON", "1 oak st , ALTON, TN"), r(2, "P2", "5 ELM RD, ALTON", "7 FIR LN, ALTON, TN"),
            r(3, "P3", "9 ASH CT, ALTON", None), r(4, "P4", "2 BAY DR, COVE", "2 BAY DR, COVE, TN")]
    clean = cleaning.clean_sales(frame(spark, "parcel_sales", rows))
    got = sorted(tuple(x) for x in cleaning.owner_occupied_share(clean).collect())
    assert got == [("ALTON", 2020, 3, 2, 1, 0.5), ("COVE", 2020, 1, 1, 1, 1.0)]


def test_duplicates_complement_deduplicate(spark):
    rows = [dict(UniqueID=i, ParcelID="P" if i % 3 else None, PropertyAddress=None,
                 SaleDate=dt.datetime(2020, 1, 1), SalePrice=Decimal("1.00"), LegalReference="L",
                 LandUse="X") for i in range(1, 41)]
    sales = frame(spark, "parcel_sales", rows)
    dups = cleaning.duplicates(sales, slices=4).collect()
    kept = cleaning.deduplicate(sales).collect()
    assert len(dups) + len(kept) == 40
    assert {r["UniqueID"] for r in dups}.isdisjoint({r["UniqueID"] for r in kept})
    by_parcel = {}
    for r in dups:
        by_parcel.setdefault(r["ParcelID"], []).append((r["UniqueID"], r["row_num"], r["KeptUniqueID"]))
    for parcel, items in by_parcel.items():
        items.sort()
        assert [n for _, n, _ in items] == list(range(2, len(items) + 2))
        assert {k for _, _, k in items} == {1 if parcel == "P" else 3}


def test_prune_rejects_unknown_columns(sales):
    with pytest.raises(ValueError):
        cleaning.prune_columns(sales, ["NoSuchColumn"])


@pytest.fixture()
def plays(spark):
    return frame(spark, "game_sessions", play_rows())


FLAGS = [retention.flag_name(n) for n in retention.RETENTION_OFFSETS]


def _true_offsets(row):
    return [n for n, f in zip(retention.RETENTION_OFFSETS, FLAGS) if row[f]]


def test_retention_golden(plays):
    rows = retention.new_user_retention(plays).collect()
    by_player = {}
    for r in rows:
        by_player.setdefault(r["gp_id"], []).append(r)
    assert None not in by_player
    assert [_true_offsets(r) for r in by_player[1]] == [[1, 3, 7, 30]]
    assert [_true_offsets(r) for r in by_player[2]] == [[2]]
    assert [_true_offsets(r) for r in by_player[3]] == [[1, 14]] * 6
    assert [_true_offsets(r) for r in by_player[4]] == [[]]
    assert sorted((r["network"], tuple(_true_offsets(r))) for r in by_player[5]) == [("n1", ()), ("n2", (1,))]
    assert [_true_offsets(r) for r in by_player[6]] == [[]]
    assert len(by_player[7]) == 2 and all(not _true_offsets(r) for r in by_player[7])


def test_retention_without_fan_out_and_day_grain(plays):
    flat = retention.retention_flags_per_first_play(plays).collect()
    assert Counter(r["gp_id"] for r in flat)[3] == 1
    day_grain = {r["gp_id"]: r for r in retention.retention_day_grain(plays).collect()}
    assert day_grain[2]["day1_retention"] and day_grain[2]["day2_retention"]


def test_returns_of_one_network_and_of_unnamed_ones(spark):
    def play(d, network, hour=23, player=1, game="slots"):
        return dict(aggregated_at=day(d, hour), network=network, brand_id=1, gp_id=player, game_type=game)

    rows = [play(1, "n1"), play(1, None), play(2, "n1"), play(2, None), play(3, "n2"), play(4, "n1", hour=22), play(1, "n1", player=None), play(1, "n1", game=None)]
    exact = retention.retention_flags_per_first_play(frame(spark, "game_sessions", rows * 2)).collect()
    # Day 2 counts for n1 only: n2 has no first play, day 4 has another hour, and a missing network matches nothing.
    assert Counter((r["network"], tuple(_true_offsets(r))) for r in exact) == {("n1", (1,)): 2, (None, ()): 2}
    assert Counter(r["network"] for r in retention.new_user_retention(frame(spark, "game_sessions", rows * 2)).collect()) == {"n1": 4, None: 2}
    by_day = retention.retention_day_grain(frame(spark, "game_sessions", rows * 2)).collect()
    assert Counter((r["network"], r["day1_retention"], r["day2_retention"], r["day3_retention"]) for r in by_day) == {
        ("n1", True, False, True): 2, (None, False, False, False): 2}
    assert retention.new_user_retention(frame(spark, "game_sessions", [])).isEmpty()


def test_returns_are_found_without_a_row_for_each_offset(plays):
    for flags in (retention.retention_flags_per_first_play(plays), retention.retention_day_grain(plays)):
        assert "Generate" not in flags._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture()
def wagers(spark):
    return frame(spark, "wager_stats", wager_rows())


NEW, NEW_R, EXIST_R, RE = (activity.NEW_USER, activity.NEW_RETURNED, activity.EXISTING_RETURNED,
                           activity.RE_ENGAGED)


def test_lifecycle_golden(wagers):
    rows = activity.user_activity(wagers).orderBy("gp_id", "aggregated_at").collect()
    labels = {}
    for r in rows:
        labels.setdefault(r["gp_id"], []).append(r["user_classification"])
    assert labels[1] == [NEW, NEW_R, EXIST_R, RE, EXIST_R]
    assert labels[2] == [NEW]
    assert labels[3] == [NEW, NEW_R]
    assert labels[4] == [NEW, NEW, RE, RE]
    assert None not in labels
    new_months = Counter((r["gp_id"], r["aggregated_at"].month, r["aggregated_at"].year) for r in rows
                         if r["identifying_new_users"] == activity.NEW_USER)
    assert {p for p, _, _ in new_months} == {1, 2, 3, 4}
    assert len({(p, m, y) for p, m, y in new_months}) == 4


def test_monthly_activity_keeps_null_player(wagers):
    rows = activity.monthly_activity(activity.daily_rollup(wagers)).collect()
    assert any(r["gp_id"] is None for r in rows)
    p1 = sorted((r["month"], r["previous_month_play"]) for r in rows if r["gp_id"] == 1)
    assert p1[3] == (dt.datetime(2023, 6, 1), dt.datetime(2023, 3, 1))


def test_transitions_conserve_players(wagers):
    trans = activity.lifecycle_transitions(activity.user_activity(wagers), "2024-06-01").collect()
    assert all(r["to_state"] != activity.NEW_USER for r in trans)
    shares = activity.steady_state([(r["from_state"], r["to_state"], r["players"]) for r in trans],
                                   list(activity.LIFECYCLE_STATES))
    assert abs(sum(shares.values()) - 1.0) < 1e-9 and shares[activity.NEW_USER] == 0.0


def test_transitions_fill_inactive_months_and_skip_players_after_the_period(spark):
    rows = [r for r in wager_rows() if r["gp_id"] == 1]
    rows.append(dict(rows[0], gp_id=5, aggregated_at=dt.datetime(2023, 9, 10, 12)))
    wagers = frame(spark, "wager_stats", rows)
    trans = activity.lifecycle_transitions(activity.user_activity(wagers), "2023-08-01").collect()
    got = sorted((r["month"].month, r["from_state"], r["to_state"], r["players"]) for r in trans)
    A = activity
    assert got == [(2, A.NEW_USER, A.NEW_RETURNED, 1), (3, A.NEW_RETURNED, A.EXISTING_RETURNED, 1),
                   (4, A.EXISTING_RETURNED, A.INACTIVE, 1), (5, A.INACTIVE, A.INACTIVE, 1),
                   (6, A.INACTIVE, A.RE_ENGAGED, 1), (7, A.RE_ENGAGED, A.EXISTING_RETURNED, 1),
                   (8, A.EXISTING_RETURNED, A.INACTIVE, 1)]


def test_cohort_revenue_counts_each_player_once_per_month(spark):
    wagers = frame(spark, "wager_stats", wager_rows())
    rows = activity.lifecycle_cohort_revenue(activity.user_activity(wagers)).collect()
    p4 = {(r["month"].month, r["user_classification"]): (r["players"], r["bet"])
          for r in rows if r["cohort_month"] == dt.datetime(2023, 1, 1) and r["month"].year == 2023}
    # Players 1, 2 and 4 start in January 2023; player 4 has two rows in January and March.
    assert p4[(1, activity.NEW_USER)] == (3, Decimal("40.00"))
    assert p4[(3, activity.RE_ENGAGED)] == (1, Decimal("20.00"))


def test_monthly_hold_by_game(spark):
    rows = wager_rows()
    rows.append(dict(rows[0], general_game_type="Table", bet=Decimal("0.00"), ggr=Decimal("1.00")))
    out = {(r["month"], r["general_game_type"]): r
           for r in activity.monthly_hold_by_game(frame(spark, "wager_stats", rows)).collect()}
    jan = out[(dt.datetime(2023, 1, 1), "Slots")]
    # Players 1, 2 and 4 plus one row without a player; player 2's December 2022 row is before the cutoff.
    assert (jan["players"], jan["bet"], jan["ggr"], jan["hold_pct"]) == (3, Decimal("50.00"), Decimal("5.00"), 10.0)
    assert out[(dt.datetime(2023, 1, 1), "Table")]["hold_pct"] is None


def test_top_spenders_exact_ranking(spark):
    rows = [dict(aggregated_at=dt.datetime(2023, 5, 1), gp_id=p, brand_id=1, site_id=1, currency="EUR",
                 category_id=1, general_game_type="Slots", bet=Decimal(p), loaded_at=dt.datetime(2023, 5, 1))
            for p in range(1, 31)]
    top = activity.top_spenders(frame(spark, "wager_stats", rows), k=5).orderBy("rank").collect()
    assert [r["gp_id"] for r in top] == [30, 29, 28, 27, 26]


def test_isotonic_fit_laws(spark):
    import pandas as pd

    pdf = pd.DataFrame({"location": ["L"] * 6,
                        "date": pd.to_datetime(["2020-01-01", "2020-01-02", "2020-01-03", "2020-01-03",
                                                "2020-01-04", "2020-01-05"]),
                        "total_cases": [1.0, 5.0, 3.0, 2.0, 6.0, 6.0]})
    out = epidemic.isotonic_by_date(pdf)
    fitted = out.sort_values("date")["fitted_total_cases"].tolist()
    assert all(a <= b + 1e-12 for a, b in zip(fitted, fitted[1:]))
    assert abs(sum(fitted) - pdf["total_cases"].sum()) < 1e-9
    same_day = out[out["date"] == pd.Timestamp("2020-01-03")]["fitted_total_cases"].unique()
    assert len(same_day) == 1
    assert fitted == pytest.approx([1.0, 10 / 3, 10 / 3, 10 / 3, 6.0, 6.0])


def test_growth_fit_against_numpy(spark):
    import math

    import numpy as np
    rows = [dict(continent="X", location="L", date=dt.datetime(2021, 3, 1) + dt.timedelta(days=i),
                 new_cases=float(round(10 * math.exp(0.1 * i) + (3 if i % 2 else 0))))
            for i in range(20)]
    cases = frame(spark, "case_reports", rows)
    out = {r["date"]: r for r in epidemic.case_growth_fit(cases).collect()}
    last = out[dt.datetime(2021, 3, 20)]
    xs = np.arange(6, 20, dtype=float)
    ys = np.log([rows[i]["new_cases"] for i in range(6, 20)])
    assert last["n_days"] == 14
    assert last["growth_rate"] == pytest.approx(np.polyfit(xs, ys, 1)[0], rel=1e-9)
    assert out[dt.datetime(2021, 3, 3)]["growth_rate"] is None


def test_forecast_extends_trend(spark):
    import math
    rows = [dict(continent="X", location="L", date=dt.datetime(2021, 3, 1) + dt.timedelta(days=i),
                 new_cases=100.0 * math.exp(0.05 * i)) for i in range(30)]
    out = epidemic.case_forecast(frame(spark, "case_reports", rows)).orderBy("horizon").collect()
    assert len(out) == 14
    assert out[0]["forecast_new_cases"] == pytest.approx(100.0 * math.exp(0.05 * 30), rel=1e-6)
    assert out[0]["forecast_date"] == dt.datetime(2021, 3, 31)


def test_typed_counts_quarantine(spark):
    rows = case_rows() + [dict(continent="X", location="Q", date=day(4), total_deaths="12.5", new_deaths="x"),
                          dict(continent="X", location="Q", date=day(5), total_deaths=" 7 ", new_deaths="")]
    typed, bad = epidemic.typed_counts(frame(spark, "case_reports", rows), ["total_deaths", "new_deaths"])
    assert typed.count() + bad.count() == len(rows)
    assert [r["failed_column"] for r in bad.collect()] == ["total_deaths"]
    q = [r for r in typed.collect() if r["location"] == "Q"][0]
    assert (q["total_deaths"], q["new_deaths"]) == (7, 0)


def test_retention_curve(spark):
    def r(player, d, month=1, hour=0, game="slots"):
        return dict(aggregated_at=day(d, hour, month), network="n1", brand_id=1, site_id=1, gp_id=player,
                    country_id=1, game_type=game, rounds=1, loaded_at=day(d, hour, month))
    rows = [r(1, 1, hour=10), r(1, 1, hour=12), r(1, 2), r(1, 31), r(1, 1, month=2)]
    rows += [r(2, 1, hour=23), r(2, 3), r(3, 1, game=None), r(3, 5, game=None)]
    out = retention.retention_curve(frame(spark, "game_sessions", rows)).collect()
    got = sorted((r["game_type"], r["day_offset"], r["new_players"], r["active_players"], r["active_share"])
                 for r in out)
    # Offset 30 (January 31) is kept and offset 31 (February 1) is past the curve.
    assert got == [("slots", 0, 2, 2, 1.0), ("slots", 1, 2, 1, 0.5), ("slots", 2, 2, 1, 0.5),
                   ("slots", 30, 2, 1, 0.5)]


def test_first_play_funnel(spark, plays):
    wag = frame(spark, "wager_stats", [
        dict(aggregated_at=dt.datetime(2024, 1, 20), gp_id=1, brand_id=1, site_id=1, currency="EUR",
             category_id=1, general_game_type="Slots", game_type="slots", bet=Decimal("5.00"),
             loaded_at=dt.datetime(2024, 1, 20))])
    flags = retention.retention_flags_per_first_play(plays)
    out = {(r["game_type"]): r for r in retention.first_play_funnel(flags, wag).collect()}
    assert out["slots"]["new_players"] == 7
    assert out["slots"]["retained_d7"] == 1
    assert out["slots"]["first_month_bet"] == Decimal("5.00")
    assert out["poker"]["first_month_bet"] == Decimal("0.00")


def test_plans_have_no_python_udf_or_cartesian(spark, plays, wagers):
    for df in (retention.new_user_retention(plays), activity.user_activity(wagers)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
