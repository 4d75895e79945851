"""Epidemic time-series reports over daily case and vaccination reports.

Inputs are the raw report tables: ``cases`` has one row per location and day (bloc
total rows carry a NULL continent) and ``vaccinations`` one row per location and day.
Exact repeated rows are possible in both and are counted as they are stored unless a
report says otherwise.

Scale notes: every report is either a filter/projection (no shuffle), a grouped
aggregate (partial aggregation before the shuffle), or a running total. Running totals
are computed on a per-(location, date) pre-aggregate, so the window's input per
location is bounded by the number of report days, however many rows one location has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollwise.functions.columns import WHOLE_NUMBER_PATTERN, contains_ignore_case, percent, whole_number


def _is_country():
    return F.col("continent").isNotNull()


def countries(cases: DataFrame) -> DataFrame:
    """Rows that describe a single country (continent present, even if empty)."""
    return cases.where(_is_country())


def country_rows(cases: DataFrame) -> DataFrame:
    """Every country row with all columns, sorted by location then date."""
    return countries(cases).orderBy("location", "date")


def case_series(cases: DataFrame) -> DataFrame:
    """Case and death series per country and day with population, for charting."""
    return (countries(cases)
            .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
            .orderBy("location", "date"))


def case_fatality_rate(cases: DataFrame, pattern: str = "states") -> DataFrame:
    """Deaths as a percentage of cases for countries whose name contains ``pattern`` (any case)."""
    return (countries(cases)
            .where(contains_ignore_case("location", pattern))
            .select("location", "date", "total_cases", "total_deaths",
                    percent(whole_number("total_deaths"), "total_cases").alias("DeathPercentage"))
            .orderBy("location", "date"))


def infection_rate(cases: DataFrame) -> DataFrame:
    """Share of the population infected so far, per country and day."""
    return (countries(cases)
            .select("location", "date", "population", "total_cases",
                    percent("total_cases", "population").alias("PercentPopulationInfected"))
            .orderBy("location", "date"))


def peak_infection_rate(cases: DataFrame) -> DataFrame:
    """Highest case count and infected share per country and population, highest share first."""
    return (countries(cases)
            .groupBy("location", "population")
            .agg(F.max("total_cases").alias("HighestInfectionCount"),
                 F.max(percent("total_cases", "population")).alias("PercentPopulationInfected"))
            .orderBy(F.desc_nulls_last("PercentPopulationInfected")))


def _max_deaths(rows: DataFrame, key: str) -> DataFrame:
    return (rows.groupBy(key)
            .agg(F.max(whole_number("total_deaths", "int")).alias("TotalDeathCount"))
            .orderBy(F.desc_nulls_last("TotalDeathCount")))


def deaths_by_country(cases: DataFrame) -> DataFrame:
    """Highest cumulative death count per country (numeric, so '10' beats '9'), largest first."""
    return _max_deaths(countries(cases), "location")


def deaths_by_aggregate_row(cases: DataFrame) -> DataFrame:
    """Highest cumulative death count per bloc total row (rows without a continent)."""
    return _max_deaths(cases.where(F.col("continent").isNull()), "location")


def deaths_by_continent(cases: DataFrame) -> DataFrame:
    """Per continent, the largest single-country cumulative death count (a maximum, not a sum)."""
    return _max_deaths(countries(cases), "continent")


def global_daily_totals(cases: DataFrame, sort: bool = True) -> DataFrame:
    """Per day, new cases and new deaths summed over countries, with deaths per cases in percent.

    The column names follow the published report even though the figures are daily.
    """
    daily = (countries(cases)
             .groupBy("date")
             .agg(F.sum("new_cases").alias("total_cases"),
                  F.sum(whole_number("new_deaths", "int")).alias("total_deaths"))
             .withColumn("DeathPercentage", percent("total_deaths", "total_cases")))
    return daily.orderBy("date") if sort else daily


def vaccination_pairs(cases: DataFrame, vaccinations: DataFrame, countries_only: bool = True) -> DataFrame:
    """Case rows paired with vaccination rows of the same location text and date.

    Unmatched rows drop out; repeated rows on either side multiply the pairs.
    """
    v = vaccinations.select("location", "date", "new_vaccinations")
    return _case_side(cases, countries_only).join(v, ["location", "date"], "inner")


def _case_side(cases: DataFrame, countries_only: bool) -> DataFrame:
    c = cases.select("continent", "location", "date", "population")
    return c.where(_is_country()) if countries_only else c


def _running_doses(cases: DataFrame, vaccinations: DataFrame, doses, countries_only: bool) -> DataFrame:
    """Running dose total per location up to and including each date, over joined pairs.

    A day's total over its pairs is (case rows that day) x (sum of that day's doses),
    so each side is reduced to one row per (location, date) before they meet, and the
    window sorts at most one row per report day. Rows sharing a date share the total;
    it stays NULL until a value has been seen.
    """
    case_rows = _case_side(cases, countries_only).groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("_n"))
    day_doses = vaccinations.groupBy("location", "date").agg(F.sum(doses).alias("_s"))
    per_day = case_rows.join(day_doses, ["location", "date"], "inner").select(
        "location", "date", (F.col("_n") * F.col("_s")).alias("_day_doses"))
    upto = (Window.partitionBy("location").orderBy("date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.select("location", "date", F.sum("_day_doses").over(upto).alias("_running"))


def running_vaccinations(cases: DataFrame, vaccinations: DataFrame, sort: bool = True,
                         countries_only: bool = True) -> DataFrame:
    """Per country pair row, the day's doses and the running total of doses so far."""
    pairs = vaccination_pairs(cases, vaccinations, countries_only)
    running = _running_doses(cases, vaccinations, whole_number("new_vaccinations"), countries_only)
    out = (pairs.join(running, ["location", "date"], "inner")
           .select("continent", "location", "date", "population", "new_vaccinations",
                   F.col("_running").alias("RollingPeopleVaccinated")))
    return out.orderBy("location", "date") if sort else out


def percent_vaccinated(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running vaccination rows renamed for reporting, plus the running total as a share of population."""
    return (running_vaccinations(cases, vaccinations, sort=False)
            .toDF("Continent", "Location", "Date", "Population", "new_vaccinations",
                  "RollingPeopleVaccinated")
            .withColumn("PercentVaccinated", percent("RollingPeopleVaccinated", "Population")))


# Shares of population (percent) reached by running vaccination doses, reported as milestones.
VACCINATION_MILESTONES = (10, 25, 50, 100)


def vaccination_milestones(cases: DataFrame, vaccinations: DataFrame,
                           thresholds=VACCINATION_MILESTONES) -> DataFrame:
    """Per country, the first report day whose running doses reached each share of the population.

    Each day counts with the population in force on it; ``Population`` is the latest one. A
    milestone is NULL until the running total reaches it. One partially aggregated
    ``groupBy`` over the running rows; nothing is sorted per country.
    """
    shares = percent_vaccinated(cases, vaccinations)
    return (shares.groupBy("Location")
            .agg(F.max_by("Population", "Date").alias("Population"),
                 *[F.min(F.when(F.col("PercentVaccinated") >= F.lit(float(t)), F.col("Date")))
                   .alias(f"first_date_{t}pct") for t in thresholds]))


def peak_vaccination_share(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country and population, the highest running vaccination total and its share."""
    return (percent_vaccinated(cases, vaccinations)
            .groupBy("Location", "Population")
            .agg(F.max("RollingPeopleVaccinated").alias("MaxRollingVaccinated"),
                 F.max("PercentVaccinated").alias("MaxPercentVaccinated"))
            .orderBy(F.desc_nulls_last("MaxPercentVaccinated")))


# Whole-number decimal used by the staged vaccination table.
WHOLE_DECIMAL = "decimal(18,0)"


def staged_vaccination_rows(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Joined pairs for every location (blocs included), typed as the staging table stores them."""
    pairs = vaccination_pairs(cases, vaccinations, countries_only=False)
    doses = whole_number("new_vaccinations").cast(WHOLE_DECIMAL)
    running = _running_doses(cases, vaccinations, doses, countries_only=False)
    return (pairs.join(running, ["location", "date"], "inner")
            .select(F.col("continent").alias("Continent"), F.col("location").alias("Location"),
                    F.col("date").alias("Date"),
                    F.col("population").cast(WHOLE_DECIMAL).alias("Population"),
                    doses.alias("New_vaccinations"),
                    F.col("_running").cast(WHOLE_DECIMAL).alias("RollingPeopleVaccinated")))


def exact_percent(numerator, denominator, scale: int = 6):
    """``numerator / denominator * 100`` in decimal arithmetic, rounded half away from zero."""
    num = F.col(numerator).cast("decimal(38,0)") * F.lit(100)
    den = F.nullif(F.col(denominator), F.lit(0))
    return F.round(F.try_divide(num, den), scale).cast(f"decimal(38,{scale})")


def typed_counts(reports: DataFrame, count_cols: list[str], dtype: str = "bigint",
                 failed_name: str = "failed_column") -> tuple[DataFrame, DataFrame]:
    """Split reports into rows whose count text converts cleanly and rows set aside.

    A count passes when it is NULL, blank (counted as 0) or a signed whole number with
    optional surrounding spaces. Passing rows get numeric counts; failing rows keep their
    text and name the first failing column.
    """
    from rollwise.functions.columns import is_whole_number_text

    failed = F.coalesce(*[F.when(~is_whole_number_text(c, dtype), F.lit(c)) for c in count_cols])
    typed = reports.where(failed.isNull()).withColumns({c: whole_number(c, dtype) for c in count_cols})
    quarantined = reports.where(failed.isNotNull()).withColumn(failed_name, failed)
    return typed, quarantined


# Day numbers are counted from this date in the trailing-window fits.
DAY_ZERO = "2020-01-01"


def _day_number(col: str = "date"):
    return F.datediff(F.to_date(F.col(col)), F.lit(DAY_ZERO).cast("date"))


def trailing_log_fit(cases: DataFrame, days: int = 14) -> DataFrame:
    """Per country and date, a least-squares line through ln(new_cases) over the trailing ``days``.

    Only days with positive new cases take part. Sums over a range window give the
    slope and intercept in closed form; the window holds at most ``days`` rows per
    location and date, and one location's rows are bounded by its report days.
    """
    rows = countries(cases).select("location", "date", "new_cases").distinct()
    valid = F.col("new_cases") > 0
    x = _day_number().cast("double")
    frame = Window.partitionBy("location").orderBy("_x").rangeBetween(-(days - 1), 0)
    prepared = rows.withColumns({
        "_x": _day_number(),
        "_ly": F.when(valid, F.log(F.col("new_cases"))),
        "_xv": F.when(valid, x),
    })
    n = F.count("_ly").over(frame)
    sx, sy = F.sum("_xv").over(frame), F.sum("_ly").over(frame)
    fitted = prepared.select(
        "location", "date", "_x", "new_cases", n.cast("int").alias("n_days"),
        sx.alias("_sx"), sy.alias("_sy"), F.regr_slope("_ly", "_xv").over(frame).alias("_slope"),
        F.avg("new_cases").over(frame).alias("_avg"))
    return fitted.withColumn(
        "_intercept", F.try_divide(F.col("_sy") - F.col("_slope") * F.col("_sx"), F.col("n_days")))


def case_growth_fit(cases: DataFrame, days: int = 14, min_days: int = 7) -> DataFrame:
    """Exponential growth rate of new cases over the trailing window, with the doubling time."""
    fit = trailing_log_fit(cases, days)
    rate = F.when(F.col("n_days") >= min_days, F.col("_slope"))
    return fit.select("location", "date", "n_days", rate.alias("growth_rate")).withColumn(
        "doubling_days", F.when(F.col("growth_rate") > 0, F.log(F.lit(2.0)) / F.col("growth_rate")))


def case_forecast(cases: DataFrame, horizon: int = 14, days: int = 14, min_days: int = 7) -> DataFrame:
    """Daily new cases for the ``horizon`` days after each country's last report.

    With at least ``min_days`` positive days in the trailing window the log-linear
    trend is extended; otherwise the window's average is carried forward (0 if empty).
    """
    fit = trailing_log_fit(cases, days)
    last = (fit.groupBy("location")
            .agg(F.max_by(F.struct("date", "_x", "n_days", "_slope", "_intercept", "_avg"), "date").alias("l"))
            .select("location", "l.*"))
    ahead = last.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    trend = F.exp(F.col("_intercept") + F.col("_slope") * (F.col("_x") + F.col("horizon")))
    use_trend = (F.col("n_days") >= min_days) & F.col("_slope").isNotNull()
    return ahead.select(
        "location",
        F.timestamp_add("DAY", F.col("horizon"), F.col("date")).alias("forecast_date"),
        "horizon",
        F.when(use_trend, trend).otherwise(F.coalesce(F.col("_avg"), F.lit(0.0))).alias("forecast_new_cases"),
        F.when(use_trend, F.lit("log_linear_trend")).otherwise(F.lit("trailing_average")).alias("method"))


def isotonic_by_date(pdf):
    """Least-squares non-decreasing fit of one location's totals in date order (pool adjacent violators).

    Values on the same date form one block that is fitted as a whole, so both get the
    same fitted value; blocks merge while a block's mean exceeds the next one's.
    """
    import numpy as np
    import pandas as pd

    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    codes, dates = pd.factorize(pdf["date"], sort=True)
    y = pdf["total_cases"].to_numpy(dtype="float64")
    weight = np.bincount(codes).astype("float64")
    mean = np.bincount(codes, weights=y) / weight
    vals, wts, spans = [], [], []
    for i in range(len(mean)):
        vals.append(mean[i])
        wts.append(weight[i])
        spans.append(1)
        while len(vals) > 1 and vals[-2] > vals[-1]:
            w = wts[-2] + wts[-1]
            v = (vals[-2] * wts[-2] + vals[-1] * wts[-1]) / w
            s = spans[-2] + spans[-1]
            del vals[-2:], wts[-2:], spans[-2:]
            vals.append(v)
            wts.append(w)
            spans.append(s)
    per_date = np.repeat(np.array(vals), np.array(spans, dtype=int))
    pdf["fitted_total_cases"] = per_date[codes]
    return pdf[["location", "date", "total_cases", "fitted_total_cases"]]


def monotone_total_cases(cases: DataFrame) -> DataFrame:
    """Repair each location's cumulative totals so they never fall, changing them as little as possible.

    Exact repeats count once. The fit runs per location in a grouped pandas function;
    a location holds at most one row per report day and value, bounded by the
    reporting period, not by the table size.
    """
    rows = (cases.where(F.col("total_cases").isNotNull())
            .select("location", "date", "total_cases").distinct())
    schema = "location string, date timestamp_ntz, total_cases double, fitted_total_cases double"
    return rows.groupBy("location").applyInPandas(isotonic_by_date, schema)


def rolling_case_averages(cases: DataFrame, days: int = 7) -> DataFrame:
    """Per country and report day, averages of new cases and new deaths over the trailing ``days``.

    Exact repeated rows count once. The window covers the calendar days [d - days + 1, d]
    and averages the values reported in it (NULLs skipped); ``report_days`` says how many
    report days it held. One location's window input is bounded by its report days.
    """
    rows = countries(cases).select("location", "date", "new_cases", "new_deaths").distinct()
    frame = Window.partitionBy("location").orderBy("_x").rangeBetween(-(days - 1), 0)
    return (rows.withColumns({"_x": _day_number(), "_deaths": whole_number("new_deaths")})
            .select("location", "date",
                    F.count(F.lit(1)).over(frame).cast("int").alias("report_days"),
                    F.avg("new_cases").over(frame).alias("new_cases_avg"),
                    F.avg("_deaths").over(frame).alias("new_deaths_avg")))


def weekly_case_totals(cases: DataFrame) -> DataFrame:
    """Per country and week (weeks start on Monday): new cases and deaths summed, and the weekly change.

    Exact repeated rows count once. ``report_days`` is the number of days reported in the
    week. The change compares with the directly preceding week only; it is NULL when that
    week was not reported or had no cases. The window runs over one row per country and
    week, bounded by the reporting period.
    """
    day = F.to_date("date")
    rows = countries(cases).select("location", "date", "new_cases", "new_deaths").distinct()
    weekly = (rows.groupBy("location", F.date_sub(day, (F.dayofweek(day) + 5) % 7).alias("week_start"))
              .agg(F.count_distinct(day).cast("int").alias("report_days"),
                   F.sum("new_cases").alias("new_cases"),
                   F.sum(whole_number("new_deaths")).alias("new_deaths")))
    prior = Window.partitionBy("location").orderBy("week_start")
    consecutive = F.lag("week_start").over(prior) == F.date_sub("week_start", 7)
    previous = F.when(consecutive, F.lag("new_cases").over(prior))
    return weekly.select("location", "week_start", "report_days", "new_cases", "new_deaths",
                         previous.alias("previous_week_new_cases"),
                         percent(F.col("new_cases") - previous, previous).alias("new_cases_change_pct"))


def case_reporting_gaps(cases: DataFrame) -> DataFrame:
    """Per country: first and last report day, days reported, days missing between them, longest gap.

    A data-quality check before trusting running totals. A gap is a run of calendar days
    without a report between two reported days. The window runs over one row per
    country and report day, bounded by the reporting period.
    """
    days = (countries(cases).select("location", F.to_date("date").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    prior = Window.partitionBy("location").orderBy("day")
    gaps = days.withColumn("_gap", F.datediff("day", F.lag("day").over(prior)) - 1)
    return (gaps.groupBy("location")
            .agg(F.min("day").alias("first_report"), F.max("day").alias("last_report"),
                 F.count(F.lit(1)).alias("report_days"),
                 F.coalesce(F.sum("_gap"), F.lit(0)).cast("bigint").alias("missing_days"),
                 F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days")))


def epidemic_waves(cases: DataFrame, vaccinations: DataFrame, threshold: float = 50.0, gap: int = 14) -> DataFrame:
    """Waves of each country: report days with an incidence of ``threshold`` or more, at most ``gap`` days apart.

    A day's incidence is its last 7 calendar days' new cases per 100,000 people. Cases and deaths are all those from
    the first to the last day, and doses those given before the first one. Copies of a report count once. All windows
    are over one location's report days.
    """
    place = Window.partitionBy("location").orderBy("day")
    so_far = place.rowsBetween(Window.unboundedPreceding, 0)
    week = Window.partitionBy("location").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    days = (countries(cases).dropDuplicates(["location", "date"])
            .select("location", F.to_date("date").alias("day"), "population", F.coalesce("new_cases", F.lit(0.0)).alias("new_cases"),
                    F.coalesce(whole_number("new_deaths"), F.lit(0)).alias("new_deaths"))
            .withColumns({"incidence": F.when(F.col("population") > 0, F.sum("new_cases").over(week) / F.col("population") * 100_000),
                          "cases": F.sum("new_cases").over(so_far), "deaths": F.sum("new_deaths").over(so_far)}))
    begins = F.coalesce(F.datediff("day", F.lag("day").over(place)) > gap, F.lit(True))
    waves = (days.where(F.col("incidence") >= threshold).withColumn("begins", begins.cast("int"))
             .withColumn("wave", F.sum("begins").over(so_far)).groupBy("location", "wave")
             .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.max("incidence").alias("peak_incidence"),
                  F.max_by("day", F.struct("incidence", -F.unix_date("day"))).alias("peak_day"),
                  F.min_by(F.struct((F.col("cases") - F.col("new_cases")).alias("cases"), (F.col("deaths") - F.col("new_deaths")).alias("deaths"),
                                    "population"), "day").alias("before"),
                  F.max_by(F.struct("cases", "deaths"), "day").alias("after")))
    doses = (vaccinations.dropDuplicates(["location", "date"])
             .select(F.col("location").alias("of"), F.to_date("date").alias("given_on"), whole_number("new_vaccinations").alias("doses")))
    given = (waves.select("location", "start_day").join(doses, (F.col("location") == F.col("of")) & (F.col("given_on") < F.col("start_day")), "left")
             .groupBy("location", "start_day").agg(F.coalesce(F.sum("doses"), F.lit(0)).alias("doses")))
    return (waves.join(given, ["location", "start_day"])
            .select("location", "start_day", "end_day", "peak_day", "peak_incidence",
                    (F.col("after.cases") - F.col("before.cases")).alias("cases"), (F.col("after.deaths") - F.col("before.deaths")).alias("deaths"),
                    "before.population", "doses")
            .select("location", "start_day", "end_day", "peak_day", "peak_incidence", "cases", "deaths",
                    F.when(F.col("cases") > 0, percent("deaths", "cases")).alias("fatality_percent"),
                    percent("doses", "population").alias("doses_per_100")))


def known_total(text: str) -> Column:
    """A cumulative count stored as text; NULL unless that is a whole number."""
    return F.when(F.col(text).rlike(WHOLE_NUMBER_PATTERN), F.trim(text).try_cast("double"))


def clean_reports(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cases, deaths and doses of every country and calendar day, from its first to its last case report.

    An unknown total lies on the straight line between the nearest known ones, which may be days outside this
    range; it stays at the last known one, and is 0 before the first. ``estimated`` marks days on which a total follows
    a known one without being known itself. Windows are over one row for each location and day.
    """
    totals = ["total_cases", "total_deaths", "total_doses"]
    reports = countries(cases).select(
        "location", F.to_date("date").alias("day"), "continent", "population",
        F.when(~F.isnan("total_cases"), F.col("total_cases")).alias("total_cases"), known_total("total_deaths").alias("total_deaths"))
    calendar = (reports.groupBy("location").agg(F.min("day").alias("first"), F.max("day").alias("last"))
                .select("location", F.explode(F.sequence("first", "last")).alias("day"), F.lit(True).alias("wanted")))
    doses = vaccinations.select("location", F.to_date("date").alias("day"), known_total("total_vaccinations").alias("total_doses"))
    days = (reports.unionByName(doses, allowMissingColumns=True).unionByName(calendar, allowMissingColumns=True)
            .groupBy("location", "day").agg(*(F.max(name).alias(name) for name in ("wanted", "continent", "population", *totals))))

    place = Window.partitionBy("location").orderBy("day")
    so_far = place.rowsBetween(Window.unboundedPreceding, 0)
    # Later days are taken from the last one backwards: Spark would go over a frame that ends with the partition anew for every row.
    from_last = Window.partitionBy("location").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)

    def nearest_known(total: str, side: WindowSpec) -> Column:
        return F.last(F.when(F.col(total).isNotNull(), F.struct("day", F.col(total).alias("total"))), ignorenulls=True).over(side)

    def filled(total: str) -> Column:
        before, after = F.col(f"{total}_before"), F.col(f"{total}_after")
        share = F.datediff("day", before["day"]) / F.datediff(after["day"], before["day"])
        between = before["total"] + (after["total"] - before["total"]) * share
        return F.struct(F.coalesce(F.col(total), between, before["total"], F.lit(0.0)).alias("total"),
                        (F.col(total).isNull() & before.isNotNull()).alias("estimated"))

    whole = (days.withColumns({"population_after": F.last("population", ignorenulls=True).over(from_last),
                               **{f"{total}_after": nearest_known(total, from_last) for total in totals}})
             .withColumns({"continent": F.last("continent", ignorenulls=True).over(so_far),
                           "population": F.coalesce(F.last("population", ignorenulls=True).over(so_far), "population_after"),
                           **{f"{total}_before": nearest_known(total, so_far) for total in totals}})
             .where("wanted").select("location", "day", "continent", "population", *(filled(total).alias(total) for total in totals)))
    new = [(F.col(f"{total}.total") - F.coalesce(F.lag(f"{total}.total").over(place), F.lit(0.0))).alias(total.replace("total", "new"))
           for total in totals]
    return whole.select("location", "day", "continent", "population", *(F.col(f"{total}.total").alias(total) for total in totals), *new,
                        F.greatest(*(F.col(f"{total}.estimated") for total in totals)).alias("estimated"))
