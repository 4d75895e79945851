"""Epidemic report jobs: each reads the report tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds ``case_reports.parquet`` and
``vaccination_reports.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollwise.operators import epidemic as ops
from rollwise.sources import tables
from rollwise.sources.staging import define_view, save_table, stage

GLOBAL_DAILY_VIEW = "death_percentage_by_date"
VACCINATION_VIEW = "percent_population_vaccinated"
VACCINATION_STAGE = "percent_population_vaccinated_stage"
CLEAN_REPORTS = "epidemic_reports_clean"


def _cases(spark: SparkSession, folder: str) -> DataFrame:
    return tables.case_reports(spark, folder)


def _vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    return tables.vaccination_reports(spark, folder)


def country_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.country_rows(_cases(spark, folder))


def case_series(spark: SparkSession, folder: str) -> DataFrame:
    return ops.case_series(_cases(spark, folder))


def case_fatality_rate(spark: SparkSession, folder: str, pattern: str = "states") -> DataFrame:
    return ops.case_fatality_rate(_cases(spark, folder), pattern)


def infection_rate(spark: SparkSession, folder: str) -> DataFrame:
    return ops.infection_rate(_cases(spark, folder))


def peak_infection_rate(spark: SparkSession, folder: str) -> DataFrame:
    return ops.peak_infection_rate(_cases(spark, folder))


def deaths_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return ops.deaths_by_country(_cases(spark, folder))


def deaths_by_aggregate_row(spark: SparkSession, folder: str) -> DataFrame:
    return ops.deaths_by_aggregate_row(_cases(spark, folder))


def deaths_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    return ops.deaths_by_continent(_cases(spark, folder))


def global_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.global_daily_totals(_cases(spark, folder))


def _over_files(folder: str, query: str) -> str:
    """The query over the report tables' current files, as text for a view."""
    named = ", ".join(f"{name} AS (SELECT * FROM parquet.`{tables.table_path(folder, name)}`)"
                      for name in ("case_reports", "vaccination_reports") if name in query)
    return f"WITH {named} {query}"


def global_daily_view(spark: SparkSession, folder: str) -> DataFrame:
    """Global daily totals published as the view ``death_percentage_by_date`` and read back."""
    return define_view(spark, GLOBAL_DAILY_VIEW, _over_files(folder, _GLOBAL_DAILY))


def running_vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    return ops.running_vaccinations(_cases(spark, folder), _vaccinations(spark, folder))


def percent_vaccinated(spark: SparkSession, folder: str) -> DataFrame:
    return ops.percent_vaccinated(_cases(spark, folder), _vaccinations(spark, folder))


def vaccination_view(spark: SparkSession, folder: str) -> DataFrame:
    """Country running-vaccination rows published as the view ``percent_population_vaccinated``."""
    return define_view(spark, VACCINATION_VIEW, _over_files(folder, _RUNNING_VACCINATIONS))


VACCINATION_STAGE_SCHEMA = T.StructType([
    T.StructField("Continent", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Date", T.TimestampNTZType()),
    T.StructField("Population", T.DecimalType(18, 0)),
    T.StructField("New_vaccinations", T.DecimalType(18, 0)),
    T.StructField("RollingPeopleVaccinated", T.DecimalType(18, 0)),
])


def percent_vaccinated_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Stage running totals for all locations (blocs too) in a typed table, then report shares.

    The staging table is dropped and recreated on every run, so reruns never append twice.
    """
    rows = ops.staged_vaccination_rows(_cases(spark, folder), _vaccinations(spark, folder))
    staged = stage(rows, VACCINATION_STAGE, VACCINATION_STAGE_SCHEMA)
    return staged.withColumn("PercentVaccinated",
                             ops.exact_percent("RollingPeopleVaccinated", "Population"))


def peak_vaccination_share(spark: SparkSession, folder: str) -> DataFrame:
    return ops.peak_vaccination_share(_cases(spark, folder), _vaccinations(spark, folder))


def vaccination_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """First report day on which each country's running doses reached 10, 25, 50 and 100% of its population."""
    return ops.vaccination_milestones(_cases(spark, folder), _vaccinations(spark, folder))


# SQL for the reports above, over tables named case_reports and vaccination_reports.
# The two views are defined by it, as only text sees new files; for the other reports
# it states each result independently of the DataFrame plans (for example, running totals
# as a plain window over the joined rows) and is used to check them.

_WHOLE = "CASE WHEN trim({c}) = '' THEN 0 ELSE TRY_CAST(trim({c}) AS {t}) END"


def _whole(col: str, dtype: str = "BIGINT") -> str:
    return _WHOLE.format(c=col, t=dtype)


def _pct(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) * 100"


COUNTRY_ROWS_SQL = "SELECT * FROM case_reports WHERE continent IS NOT NULL ORDER BY location, date"

CASE_SERIES_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM case_reports WHERE continent IS NOT NULL ORDER BY location, date"""

CASE_FATALITY_RATE_SQL = f"""
SELECT location, date, total_cases, total_deaths,
       {_pct(_whole('total_deaths'), 'total_cases')} AS DeathPercentage
FROM case_reports
WHERE continent IS NOT NULL AND contains(lower(location), 'states')
ORDER BY location, date"""

INFECTION_RATE_SQL = f"""
SELECT location, date, population, total_cases,
       {_pct('total_cases', 'population')} AS PercentPopulationInfected
FROM case_reports WHERE continent IS NOT NULL ORDER BY location, date"""

PEAK_INFECTION_RATE_SQL = f"""
SELECT location, population, MAX(total_cases) AS HighestInfectionCount,
       MAX({_pct('total_cases', 'population')}) AS PercentPopulationInfected
FROM case_reports WHERE continent IS NOT NULL
GROUP BY location, population ORDER BY PercentPopulationInfected DESC NULLS LAST"""

DEATHS_BY_COUNTRY_SQL = f"""
SELECT location, MAX({_whole('total_deaths', 'INTEGER')}) AS TotalDeathCount
FROM case_reports WHERE continent IS NOT NULL GROUP BY location ORDER BY 2 DESC NULLS LAST"""

DEATHS_BY_AGGREGATE_ROW_SQL = f"""
SELECT location, MAX({_whole('total_deaths', 'INTEGER')}) AS TotalDeathCount
FROM case_reports WHERE continent IS NULL GROUP BY location ORDER BY 2 DESC NULLS LAST"""

DEATHS_BY_CONTINENT_SQL = f"""
SELECT continent, MAX({_whole('total_deaths', 'INTEGER')}) AS TotalDeathCount
FROM case_reports WHERE continent IS NOT NULL GROUP BY continent ORDER BY 2 DESC NULLS LAST"""

_GLOBAL_DAILY = f"""
SELECT date, total_cases, total_deaths, {_pct('total_deaths', 'total_cases')} AS DeathPercentage
FROM (
  SELECT date, SUM(new_cases) AS total_cases,
         CAST(SUM({_whole('new_deaths', 'INTEGER')}) AS BIGINT) AS total_deaths
  FROM case_reports WHERE continent IS NOT NULL GROUP BY date) d"""
GLOBAL_DAILY_TOTALS_SQL = f"{_GLOBAL_DAILY} ORDER BY date"

_RUNNING_VACCINATIONS = f"""
SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations,
       CAST(SUM({_whole('v.new_vaccinations')}) OVER (PARTITION BY c.location ORDER BY c.date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS RollingPeopleVaccinated
FROM case_reports c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date
WHERE c.continent IS NOT NULL"""
RUNNING_VACCINATIONS_SQL = f"{_RUNNING_VACCINATIONS} ORDER BY c.location, c.date"

PERCENT_VACCINATED_SQL = f"""
WITH r AS ({RUNNING_VACCINATIONS_SQL})
SELECT continent AS Continent, location AS Location, date AS Date, population AS Population,
       new_vaccinations, RollingPeopleVaccinated,
       {_pct('RollingPeopleVaccinated', 'population')} AS PercentVaccinated
FROM r"""

PEAK_VACCINATION_SHARE_SQL = f"""
WITH p AS ({PERCENT_VACCINATED_SQL})
SELECT Location, Population, MAX(RollingPeopleVaccinated) AS MaxRollingVaccinated,
       MAX(PercentVaccinated) AS MaxPercentVaccinated
FROM p GROUP BY Location, Population ORDER BY 4 DESC NULLS LAST"""

VACCINATION_MILESTONES_SQL = f"""
WITH p AS ({PERCENT_VACCINATED_SQL})
SELECT Location, arg_max(Population, Date) AS Population,
       MIN(CASE WHEN PercentVaccinated >= 10 THEN Date END) AS first_date_10pct,
       MIN(CASE WHEN PercentVaccinated >= 25 THEN Date END) AS first_date_25pct,
       MIN(CASE WHEN PercentVaccinated >= 50 THEN Date END) AS first_date_50pct,
       MIN(CASE WHEN PercentVaccinated >= 100 THEN Date END) AS first_date_100pct
FROM p GROUP BY Location"""

PERCENT_VACCINATED_STAGED_SQL = f"""
WITH r AS (
  SELECT c.continent, c.location, c.date, CAST(c.population AS DECIMAL(18,0)) AS population,
         CAST({_whole('v.new_vaccinations')} AS DECIMAL(18,0)) AS new_vaccinations,
         CAST(SUM({_whole('v.new_vaccinations')}) OVER (PARTITION BY c.location ORDER BY c.date
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,0)) AS rolling
  FROM case_reports c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date)
SELECT continent AS Continent, location AS Location, date AS Date, population AS Population,
       new_vaccinations AS New_vaccinations, rolling AS RollingPeopleVaccinated,
       CAST(ROUND(CAST(rolling AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100, 6)
            AS DECIMAL(38,6)) AS PercentVaccinated
FROM r"""


TYPED_CASES = "case_reports_typed"
TYPED_VACCINATIONS = "vaccination_reports_typed"
CASE_QUARANTINE = "case_reports_quarantine"
VACCINATION_QUARANTINE = "vaccination_reports_quarantine"


def typed_case_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load both report tables into typed tables, setting aside rows with malformed count text.

    Writes the typed case and vaccination tables and a quarantine table for each; the
    returned rows are the stored typed case table.
    """
    from rollwise.sources.staging import save_table

    cases, bad_cases = ops.typed_counts(_cases(spark, folder), ["total_deaths", "new_deaths"])
    vacc, bad_vacc = ops.typed_counts(_vaccinations(spark, folder),
                                      ["new_vaccinations", "total_vaccinations", "people_vaccinated"])
    save_table(bad_cases, CASE_QUARANTINE)
    save_table(bad_vacc, VACCINATION_QUARANTINE)
    save_table(vacc, TYPED_VACCINATIONS)
    return save_table(cases, TYPED_CASES)


def monotone_total_cases(spark: SparkSession, folder: str) -> DataFrame:
    return ops.monotone_total_cases(_cases(spark, folder))


def case_growth_fit(spark: SparkSession, folder: str) -> DataFrame:
    return ops.case_growth_fit(_cases(spark, folder))


def case_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return ops.case_forecast(_cases(spark, folder))


TYPED_CASE_REPORTS_SQL = """
SELECT continent, location, date, population, total_cases, new_cases,
       CASE WHEN trim(total_deaths) = '' THEN 0 ELSE CAST(trim(total_deaths) AS BIGINT) END AS total_deaths,
       CASE WHEN trim(new_deaths) = '' THEN 0 ELSE CAST(trim(new_deaths) AS BIGINT) END AS new_deaths
FROM case_reports
WHERE (total_deaths IS NULL OR trim(total_deaths) = '' OR regexp_full_match(total_deaths, '\\s*[+-]?[0-9]+\\s*'))
  AND (new_deaths IS NULL OR trim(new_deaths) = '' OR regexp_full_match(new_deaths, '\\s*[+-]?[0-9]+\\s*'))"""

CASE_GROWTH_FIT_SQL = """
WITH r AS (SELECT DISTINCT location, date, new_cases FROM case_reports WHERE continent IS NOT NULL),
f AS (SELECT location, date, date_diff('day', DATE '2020-01-01', CAST(date AS DATE)) AS xd,
             CASE WHEN new_cases > 0 THEN ln(new_cases) END AS ly,
             CASE WHEN new_cases > 0 THEN CAST(date_diff('day', DATE '2020-01-01', CAST(date AS DATE)) AS DOUBLE) END AS x
      FROM r),
g AS (SELECT location, date, CAST(regr_count(ly, x) OVER w AS INTEGER) AS n_days, regr_slope(ly, x) OVER w AS slope
      FROM f WINDOW w AS (PARTITION BY location ORDER BY xd RANGE BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT location, date, n_days, CASE WHEN n_days >= 7 THEN slope END AS growth_rate,
       CASE WHEN n_days >= 7 AND slope > 0 THEN ln(2) / slope END AS doubling_days
FROM g"""


def weekly_case_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly new cases and deaths per country with the change from the week before."""
    return ops.weekly_case_totals(_cases(spark, folder))


def case_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report coverage per country: first and last day, days reported, missing days and the longest gap."""
    return ops.case_reporting_gaps(_cases(spark, folder))


def rolling_case_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing averages of new cases and new deaths per country and day."""
    return ops.rolling_case_averages(_cases(spark, folder))


ROLLING_CASE_AVERAGES_SQL = f"""
WITH r AS (SELECT DISTINCT location, date, new_cases, new_deaths FROM case_reports WHERE continent IS NOT NULL)
SELECT location, date, CAST(COUNT(*) OVER w AS INTEGER) AS report_days,
       AVG(new_cases) OVER w AS new_cases_avg, AVG({_whole('new_deaths')}) OVER w AS new_deaths_avg
FROM r WINDOW w AS (PARTITION BY location ORDER BY CAST(date AS DATE) RANGE BETWEEN INTERVAL 6 DAY PRECEDING
                    AND CURRENT ROW)"""

WEEKLY_CASE_TOTALS_SQL = f"""
WITH r AS (SELECT DISTINCT location, date, new_cases, new_deaths FROM case_reports WHERE continent IS NOT NULL),
w AS (SELECT location, CAST(date_trunc('week', CAST(date AS DATE)) AS DATE) AS week_start,
             CAST(COUNT(DISTINCT CAST(date AS DATE)) AS INTEGER) AS report_days,
             SUM(new_cases) AS new_cases, CAST(SUM({_whole('new_deaths')}) AS BIGINT) AS new_deaths
      FROM r GROUP BY 1, 2),
p AS (SELECT *, LAG(week_start) OVER (PARTITION BY location ORDER BY week_start) AS pw,
             LAG(new_cases) OVER (PARTITION BY location ORDER BY week_start) AS pc FROM w)
SELECT location, week_start, report_days, new_cases, new_deaths,
       CASE WHEN pw = week_start - 7 THEN pc END AS previous_week_new_cases,
       CASE WHEN pw = week_start - 7 THEN {_pct('new_cases - pc', 'pc')} END AS new_cases_change_pct
FROM p"""

CASE_REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT location, CAST(date AS DATE) AS day FROM case_reports
           WHERE continent IS NOT NULL AND date IS NOT NULL),
g AS (SELECT location, day, day - LAG(day) OVER (PARTITION BY location ORDER BY day) - 1 AS gap FROM d)
SELECT location, MIN(day) AS first_report, MAX(day) AS last_report, COUNT(*) AS report_days,
       CAST(COALESCE(SUM(gap), 0) AS BIGINT) AS missing_days, CAST(COALESCE(MAX(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY location"""


def clean_epidemic_reports(spark: SparkSession, folder: str, table: str = CLEAN_REPORTS) -> DataFrame:
    """Fill the gaps in both report tables, and store cases, deaths and doses of every country and day as ``table``."""
    return save_table(ops.clean_reports(_cases(spark, folder), _vaccinations(spark, folder)), table)


def epidemic_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's waves with their peak, cases and deaths, and how far vaccination had come when they began."""
    return ops.epidemic_waves(_cases(spark, folder), _vaccinations(spark, folder))


EPIDEMIC_WAVES_SQL = """
WITH c AS (SELECT DISTINCT ON (location, date) location, CAST(date AS DATE) AS day, population, coalesce(new_cases, 0) AS n,
                  coalesce(CAST(nullif(new_deaths, '') AS BIGINT), 0) AS d FROM case_reports WHERE continent IS NOT NULL),
i AS (SELECT location, day, population, CASE WHEN population > 0 THEN sum(n) OVER (
        PARTITION BY location ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / population * 100000 END AS incidence FROM c),
h AS (SELECT *, coalesce(day - lag(day) OVER (PARTITION BY location ORDER BY day) > 14, true) AS b FROM i WHERE incidence >= 50),
w AS (SELECT *, count(*) FILTER (WHERE b) OVER (PARTITION BY location ORDER BY day) AS wave FROM h),
g AS (SELECT location, min(day) AS start_day, max(day) AS end_day, max(incidence) AS peak_incidence, arg_min(population, day) AS population, wave
      FROM w GROUP BY location, wave),
s AS (SELECT g.*, (SELECT min(day) FROM w WHERE w.location = g.location AND w.wave = g.wave AND incidence = peak_incidence) AS peak_day,
             (SELECT sum(n) FROM c WHERE c.location = g.location AND day BETWEEN start_day AND end_day) AS cases,
             (SELECT CAST(sum(d) AS BIGINT) FROM c WHERE c.location = g.location AND day BETWEEN start_day AND end_day) AS deaths,
             (SELECT coalesce(sum(CAST(nullif(new_vaccinations, '') AS BIGINT)), 0) FROM (SELECT DISTINCT ON (location, date) * FROM vaccination_reports) v
              WHERE v.location = g.location AND v.date < start_day) AS doses FROM g)
SELECT location, start_day, end_day, peak_day, peak_incidence, cases, deaths,
       CASE WHEN cases > 0 THEN deaths / cases * 100 END AS fatality_percent, doses / population * 100 AS doses_per_100 FROM s"""

# Known totals are looked up by as-of joins, once from each side of a day.
_KNOWN_TOTAL = r"CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+\s*') THEN CAST(trim({c}) AS DOUBLE) END"
_TOTAL_SIDES = """{t}_known AS (SELECT DISTINCT location, day, {t} AS v FROM {source} WHERE {t} IS NOT NULL),
{t} AS (SELECT c.location, c.day, b.v AS known,
          CASE WHEN b.v IS NULL THEN 0 WHEN a.v IS NULL OR a.day = b.day THEN b.v
               ELSE b.v + (a.v - b.v) * ((c.day - b.day) / (a.day - b.day)) END AS total, b.day < c.day AS estimated
        FROM calendar c ASOF LEFT JOIN {t}_known b ON c.location = b.location AND c.day >= b.day
                        ASOF LEFT JOIN {t}_known a ON c.location = a.location AND c.day <= a.day)"""

CLEAN_EPIDEMIC_REPORTS_SQL = f"""
WITH reports AS (SELECT DISTINCT location, CAST(date AS DATE) AS day, continent, population, total_cases AS cases,
                        {_KNOWN_TOTAL.format(c='total_deaths')} AS deaths FROM case_reports WHERE continent IS NOT NULL),
given AS (SELECT location, CAST(date AS DATE) AS day, {_KNOWN_TOTAL.format(c='total_vaccinations')} AS doses FROM vaccination_reports),
calendar AS (SELECT location, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM reports GROUP BY location),
{", ".join(_TOTAL_SIDES.format(t=t, source=source) for t, source in (("cases", "reports"), ("deaths", "reports"), ("doses", "given")))},
places AS (SELECT location, day, continent FROM reports),
people AS (SELECT location, day, population FROM reports WHERE population IS NOT NULL),
filled AS (
  SELECT c.location, c.day, places.continent, coalesce(p.population, l.population) AS population, cases.total AS total_cases,
         deaths.total AS total_deaths, doses.total AS total_doses,
         coalesce(cases.estimated, false) OR coalesce(deaths.estimated, false) OR coalesce(doses.estimated, false) AS estimated
  FROM calendar c JOIN cases USING (location, day) JOIN deaths USING (location, day) JOIN doses USING (location, day)
    ASOF LEFT JOIN places ON c.location = places.location AND c.day >= places.day
    ASOF LEFT JOIN people p ON c.location = p.location AND c.day >= p.day
    ASOF LEFT JOIN people l ON c.location = l.location AND c.day <= l.day)
SELECT location, day, continent, population, total_cases, total_deaths, total_doses,
       total_cases - lag(total_cases, 1, 0) OVER w AS new_cases, total_deaths - lag(total_deaths, 1, 0) OVER w AS new_deaths,
       total_doses - lag(total_doses, 1, 0) OVER w AS new_doses, estimated
FROM filled WINDOW w AS (PARTITION BY location ORDER BY day)"""
