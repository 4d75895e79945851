import pytest

from rollwise.plans import epidemic as E
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (E.country_rows, E.COUNTRY_ROWS_SQL),
    (E.case_series, E.CASE_SERIES_SQL),
    (E.case_fatality_rate, E.CASE_FATALITY_RATE_SQL),
    (E.infection_rate, E.INFECTION_RATE_SQL),
    (E.peak_infection_rate, E.PEAK_INFECTION_RATE_SQL),
    (E.deaths_by_country, E.DEATHS_BY_COUNTRY_SQL),
    (E.deaths_by_aggregate_row, E.DEATHS_BY_AGGREGATE_ROW_SQL),
    (E.deaths_by_continent, E.DEATHS_BY_CONTINENT_SQL),
    (E.global_daily_totals, E.GLOBAL_DAILY_TOTALS_SQL),
    (E.global_daily_view, E.GLOBAL_DAILY_TOTALS_SQL),
    (E.running_vaccinations, E.RUNNING_VACCINATIONS_SQL),
    (E.vaccination_view, E.RUNNING_VACCINATIONS_SQL),
    (E.percent_vaccinated, E.PERCENT_VACCINATED_SQL),
    (E.percent_vaccinated_staged, E.PERCENT_VACCINATED_STAGED_SQL),
    (E.peak_vaccination_share, E.PEAK_VACCINATION_SHARE_SQL),
    (E.vaccination_milestones, E.VACCINATION_MILESTONES_SQL),
    (E.weekly_case_totals, E.WEEKLY_CASE_TOTALS_SQL),
    (E.case_reporting_gaps, E.CASE_REPORTING_GAPS_SQL),
    (E.typed_case_reports, E.TYPED_CASE_REPORTS_SQL),
    (E.case_growth_fit, E.CASE_GROWTH_FIT_SQL),
    (E.rolling_case_averages, E.ROLLING_CASE_AVERAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), sql, path)
