import pytest

from rollwise.plans import retention as R
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (R.first_activity, R.FIRST_ACTIVITY_SQL),
    (R.new_user_cohort, R.NEW_USER_COHORT_SQL),
    (R.retention_flags_per_first_play, R.RETENTION_FLAGS_PER_FIRST_PLAY_SQL),
    (R.retention_day_grain, R.RETENTION_DAY_GRAIN_SQL),
    (R.retention_rates_by_cohort, R.RETENTION_RATES_BY_COHORT_SQL),
    (R.network_retention_summary, R.NETWORK_RETENTION_SUMMARY_SQL),
    (R.retention_by_country, R.RETENTION_BY_COUNTRY_SQL),
    (R.new_players_per_day_approx, R.NEW_PLAYERS_PER_DAY_SQL),
    (R.game_first_play_funnel, R.GAME_FIRST_PLAY_FUNNEL_SQL),
    (R.retention_curve, R.RETENTION_CURVE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), sql, path)
