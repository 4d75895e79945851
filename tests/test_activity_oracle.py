import pytest

from rollwise.plans import activity as A
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (A.daily_rollup, A.DAILY_ROLLUP_SQL),
    (A.monthly_activity, A.MONTHLY_ACTIVITY_SQL),
    (A.lifecycle_label, A.LIFECYCLE_LABEL_SQL),
    (A.new_or_existing_label, A.NEW_OR_EXISTING_LABEL_SQL),
    (A.lifecycle_monthly_summary, A.LIFECYCLE_MONTHLY_SUMMARY_SQL),
    (A.lifecycle_transitions, A.LIFECYCLE_TRANSITIONS_SQL),
    (A.daily_active_players, A.DAILY_ACTIVE_PLAYERS_SQL),
    (A.monthly_hold_by_game, A.MONTHLY_HOLD_BY_GAME_SQL),
    (A.lifecycle_cohort_revenue, A.LIFECYCLE_COHORT_REVENUE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), sql, path)
