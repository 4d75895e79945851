"""Laws the reports keep on any input: row preservation, idempotence, partition independence, plan shape."""

import inspect

import pytest
from pyspark.sql import functions as F

from rollwise.operators import activity, cleaning, epidemic, retention
from rollwise.plans import activity as activity_plans
from rollwise.plans import cleaning as cleaning_plans
from rollwise.plans import epidemic as epidemic_plans
from rollwise.plans import retention as retention_plans
from rollwise.sources import tables
from tests.conftest import data_dir

FOLDERS = ["odd", "sf0.001"]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("name", FOLDERS)
def test_fill_keeps_rows_and_existing_values(spark, name):
    sales = tables.parcel_sales(spark, data_dir(name))
    filled = cleaning.fill_from_group(sales)
    assert filled.count() == sales.count()
    assert sales.where(F.col("PropertyAddress").isNotNull()).exceptAll(filled).isEmpty()
    unkeyed = sales.where(F.col("ParcelID").isNull())
    assert unkeyed.exceptAll(filled).isEmpty()


@pytest.mark.parametrize("name", FOLDERS)
def test_deduplicate_and_recode_are_idempotent(spark, name):
    sales = tables.parcel_sales(spark, data_dir(name))
    once = cleaning.deduplicate(sales)
    assert same_rows(cleaning.deduplicate(once), once)
    recoded = cleaning.recode_values(sales)
    assert same_rows(cleaning.recode_values(recoded), recoded)


@pytest.mark.parametrize("name", FOLDERS)
def test_each_player_has_exactly_one_new_user_month(spark, name):
    rows = activity.user_activity(tables.wager_stats(spark, data_dir(name)))
    months = (rows.where(F.col("user_classification") == activity.NEW_USER)
              .groupBy("gp_id").agg(F.countDistinct(F.trunc(F.to_date("aggregated_at"), "month")).alias("n")))
    assert months.where(F.col("n") != 1).isEmpty()
    assert months.count() == rows.select("gp_id").distinct().count()
    mismatched = rows.where((F.col("user_classification") == activity.NEW_USER)
                            != (F.col("identifying_new_users") == activity.NEW_USER))
    assert mismatched.isEmpty()


def _reshuffled(df, parts):
    if parts == 1:
        return df.coalesce(1)
    return df.repartition(parts, F.rand(seed=parts))


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, parts):
    folder = data_dir("odd")
    plays = tables.game_sessions(spark, folder)
    wagers = tables.wager_stats(spark, folder)
    sales = tables.parcel_sales(spark, folder)
    cases = tables.case_reports(spark, folder)
    vaccinations = tables.vaccination_reports(spark, folder)
    jobs = [
        lambda p, w, s, c, v: retention.new_user_retention(p),
        lambda p, w, s, c, v: activity.user_activity(w),
        lambda p, w, s, c, v: activity.lifecycle_transitions(activity.user_activity(w)),
        lambda p, w, s, c, v: cleaning.clean_sales(s),
        lambda p, w, s, c, v: epidemic.running_vaccinations(c, v, sort=False),
        lambda p, w, s, c, v: epidemic.weekly_case_totals(c),
        lambda p, w, s, c, v: retention.retention_curve(p),
        lambda p, w, s, c, v: activity.monthly_hold_by_game(w),
    ]
    for job in jobs:
        as_read = job(plays, wagers, sales, cases, vaccinations)
        moved = job(*[_reshuffled(t, parts) for t in (plays, wagers, sales, cases, vaccinations)])
        assert rows_of(moved) == rows_of(as_read)


def _report_functions():
    for module in (epidemic_plans, cleaning_plans, retention_plans, activity_plans):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


def test_plans_have_no_cartesian_row_udf_or_unpartitioned_step(spark):
    folder = data_dir("sf0.001")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        checked = []
        for name, fn in _report_functions():
            plan = fn(spark, folder)._jdf.queryExecution().executedPlan().toString()
            for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "SinglePartition"):
                assert node not in plan, f"{name} plans {node}"
            checked.append(name)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(checked) > 40
