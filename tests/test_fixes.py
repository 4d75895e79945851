"""Edge cases of single reports, on hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollwise.functions.columns import is_whole_number_text
from rollwise.operators.activity import steady_state
from rollwise.operators.epidemic import case_growth_fit
from rollwise.sources import tables
from rollwise.sources.staging import save_table
from rollwise.streaming.maintained import MaintainedTable
from rollwise.streaming.refresh import last_load, refresh_loaded_until
from tests.conftest import data_dir


def test_steady_state_of_a_two_state_chain():
    # a stays with 3 of 4, b leaves with 1 of 2: shares of 2/3 and 1/3.
    counts = [("a", "a", 3), ("a", "b", 1), ("b", "a", 1), ("b", "b", 1)]
    found = steady_state(counts, ["a", "b"])
    assert found["a"] == pytest.approx(2 / 3) and found["b"] == pytest.approx(1 / 3)
    with pytest.raises(ValueError):
        steady_state(counts, ["a", "b"], max_steps=2)


def test_refresh_covers_a_row_loaded_just_after_a_whole_hour(spark, scratch_dir):
    loads = [(1, dt.datetime(2024, 1, 1, 3)), (2, dt.datetime(2024, 1, 1, 12, 0, 0, 400_000))]
    source = spark.createDataFrame(loads, "id long, loaded_at timestamp_ntz")
    table = MaintainedTable(spark, "loads", lambda rows: rows.select("id"), ["id"], scratch_dir + "/loads")
    assert refresh_loaded_until(table, source, "2024-01-01 12:00:00").count() == 1
    assert refresh_loaded_until(table, source, last_load(source)).count() == 2
    assert refresh_loaded_until(table, source, "2024-01-01 05:00:00").count() == 2


def test_constant_cases_never_double(spark):
    rows = [("Europe", "Xland", dt.datetime(2021, 1, 1) + dt.timedelta(days=day), 37) for day in range(40)]
    cases = spark.createDataFrame(rows, "continent string, location string, date timestamp_ntz, new_cases long")
    assert case_growth_fit(cases).where("doubling_days is not null").count() == 0


def test_spaces_alone_are_no_number(spark):
    texts = spark.createDataFrame([("",), (None,), (" 7 ",), ("  ",), ("x",)], "t string")
    assert [row[0] for row in texts.select(is_whole_number_text("t")).collect()] == [True, True, True, False, False]


def test_a_stored_table_isnt_hidden_by_a_view(spark):
    spark.range(5).createOrReplaceTempView("stored_numbers")
    assert save_table(spark.range(2).select(F.col("id")), "stored_numbers").count() == 2


def test_column_names_with_stray_spaces_are_trimmed(spark, scratch_dir):
    sales = tables.parcel_sales(spark, data_dir("sf0.001"))
    sales.withColumnRenamed("UniqueID", "UniqueID ").write.parquet(tables.table_path(scratch_dir, "parcel_sales"))
    found = tables.parcel_sales(spark, scratch_dir)
    assert found.schema == sales.schema
    assert sorted(row.UniqueID for row in found.collect()) == sorted(row.UniqueID for row in sales.collect())
