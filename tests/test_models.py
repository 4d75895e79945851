"""Held-out accuracy of the learned scores on built rows that carry a known signal (made up for the tests)."""

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rollwise.operators import models
from tests.builders import frame


def test_price_model_beats_median_on_holdout(spark):
    rng = random.Random(3)
    uses = ["A", "B", "C"]
    rows = []
    for i in range(1200):
        acres = rng.uniform(0.1, 2.0)
        use = uses[i % 3]
        price = 50000 * (1 + uses.index(use)) * acres * math.exp(rng.gauss(0, 0.05))
        rows.append(dict(UniqueID=i, ParcelID=f"P{i}", LandUse=use, PropertyAddress=f"{i} ST, TOWN{i % 4}",
                         SaleDate=dt.datetime(2015, 1 + i % 12, 1), SalePrice=Decimal(f"{price:.2f}"),
                         LegalReference=f"L{i}", Acreage=acres, YearBuilt=None if i % 7 == 0 else 1990))
    scored = models.sale_price_model(frame(spark, "parcel_sales", rows))
    assert scored.count() == len(rows)
    hold = scored.where("split = 'holdout'").select(
        F.abs(F.log("SalePrice") - F.log("predicted_price")).alias("err"), F.log("SalePrice").alias("y"))
    med = hold.approxQuantile("y", [0.5], 0.0)[0]
    model_err = hold.agg(F.avg("err")).first()[0]
    base_err = hold.agg(F.avg(F.abs(F.col("y") - F.lit(med)))).first()[0]
    assert model_err < 0.8 * base_err


def test_churn_model_ranks_quiet_players_higher(spark):
    rng = random.Random(5)
    rows = []
    for p in range(400):
        big = p % 2 == 0
        for m in range(1, 7):
            if m > 1 and not big and rng.random() < 0.7:
                continue
            rows.append(dict(aggregated_at=dt.datetime(2023, m, 3), gp_id=p, brand_id=1, site_id=1,
                             currency="EUR", category_id=1, general_game_type="Slots", game_type="slots",
                             bet=Decimal("500.00") if big else Decimal("5.00"), bet_count=1,
                             loaded_at=dt.datetime(2023, m, 3)))
    wagers = frame(spark, "wager_stats", rows)
    plays = frame(spark, "game_sessions", [])
    scored = models.churn_risk_model(wagers, plays)
    probs = [r["churn_probability"] for r in scored.collect()]
    assert all(0.0 <= x <= 1.0 for x in probs)
    hold = scored.where("split = 'holdout' AND churned IS NOT NULL").withColumn("label", F.col("churned").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(hold)
    assert auc > 0.7


def test_tables_without_anything_to_learn_from(spark):
    sale = dict(UniqueID=1, ParcelID="P", LandUse="A", SaleDate=dt.datetime(2015, 1, 1), LegalReference="L")
    assert models.sale_price_model(frame(spark, "parcel_sales", [])).count() == 0
    assert [row.predicted_price for row in models.sale_price_model(frame(spark, "parcel_sales", [sale])).collect()] == [None]
    assert models.churn_risk_model(frame(spark, "wager_stats", []), frame(spark, "game_sessions", [])).count() == 0
