"""Learned scores built with Spark ML pipelines: sale prices and next-month churn.

Training and scoring are distributed Spark ML jobs. Rows are split into training and
hold-out sets by a hash of the entity id, so the split does not depend on partitioning
and every copy of an entity lands on the same side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwise.functions.columns import month_number, month_start
from rollwise.operators import activity, cleaning
from rollwise.session import checkpoint_dir

# One in HOLDOUT_EVERY entities is held out from training to measure accuracy.
HOLDOUT_EVERY = 5


def holdout_split(id_col: str):
    """'holdout' for one in ``HOLDOUT_EVERY`` ids (by hash), else 'train'."""
    return F.when(F.pmod(F.xxhash64(F.col(id_col)), F.lit(HOLDOUT_EVERY)) == 0, F.lit("holdout")) \
        .otherwise(F.lit("train"))


# -- sale prices -------------------------------------------------------------------------

PRICE_NUMERIC = ("Acreage", "YearBuilt", "Bedrooms", "log_total_value", "sale_year", "sale_month")
PRICE_CATEGORIES = ("LandUse", "city")


def sale_features(sales: DataFrame) -> DataFrame:
    """Per recorded sale: parcel attributes, the cleaned city and the sale's date parts."""
    prepared = (sales.transform(cleaning.standardize_date)
                .transform(cleaning.fill_from_group)
                .transform(cleaning.split_first))
    return prepared.select(
        "UniqueID", "ParcelID", "LandUse", "SalePrice", "LegalReference",
        "SaleDate", "PropertyAddress",
        # Without a comma the address names no city; its text would be a category of its own.
        F.coalesce(F.when(F.contains("PropertyAddress", F.lit(",")), F.nullif(F.trim("PropertySplitCity"), F.lit(""))),
                   F.lit("(unknown)")).alias("city"),
        F.col("Acreage").cast("double").alias("Acreage"),
        F.col("YearBuilt").cast("double").alias("YearBuilt"),
        F.col("Bedrooms").cast("double").alias("Bedrooms"),
        F.log1p(F.col("TotalValue").cast("double")).alias("log_total_value"),
        F.year("SaleDateConverted").cast("double").alias("sale_year"),
        F.month("SaleDateConverted").cast("double").alias("sale_month"),
        F.when(F.col("SalePrice") > 0, F.log(F.col("SalePrice").cast("double"))).alias("log_price"),
        holdout_split("ParcelID").alias("split"))


def _with_missing_indicators(df: DataFrame, cols) -> tuple[DataFrame, list[str]]:
    """Zero-filled copies of numeric columns plus 0/1 columns marking where a value was missing."""
    out, names = df, []
    for c in cols:
        out = out.withColumns({f"{c}_filled": F.coalesce(F.col(c), F.lit(0.0)),
                               f"{c}_missing": F.col(c).isNull().cast("double")})
        names += [f"{c}_filled", f"{c}_missing"]
    return out, names


def _price_pipeline(numeric: list[str]) -> Pipeline:
    stages, encoded = [], []
    for c in PRICE_CATEGORIES:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
        encoded.append(f"{c}_vec")
    stages.append(VectorAssembler(inputCols=numeric + encoded, outputCol="features", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True))
    stages.append(LinearRegression(featuresCol="scaled", labelCol="log_price", predictionCol="log_pred",
                                   regParam=0.05, elasticNetParam=0.5, maxIter=100))
    return Pipeline(stages=stages)


def sale_price_model(sales: DataFrame) -> DataFrame:
    """Learn log sale price from parcel attributes and score every recorded sale.

    Training uses one row per distinct sale (repeated recordings removed) from
    non-held-out parcels with a positive price. Every input row is scored, with NULL if there is no such parcel.
    """
    checkpoint_dir(sales.sparkSession)
    features, numeric = _with_missing_indicators(sale_features(sales), PRICE_NUMERIC)
    features = features.checkpoint()  # read by every step of fitting, and by scoring
    distinct_sales = cleaning.deduplicate(features)
    train = distinct_sales.where((F.col("split") == "train") & F.col("log_price").isNotNull())
    if train.isEmpty():
        return features.select("UniqueID", "ParcelID", "LandUse", "SalePrice", F.lit(None).cast("double").alias("predicted_price"), "split")
    model = _price_pipeline(numeric).fit(train)
    scored = model.transform(features)
    return scored.select("UniqueID", "ParcelID", "LandUse", "SalePrice",
                         F.exp("log_pred").alias("predicted_price"), "split")


# -- churn ---------------------------------------------------------------------------------

CHURN_FEATURES = ("bet", "ggr", "bet_count", "active_days", "games", "rounds", "play_rows",
                  "months_active", "months_since_first", "active_last_month")


def player_months(wagers: DataFrame, plays: DataFrame, since: str = activity.DEFAULT_SINCE) -> DataFrame:
    """Per player and active month: wagering, play volume and month-history features.

    ``churned`` is 1 when the player has no wagering in the next calendar month and NULL
    in the last month of the data, whose next month is not observed yet.
    """
    w = (wagers.where(activity.since_filter(since) & F.col("gp_id").isNotNull())
         .groupBy("gp_id", month_start("aggregated_at").alias("month"))
         .agg(F.sum("bet").cast("double").alias("bet"), F.sum("ggr").cast("double").alias("ggr"),
              F.sum("bet_count").cast("double").alias("bet_count"),
              F.countDistinct(F.to_date("aggregated_at")).cast("double").alias("active_days"),
              F.countDistinct("game_type").cast("double").alias("games")))
    p = (plays.where(activity.since_filter(since) & F.col("gp_id").isNotNull())
         .groupBy("gp_id", month_start("aggregated_at").alias("month"))
         .agg(F.sum("rounds").cast("double").alias("rounds"),
              F.count(F.lit(1)).cast("double").alias("play_rows")))
    last_month = w.agg(F.max("month")).first()[0]
    player = Window.partitionBy("gp_id").orderBy("_m")
    months = (w.join(p, ["gp_id", "month"], "left").na.fill(0.0, ["rounds", "play_rows"])
              .withColumn("_m", month_number("month")))
    return (months
            .withColumn("months_active", F.row_number().over(player).cast("double"))
            .withColumn("months_since_first", (F.col("_m") - F.min("_m").over(Window.partitionBy("gp_id")))
                        .cast("double"))
            .withColumn("_prev", F.lag("_m").over(player))
            .withColumn("_next", F.lead("_m").over(player))
            .withColumn("active_last_month", F.coalesce((F.col("_prev") == F.col("_m") - 1).cast("double"),
                                                        F.lit(0.0)))
            .withColumn("churned", F.when(F.col("month") < F.lit(last_month),
                                          F.coalesce((F.col("_next") != F.col("_m") + 1), F.lit(True))
                                          .cast("double")))
            .withColumn("split", holdout_split("gp_id"))
            .drop("_m", "_prev", "_next"))


def churn_risk_model(wagers: DataFrame, plays: DataFrame, since: str = activity.DEFAULT_SINCE) -> DataFrame:
    """Learn the chance of no wagering next month and score every active player-month.

    Scores are NULL if the past months hold players of one kind only.
    """
    checkpoint_dir(wagers.sparkSession)
    rows = player_months(wagers, plays, since)
    logged = (rows.na.fill(0.0, list(CHURN_FEATURES))
              .withColumns({c: F.log1p(F.greatest(F.col(c), F.lit(0.0)))
                            for c in ("bet", "bet_count", "rounds", "play_rows")}).checkpoint())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="churned", maxIter=50, regParam=0.01),
    ])
    train = logged.where((F.col("split") == "train") & F.col("churned").isNotNull())
    if train.select("churned").distinct().count() < 2:  # nothing to tell apart
        return logged.select("gp_id", "month", F.lit(None).cast("double").alias("churn_probability"), F.col("churned").cast("int").alias("churned"), "split")
    model = pipeline.fit(train)
    return (model.transform(logged)
            .select("gp_id", "month", vector_to_array("probability")[1].alias("churn_probability"),
                    F.col("churned").cast("int").alias("churned"), "split"))
