"""Cleaning steps for recorded property sales.

Each step is a DataFrame -> DataFrame transformation with the column names as
parameters; the defaults are the columns of the parcel sales table. ``clean_sales``
chains them in the order the cleaning job applies them.

Scale notes: only two steps move rows between tasks. Filling shuffles just the rows
that lack an address plus one pre-aggregated donor row per parcel; deduplication is a
grouped ``min_by`` aggregate that reduces every group inside each task before the
shuffle. Neither sorts a whole parcel in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.functions.columns import (day_start, dotted_parts, name_part, split_at_first,
                                        text_equal_loose)
from rollwise.operators.tables import (drop_columns, keep_first_per_group, null_safe_join,
                                       number_within_groups)

# Columns whose equality marks a sale recorded twice.
DUPLICATE_KEYS = ("ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference")
# Columns the cleaned table no longer needs once their content has been split out.
SPENT_COLUMNS = ("OwnerAddress", "TaxDistrict", "PropertyAddress", "SaleDate")
# Short sold-as-vacant codes and their spelled-out values.
VACANT_CODES = {"Y": "Yes", "N": "No"}


def inspect(df: DataFrame, cols: Sequence[str] | None = None, order_by: str | None = "ParcelID") -> DataFrame:
    """The table (or some columns of it) for inspection, sorted by ``order_by`` with NULLs first."""
    out = df.select(*cols) if cols else df
    return out.orderBy(F.col(order_by).asc_nulls_first()) if order_by else out


def standardize_date(df: DataFrame, col: str = "SaleDate", out: str = "SaleDateConverted") -> DataFrame:
    """Cut ``col`` to midnight (keeping its timestamp type) and add the day as a date column."""
    return df.withColumns({col: day_start(col), out: F.to_date(F.col(col))})


def fill_candidates(df: DataFrame, key: str = "ParcelID", id_col: str = "UniqueID",
                    col: str = "PropertyAddress") -> DataFrame:
    """Each row lacking ``col`` beside every other row of its group, with the value it could take.

    The output is inherently one row per (row lacking a value, other row of the group);
    it is an equi-join on ``key``, so adaptive skew handling splits a large group.
    """
    a = df.where(F.col(col).isNull() & F.col(key).isNotNull()).select(id_col, key, col)
    b = df.where(F.col(key).isNotNull()).select(
        F.col(id_col).alias("DonorUniqueID"), F.col(key).alias("DonorParcelID"),
        F.col(col).alias("DonorAddress"))
    return (a.join(b, (a[key] == b["DonorParcelID"]) & (a[id_col] != b["DonorUniqueID"]), "inner")
            .select(id_col, key, col, "DonorUniqueID", "DonorParcelID", "DonorAddress",
                    F.coalesce(F.col(col), F.col("DonorAddress")).alias("FilledAddress")))


def fill_from_group(df: DataFrame, key: str = "ParcelID", id_col: str = "UniqueID",
                    col: str = "PropertyAddress") -> DataFrame:
    """Fill a NULL ``col`` from the lowest-``id_col`` other row of the same ``key`` that has one.

    Rows with a NULL key are never filled; rows that already have a value never change.
    Only the rows that need a value are shuffled; they are joined to one donor per key,
    computed by a partially aggregated ``min_by``.
    """
    cols = df.columns
    needs = F.col(col).isNull() & F.col(key).isNotNull()
    donors = (df.where(F.col(col).isNotNull() & F.col(key).isNotNull())
              .groupBy(key).agg(F.min_by(F.col(col), F.col(id_col)).alias("_donor")))
    filled = (df.where(needs).join(donors, key, "left")
              .withColumn(col, F.col("_donor")).select(*cols))
    return df.where(~needs).unionByName(filled)


def split_first(df: DataFrame, col: str = "PropertyAddress", sep: str = ",",
                outs: tuple[str, str] = ("PropertySplitAddress", "PropertySplitCity")) -> DataFrame:
    """Add the text before and after the first ``sep`` (no separator: NULL, whole text)."""
    head, tail = split_at_first(col, sep)
    return df.withColumns({outs[0]: head, outs[1]: tail})


def split_from_right(df: DataFrame, col: str = "OwnerAddress", separators: str = ",",
                     outs: Sequence[str] = ("OwnerSplitAddress", "OwnerSplitCity", "OwnerSplitState")
                     ) -> DataFrame:
    """Add parts counted from the right after each separator becomes a dot.

    ``outs[-1]`` is the last part, ``outs[-2]`` the one before, and so on. More than four
    parts make every output NULL; an empty part is NULL; nothing is trimmed.
    """
    parts = dotted_parts(col, separators)
    n = len(outs)
    return df.withColumns({name: name_part(parts, n - i) for i, name in enumerate(outs)})


def value_counts(df: DataFrame, col: str = "SoldAsVacant", count_name: str = "n") -> DataFrame:
    """Each distinct value with how often it occurs, rarest first; the NULL group reports 0."""
    return df.groupBy(col).agg(F.count(col).alias(count_name)).orderBy(count_name)


def recode_values(df: DataFrame, col: str = "SoldAsVacant",
                  mapping: Mapping[str, str] = VACANT_CODES) -> DataFrame:
    """Replace codes by their values, matching case-insensitively and ignoring trailing spaces."""
    expr = None
    for code, value in mapping.items():
        expr = (F.when(text_equal_loose(col, code), F.lit(value)) if expr is None
                else expr.when(text_equal_loose(col, code), F.lit(value)))
    return df.withColumn(col, expr.otherwise(F.col(col)) if expr is not None else F.col(col))


def deduplicate(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS, order_col: str = "UniqueID") -> DataFrame:
    """Keep the lowest ``order_col`` row of every group of equal ``keys`` (NULL equal to NULL)."""
    return keep_first_per_group(df, list(keys), order_col)


def duplicates(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS, order_col: str = "UniqueID",
               slices: int | None = None) -> DataFrame:
    """The rows deduplication removes, with their position in the group and the kept row's id."""
    # Few sales are repeated: only groups of two or more are numbered.
    repeated = (df.groupBy(*keys).agg(F.min(order_col).alias("KeptUniqueID"), F.count(F.lit(1)).alias("_copies"))
                .where("_copies > 1").drop("_copies"))
    numbered = number_within_groups(null_safe_join(df, repeated, list(keys)), list(keys), order_col, "row_num", slices)
    return (numbered.where(F.col("row_num") >= 2)
            .select(order_col, *[c for c in df.columns if c in keys], "row_num", "KeptUniqueID"))


def prune_columns(df: DataFrame, cols: Sequence[str] = SPENT_COLUMNS) -> DataFrame:
    """Remove columns that are no longer needed; naming an unknown column is an error."""
    return drop_columns(df, list(cols))


def clean_sales(df: DataFrame) -> DataFrame:
    """The whole cleaning chain, in order.

    Dates are cut to midnight, missing addresses filled, both addresses split, the
    vacant flag recoded, repeated sales removed (seeing the cut dates and filled
    addresses) and the spent columns dropped.
    """
    return (df.transform(standardize_date)
            .transform(fill_from_group)
            .transform(split_first)
            .transform(split_from_right)
            .transform(recode_values)
            .transform(deduplicate)
            .transform(prune_columns))


def sales_by_city_year(clean: DataFrame) -> DataFrame:
    """Sales count, total and average price per trimmed property city and sale year."""
    return (clean.groupBy(F.trim("PropertySplitCity").alias("city"),
                          F.year("SaleDateConverted").alias("sale_year"))
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.sum("SalePrice").cast("decimal(28,2)").alias("total_price"),
                 F.round(F.try_divide(F.sum("SalePrice"), F.count("SalePrice")), 2)
                 .cast("decimal(22,2)").alias("avg_price")))


def owner_occupied_share(clean: DataFrame) -> DataFrame:
    """Per trimmed property city and sale year: sales whose owner lives at the parcel.

    A sale is owner-occupied when its owner street address equals its property street
    address (trimmed, ignoring case). The share is taken over sales that record an owner
    address; it is NULL when none does.
    """
    def street(c):
        return F.upper(F.trim(F.col(c)))

    has_owner = F.col("OwnerSplitAddress").isNotNull()
    occupied = F.coalesce(street("OwnerSplitAddress") == street("PropertySplitAddress"), F.lit(False))
    return (clean.groupBy(F.trim("PropertySplitCity").alias("city"),
                          F.year("SaleDateConverted").alias("sale_year"))
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.count(F.when(has_owner, 1)).alias("n_with_owner_address"),
                 F.count(F.when(occupied, 1)).alias("n_owner_occupied"))
            .withColumn("owner_occupied_share",
                        F.try_divide(F.col("n_owner_occupied").cast("double"),
                                     F.col("n_with_owner_address").cast("double"))))


def price_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile sale price per land use and sale year.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    tasks, so a very large group costs no more memory than a small one; its rank error
    is at most ``n / accuracy``.
    """
    q = F.percentile_approx("SalePrice", [0.5, 0.9], accuracy)
    return (df.where(F.col("SalePrice").isNotNull())
            .groupBy("LandUse", F.year("SaleDate").alias("sale_year"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("LandUse", "sale_year", "n", F.col("_q")[0].alias("p50_price"),
                    F.col("_q")[1].alias("p90_price")))
