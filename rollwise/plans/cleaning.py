"""Property-sale cleaning jobs: each reads ``parcel_sales`` from a folder.

The whole job (``clean_property_sales``) writes the cleaned table once as
``parcel_sales_clean``; the step jobs return the table after a single step so it can be
inspected between steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwise.operators import cleaning as ops
from rollwise.operators import prices
from rollwise.operators.imports import import_sales
from rollwise.operators.matching import match_addresses
from rollwise.session import checkpoint_dir
from rollwise.sources import tables
from rollwise.sources.staging import save_table

CLEAN_TABLE = "parcel_sales_clean"
IMPORTED_TABLE, REJECTED_TABLE = "parcel_sales_imported", "sale_imports_rejected"


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return tables.parcel_sales(spark, folder)


def inspect_parcels(spark: SparkSession, folder: str) -> DataFrame:
    return ops.inspect(_sales(spark, folder))


def standardize_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    return ops.standardize_date(_sales(spark, folder))


def address_fill_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return ops.fill_candidates(_sales(spark, folder))


def fill_property_address(spark: SparkSession, folder: str) -> DataFrame:
    return ops.fill_from_group(_sales(spark, folder))


def split_property_address(spark: SparkSession, folder: str) -> DataFrame:
    return ops.split_first(_sales(spark, folder))


def split_owner_address(spark: SparkSession, folder: str) -> DataFrame:
    return ops.split_from_right(_sales(spark, folder))


def sold_as_vacant_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.value_counts(_sales(spark, folder))


def recode_sold_as_vacant(spark: SparkSession, folder: str) -> DataFrame:
    return ops.recode_values(_sales(spark, folder))


def deduplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    return ops.deduplicate(_sales(spark, folder))


def duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    return ops.duplicates(_sales(spark, folder))


def prune_sale_columns(spark: SparkSession, folder: str) -> DataFrame:
    return ops.prune_columns(_sales(spark, folder))


def clean_property_sales(spark: SparkSession, folder: str, table: str = CLEAN_TABLE) -> DataFrame:
    """Run the whole cleaning chain and store the result as ``table``, replacing earlier versions.

    The raw table is only read. The returned rows are read back from the stored table.
    """
    return save_table(ops.clean_sales(_sales(spark, folder)), table)


def sales_import_load(spark: SparkSession, folder: str, table: str = IMPORTED_TABLE, rejected: str = REJECTED_TABLE) -> DataFrame:
    """Turn raw sale files into typed sales, stored as ``table``; unreadable lines go to ``rejected`` as they are.

    Loaded lines, those that a later line with the same id replaces, and rejected ones add up to the input.
    """
    sales, failing = import_sales(tables.sale_imports(spark, folder))
    save_table(failing, rejected)
    return save_table(sales, table)


def match_permits_to_parcels(spark: SparkSession, folder: str, edits: int = 3) -> DataFrame:
    """The parcel that each building permit belongs to, by its hand-typed address."""
    sales, _ = import_sales(tables.sale_imports(spark, folder))
    return match_addresses(tables.permits(spark, folder), sales, edits)


def renovation_value(spark: SparkSession, folder: str) -> DataFrame:
    """What each kind of building work adds to a price, from parcels sold before and after a permit."""
    checkpoint_dir(spark)
    sales = import_sales(tables.sale_imports(spark, folder))[0].checkpoint()
    permits = tables.permits(spark, folder)
    works = permits.join(match_addresses(permits, sales), "permit_id").checkpoint()  # read twice, and matching is most of the work
    return prices.renovation_value(sales, works)


def _cleaned_once(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned sales, stored for jobs that read them several times."""
    checkpoint_dir(spark)
    return ops.clean_sales(_sales(spark, folder)).checkpoint()


def suspect_sale_prices(spark: SparkSession, folder: str, factor: int = 100) -> DataFrame:
    """Sales priced far from comparable ones, which are mostly entry errors."""
    return prices.suspect_sale_prices(_cleaned_once(spark, folder), factor)


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly house price index from parcels sold more than once."""
    return prices.repeat_sales_index(_cleaned_once(spark, folder))


def sales_by_city_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_city_year(ops.clean_sales(_sales(spark, folder)))


def owner_occupied_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cleaned sales per city and year whose owner's street address is the parcel's own."""
    return ops.owner_occupied_share(ops.clean_sales(_sales(spark, folder)))


def sale_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.price_quantiles(_sales(spark, folder))


# Reference SQL for the cleaning jobs, over a table named parcel_sales. Filling is stated
# as a correlated lookup and deduplication as row numbering, independently of the
# aggregate-and-join plans used above.

_FILLED_ADDRESS = """COALESCE(a.PropertyAddress, CASE WHEN a.ParcelID IS NOT NULL THEN (
    SELECT b.PropertyAddress FROM parcel_sales b
    WHERE b.ParcelID = a.ParcelID AND b.UniqueID <> a.UniqueID AND b.PropertyAddress IS NOT NULL
    ORDER BY b.UniqueID LIMIT 1) END)"""

_SPLIT_FIRST = """CASE WHEN strpos({c}, ',') > 0 THEN substr({c}, 1, strpos({c}, ',') - 1) END AS {head},
       CASE WHEN strpos({c}, ',') > 0 THEN substr({c}, strpos({c}, ',') + 1) ELSE {c} END AS {tail}"""

_PART = "CASE WHEN len(p) <= 4 AND len(p) >= {n} THEN NULLIF(p[len(p) - {n} + 1], '') END"

_RECODE = """CASE WHEN lower(rtrim(SoldAsVacant)) = 'y' THEN 'Yes'
            WHEN lower(rtrim(SoldAsVacant)) = 'n' THEN 'No' ELSE SoldAsVacant END"""

INSPECT_PARCELS_SQL = "SELECT * FROM parcel_sales ORDER BY ParcelID NULLS FIRST"

STANDARDIZE_SALE_DATE_SQL = """
SELECT * REPLACE (CAST(CAST(SaleDate AS DATE) AS TIMESTAMP) AS SaleDate),
       CAST(SaleDate AS DATE) AS SaleDateConverted
FROM parcel_sales"""

ADDRESS_FILL_CANDIDATES_SQL = """
SELECT a.UniqueID, a.ParcelID, a.PropertyAddress, b.UniqueID AS DonorUniqueID,
       b.ParcelID AS DonorParcelID, b.PropertyAddress AS DonorAddress,
       COALESCE(a.PropertyAddress, b.PropertyAddress) AS FilledAddress
FROM parcel_sales a JOIN parcel_sales b ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL"""

FILL_PROPERTY_ADDRESS_SQL = f"""
SELECT a.* REPLACE ({_FILLED_ADDRESS} AS PropertyAddress) FROM parcel_sales a"""

SPLIT_PROPERTY_ADDRESS_SQL = f"""
SELECT *, {_SPLIT_FIRST.format(c='PropertyAddress', head='PropertySplitAddress', tail='PropertySplitCity')}
FROM parcel_sales"""

SPLIT_OWNER_ADDRESS_SQL = f"""
SELECT * EXCLUDE (p), {_PART.format(n=3)} AS OwnerSplitAddress, {_PART.format(n=2)} AS OwnerSplitCity,
       {_PART.format(n=1)} AS OwnerSplitState
FROM (SELECT *, string_split(replace(OwnerAddress, ',', '.'), '.') AS p FROM parcel_sales)"""

SOLD_AS_VACANT_COUNTS_SQL = """
SELECT SoldAsVacant, COUNT(SoldAsVacant) AS n FROM parcel_sales GROUP BY SoldAsVacant ORDER BY n"""

RECODE_SOLD_AS_VACANT_SQL = f"SELECT * REPLACE ({_RECODE} AS SoldAsVacant) FROM parcel_sales"

DEDUPLICATE_SALES_SQL = """
SELECT * FROM parcel_sales
QUALIFY row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
                           ORDER BY UniqueID) = 1"""

DUPLICATE_SALES_SQL = """
SELECT UniqueID, ParcelID, PropertyAddress, SaleDate, SalePrice, LegalReference,
       CAST(row_num AS INTEGER) AS row_num, KeptUniqueID
FROM (SELECT *, row_number() OVER w AS row_num, MIN(UniqueID) OVER w AS KeptUniqueID
      FROM parcel_sales
      WINDOW w AS (PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
                   ORDER BY UniqueID ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
WHERE row_num >= 2"""

PRUNE_SALE_COLUMNS_SQL = """
SELECT * EXCLUDE (OwnerAddress, TaxDistrict, PropertyAddress, SaleDate) FROM parcel_sales"""

CLEAN_PROPERTY_SALES_SQL = f"""
WITH dated AS (
  SELECT * REPLACE (CAST(CAST(SaleDate AS DATE) AS TIMESTAMP) AS SaleDate),
         CAST(SaleDate AS DATE) AS SaleDateConverted FROM parcel_sales),
filled AS (SELECT a.* REPLACE ({_FILLED_ADDRESS} AS PropertyAddress) FROM dated a),
split AS (
  SELECT *, {_SPLIT_FIRST.format(c='PropertyAddress', head='PropertySplitAddress', tail='PropertySplitCity')},
         string_split(replace(OwnerAddress, ',', '.'), '.') AS p FROM filled),
owner AS (
  SELECT * EXCLUDE (p), {_PART.format(n=3)} AS OwnerSplitAddress, {_PART.format(n=2)} AS OwnerSplitCity,
         {_PART.format(n=1)} AS OwnerSplitState FROM split),
recoded AS (SELECT * REPLACE ({_RECODE} AS SoldAsVacant) FROM owner),
kept AS (
  SELECT * FROM recoded
  QUALIFY row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
                             ORDER BY UniqueID) = 1)
SELECT * EXCLUDE (OwnerAddress, TaxDistrict, PropertyAddress, SaleDate) FROM kept"""

SALES_BY_CITY_YEAR_SQL = f"""
WITH c AS ({CLEAN_PROPERTY_SALES_SQL}),
g AS (
  SELECT trim(PropertySplitCity) AS city, CAST(year(SaleDateConverted) AS INTEGER) AS sale_year,
         COUNT(*) AS n_sales, SUM(SalePrice) AS total_price,
         CAST(SUM(SalePrice) * 100 AS HUGEINT) AS cents, COUNT(SalePrice) AS n_priced
  FROM c GROUP BY 1, 2)
SELECT city, sale_year, n_sales, CAST(total_price AS DECIMAL(28,2)) AS total_price,
       CAST(CAST(CASE WHEN n_priced > 0 THEN
         sign(cents) * ((2 * abs(cents) + n_priced) // (2 * n_priced)) END AS DECIMAL(20,0))
         * 0.01 AS DECIMAL(22,2)) AS avg_price
FROM g"""


def sale_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learn sale prices from parcel attributes and score every recorded sale."""
    from rollwise.operators import models

    return models.sale_price_model(_sales(spark, folder))

OWNER_OCCUPIED_SHARE_SQL = f"""
WITH c AS ({CLEAN_PROPERTY_SALES_SQL}),
g AS (
  SELECT trim(PropertySplitCity) AS city, CAST(year(SaleDateConverted) AS INTEGER) AS sale_year,
         COUNT(*) AS n_sales,
         COUNT(*) FILTER (WHERE OwnerSplitAddress IS NOT NULL) AS n_with_owner_address,
         COUNT(*) FILTER (WHERE upper(trim(OwnerSplitAddress)) = upper(trim(PropertySplitAddress)))
           AS n_owner_occupied
  FROM c GROUP BY 1, 2)
SELECT city, sale_year, n_sales, n_with_owner_address, n_owner_occupied,
       CAST(n_owner_occupied AS DOUBLE) / NULLIF(n_with_owner_address, 0) AS owner_occupied_share
FROM g"""

_IMPORT_DAY = r"""CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d')
  WHEN regexp_full_match({c}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN try_strptime({c}, '%m/%d/%Y')
  WHEN regexp_full_match({c}, '[A-Za-z]+ \d{{1,2}}, \d{{4}}') THEN try_strptime({c}, '%B %d, %Y') END"""
_IMPORT_NUMBER = "CASE WHEN regexp_full_match({c}, '{form}') THEN TRY_CAST(replace(replace({c}, ',', ''), '$', '') AS {kind}) END"

SALES_IMPORT_LOAD_SQL = rf"""
WITH trimmed AS (SELECT line_no, nullif(trim(COLUMNS(* EXCLUDE line_no)), '') FROM sale_imports),
typed AS (
  SELECT line_no, {_IMPORT_NUMBER.format(c='UniqueID', form='[0-9]+', kind='BIGINT')} AS UniqueID, ParcelID, LandUse, PropertyAddress,
         {_IMPORT_DAY.format(c='SaleDate')} AS SaleDate,
         {_IMPORT_NUMBER.format(c='SalePrice', form=r'\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?', kind='DECIMAL(18,2)')} AS SalePrice,
         LegalReference, SoldAsVacant, OwnerName, OwnerAddress,
         {_IMPORT_NUMBER.format(c='Acreage', form=r'[0-9]+(\.[0-9]+)?', kind='DOUBLE')} AS Acreage, TaxDistrict,
         {_IMPORT_NUMBER.format(c='TotalValue', form='[0-9]+|[0-9]{1,3}(,[0-9]{3})+', kind='BIGINT')} AS TotalValue,
         {_IMPORT_NUMBER.format(c='YearBuilt', form='[0-9]+', kind='INTEGER')} AS YearBuilt,
         {_IMPORT_NUMBER.format(c='Bedrooms', form='[0-9]+', kind='INTEGER')} AS Bedrooms,
         SalePrice AS p, Acreage AS a, TotalValue AS v, YearBuilt AS y, Bedrooms AS b
  FROM trimmed)
SELECT * EXCLUDE (line_no, p, a, v, y, b) FROM typed
WHERE UniqueID IS NOT NULL AND LandUse IS NOT NULL AND SaleDate IS NOT NULL AND LegalReference IS NOT NULL
  AND (p IS NULL OR SalePrice IS NOT NULL) AND (a IS NULL OR Acreage IS NOT NULL) AND (v IS NULL OR TotalValue IS NOT NULL)
  AND (y IS NULL OR YearBuilt IS NOT NULL) AND (b IS NULL OR Bedrooms IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY UniqueID ORDER BY line_no DESC) = 1"""

_PLAIN_ADDRESS = r"trim(regexp_replace(upper({c}), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g'))"

MATCH_PERMITS_TO_PARCELS_SQL = f"""
WITH sales AS ({SALES_IMPORT_LOAD_SQL}),
parcels AS (SELECT DISTINCT ParcelID, {_PLAIN_ADDRESS.format(c='PropertyAddress')} AS p FROM sales
            WHERE ParcelID IS NOT NULL AND PropertyAddress IS NOT NULL),
near AS (SELECT permit_id, ParcelID, min(levenshtein(a, p)) AS distance
         FROM (SELECT permit_id, {_PLAIN_ADDRESS.format(c='address')} AS a FROM permits) JOIN parcels
           ON split_part(a, ' ', 1) = split_part(p, ' ', 1) AND levenshtein(a, p) <= 3 WHERE a <> '' GROUP BY 1, 2),
best AS (SELECT permit_id, count(*) AS candidates, min(distance) AS least FROM near GROUP BY 1),
alone AS (SELECT permit_id, min(ParcelID) AS ParcelID, least FROM near JOIN best USING (permit_id)
          WHERE distance = least GROUP BY 1, 3 HAVING count(*) = 1)
SELECT permit_id, ParcelID, CAST(alone.least AS INTEGER) AS distance, coalesce(candidates, 0) AS candidates
FROM permits LEFT JOIN best USING (permit_id) LEFT JOIN alone USING (permit_id)"""

SUSPECT_SALE_PRICES_SQL = f"""
WITH c AS (SELECT UniqueID, trim(PropertySplitCity) AS city, LandUse, CAST(year(SaleDateConverted) AS INTEGER) AS sale_year, SalePrice
           FROM ({CLEAN_PROPERTY_SALES_SQL}) WHERE SalePrice IS NOT NULL),
m AS (SELECT *, count(*) OVER g AS comparable_sales, median(CAST(SalePrice AS DOUBLE)) OVER g AS typical_price
      FROM c WINDOW g AS (PARTITION BY city, LandUse, sale_year))
SELECT *, CAST(SalePrice AS DOUBLE) / typical_price AS price_ratio FROM m
WHERE typical_price > 0 AND (SalePrice >= 100 * typical_price OR 100 * SalePrice <= typical_price)"""
