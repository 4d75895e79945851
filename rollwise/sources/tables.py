"""Declared schemas of the input tables and readers for them.

Each input table is one Parquet dataset named after the table inside a folder. Reading
with a declared schema means a file with a drifted schema fails at the scan instead of
producing silently different types further down. Sale files may have stray spaces around
column names, which are dropped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CASE_REPORTS = _schema(
    ("continent", _S), ("location", _S), ("date", _TS), ("population", _D),
    ("total_cases", _D), ("new_cases", _D), ("total_deaths", _S), ("new_deaths", _S))

VACCINATION_REPORTS = _schema(
    ("location", _S), ("date", _TS), ("new_vaccinations", _S),
    ("total_vaccinations", _S), ("people_vaccinated", _S))

PARCEL_SALES = _schema(
    ("UniqueID", _L), ("ParcelID", _S), ("LandUse", _S), ("PropertyAddress", _S),
    ("SaleDate", _TS), ("SalePrice", T.DecimalType(18, 2)), ("LegalReference", _S),
    ("SoldAsVacant", _S), ("OwnerName", _S), ("OwnerAddress", _S), ("Acreage", _D),
    ("TaxDistrict", _S), ("TotalValue", _L), ("YearBuilt", _I), ("Bedrooms", _I))

GAME_SESSIONS = _schema(
    ("aggregated_at", _TS), ("network", _S), ("brand_id", _L), ("site_id", _L),
    ("gp_id", _L), ("country_id", _L), ("game_type", _S), ("rounds", _L), ("loaded_at", _TS))

WAGER_STATS = _schema(
    ("aggregated_at", _TS), ("gp_id", _L), ("brand_id", _L), ("site_id", _L),
    ("nickname", _S), ("currency", _S), ("requested_exchange_rate", T.DecimalType(18, 6)),
    ("category_id", _L), ("general_game_type", _S), ("game_type", _S),
    ("ggr", T.DecimalType(18, 2)), ("bet", T.DecimalType(18, 2)), ("bet_count", _L),
    ("loaded_at", _TS))

SALE_IMPORTS = _schema(
    ("line_no", _L), *((name, _S) for name in (
        "UniqueID", "ParcelID", "LandUse", "PropertyAddress", "SaleDate", "SalePrice", "LegalReference", "SoldAsVacant",
        "OwnerName", "OwnerAddress", "Acreage", "TaxDistrict", "TotalValue", "YearBuilt", "Bedrooms")))

PERMITS = _schema(("permit_id", _L), ("address", _S), ("issued_at", _TS), ("work", _S), ("declared_cost", T.DecimalType(18, 2)))

PLAYER_LOGINS = _schema(("gp_id", _L), ("device_id", _S), ("logged_in_at", _TS))

#: Tables whose column names may have spaces around them.
SPACED_NAMES = ("parcel_sales", "sale_imports")

SCHEMAS: dict[str, T.StructType] = {
    "case_reports": CASE_REPORTS,
    "vaccination_reports": VACCINATION_REPORTS,
    "parcel_sales": PARCEL_SALES,
    "game_sessions": GAME_SESSIONS,
    "wager_stats": WAGER_STATS,
    "sale_imports": SALE_IMPORTS,
    "permits": PERMITS,
    "player_logins": PLAYER_LOGINS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _stored_schema(spark: SparkSession, folder: str, name: str) -> T.StructType:
    """The declared schema of table ``name`` under the column names in its files, stray spaces included."""
    if name not in SPACED_NAMES:
        return SCHEMAS[name]
    try:
        columns = spark.read.parquet(table_path(folder, name)).columns
    except AnalysisException:  # no file yet
        return SCHEMAS[name]
    stored = {column.strip(): column for column in columns} | {column: column for column in columns}
    return _schema(*((stored.get(field.name, field.name), field.dataType) for field in SCHEMAS[name]))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    stored = _stored_schema(spark, folder, name)
    return spark.read.schema(stored).parquet(table_path(folder, name)).toDF(*SCHEMAS[name].names)


def read_files(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Read some files of input table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[name])


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read input table ``name`` as a file stream, oldest files first.

    The table's folder (or file) is watched; every file that appears is read once, in
    modification order, ``files_per_batch`` files per micro-batch when given.
    """
    reader = spark.readStream.schema(_stored_schema(spark, folder, name)).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # A file stream watches a folder; the pattern matches the table whether it is stored
    # as a folder of files or as a single file.
    path = table_path(folder, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]").toDF(*SCHEMAS[name].names)


def case_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_reports")


def vaccination_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vaccination_reports")


def parcel_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parcel_sales")


def game_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_sessions")


def sale_imports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_imports")


def permits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "permits")


def player_logins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "player_logins")


def wager_stats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wager_stats")
