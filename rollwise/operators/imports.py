"""Typed sales from raw sale files, in which every value is text.

Each column has one or more accepted forms. A value in another form, or one that doesn't fit
the column's type, sets its row aside under the name of the first such column, so that no bad value
silently becomes NULL. All of it is one pass of built-in functions; only corrected lines are
shuffled, as one row for each id and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.sources.tables import PARCEL_SALES, SALE_IMPORTS

#: Columns without which a row is no sale.
REQUIRED = ("UniqueID", "LandUse", "SaleDate", "LegalReference")
MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december")

_DIGITS, _THOUSANDS = r"[0-9]+", r"[0-9]{1,3}(?:,[0-9]{3})+"
#: Accepted forms of numbers.
NUMBER_FORMS = {
    "UniqueID": rf"^{_DIGITS}\z", "YearBuilt": rf"^{_DIGITS}\z", "Bedrooms": rf"^{_DIGITS}\z", "Acreage": rf"^{_DIGITS}(?:\.[0-9]+)?\z",
    "TotalValue": rf"^(?:{_DIGITS}|{_THOUSANDS})\z", "SalePrice": rf"^\$?(?:{_DIGITS}|{_THOUSANDS})(?:\.[0-9]{{1,2}})?\z",
}


def written_day(text: Column) -> Column:
    """The day of ``2016-04-09``, ``4/9/2016`` (month first) or ``April 9, 2016``; NULL for other text and days that don't exist."""
    def part(pattern: str, number: int) -> Column:
        return F.regexp_extract(text, pattern, number)

    slashes, named = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z"
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(part(named, 1))).cast("string")
    day = (F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text)
           .when(text.rlike(slashes), F.concat_ws("-", part(slashes, 3), part(slashes, 1), part(slashes, 2)))
           .when(text.rlike(named), F.concat_ws("-", part(named, 3), month, part(named, 2))))
    return day.try_cast("date")


def _typed(name: str, kind: str) -> Column:
    text = F.col(f"text.{name}")
    if name == "SaleDate":
        return written_day(text).cast(kind)
    if name not in NUMBER_FORMS:
        return text
    value = F.regexp_replace(text, r"[$,]", "").try_cast(kind)
    return F.when(text.rlike(NUMBER_FORMS[name]) & (value.cast("double") < float("inf")), value)


def read_sales(imports: DataFrame) -> DataFrame:
    """Each line with its typed values as ``sale``, and ``failing_column``, the first column that can't be read."""
    text = F.struct(*(F.when(F.trim(name) != "", F.trim(name)).alias(name) for name in PARCEL_SALES.names))
    failing = F.coalesce(*(
        F.when(F.col(f"sale.{name}").isNull() & (F.lit(name in REQUIRED) | F.col(f"text.{name}").isNotNull()), F.lit(name))
        for name in PARCEL_SALES.names if name in (*REQUIRED, *NUMBER_FORMS)))
    sale = F.struct(*(_typed(field.name, field.dataType.simpleString()).alias(field.name) for field in PARCEL_SALES.fields))
    return (imports.select(*SALE_IMPORTS.names, text.alias("text")).withColumn("sale", sale)
            .withColumn("failing_column", failing).drop("text"))


def import_sales(imports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed sales, and the lines set aside as they were, with their failing column.

    Of lines with the same id, the last one by line number counts.
    """
    lines = read_sales(imports)
    sales = (lines.where("failing_column is null").groupBy("sale.UniqueID")
             .agg(F.max_by("sale", "line_no").alias("sale")).select("sale.*"))
    return sales, lines.where("failing_column is not null").select(*SALE_IMPORTS.names, "failing_column")
