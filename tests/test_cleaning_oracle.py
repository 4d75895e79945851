import pytest

from rollwise.plans import cleaning as C
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (C.inspect_parcels, C.INSPECT_PARCELS_SQL),
    (C.standardize_sale_date, C.STANDARDIZE_SALE_DATE_SQL),
    (C.address_fill_candidates, C.ADDRESS_FILL_CANDIDATES_SQL),
    (C.fill_property_address, C.FILL_PROPERTY_ADDRESS_SQL),
    (C.split_property_address, C.SPLIT_PROPERTY_ADDRESS_SQL),
    (C.split_owner_address, C.SPLIT_OWNER_ADDRESS_SQL),
    (C.sold_as_vacant_counts, C.SOLD_AS_VACANT_COUNTS_SQL),
    (C.recode_sold_as_vacant, C.RECODE_SOLD_AS_VACANT_SQL),
    (C.deduplicate_sales, C.DEDUPLICATE_SALES_SQL),
    (C.duplicate_sales, C.DUPLICATE_SALES_SQL),
    (C.prune_sale_columns, C.PRUNE_SALE_COLUMNS_SQL),
    (C.clean_property_sales, C.CLEAN_PROPERTY_SALES_SQL),
    (C.sales_by_city_year, C.SALES_BY_CITY_YEAR_SQL),
    (C.owner_occupied_share, C.OWNER_OCCUPIED_SHARE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), sql, path, check_names=job is not C.sales_by_city_year)
