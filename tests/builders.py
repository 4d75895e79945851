"""Small hand-built input tables for tests; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rollwise.sources.tables import SCHEMAS


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame with the declared schema of ``table``; columns not given are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def day(d: int, hour: int = 0, month: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, d, hour)


def case_rows():
    """Epidemic reports: two countries of continent X plus one bloc row."""
    def r(cont, loc, d, pop, tc, nc, td, nd):
        return dict(continent=cont, location=loc, date=day(d), population=pop, total_cases=tc,
                    new_cases=nc, total_deaths=td, new_deaths=nd)
    return [
        r("X", "United States", 1, 1000.0, 0.0, 0.0, "0", "0"),
        r("X", "United States", 2, 1000.0, 100.0, 100.0, "9", "9"),
        r("X", "United States", 3, 1000.0, 200.0, 100.0, "10", "1"),
        r("X", "Arden", 2, 500.0, 150.0, 150.0, "6", "6"),
        r("X", "Arden", 3, 500.0, 150.0, 0.0, "6", None),
        r(None, "X", 3, 1500.0, 350.0, 100.0, "16", "1"),
    ]


def vaccination_rows():
    def r(loc, d, doses):
        return dict(location=loc, date=day(d), new_vaccinations=doses)
    return [r("United States", 1, None), r("United States", 2, "50"), r("United States", 3, None),
            r("Arden", 2, "20"), r("X", 3, "70")]


def sale_rows():
    """Parcel sales with a missing address, duplicates, NULL parcels and comma-less addresses."""
    def r(uid, parcel, addr, hour, ref, owner=None, vacant="No"):
        return dict(UniqueID=uid, ParcelID=parcel, LandUse="SINGLE FAMILY", PropertyAddress=addr,
                    SaleDate=dt.datetime(2020, 1, 5, hour), SalePrice=Decimal("100.00"), LegalReference=ref,
                    SoldAsVacant=vacant, OwnerAddress=owner, TaxDistrict="D")
    return [
        r(1, "A", "1 OAK ST, ALTON", 9, "L1", "1 OAK ST, ALTON, TN", "Y"),
        r(2, "A", None, 17, "L1", "9 ST. ELM RD, BRAY, TN", "y "),
        r(3, "B", None, 9, "L2", "COVE, TN", "N"),
        r(4, "B", None, 9, "L2", "1 OAK ST,, TN", "Yes"),
        r(5, "C", "9 ELM RD", 9, "L3", "P.O. BOX 1, COVE, TN", "No"),
        r(6, "D", "3 FIR LN, APT 4, COVE", 9, "L4", None, "maybe"),
        r(7, "D", "2 FIR LN, COVE", 9, "L5", None, None),
        r(8, "D", None, 9, "L6", None, " no"),
        r(9, None, "5 ASH CT, DALE", 9, "L7", None, "No "),
        r(10, None, None, 9, "L8", None, "No"),
    ]


def play_rows():
    """Game sessions for seven players on network n1 unless stated, January 2024."""
    def r(player, d, hour=0, network="n1", game="slots"):
        return dict(aggregated_at=day(d, hour), network=network, brand_id=1, site_id=1, gp_id=player,
                    country_id=1, game_type=game, rounds=1, loaded_at=day(d, hour))
    rows = [r(1, d) for d in (1, 2, 4, 8, 31)]
    rows += [r(2, 1, 10), r(2, 2, 11), r(2, 3, 10)]
    rows += [r(3, 1), r(3, 2), r(3, 2), r(3, 15), r(3, 15), r(3, 15)]
    rows += [r(4, 1, network="n1"), r(4, 2, network="n2")]
    rows += [r(5, 1, network="n1"), r(5, 1, network="n2"), r(5, 2, network="n2")]
    rows += [r(6, 1, network=None), r(6, 2, network=None)]
    rows += [r(7, 1, game="slots"), r(7, 2, game="poker")]
    rows += [r(None, 1), r(None, 2)]
    return rows


def wager_rows():
    """Wager rows for four players; the cutoff is 2023-01-01."""
    def r(player, y, m, d):
        return dict(aggregated_at=dt.datetime(y, m, d, 12), gp_id=player, brand_id=1, site_id=1,
                    nickname=f"p{player}", currency="EUR", requested_exchange_rate=Decimal("1.000000"),
                    category_id=1, general_game_type="Slots", game_type="slots", ggr=Decimal("1.00"),
                    bet=Decimal("10.00"), bet_count=1, loaded_at=dt.datetime(y, m, d, 13))
    rows = [r(1, 2023, m, 10) for m in (1, 2, 3, 6, 7)]
    rows += [r(2, 2022, 12, 31), r(2, 2023, 1, 1)]
    rows += [r(3, 2023, 12, 31), r(3, 2024, 1, 1)]
    rows += [r(4, 2023, 1, 5), r(4, 2023, 1, 20), r(4, 2023, 3, 1), r(4, 2023, 3, 2)]
    rows += [r(None, 2023, 1, 5)]
    return rows
