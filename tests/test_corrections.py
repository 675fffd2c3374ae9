"""Corrections by an export, and spellings of one address against all pairs."""

import datetime as dt
import itertools

import regex

from civicflow.operators import marts
from civicflow.operators.addresses import address_variants
from civicflow.plans import corrections
from civicflow.plans.warehouse import Warehouse
from civicflow.schemas import LANDED_SCHEMA, RAW_SCHEMA
from tests.compare import rows_of


def raw(key, created, status="Open", borough="BRONX", closed=None, zip_text="10451", latitude=40.8):
    """A request invented for the test."""
    return (key, created, closed, "DEP", "Water", "Leak", "Tap", None, zip_text, "1 A ST", "A ST", status, borough, latitude, -73.9)


def test_export_corrects_only_what_differs(spark):
    landed = [
        raw("1", "05/01/2024 01:00:00 PM"), raw("2", "05/02/2024 01:00:00 PM"), raw("3", "05/03/2024 01:00:00 PM"),
        raw("4", "06/01/2024 01:00:00 PM"), raw("5", "no date"), raw("6", "07/01/2024 01:00:00 PM", zip_text=""), raw(None, "05/01/2024 02:00:00 PM"),
    ]
    export = [
        raw("1", "05/01/2024 01:00:00 PM"),  # as it is
        raw("2", "05/02/2024 01:00:00 PM", "Closed", closed="05/02/2024 03:00:00 PM"),
        raw("4", "08/09/2024 01:00:00 PM", latitude=None),  # leaves its month empty
        raw("5", "05/01/2024 05:00:00 AM"),  # gets a date, and none is left without
        raw("6", "07/01/2024 01:00:00 PM", zip_text=None),  # empty equals NULL
        raw("7", "?"), raw("8", "05/02/2024 09:00:00 AM"), raw("8", "05/02/2024 08:00:00 AM"), raw("x", "05/02/2024 08:00:00 AM"),
    ]
    wh = Warehouse.fresh(spark, "test-corrections")
    stamp = dt.datetime(2024, 9, 1)
    corrections.store_latest_versions(spark.createDataFrame([(*r, "f", stamp) for r in landed], LANDED_SCHEMA), wh)
    rows = spark.createDataFrame(export, RAW_SCHEMA)
    got = {r.unique_key: (r.change, r.changed_columns) for r in corrections.apply_export(rows, wh).collect()}
    assert got == {
        2: ("corrected", ["closed_at", "status"]), 4: ("corrected", ["created_at", "latitude"]), 5: ("corrected", ["created_at"]),
        7: ("new", []), 8: ("new", []),
    }
    table = {r.unique_key: r for r in wh.read("requests").collect()}
    assert set(table) == set(range(1, 9)) and wh.read("requests").count() == 8
    assert table[2].is_closed and table[3].status == "Open" and table[8].created_at.hour == 9 and table[7].created_date is None
    for name, mart in (("daily_metrics", marts.daily_metrics), ("daily_totals", marts.daily_totals)):
        assert rows_of(wh.read(name).collect()) == rows_of(mart(wh.read("requests")).collect())
    assert corrections.apply_export(rows, wh).count() == 0
    assert corrections.apply_export(rows.limit(0), wh).count() == 0


def test_address_variants_equal_all_pairs(spark):
    # addresses invented for the test
    streets = ["ELM ROAD", "Elm Road, Rear", "road elm", "ELM-ROAD NORTH SIDE", "Straße 5", "STRASSE 5", "", "Ärm  Road", "arm road", "a b c d e f g", "g f e d c b x"]
    texts = [f"{house} {street}" for house in ("12", "12.", "7", "") for street in streets] + ["12", "(12)", "...", None]
    zips = ["10451", " 10451-1234 ", "10452", "00000", None]
    places = [(z, t) for z in zips for t in texts] * 2
    want = set()
    for code in ("10451", "10452"):
        known = sorted({t for t in texts if t is not None}, key=lambda t: t.encode())
        for a, b in itertools.combinations(known, 2):
            x, y = ([w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", t)] for t in (a, b))
            if x and y and x[0] == y[0] and 10 * len({*x} & {*y}) >= 7 * len({*x} | {*y}):
                want.add((code, a, b, round(len({*x} & {*y}) / len({*x} | {*y}), 9)))
    found = address_variants(spark.createDataFrame(places, "incident_zip string, incident_address string")).collect()
    assert {(r[0], r[1], r[2], round(r[3], 9)) for r in found} == want and len(found) == len(want) > 50
