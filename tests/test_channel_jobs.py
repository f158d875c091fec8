"""Jobs over all channels, the change feed and the measured gain of clustering."""

from __future__ import annotations

import json

import pytest

from orderlake.plans import channel_jobs, lifecycle
from orderlake.plans.versioned_table import TableError, VersionedTable
from orderlake.sources import json_drops
from tests.conftest import duck_views, normalized

# Made-up partner files, one fault each.
GOOD = {"order_id": "a", "order_timestamp": "2024-01-02 03:04:05", "customer_id": "", "country": "",
        "amount": 1.5, "currency": "USD", "status": "PAID"}
FILES = {
    1: ([GOOD, {**GOOD, "coupon_code": None}], []),
    2: ([{**GOOD, "amount": "1.5"}], ["wrong_type"]),
    3: ([GOOD, {**GOOD, "currency": None, "extra": 1}], ["missing_field", "unknown_field"]),
    4: ([GOOD, None], ["unreadable"]),
    5: ([], []),
    6: (GOOD, ["unreadable"]),
    7: ([{**GOOD, "order_timestamp": "2024-01-02"}], ["wrong_type"]),
    8: ([{**GOOD, "Status": "PAID"}], ["unknown_field"]),
    9: ([{**GOOD, "coupon_code": 5, "amount": 10**20}], ["wrong_type"]),
}


@pytest.fixture()
def partner_dir(spark, tmp_root):
    rows = [(i, f"f{i}", "\ufeff" * (i == 1) + json.dumps(body)) for i, (body, _) in FILES.items()]
    (spark.createDataFrame([*rows, (10, "f10", None), (11, "f11", "[{")],
                           "drop_id long, file_name string, body string")
     .write.parquet(f"{tmp_root}/order_drops.parquet"))
    return tmp_root


def test_files_are_loaded_whole_or_refused(spark, partner_dir):
    found = {r.drop_id: r for r in channel_jobs.strict_drop_load(spark, partner_dir).collect()}
    expected = {i: reasons for i, (_, reasons) in FILES.items()} | {10: ["unreadable"], 11: ["unreadable"]}
    assert {i: r.reasons for i, r in found.items()} == expected
    assert {i: r.orders for i, r in found.items() if r.orders} == {1: 2}
    assert all(r.accepted == (not r.reasons) for r in found.values())


def test_elements_that_are_no_objects_give_no_order(spark, partner_dir):
    drops = spark.read.parquet(f"{partner_dir}/order_drops.parquet")
    assert json_drops.order_rows(drops.where("drop_id = 4")).count() == 1
    day = json_drops.order_rows(drops.where("drop_id = 7")).first().order_timestamp
    assert day is not None


def test_one_current_row_per_order_of_all_channels(spark, sf_dir):
    found = channel_jobs.unified_orders(spark, sf_dir).cache()
    expected = duck_views(sf_dir).execute(channel_jobs.UNIFIED_ORDER_ARRIVALS_SQL).fetchall()
    assert normalized(found.select("order_id", "arrived_at").collect()) == normalized(expected)
    assert found.where("country = 'GB' OR currency IS NULL OR status <> trim(upper(status))").isEmpty()


@pytest.mark.parametrize("name", ["order_change_feed", "version_partition_changes"])
def test_changes_match_reference_sql(spark, data_root, name):
    base = f"{data_root}/sf0.001"
    found = getattr(lifecycle, name)(spark, base).collect()
    expected = duck_views(base).execute(getattr(lifecycle, name.upper() + "_SQL")).fetchall()
    assert normalized(found) == normalized(expected)


def test_an_erased_customer_is_in_no_stored_file(spark, data_root):
    base = f"{data_root}/sf0.001"
    found = lifecycle.customer_erasure(spark, base)
    expected = duck_views(base).execute(lifecycle.CUSTOMER_ERASURE_SQL).fetchall()
    columns = lifecycle.LIFECYCLE_COLUMNS
    order = duck_views(base).execute(lifecycle.CUSTOMER_ERASURE_SQL + " LIMIT 0").description
    places = [[d[0] for d in order].index(c) for c in columns]
    assert normalized(found.collect()) == normalized([[row[i] for i in places] for row in expected])
    root = found.inputFiles()[0].split("/orders/data/")[0]
    for folder in (f"{root}/orders/data", f"{root}/orders_quarantine", f"{root}/orders_quarantine_kept"):
        stored = spark.read.option("recursiveFileLookup", True).parquet(folder)
        assert stored.where("customer_id = 'CUST99999999'").isEmpty() and not stored.isEmpty()
    table = VersionedTable(spark, f"{root}/orders")
    with pytest.raises(TableError, match="expired"):
        table.read(0)
    with pytest.raises(TableError, match="earlier run"):
        table.erase(table.read().customer_id == "x")
