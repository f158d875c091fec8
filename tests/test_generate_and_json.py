"""Seeded generators and the JSON drop parser."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from orderlake.functions.rules import CURRENCY_BY_COUNTRY
from orderlake.sources import generate, json_drops


def test_generated_rows_do_not_depend_on_partitioning(spark):
    a = generate.generate_orders(spark, 2000, num_partitions=1).collect()
    b = generate.generate_orders(spark, 2000, num_partitions=7).collect()
    assert sorted(a) == sorted(b)
    c = generate.generate_orders(spark, 2000, seed=1).collect()
    assert sorted(a) != sorted(c)


def test_generated_orders_respect_domains(spark):
    df = generate.generate_orders(spark, 5000)
    r = df.agg(F.min("order_timestamp"), F.max("order_timestamp"), F.min("amount"),
               F.max("amount"), F.count_distinct("order_id"), F.count(F.lit(1)),
               F.min("order_id"), F.max("order_id")).first()
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert r[0].replace(tzinfo=dt.timezone.utc) >= start
    assert r[1].replace(tzinfo=dt.timezone.utc) <= start + dt.timedelta(days=120, hours=23,
                                                                        minutes=59)
    assert 5.0 <= r[2] and r[3] <= 1000.0
    assert r[4] == r[5] == 5000 and r[6] == "ORD00000001" and r[7] == "ORD00005000"
    pairs = {(x["country"], x["currency"]) for x in df.select("country", "currency").distinct()
             .collect()}
    assert pairs <= set(CURRENCY_BY_COUNTRY.items()) and len(pairs) == 10
    assert df.where(F.second("order_timestamp") != 0).count() == 0


def test_extended_batch_domains(spark):
    df = generate.generate_extended_orders(spark, 4000)
    assert {r[0] for r in df.select("status").distinct().collect()} == {"CREATED", "PAID"}
    assert {r[0] for r in df.select("country").distinct().collect()} == set(
        generate.BATCH_COUNTRIES)
    share = df.where(F.col("coupon_code").isNull()).count() / 4000
    assert 0.45 < share < 0.55
    assert df.where((F.hour("order_timestamp") != 0) | (F.minute("order_timestamp") != 0)).count() == 0


def test_small_file_orders(spark):
    df = generate.generate_small_file_orders(spark)
    r = df.agg(F.count(F.lit(1)), F.count_distinct("country"),
               F.count_distinct(F.to_date("order_timestamp")),
               F.count_distinct("country", F.to_date("order_timestamp"))).first()
    assert tuple(r) == (100, 50, 5, 100)


def _drops(spark):
    # Made-up partner files: BOM, zones, string amounts, broken and odd bodies.
    bodies = [
        (1, '\ufeff[{"order_id":"A","order_timestamp":"2024-01-01T23:30:00+05:30","amount":"12.50"}]'),
        (2, '[{"order_id":"B","order_timestamp":"2024-01-02 10:00:00","amount":3,"extra":1},'
            ' {"order_id":"C","customer_id":null,"order_timestamp":"2024-01-02T10:00:00Z"}]'),
        (3, None), (4, "[]"), (5, '{"order_id":"D"}'), (6, '[{"order_id":"E"'),
    ]
    return spark.createDataFrame([(i, dt.datetime(2024, 1, 3), f"f{i}.json", b)
                                  for i, b in bodies],
                                 "drop_id long, received_at timestamp, file_name string, body string")


def test_quarantine_outcomes(spark):
    got = {r["drop_id"]: (r["outcome"], r["orders"])
           for r in json_drops.quarantine_report(_drops(spark)).collect()}
    assert got == {1: ("parsed", 1), 2: ("parsed", 2), 3: ("null_body", 0), 4: ("empty", 0),
                   5: ("not_array", 0), 6: ("invalid_json", 0)}


def test_the_last_of_repeated_keys_counts(spark):
    """Made up: a valid body whose object names its amount twice."""
    body = '[{"order_id":"A","amount":1,"amount":2}]'
    drops = spark.createDataFrame([(1, "f.json", body)], "drop_id long, file_name string, body string")
    assert json_drops.quarantine_report(drops).first()["outcome"] == "parsed"
    assert [(r["order_id"], r["amount"]) for r in json_drops.order_rows(drops).collect()] == [("A", 2.0)]
    assert json_drops.with_refusal_reasons(drops).first()["reasons"] == ["missing_field"]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_order_rows_are_typed_and_in_utc(spark):
    rows = {r["order_id"]: r for r in json_drops.order_rows(_drops(spark)).collect()}
    assert set(rows) == {"A", "B", "C"}
    utc = {k: v["order_timestamp"].replace(tzinfo=dt.timezone.utc) if v["order_timestamp"].tzinfo
           is None else v["order_timestamp"] for k, v in rows.items()}
    assert utc["A"] == dt.datetime(2024, 1, 1, 18, 0, tzinfo=dt.timezone.utc)
    assert utc["B"] == utc["C"] == dt.datetime(2024, 1, 2, 10, 0, tzinfo=dt.timezone.utc)
    assert rows["A"]["amount"] == 12.5 and rows["B"]["amount"] == 3.0
    assert rows["C"]["customer_id"] is None and rows["C"]["amount"] is None


def test_read_orders_json_files(spark, tmp_path):
    # A made-up pretty-printed file of three orders.
    (tmp_path / "orders.json").write_text(
        '[\n {"order_id": "ORD1", "order_timestamp": "2024-01-15T10:00:00Z",\n'
        '  "customer_id": "CUST1", "country": "US", "amount": 2500.0,\n'
        '  "currency": "USD", "status": "CREATED"},\n'
        ' {"order_id": "ORD2", "order_timestamp": "2024-01-16T09:30:00Z",\n'
        '  "customer_id": "CUST2", "country": "IN", "amount": 490.73,\n'
        '  "currency": "INR", "status": "PAID"},\n'
        ' {"order_id": "ORD3", "order_timestamp": "2024-01-16T23:00:00+05:30",\n'
        '  "customer_id": "CUST3", "country": "UK", "amount": 0.0,\n'
        '  "currency": "GBP", "status": "CANCELLED"}\n]\n')
    df = json_drops.read_orders_json(spark, str(tmp_path / "orders.json"))
    rows = {r["order_id"]: r for r in df.collect()}
    assert len(rows) == 3 and df.columns[0] == "order_id" and "coupon_code" not in df.columns
    assert rows["ORD1"]["amount"] == 2500.0
    assert rows["ORD3"]["order_timestamp"].replace(tzinfo=None) == dt.datetime(2024, 1, 16, 17, 30)


@pytest.mark.parametrize("text,utc", [
    ("2024-01-02T03:04Z", (3, 4, 0)), ("2024-01-02T03:04", (3, 4, 0)), ("2024-01-02 03:04", (3, 4, 0)),
    ("2024-01-02T03:04+00", (3, 4, 0)), ("2024-01-02T13:04+05:30", (7, 34, 0)), ("2024-01-02T13:04:05+05", (8, 4, 5)),
    ("2024-01-02T03:04:05-0330", (6, 34, 5)), ("2024-01-02T03:04:05.250Z", (3, 4, 5, 250000)), ("2024-01-02", (0, 0)),
    ("2024-01-02T03", None), ("soon", None), ("", None)])
def test_iso_times_of_partner_files(spark, text, utc):
    """One made-up order per time, read by the ingest, the strict load and the file reader alike."""
    order = {"order_id": "ORD1", "order_timestamp": text, "customer_id": "C1", "country": "US", "amount": 1.0,
             "currency": "USD", "status": "PAID"}
    drops = spark.createDataFrame([(1, json.dumps([order]))], "drop_id long, body string")
    got = json_drops.order_rows(drops).select(F.date_format("order_timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    assert got == (utc and dt.datetime(2024, 1, 2, *utc).isoformat(" ", "microseconds"))
    reasons = json_drops.with_refusal_reasons(drops).first()["reasons"]
    # A date alone has no time, which a strict load asks for.
    assert reasons == ([] if utc and "03:04" in text or "13:04" in text else ["wrong_type"])
