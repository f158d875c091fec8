"""Raw JSON order files from a partner channel.

Each drop is one file body: it should be a JSON array of order objects.  The
body is parsed once, on the executors, into Spark's VARIANT type
(``try_parse_json``), which gives validity, the top-level type and the array
elements without a Python parser or a schema guess.  Fields are then read by
name from each element and cast: an amount given as a numeric string reads as
that number; a timestamp with ``Z`` or an offset is converted to UTC and one
without a zone is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.rules import BASE_COLUMNS
from orderlake.session import scoped_conf

BOM = "\ufeff"  # byte-order mark

# Fields read from each order object, with their Spark types.
ORDER_FIELDS = [
    ("order_id", "string"), ("order_timestamp", "string"), ("customer_id", "string"),
    ("country", "string"), ("amount", "double"), ("currency", "string"), ("status", "string"),
    ("payment_method", "string"), ("coupon_code", "string"),
]


def _strip_bom(body: Column) -> Column:
    return F.when(body.startswith(BOM), F.substr(body, F.lit(2))).otherwise(body)


def with_document(drops: DataFrame, name: str) -> DataFrame:
    """Adds the parsed body, NULL if it isn't valid JSON.

    A key may stand twice in an object; its last value counts.
    """
    with scoped_conf(drops.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        return drops.withColumn(name, F.try_parse_json(_strip_bom(F.col("body"))))


def parse_drops(drops: DataFrame) -> DataFrame:
    """Adds ``doc`` (the parsed body), ``outcome`` and ``orders`` per drop.

    ``outcome`` is ``null_body``, ``invalid_json``, ``not_array``, ``empty`` or
    ``parsed``; ``orders`` counts the array elements of a parsed file.
    """
    body = F.col("body")
    elements = F.try_variant_get(F.col("doc"), "$", "array<variant>")
    outcome = (F.when(body.isNull(), F.lit("null_body"))
               .when(F.col("doc").isNull(), F.lit("invalid_json"))
               .when(F.col("_elements").isNull(), F.lit("not_array"))
               .when(F.size("_elements") == 0, F.lit("empty"))
               .otherwise(F.lit("parsed")))
    return (with_document(drops, "doc")
            .withColumn("_elements", elements)
            .withColumn("outcome", outcome)
            .withColumn("orders", F.when(F.col("outcome") == "parsed", F.size("_elements"))
                        .otherwise(F.lit(0)).cast("long"))
            .drop("_elements"))


def quarantine_report(drops: DataFrame) -> DataFrame:
    """``drop_id, file_name, outcome, orders`` for every drop."""
    return parse_drops(drops).select("drop_id", "file_name", "outcome", "orders")


def utc_timestamp(text: Column) -> Column:
    """ISO-8601 text to a timestamp: offsets honoured, no zone read as UTC, a date as its start.

    Seconds and the minutes of an offset may be missing and count as zero.
    """
    t = F.trim(text)
    t = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(t, F.lit("T00:00:00"))).otherwise(t)
    t = F.regexp_replace(t, r"^(\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2})(?![:\d])", "$1:00")
    t = F.regexp_replace(t, r"(:\d{2}(?:\.\d+)?[+-]\d{2})$", "$1:00")
    has_zone = t.rlike(r"(Z|z|[+-]\d{2}:?\d{2})$")
    return F.try_to_timestamp(F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z"))))


def order_rows(drops: DataFrame, carry: tuple[str, ...] = ("drop_id",)) -> DataFrame:
    """One typed order row per object in the array of every parsed drop.

    Elements that are no objects give no row.  The drop's ``carry`` columns come first.
    """
    parsed = parse_drops(drops).where(F.col("outcome") == "parsed")
    items = (parsed.select(*carry, F.explode(F.try_variant_get(F.col("doc"), "$",
                                                               "array<variant>")).alias("o"))
             .where(F.schema_of_variant("o").startswith("OBJECT")))
    cols = [F.try_variant_get(F.col("o"), f"$.{name}", kind).alias(name)
            for name, kind in ORDER_FIELDS]
    rows = items.select(*carry, *cols)
    return rows.withColumn("order_timestamp", utc_timestamp(F.col("order_timestamp")))


ISO_DATE_AND_TIME = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
                     r"([Zz]|[+-]\d{2}(:?\d{2})?)?$")


def with_refusal_reasons(drops: DataFrame) -> DataFrame:
    """Adds ``reasons``, why a strict load refuses the file, and ``orders``, the objects in it.

    ``unreadable`` stands alone: the body is no JSON array of objects.  Else
    ``missing_field``, ``unknown_field`` and ``wrong_type`` are listed in this order;
    a time that is no ISO 8601 date and time counts as a wrong type.
    """
    parsed = (with_document(drops, "_doc")
              .withColumn("_items", F.try_variant_get("_doc", "$", "array<variant>"))
              .withColumn("_fields", F.transform("_items", lambda item: F.try_variant_get(
                  item, "$", "map<string,variant>"))))
    known = [name for name, _ in ORDER_FIELDS]

    def kind(fields: Column, name: str) -> Column:
        return F.coalesce(F.schema_of_variant(fields[name]), F.lit("VOID"))

    def any_order(test) -> Column:
        return F.exists("_fields", test)

    def lacks_field(fields: Column) -> Column:
        return F.greatest(*[kind(fields, name) == "VOID" for name, _ in BASE_COLUMNS])

    def has_unknown(fields: Column) -> Column:
        return F.size(F.array_except(F.map_keys(fields), F.array(*map(F.lit, known)))) > 0

    def has_wrong_type(fields: Column) -> Column:
        time = F.try_variant_get(fields["order_timestamp"], "$", "string")
        unreadable_time = ((kind(fields, "order_timestamp") == "STRING")
                           & (~time.rlike(ISO_DATE_AND_TIME) | utc_timestamp(time).isNull()))
        return F.greatest(unreadable_time, *[
            ~kind(fields, name).rlike("^(VOID|BIGINT|DECIMAL|DOUBLE)" if name == "amount" else "^(VOID|STRING)$")
            for name in known])

    readable = F.col("_fields").isNotNull() & ~any_order(lambda fields: fields.isNull())
    reasons = F.array_compact(F.array(
        F.when(any_order(lacks_field), F.lit("missing_field")),
        F.when(any_order(has_unknown), F.lit("unknown_field")),
        F.when(any_order(has_wrong_type), F.lit("wrong_type"))))
    return (parsed.withColumn("reasons", F.when(readable, reasons)
                              .otherwise(F.array(F.lit("unreadable"))))
            .withColumn("orders", F.coalesce(F.size("_items"), F.lit(0)).cast("long"))
            .drop("_doc", "_items", "_fields"))


JSON_ORDER_SCHEMA = ("order_id string, order_timestamp string, customer_id string, "
                     "country string, amount double, currency string, status string, "
                     "payment_method string, coupon_code string")


def read_orders_json(spark, path: str, extended: bool = False) -> DataFrame:
    """Reads files holding JSON arrays of orders (pretty-printed or compact).

    ``multiLine`` is required: without it a pretty-printed array reads as rows
    of NULLs without any error.  ``FAILFAST`` turns a malformed file into an
    error instead of a silently empty row.  Timestamps are converted to UTC.
    """
    df = (spark.read.schema(JSON_ORDER_SCHEMA).option("multiLine", True)
          .option("mode", "FAILFAST").json(path))
    df = df.withColumn("order_timestamp", utc_timestamp(F.col("order_timestamp")))
    keep = [n for n, _ in ORDER_FIELDS if extended or n not in ("payment_method", "coupon_code")]
    return df.select(*keep)
