"""Order value domains and the declared quality rules.

Comparisons are exact on purpose: a rule never trims or changes case, so
``' US '`` and ``'us'`` break ``country_valid`` just like ``'XX01'`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven base order columns, in stored order, with their Spark types.
BASE_COLUMNS = [
    ("order_id", "string"),
    ("order_timestamp", "timestamp"),
    ("customer_id", "string"),
    ("country", "string"),
    ("amount", "double"),
    ("currency", "string"),
    ("status", "string"),
]

# The two nullable payment columns of the wider batch.
PAYMENT_COLUMNS = [("payment_method", "string"), ("coupon_code", "string")]

# Country codes and their currencies, in the documented order.
CURRENCY_BY_COUNTRY = {
    "US": "USD", "IN": "INR", "UK": "GBP", "DE": "EUR", "FR": "EUR",
    "JP": "JPY", "CA": "CAD", "AU": "AUD", "BR": "BRL", "SG": "SGD",
}
KNOWN_COUNTRIES = list(CURRENCY_BY_COUNTRY)

# Order statuses, payment methods and coupon codes.
KNOWN_STATUSES = ["CREATED", "PAID", "CANCELLED"]
PAYMENT_METHODS = ["CARD", "UPI", "COD", "WALLET", "BANK_TRANSFER"]
COUPON_CODES = ["SAVE10", "WELCOME20", "FIRST50"]

# Inclusive bounds of a valid order amount.
MIN_VALID_AMOUNT = 0.01
MAX_VALID_AMOUNT = 10000.0

# Names of the declared rules, in reporting order.
RULE_NAMES = [
    "order_id_required", "customer_id_required", "country_required",
    "amount_required", "amount_range", "status_valid", "country_valid",
]


def quality_rules() -> list[tuple[str, Column]]:
    """(name, condition under which a row breaks it) for each declared rule.

    A NULL field breaks only its own required-field rule.
    """
    return [
        ("order_id_required", F.col("order_id").isNull()),
        ("customer_id_required", F.col("customer_id").isNull()),
        ("country_required", F.col("country").isNull()),
        ("amount_required", F.col("amount").isNull()),
        ("amount_range", F.col("amount").isNotNull()
         & ~F.col("amount").between(MIN_VALID_AMOUNT, MAX_VALID_AMOUNT)),
        ("status_valid", F.col("status").isNotNull()
         & ~F.col("status").isin(KNOWN_STATUSES)),
        ("country_valid", F.col("country").isNotNull()
         & ~F.col("country").isin(KNOWN_COUNTRIES)),
    ]


def broken_rules() -> Column:
    """Array of the names of the rules a row breaks; empty for a clean row."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in quality_rules()]))


def no_null_base() -> Column:
    """True when none of the seven base columns is NULL."""
    cond = F.lit(True)
    for name, _ in BASE_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond
