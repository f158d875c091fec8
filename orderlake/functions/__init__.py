"""Column expressions shared by the reports, quality checks and jobs."""

from orderlake.functions.dates import utc_date, hours_between_half_up
from orderlake.functions.money import (
    finish_money, money_parts, half_up_ratio, MONEY_DECIMAL,
)
from orderlake.functions.rules import (
    BASE_COLUMNS, CURRENCY_BY_COUNTRY, KNOWN_COUNTRIES, KNOWN_STATUSES,
    RULE_NAMES, quality_rules, broken_rules, no_null_base,
)

__all__ = [
    "utc_date", "hours_between_half_up", "finish_money", "money_parts",
    "half_up_ratio", "MONEY_DECIMAL", "BASE_COLUMNS", "CURRENCY_BY_COUNTRY",
    "KNOWN_COUNTRIES", "KNOWN_STATUSES", "RULE_NAMES", "quality_rules", "broken_rules",
    "no_null_base",
]
