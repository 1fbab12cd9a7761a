"""Column functions shared by the operators: dates, money and checkout metadata.

All of them return ``Column`` expressions made of Spark built-ins, so they stay
inside whole-stage code generation and Catalyst can push and fold them.
"""

from mrrkit.functions.dates import add_months, month_start, months_between_whole, parse_day_month_year, utc_date
from mrrkit.functions.metadata import METADATA_FIELDS, metadata_fields, metadata_variant
from mrrkit.functions.money import cents, from_cents, monthly_revenue, net_revenue, ratio_percentage, round2

__all__ = [
    "METADATA_FIELDS", "add_months", "cents", "from_cents", "metadata_fields", "metadata_variant", "month_start",
    "monthly_revenue", "months_between_whole", "net_revenue", "parse_day_month_year", "ratio_percentage", "round2",
    "utc_date",
]
