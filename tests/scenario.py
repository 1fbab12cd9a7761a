"""A small, hand-checked scenario: four users, ten orders, one overlap, one churn and return.

All names, ids and amounts are made up for the tests. Each order pays for a
twelve-month contract starting on its subscription's start date.
"""

from __future__ import annotations

import datetime as dt
import json

from mrrkit.sources.raw import RawSources
from mrrkit.sources.schemas import APP_USERS_SCHEMA, CHECKOUTS_SCHEMA, COUNTRY_ALIASES_SCHEMA, SUBSCRIPTIONS_SCHEMA

UTC = dt.timezone.utc


def ts(day: str | None) -> dt.datetime | None:
    return None if day is None else dt.datetime.fromisoformat(day).replace(hour=9, tzinfo=UTC)


def meta(currency: str, rate: float, tax=..., quoted=False) -> str:
    body = {"currency": currency, "exchange_rate": rate}
    if tax is not ...:
        body["tax_percentage"] = str(tax) if quoted and tax is not None else tax
    return json.dumps(body)


# (order, subscription, customer, plan, start, gross, tax, rate); tax ... means the key is absent.
ORDERS = [
    ("o1", "s1", "u1", "Pro", "2023-01-15", 142.80, 0.19, 1.0),
    ("o2", "s2", "u1", "PRO", "2024-01-15", 285.60, 0.19, 1.0),
    ("o3", "s3", "u2", "pro", "2023-01-20", 400.00, None, 0.9),
    ("o4", "s4", "u2", "Starter", "2024-01-20", 200.00, ..., 0.9),
    ("o5", "s5", "u3", "starter", "2023-02-10", 60.00, 0, 1.0),
    ("o6", "s6", "u3", "pro", "2024-05-10", 96.00, 0, 1.0),
    ("o7", "s7", "u4", "pro", "2023-07-01", 720.00, 0, 1.0),
    ("o8", "s8", "u4", "pro", "2024-06-30", 720.00, 0, 1.0),
    ("o9", "s9", "u5", "starter", None, 120.00, 0, 1.0),
]
ORPHAN = ("o10", "s404", None, None, None, 120.00, 0, 1.0)


def scenario(spark) -> RawSources:
    users = spark.createDataFrame([
        ("u1", "Ada", "One", "user_1@example.com", "DE", "15-01-2023"),
        ("u2", "Bo", "Two", "user_2@example.com", "US", "20-01-2023"),
        ("u3", "Cy", "Three", "user_3@example.com", "UK", "10-02-2023"),
        ("u5", "Di", "Five", "user_5@example.com", "Spain", "31-02-2024"),
    ], APP_USERS_SCHEMA)
    aliases = spark.createDataFrame([("DE", "Germany"), ("Germany", "Germany"), ("US", "USA"), ("USA", "USA")],
                                    COUNTRY_ALIASES_SCHEMA)
    subs, checkouts = [], []
    for order, sub, customer, plan, start, gross, tax, rate in ORDERS:
        end = None if sub == "s6" else (str(int(start[:4]) + 1) + start[4:] if start else None)
        licences = 0 if sub == "s5" else 1
        subs.append((sub, customer, plan, licences, ts(start), ts(end)))
        currency = "EUR" if rate == 1.0 else "USD"
        when = ts(start or "2023-03-01")
        checkouts.append((order, sub, when, gross, meta(currency, rate, tax), when))
    checkouts.append(checkouts[0])  # o1 arrives twice
    o10 = ORPHAN
    checkouts.append((o10[0], o10[1], ts("2023-03-01"), o10[5], meta("EUR", 1.0, 0), ts("2023-03-01")))
    return RawSources(
        checkouts=spark.createDataFrame(checkouts, CHECKOUTS_SCHEMA),
        subscriptions=spark.createDataFrame(subs, SUBSCRIPTIONS_SCHEMA),
        app_users=users, country_aliases=aliases)
