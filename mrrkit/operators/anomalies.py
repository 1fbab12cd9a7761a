"""Reports on known problems in the raw data and in the models built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start, months_between_whole
from mrrkit.functions.metadata import is_json, is_json_object, metadata_fields, metadata_variant, number
from mrrkit.functions.money import cents, from_cents, net_revenue, round2
from mrrkit.operators.cohorts import COHORT_CTES
from mrrkit.operators.marts import BRIDGE_CTES
from mrrkit.operators.movements import MOVEMENT_CTES
from mrrkit.operators.revenue import SCHEDULE_CTES
from mrrkit.operators.sizing import broadcast_if_small, broadcast_spine
from mrrkit.operators.sqlparts import utc_day, with_ctes
from mrrkit.operators.staging import CLEAN_ORDER_COLUMNS, CLEAN_ORDERS_CTE, CLEAN_SUBSCRIPTIONS_CTE


def _counts(df: DataFrame, **named: Column) -> DataFrame:
    """Several counts over one frame in a single pass, as (anomaly, count) rows."""
    agg = df.agg(*[n.cast("long").alias(k) for k, n in named.items()])
    rows = [F.struct(F.lit(k).alias("anomaly"), F.col(k).alias("count")) for k in named]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _rows(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("count")).select(F.lit(name).alias("anomaly"), "count")


ANOMALY_ORDER = ["repeated_order_rows", "conflicting_order_ids", "missing_start_date", "missing_end_date",
                 "end_before_start", "zero_licence_paid", "null_tax", "invalid_metadata", "orphan_orders",
                 "unknown_customers", "null_customer"]


def source_anomalies(checkouts: DataFrame, subscriptions: DataFrame, app_users: DataFrame,
                     orders: DataFrame) -> DataFrame:
    """Counts of the known raw-data problems, one row per problem.

    ``orders`` is the staged checkout table. Each raw table is scanned once for
    its row-level counts; the cross-table counts are semi and anti joins.
    """
    raw_cols = ["order_id", "subscription_id", "order_date", "gross_amount", "checkout_metadata"]
    meta = metadata_fields("checkout_metadata")
    valid = is_json("checkout_metadata")
    repeated = checkouts.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    parts = [
        repeated.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("count"))
                .select(F.lit("repeated_order_rows").alias("anomaly"), "count"),
        _rows("conflicting_order_ids",
              orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)),
        _counts(subscriptions,
                missing_start_date=F.count_if(F.col("start_date").isNull()),
                missing_end_date=F.count_if(F.col("end_date").isNull()),
                end_before_start=F.count_if(F.col("end_date") < F.col("start_date")),
                null_customer=F.count_if(F.col("customer_id").isNull())),
        _rows("zero_licence_paid",
              subscriptions.where(F.col("number_of_licenses") == 0)
              .join(checkouts.where(F.col("gross_amount") > 0).select("subscription_id").distinct(),
                    "subscription_id", "left_semi")),
        _counts(checkouts, null_tax=F.count_if(meta["tax_percentage"].isNull()),
                invalid_metadata=F.count_if(~valid)),
        checkouts.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id").agg(F.count(F.lit(1)).alias("n"))
        .join(subscriptions.select("subscription_id"), "subscription_id", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("count"))
        .select(F.lit("orphan_orders").alias("anomaly"), "count"),
        _rows("unknown_customers",
              subscriptions.where(F.col("customer_id").isNotNull())
              .join(app_users.select(F.col("user_id").alias("customer_id")), "customer_id", "left_anti")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_orders(checkouts: DataFrame, orders: DataFrame) -> DataFrame:
    """Order ids with more than one raw row: exact repeats versus conflicting versions."""
    raw = (checkouts.groupBy("order_id")
           .agg(F.count(F.lit(1)).alias("raw_rows"), F.min("gross_amount").alias("min_amount"),
                F.max("gross_amount").alias("max_amount"), F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"))
           .where(F.col("raw_rows") > 1))
    staged = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    joined = raw.join(staged, "order_id", "left")
    return joined.select("order_id", "raw_rows", F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows"),
                         (F.col("staged_rows") > 1).alias("is_conflict"), "min_amount", "max_amount",
                         "first_loaded_at", "last_loaded_at")


def orphan_orders(orders: DataFrame, subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Staged orders that reach no subscription or no user, with the revenue they carry, per first reason.

    Orders are summed per subscription before they meet the dimensions, so a subscription with a large share of them
    is one row in the join.
    """
    per_subscription = orders.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(net_revenue("gross_amount", "tax_percentage", "exchange_rate")).alias("net"))
    known = (subscriptions.select(F.col("subscription_id").alias("_sid"), "customer_id", "start_date")
             .join(users.select(F.col("user_id").alias("_uid")), F.col("customer_id") == F.col("_uid"), "left"))
    flagged = per_subscription.join(known, F.col("subscription_id") == F.col("_sid"), "left")
    reason = (F.when(F.col("subscription_id").isNull(), "no_subscription_id")
               .when(F.col("_sid").isNull(), "unknown_subscription")
               .when(F.col("customer_id").isNull(), "null_customer")
               .when(F.col("_uid").isNull(), "unknown_customer")
               .when(F.col("start_date").isNull(), "no_start_date"))
    return (flagged.select(reason.alias("reason"), "n", "net").where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.sum("n").alias("orders"), round2(F.sum("net")).alias("net_revenue_eur")))


def _issue(name: str, flag: Column) -> Column:
    return F.struct(F.lit(name).alias("issue"), flag.alias("hit"))


METADATA_ISSUES = ("invalid_json", "missing_currency", "missing_exchange_rate", "null_exchange_rate",
                   "quoted_exchange_rate", "missing_tax", "null_tax", "quoted_tax", "nested_fields", "long_text")


def metadata_issue_columns(text: Column | str) -> dict[str, Column]:
    """One boolean per metadata issue for a checkout_metadata column (issues as in :func:`metadata_anomalies`)."""
    raw = F.col(text) if isinstance(text, str) else text
    v = metadata_variant(raw)
    schema = F.schema_of_variant(v)
    # An object that repeats a key is valid, but has no variant: its fields are left unjudged.
    is_object = v.isNotNull() & is_json_object(raw)

    def field(name: str) -> Column:
        return F.try_variant_get(v, f"$.{name}", "variant")

    def quoted_number(name: str) -> Column:
        return (F.schema_of_variant(field(name)) == "STRING") & number(
            F.try_variant_get(v, f"$.{name}", "string")).isNotNull()

    def is_null(name: str) -> Column:
        return field(name).isNotNull() & F.is_variant_null(field(name))

    nested = F.substring(schema, F.lit(8), F.length(schema)).rlike("(OBJECT<|ARRAY<)")
    return {
        "invalid_json": ~is_json_object(raw),
        "missing_currency": is_object & field("currency").isNull(),
        "missing_exchange_rate": is_object & field("exchange_rate").isNull(),
        "null_exchange_rate": is_object & is_null("exchange_rate"),
        "quoted_exchange_rate": is_object & quoted_number("exchange_rate"),
        "missing_tax": is_object & field("tax_percentage").isNull(),
        "null_tax": is_object & is_null("tax_percentage"),
        "quoted_tax": is_object & quoted_number("tax_percentage"),
        "nested_fields": is_object & nested,
        "long_text": is_object & (F.length(raw) > 1000),
    }


def metadata_issue_counts(checkouts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows per metadata issue (and per ``by`` keys): one aggregation pass, then one row per issue present.

    Each issue is a ``count_if`` in the same aggregate, so the input is read
    once and never multiplied; issues with no rows are left out.
    """
    keys = list(by or [])
    flags = metadata_issue_columns("checkout_metadata")
    counts = checkouts.groupBy(*keys).agg(*[F.count_if(flag).alias(name) for name, flag in flags.items()])
    return issue_rows(counts, keys)


def issue_rows(counts: DataFrame, keys: list[str]) -> DataFrame:
    """From one column of counts per issue to one row per issue with a positive count."""
    flags = METADATA_ISSUES
    longer = counts.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("issue"), F.col(name).cast("long").alias("rows")) for name in flags])).alias("i"))
    return longer.select(*keys, "i.issue", "i.rows").where(F.col("rows") > 0)


def metadata_anomalies(checkouts: DataFrame) -> DataFrame:
    """Row counts per way in which the metadata deviates from the expected JSON object."""
    return metadata_issue_counts(checkouts)


def overlapping_subscriptions(schedule: DataFrame) -> DataFrame:
    """Customer-months covered by more than one schedule row."""
    s = schedule.where(F.col("customer_id").isNotNull())
    g = s.groupBy("customer_id", "reporting_month").agg(
        F.count(F.lit(1)).alias("schedule_rows"),
        F.countDistinct("subscription_id").alias("subscriptions"),
        F.sum(F.coalesce(cents("monthly_mrr"), F.lit(0))).alias("c"),
        F.count("subscription_id").alias("_with_sub"),
        F.min("subscription_id").alias("_lo"), F.max("subscription_id").alias("_hi"))
    return g.where(F.col("schedule_rows") > 1).select(
        "customer_id", "reporting_month", "schedule_rows", "subscriptions", from_cents("c").alias("mrr"),
        ((F.col("_with_sub") == F.col("schedule_rows")) & (F.col("_lo") == F.col("_hi"))).alias("same_subscription"))


def schedule_rounding_residuals(base: DataFrame, term_months: int = 12) -> DataFrame:
    """Orders whose rounded instalments do not add back up to their net revenue, with the gap in cents."""
    dated = base.where(F.col("subscription_start_month").isNotNull() & F.col("net_revenue_eur").isNotNull())
    instalment = round2("monthly_mrr")
    total = F.lit(float(term_months)) * instalment
    out = dated.select("order_id", "net_revenue_eur", instalment.alias("instalment"),
                       total.alias("scheduled_total"),
                       F.round((F.col("net_revenue_eur") - total) * 100, 0).cast("long").alias("residual_cents"))
    return out.where(F.col("residual_cents") != 0)


def plan_label_mismatch(movements: DataFrame, schedule: DataFrame) -> DataFrame:
    """Customers whose bridge plan label is not the plan of their latest scheduled month."""
    s = schedule.where(F.col("customer_id").isNotNull())
    per_month = s.groupBy("customer_id", "reporting_month").agg(
        F.max("plan_name").alias("plan"), F.sum(cents("monthly_mrr")).alias("c"))
    latest = per_month.groupBy("customer_id").agg(F.max(F.struct("reporting_month", "plan", "c")).alias("l"))
    labels = movements.groupBy("customer_id").agg(F.max("last_plan_name").alias("bridge_plan"))
    joined = labels.join(latest, "customer_id")
    out = joined.select("customer_id", "bridge_plan", F.col("l.plan").alias("latest_plan"),
                        F.col("l.reporting_month").alias("latest_month"), from_cents("l.c").alias("mrr_latest"))
    return out.where(F.col("latest_plan").isNull() | (F.col("bridge_plan") != F.col("latest_plan")))


def term_length_anomalies(subscriptions: DataFrame, term_months: int = 12) -> DataFrame:
    """Subscriptions whose stated term is not the fixed term the schedule assumes."""
    dated = subscriptions.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    out = dated.select("subscription_id", "start_date", "end_date",
                       months_between_whole(month_start("end_date"), month_start("start_date")).alias("term_months"),
                       F.datediff("end_date", "start_date").cast("long").alias("days"))
    return out.where(F.col("term_months") != term_months)


def exchange_rate_outliers(orders: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Staged orders whose rate is more than ``tolerance`` away from the lower median of their currency and month.

    The median is exact. It comes from running counts over the distinct rates of a group, a sort that can spill, so
    no task holds a group's rates in memory.
    """
    rated = orders.where(F.col("currency").isNotNull() & F.col("exchange_rate").isNotNull()
                         & F.col("order_date").isNotNull()).withColumn("order_month", month_start("order_date"))
    group = Window.partitionBy("currency", "order_month")
    rates = rated.groupBy("currency", "order_month", "exchange_rate").agg(F.count(F.lit(1)).alias("k"))
    medians = (rates.select("currency", "order_month", "exchange_rate", F.sum("k").over(group).alias("n"),
                            F.sum("k").over(group.orderBy("exchange_rate")).alias("upto"))
               .where(F.col("upto") * 2 >= F.col("n"))
               .groupBy("currency", "order_month").agg(F.min("exchange_rate").alias("median_rate")))
    joined = rated.join(medians, ["currency", "order_month"])
    ratio = F.when(F.col("median_rate") != 0, F.col("exchange_rate") / F.col("median_rate"))
    out = joined.select("order_id", "currency", "order_month", "exchange_rate", "median_rate", ratio.alias("ratio"))
    return out.where((F.col("median_rate") <= 0) | (F.abs(F.col("ratio") - 1) > tolerance))


def negative_mrr_rows(customer_month: DataFrame, spine: DataFrame) -> DataFrame:
    """Customer-months with negative MRR, or a positive month right after a negative one."""
    steps = broadcast_spine(spine.select("reporting_month", "month_index"))
    cm = customer_month.select("customer_id", "reporting_month", cents("mrr").alias("cur")).join(steps,
                                                                                                "reporting_month")
    w = Window.partitionBy("customer_id").orderBy("month_index")
    prev = F.when(F.lag("month_index").over(w) == F.col("month_index") - 1, F.lag("cur").over(w)).otherwise(0)
    x = cm.select("customer_id", "reporting_month", "cur", prev.alias("prev"))
    x = x.where((F.col("cur") < 0) | ((F.col("prev") < 0) & (F.col("cur") > 0)))
    return x.select("customer_id", "reporting_month", from_cents("cur").alias("mrr"),
                    from_cents("prev").alias("prev_mrr"), ((F.col("prev") > 0) | (F.col("cur") > 0)).alias("in_bridge"))


def country_values_report(users: DataFrame, customer_bridge: DataFrame, country_aliases: DataFrame) -> DataFrame:
    """Every standardised country spelling with its users and closing MRR, to find unmapped aliases."""
    per_country = users.groupBy("country").agg(F.countDistinct("user_id").alias("users"))
    mrr = customer_bridge.groupBy(F.col("country").alias("_bridge_country")).agg(
        F.sum(cents("end_of_period_mrr")).alias("c"))
    standard = broadcast_if_small(country_aliases.select(F.col("country").alias("_std")).distinct())
    joined = (per_country
              .join(mrr, F.coalesce(per_country["country"], F.lit("Unknown")) == mrr["_bridge_country"], "left")
              .join(standard, per_country["country"] == standard["_std"], "left"))
    return joined.select("country", "users", from_cents(F.coalesce("c", F.lit(0))).alias("end_mrr_total"),
                         F.col("_std").isNotNull().alias("is_standard"))


def users_without_revenue(users: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Users with no scheduled revenue, counted per country and signup month."""
    no_cohort = users.join(cohorts.select(F.col("customer_id").alias("user_id")), "user_id", "left_anti")
    return (no_cohort.select("user_id", "country", month_start("signup_date").alias("signup_month"))
            .groupBy("country", "signup_month").agg(F.countDistinct("user_id").alias("users")))


__all__ = [
    "CLEAN_ORDER_COLUMNS", "country_values_report", "duplicate_orders", "exchange_rate_outliers",
    "metadata_anomalies", "metadata_issue_columns", "metadata_issue_counts", "negative_mrr_rows", "orphan_orders", "overlapping_subscriptions",
    "plan_label_mismatch", "schedule_rounding_residuals", "source_anomalies", "term_length_anomalies",
    "users_without_revenue",
]


# Reference SQL for the reports above, over the model chain.

_TAX_TEXT = ("CASE WHEN json_valid(checkout_metadata) "
             "THEN json_extract_string(checkout_metadata, '$.tax_percentage') END")

SOURCE_ANOMALIES_SQL = with_ctes(CLEAN_ORDERS_CTE, select=f"""
SELECT 'repeated_order_rows' AS anomaly,
       (SELECT count(*) FROM checkouts) - (SELECT count(*) FROM (SELECT DISTINCT order_id, subscription_id,
        order_date, gross_amount, checkout_metadata FROM checkouts)) AS count
UNION ALL SELECT 'conflicting_order_ids', count(*) FROM (SELECT order_id FROM clean_orders GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'missing_start_date', count(*) FILTER (WHERE start_date IS NULL) FROM subscriptions
UNION ALL SELECT 'missing_end_date', count(*) FILTER (WHERE end_date IS NULL) FROM subscriptions
UNION ALL SELECT 'end_before_start', count(*) FILTER (WHERE end_date < start_date) FROM subscriptions
UNION ALL SELECT 'zero_licence_paid', count(*) FROM subscriptions s WHERE number_of_licenses = 0
          AND EXISTS (SELECT 1 FROM checkouts c WHERE c.subscription_id = s.subscription_id AND c.gross_amount > 0)
UNION ALL SELECT 'null_tax', count(*) FILTER (WHERE TRY_CAST({_TAX_TEXT} AS DOUBLE) IS NULL) FROM checkouts
UNION ALL SELECT 'invalid_metadata', count(*) FILTER (WHERE NOT json_valid(checkout_metadata)) FROM checkouts
UNION ALL SELECT 'orphan_orders', count(*) FROM checkouts c WHERE subscription_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = c.subscription_id)
UNION ALL SELECT 'unknown_customers', count(*) FROM subscriptions s WHERE customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = s.customer_id)
UNION ALL SELECT 'null_customer', count(*) FILTER (WHERE customer_id IS NULL) FROM subscriptions
""")

DUPLICATE_ORDERS_SQL = with_ctes(CLEAN_ORDERS_CTE, select="""
SELECT r.order_id, r.raw_rows, CAST(s.staged_rows AS BIGINT) AS staged_rows, s.staged_rows > 1 AS is_conflict,
       r.min_amount, r.max_amount, r.first_loaded_at, r.last_loaded_at
FROM (SELECT order_id, count(*) AS raw_rows, min(gross_amount) AS min_amount, max(gross_amount) AS max_amount,
             min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM checkouts GROUP BY order_id HAVING count(*) > 1) r
LEFT JOIN (SELECT order_id, count(*) AS staged_rows FROM clean_orders GROUP BY order_id) s ON r.order_id = s.order_id
""")

ORPHAN_ORDERS_SQL = with_ctes(SCHEDULE_CTES, select="""
SELECT reason, count(*) AS orders, round(sum(net_revenue_eur) * 100) / 100 AS net_revenue_eur
FROM (SELECT b.net_revenue_eur,
             CASE WHEN b.subscription_id IS NULL THEN 'no_subscription_id'
                  WHEN s.subscription_id IS NULL THEN 'unknown_subscription'
                  WHEN b.customer_id IS NULL THEN 'null_customer'
                  WHEN u.user_id IS NULL THEN 'unknown_customer'
                  WHEN b.subscription_start_month IS NULL THEN 'no_start_date' END AS reason
      FROM order_revenue b
      LEFT JOIN clean_subscriptions s ON b.subscription_id = s.subscription_id
      LEFT JOIN (SELECT DISTINCT user_id FROM clean_users) u ON b.customer_id = u.user_id)
WHERE reason IS NOT NULL GROUP BY reason
""")


def _jt(key: str) -> str:
    return f"CASE WHEN json_valid(checkout_metadata) THEN json_type(checkout_metadata, '$.{key}') END"


def _jnum(key: str) -> str:
    return (f"TRY_CAST(CASE WHEN json_valid(checkout_metadata) "
            f"THEN json_extract_string(checkout_metadata, '$.{key}') END AS DOUBLE)")


def metadata_issues_sql(by_day: bool = False) -> str:
    """Reference SQL of the metadata issue counts, optionally per UTC landing day."""
    day = f"{utc_day('loaded_at')} AS loaded_day, " if by_day else ""
    key = "loaded_day, " if by_day else ""
    return f"""
WITH flags AS (
  SELECT {day}checkout_metadata,
         COALESCE(CASE WHEN json_valid(checkout_metadata) THEN json_type(checkout_metadata) = 'OBJECT' END, false)
           AS ok,
         {_jt('currency')} AS t_currency, {_jt('exchange_rate')} AS t_rate, {_jt('tax_percentage')} AS t_tax,
         {_jnum('exchange_rate')} AS n_rate, {_jnum('tax_percentage')} AS n_tax,
         CASE WHEN json_valid(checkout_metadata) AND json_type(checkout_metadata) = 'OBJECT'
              THEN list_bool_or(list_transform(json_keys(checkout_metadata),
                   lambda k: json_type(checkout_metadata, '$."' || k || '"') IN ('OBJECT', 'ARRAY'))) END AS nested
  FROM checkouts),
issues AS (
  SELECT {key}'invalid_json' AS issue FROM flags WHERE NOT ok
  UNION ALL SELECT {key}'missing_currency' FROM flags WHERE ok AND t_currency IS NULL
  UNION ALL SELECT {key}'missing_exchange_rate' FROM flags WHERE ok AND t_rate IS NULL
  UNION ALL SELECT {key}'null_exchange_rate' FROM flags WHERE ok AND t_rate = 'NULL'
  UNION ALL SELECT {key}'quoted_exchange_rate' FROM flags WHERE ok AND t_rate = 'VARCHAR' AND n_rate IS NOT NULL
  UNION ALL SELECT {key}'missing_tax' FROM flags WHERE ok AND t_tax IS NULL
  UNION ALL SELECT {key}'null_tax' FROM flags WHERE ok AND t_tax = 'NULL'
  UNION ALL SELECT {key}'quoted_tax' FROM flags WHERE ok AND t_tax = 'VARCHAR' AND n_tax IS NOT NULL
  UNION ALL SELECT {key}'nested_fields' FROM flags WHERE ok AND nested
  UNION ALL SELECT {key}'long_text' FROM flags WHERE ok AND length(checkout_metadata) > 1000)
SELECT {key}issue, count(*) AS rows FROM issues GROUP BY ALL
"""


METADATA_ANOMALIES_SQL = metadata_issues_sql()

OVERLAPPING_SUBSCRIPTIONS_SQL = with_ctes(SCHEDULE_CTES, select="""
SELECT customer_id, reporting_month, count(*) AS schedule_rows, count(DISTINCT subscription_id) AS subscriptions,
       round(sum(COALESCE(monthly_mrr, 0)) * 100) / 100 AS mrr,
       count(subscription_id) = count(*) AND min(subscription_id) = max(subscription_id) AS same_subscription
FROM revenue_schedule WHERE customer_id IS NOT NULL
GROUP BY customer_id, reporting_month HAVING count(*) > 1
""")

SCHEDULE_ROUNDING_RESIDUALS_SQL = with_ctes(SCHEDULE_CTES, select="""
SELECT order_id, net_revenue_eur, instalment, scheduled_total,
       CAST(round((net_revenue_eur - scheduled_total) * 100) AS BIGINT) AS residual_cents
FROM (SELECT order_id, net_revenue_eur, round(monthly_mrr * 100) / 100 AS instalment,
             12 * (round(monthly_mrr * 100) / 100) AS scheduled_total
      FROM order_revenue WHERE subscription_start_month IS NOT NULL AND net_revenue_eur IS NOT NULL)
WHERE CAST(round((net_revenue_eur - scheduled_total) * 100) AS BIGINT) <> 0
""")

PLAN_LABEL_MISMATCH_SQL = with_ctes(MOVEMENT_CTES, select="""
SELECT m.customer_id, m.bridge_plan, l.plan AS latest_plan, l.reporting_month AS latest_month,
       round(l.mrr * 100) / 100 AS mrr_latest
FROM (SELECT customer_id, max(last_plan_name) AS bridge_plan FROM mrr_movements GROUP BY customer_id) m
JOIN (SELECT customer_id, reporting_month, max(plan_name) AS plan, sum(monthly_mrr) AS mrr,
             row_number() OVER (PARTITION BY customer_id ORDER BY reporting_month DESC) AS rn
      FROM revenue_schedule WHERE customer_id IS NOT NULL GROUP BY customer_id, reporting_month) l
  ON l.customer_id = m.customer_id AND l.rn = 1
WHERE l.plan IS NULL OR m.bridge_plan <> l.plan
""")

TERM_LENGTH_ANOMALIES_SQL = with_ctes(CLEAN_SUBSCRIPTIONS_CTE, select="""
SELECT subscription_id, start_date, end_date,
       CAST(date_diff('month', date_trunc('month', start_date), date_trunc('month', end_date)) AS BIGINT) AS term_months,
       CAST(end_date - start_date AS BIGINT) AS days
FROM clean_subscriptions
WHERE start_date IS NOT NULL AND end_date IS NOT NULL
  AND date_diff('month', date_trunc('month', start_date), date_trunc('month', end_date)) <> 12
""")

EXCHANGE_RATE_OUTLIERS_SQL = with_ctes(CLEAN_ORDERS_CTE, select="""
SELECT order_id, currency, order_month, exchange_rate, median_rate,
       CASE WHEN median_rate <> 0 THEN exchange_rate / median_rate END AS ratio
FROM (SELECT o.*, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             quantile_disc(exchange_rate, 0.5) OVER (PARTITION BY currency, date_trunc('month', order_date))
               AS median_rate
      FROM clean_orders o
      WHERE currency IS NOT NULL AND exchange_rate IS NOT NULL AND order_date IS NOT NULL)
WHERE median_rate <= 0 OR abs(exchange_rate / median_rate - 1) > 0.1
""")

NEGATIVE_MRR_ROWS_SQL = with_ctes(MOVEMENT_CTES, select="""
SELECT customer_id, reporting_month, cur / 100 AS mrr, prev / 100 AS prev_mrr, prev > 0 OR cur > 0 AS in_bridge
FROM mm_lag WHERE cur < 0 OR (prev < 0 AND cur > 0)
""")

COUNTRY_VALUES_REPORT_SQL = with_ctes(BRIDGE_CTES, select="""
SELECT u.country, u.users, COALESCE(round(b.mrr * 100) / 100, 0.0) AS end_mrr_total,
       u.country IN (SELECT country FROM country_aliases) AND u.country IS NOT NULL AS is_standard
FROM (SELECT country, count(DISTINCT user_id) AS users FROM clean_users GROUP BY country) u
LEFT JOIN (SELECT country, sum(end_of_period_mrr) AS mrr FROM customer_bridge GROUP BY country) b
  ON COALESCE(u.country, 'Unknown') = b.country
""")

USERS_WITHOUT_REVENUE_SQL = with_ctes(COHORT_CTES, select="""
SELECT country, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, count(DISTINCT user_id) AS users
FROM clean_users WHERE user_id NOT IN (SELECT customer_id FROM customer_cohorts)
GROUP BY ALL
""")

