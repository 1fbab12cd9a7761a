"""Forward-looking models: closing-MRR forecast and churn propensity.

Both read the products the pipeline already builds (bridge, customer-month
MRR, schedule) and run as Spark jobs; the churn model is an MLlib logistic
regression trained on past renewal outcomes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import months_between_whole
from mrrkit.functions.money import cents, from_cents, round2
from mrrkit.operators.movements import by_month


def mrr_forecast(bridge: DataFrame, horizon_months: int = 12, term_months: int = 12) -> DataFrame:
    """Forecast closing MRR after the last month with complete bookings.

    Every contract runs ``term_months``, so a month's MRR is what was booked
    in the year up to it; a year later it has been renewed, expanded or lost.
    The year-over-year factor g is the pooled ratio of closing MRR to closing
    MRR a year earlier over the last year of complete bookings (up to the
    last month with new MRR, the anchor A). A month m after A is forecast as
    g^k x closing(m - 12k), with k the fewest whole years that reach back to A
    or earlier. Months run from A + 1 to ``horizon_months`` past the bridge's
    last month; ``actual_end_mrr`` is the bridge's own figure where it has one.
    The three scalars (A, the last month and g) come from one small aggregate.
    """
    b = bridge.select("reporting_month", cents("end_of_period_mrr").alias("e"), cents("new_mrr").alias("n"))
    ends = b.agg(F.max(F.when(F.col("n") > 0, F.col("reporting_month"))).alias("a"),
                 F.max("reporting_month").alias("z")).first()
    if ends["a"] is None:
        return bridge.sparkSession.createDataFrame(
            [], "reporting_month date, actual_end_mrr double, forecast_end_mrr double, yoy_factor double, "
                "years_ahead bigint")
    a = F.lit(ends["a"])
    prior = b.select(F.add_months("reporting_month", term_months).alias("reporting_month"), F.col("e").alias("e0"))
    g = (b.join(prior, "reporting_month")
         .where((F.col("reporting_month") <= a) & (F.col("reporting_month") > F.add_months(a, -term_months)))
         .agg(F.when(F.sum("e0") > 0, F.sum("e") / F.sum("e0")).alias("g")).first()["g"])
    months = b.sparkSession.range(1).select(
        F.explode(F.sequence(F.add_months(a, 1), F.add_months(F.lit(ends["z"]), horizon_months),
                             F.expr("INTERVAL 1 MONTH"))).alias("reporting_month"))
    hops = F.ceil(months_between_whole("reporting_month", a) / F.lit(term_months)).cast("int")
    targets = months.select("reporting_month", hops.alias("k"),
                            F.add_months("reporting_month", -hops * term_months).alias("base_month"))
    base = b.select(F.col("reporting_month").alias("base_month"), F.col("e").alias("base_e"))
    actual = b.select("reporting_month", from_cents("e").alias("actual_end_mrr"))
    out = targets.join(base, "base_month", "left").join(actual, "reporting_month", "left")
    factor = F.lit(g).cast("double")
    return out.select("reporting_month", "actual_end_mrr",
                      round2(from_cents(F.coalesce("base_e", F.lit(0))) * F.pow(factor, F.col("k"))).alias(
                          "forecast_end_mrr"),
                      factor.alias("yoy_factor"), F.col("k").cast("long").alias("years_ahead"))


FEATURES_NUMERIC = ["mrr", "licences", "tenure_months", "prior_terms", "mrr_change"]
FEATURES_CATEGORICAL = ["plan_name", "country"]


def _category(column: str):
    """A label usable as a feature category: null becomes 'Unknown', empty text '(empty)'."""
    c = F.coalesce(F.col(column), F.lit("Unknown"))
    return F.when(c == "", F.lit("(empty)")).otherwise(c)


def renewal_examples(schedule: DataFrame, customer_month: DataFrame, cohorts: DataFrame,
                     term_months: int = 12) -> DataFrame:
    """One row per customer and month in which one of their contract years ends, with features and outcome.

    ``churned`` is 1 when the customer has no positive MRR the month after,
    and null when that month is past the last month with bookings (outcome
    not yet known).
    """
    s = schedule.where(F.col("customer_id").isNotNull())
    orders = F.col("paid_orders") if "paid_orders" in schedule.columns else F.lit(1)
    ends = s.where(F.col("subscription_month_number") == term_months - 1).groupBy(
        "customer_id", "reporting_month").agg(
        F.max("plan_name").alias("plan_name"), F.max("country").alias("country"),
        F.sum(F.coalesce("number_of_licenses", F.lit(0)) * orders).alias("licences"))
    last_booking = s.where(F.col("subscription_month_number") == 0).agg(F.max("reporting_month")).first()[0]
    paid = by_month(customer_month.select("customer_id", "reporting_month", cents("mrr").alias("c")), "c", "paid")

    def in_month(offset: int) -> Column:
        return F.try_element_at("paid", F.add_months("reporting_month", offset))

    x = (ends.join(paid, "customer_id", "left").join(cohorts.select("customer_id", "cohort_month"), "customer_id", "left")
         .withColumns({"c": in_month(0), "next_c": in_month(1), "ago_c": in_month(-term_months)}))
    w = Window.partitionBy("customer_id").orderBy("reporting_month")
    outcome = F.when(F.add_months("reporting_month", 1) <= F.lit(last_booking),
                     (F.coalesce("next_c", F.lit(0)) <= 0).cast("double"))
    return x.select(
        "customer_id", "reporting_month",
        _category("plan_name").alias("plan_name"),
        _category("country").alias("country"),
        from_cents(F.coalesce("c", F.lit(0))).alias("mrr"),
        F.col("licences").cast("double").alias("licences"),
        months_between_whole("reporting_month", "cohort_month").cast("double").alias("tenure_months"),
        (F.row_number().over(w) - 1).cast("double").alias("prior_terms"),
        from_cents(F.coalesce("c", F.lit(0)) - F.coalesce("ago_c", F.lit(0))).alias("mrr_change"),
        outcome.alias("churned"))


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in FEATURES_CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in FEATURES_CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in FEATURES_CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES_NUMERIC + [f"{c}_vec" for c in FEATURES_CATEGORICAL],
                                outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="churned", maxIter=50, regParam=0.01,
                               standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def holdout_auc(examples: DataFrame, holdout_months: int = 6) -> float:
    """Area under the ROC curve on the latest ``holdout_months`` of known outcomes, training on the earlier ones."""
    known = examples.where(F.col("churned").isNotNull())
    split = known.agg(F.add_months(F.max("reporting_month"), -holdout_months).alias("s")).first()["s"]
    train = known.where(F.col("reporting_month") <= F.lit(split))
    test = known.where(F.col("reporting_month") > F.lit(split))
    model = _pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test))


def churn_propensity(examples: DataFrame, as_of: str = "2025-06-01", horizon_months: int = 3) -> DataFrame:
    """Score customers whose contract year ends within ``horizon_months`` from ``as_of``.

    The model is trained on every term end before ``as_of`` whose outcome is
    known, so no scored outcome is seen in training.
    """
    a = F.trunc(F.lit(as_of).cast("date"), "month")
    train = examples.where(F.col("churned").isNotNull() & (F.add_months("reporting_month", 1) < a))
    model = _pipeline().fit(train)
    upcoming = examples.where((F.col("reporting_month") >= a) & (F.col("reporting_month") < F.add_months(a, horizon_months)))
    prob = vector_to_array("probability")[1]
    return model.transform(upcoming).select(
        "customer_id", F.col("reporting_month").alias("term_end_month"), "plan_name", "country", "mrr",
        round2(prob * 100).alias("churn_probability_percentage"))
