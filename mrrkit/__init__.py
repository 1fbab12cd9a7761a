"""mrrkit: subscription-revenue analytics on Apache Spark.

Raw checkouts, subscriptions and users go in; monthly recurring revenue (MRR)
bridges, cohort retention, data-quality reports and dashboard queries come out.
Every operator is a plain function from DataFrames to a DataFrame, built from
Spark's own relational operators so that Catalyst can optimise the whole chain.
"""

__version__ = "0.1.0"
