"""Hot-key handling for joins whose fact side may hold one key in a large share of its rows.

Candidate hot keys come from ``DataFrame.stat.freqItems``: one pass over the
key column that returns every key above the support (plus some false
positives) and never more than about 1/support keys, so the list is bounded.
Only those keys are salted: their fact rows get a salt from a hash of the
row (deterministic, so a recomputed task salts the same way) and their
dimension rows are replicated once per salt value. Every other key joins with
salt 0, so the dimension grows by (hot keys x salts) rows at most. The result
does not depend on which keys were picked; the choice only spreads the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SUPPORT = 0.01
DEFAULT_SALTS = 32


def frequent_keys(df: DataFrame, column: str, support: float = DEFAULT_SUPPORT) -> list:
    """Keys of ``column`` that may hold at least ``support`` of the rows (at most about 1/support keys)."""
    row = df.select(column).where(F.col(column).isNotNull()).stat.freqItems([column], support).first()
    return sorted(k for k in (row[0] if row else []) if k is not None)


def salted_left_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, hot_keys: list,
                     salts: int = DEFAULT_SALTS) -> DataFrame:
    """``fact LEFT JOIN dim ON fact_key = dim_key``, with the ``hot_keys`` spread over ``salts`` tasks each."""
    if not hot_keys or salts <= 1:
        return fact.join(dim, fact[fact_key] == dim[dim_key], "left")
    hot = F.col(fact_key).isin(hot_keys)
    salted_fact = fact.withColumn(
        "_fact_salt", F.when(hot, F.pmod(F.xxhash64(*fact.columns), F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    copies = F.when(F.col(dim_key).isin(hot_keys), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
        F.array(F.lit(0)))
    salted_dim = dim.withColumn("_dim_salt", F.explode(copies))
    cond = (salted_fact[fact_key] == salted_dim[dim_key]) & (salted_fact["_fact_salt"] == salted_dim["_dim_salt"])
    return salted_fact.join(salted_dim, cond, "left").drop("_fact_salt", "_dim_salt")
