"""Table operators: DataFrames in, DataFrame out.

Modules follow the flow of the data: ``staging`` types the raw sources,
``revenue`` joins and spreads orders over months, ``movements`` and ``cohorts``
build the two products, ``marts`` label them for reporting. ``quality`` runs the
declared column checks, ``anomalies`` and ``checks`` report raw-data problems
and consistency between products, and ``reports``, ``retention``, ``insights``,
``approx`` and ``forecast`` answer dashboard and planning questions.
``skew`` (hot-key salting) and ``sizing`` (checked broadcasts) hold the join
helpers; ``sqlparts`` composes the reference SQL used to test the operators.
"""
