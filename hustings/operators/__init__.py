"""DataFrame-in, DataFrame-out operators, which compose with ``DataFrame.transform``.

Any key may be heavily skewed, so raw rows are grouped only in aggregates with map-side combine, in
top-k windows that Spark limits before the shuffle, and in the joins and running aggregates of
``skew``. Other windows run on data pre-aggregated to one row per label or calendar day.
"""
