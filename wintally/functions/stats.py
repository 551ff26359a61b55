"""The eight statistics of a window group, as built-in aggregates.

All come out of one aggregation pass with map-side partial aggregation, so a
hot group costs one partial buffer per map task and never travels whole:

* ``count`` counts rows, including rows whose measure is null;
* ``sum``, ``min``, ``max`` and ``avg`` use the non-null measures (null if
  there are none); NaN sorts above every number and propagates;
* ``stddev`` and ``variance`` are sample values, 0.0 below two values;
* ``median`` is ``percentile_approx`` with accuracy 10,000: a value of the
  group whose rank is within ``n / 10000`` of the lower middle rank
  ``ceil(n / 2)``.  Its buffer is a bounded sketch.  With ``exact=True`` it
  is the exact lower median (``percentile_disc``), whose buffer holds the
  distinct values of the group; for large groups prefer
  :func:`wintally.operators.exact_median.exact_lower_median`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def median(measure: str, exact: bool = False, accuracy: int = 10000, floating: bool = True) -> Column:
    """Median of the named measure column.

    The sketch can't merge NaN, so for ``floating`` measures it gets +Infinity
    in its place; the counts tell which of the two the answer stands for.
    """
    if exact:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{measure}`)")
    x = F.col(measure)
    if not floating:
        return F.percentile_approx(x, 0.5, accuracy)
    largest = F.lit(float("inf"))
    found = F.percentile_approx(F.when(F.isnan(x), largest).otherwise(x), 0.5, accuracy)
    in_nan = F.ceil(F.count(x) / 2) > F.count(F.when(~F.isnan(x), x))
    return F.when((found == largest) & in_nan, F.lit(float("nan"))).otherwise(found)


def statistics(measure_name: str, exact_median: bool = False, accuracy: int = 10000,
               floating: bool = True) -> list[Column]:
    """Aggregate expressions, named as the result columns, of a measure column.

    ``floating`` tells whether the measure is a float or double, which can hold NaN.
    """
    measure = F.col(measure_name)
    return [
        F.count(F.lit(1)).alias("count"),
        F.sum(measure).alias("sum"),
        F.min(measure).alias("min"),
        F.max(measure).alias("max"),
        F.avg(measure).alias("avg"),
        F.coalesce(F.stddev_samp(measure), F.lit(0.0)).alias("stddev"),
        F.coalesce(F.var_samp(measure), F.lit(0.0)).alias("variance"),
        median(measure_name, exact_median, accuracy, floating).alias("median"),
    ]
