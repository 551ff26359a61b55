"""Exact lower median through a narrow band, against sorting in Python."""

from __future__ import annotations

import math
import random

import pytest

from wintally.operators.exact_median import exact_lower_median


def _lower_median(xs):
    ordered = sorted(xs, key=lambda v: (math.isnan(v), v))
    return ordered[math.ceil(len(ordered) / 2) - 1]


@pytest.mark.parametrize("accuracy", [50, 1000, 100000])
def test_band_median_is_exact(spark, accuracy):
    rng = random.Random(accuracy)
    data = []
    sizes = {"hot": 20000, "ties": 5000, "small": 3, None: 101, "nan": 40, "one": 1}
    for key, n in sizes.items():
        for _ in range(n):
            if key == "ties":
                v = float(rng.randint(0, 3))
            elif key == "nan":
                v = float("nan") if rng.random() < 0.7 else rng.random()
            else:
                v = round(rng.gauss(10, 3), 2)
            data.append((key, v))
    data.append(("hot", None))
    df = spark.createDataFrame(data, "k string, x double")
    got = {r["k"]: r["median"] for r in exact_lower_median(df, ["k"], "x", accuracy=accuracy).collect()}
    for key in sizes:
        want = _lower_median([x for k, x in data if k == key and x is not None])
        g = got[key]
        assert (math.isnan(g) and math.isnan(want)) or g == want, (key, g, want)


@pytest.mark.parametrize("partitions", [1, 4, 8])
def test_medians_of_a_group_whose_nan_are_spread_over_tasks(spark, partitions):
    from wintally.functions.stats import statistics

    values = [float(i) for i in range(1, 31)] + [float("nan")] * 20
    more = {"mixed": (values, 25.0), "mostly": ([1.0] + [float("nan")] * 5, float("nan")), "inf": ([float("inf")] * 3 + [float("nan")], float("inf"))}
    data = [(k, v) for k, (vs, _) in more.items() for v in vs]
    df = spark.createDataFrame(data, "k string, x double").repartition(partitions)
    exact = {r["k"]: r["median"] for r in exact_lower_median(df, ["k"], "x").collect()}
    sketch = {r["k"]: r["median"] for r in df.groupBy("k").agg(*statistics("x")).collect()}
    for key, (_, want) in more.items():
        for got in (exact[key], sketch[key]):
            assert got == want or (math.isnan(got) and math.isnan(want)), (key, got)
