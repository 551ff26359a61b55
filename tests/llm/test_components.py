"""Connected components against a plain search, on graphs that are slow to merge."""

import random

import pytest

from wintally.llm.staging import Staging, components


def _smallest_reachable(edges):
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [] if start in found else [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting.extend(near[node])
    return found


_random = random.Random(5)
_shuffled = _random.sample(range(-100, 200), 300)
GRAPHS = {
    "none": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "hub": [(500, i) for i in range(300)],
    "chain": list(zip(_shuffled, _shuffled[1:])),
    "several": [(_random.randrange(400), _random.randrange(400)) for _ in range(220)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_a_plain_search(spark, name):
    edges = spark.createDataFrame(GRAPHS[name], "a long, b long")
    staging = Staging(spark, "components-test")
    rows = components(edges, staging).collect()
    assert len({r["node"] for r in rows}) == len(rows)
    assert {r["node"]: r["component"] for r in rows} == _smallest_reachable(GRAPHS[name])
    if name == "hub":  # one pass: the edges, the labels and three tables of the pass
        assert staging.count == 5
