"""Connected components against a plain union of sets."""

from __future__ import annotations

import numpy as np
import pytest

from portolan.operators import components


def plain_components(n: int, edges: list[tuple]) -> dict:
    label = list(range(n))
    for a, b in edges:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    return dict(enumerate(label))


def graphs() -> dict:
    rng = np.random.default_rng(4)
    order = rng.permutation(1000).tolist()
    return {
        "sorted chain": (1000, [(i, i + 1) for i in range(999)]),
        "mixed chain": (1000, list(zip(order[:-1], order[1:], strict=True))),
        "many groups": (400, [tuple(map(int, e)) for e in rng.integers(0, 400, (250, 2))]),
        "no edges": (3, []),
    }


@pytest.mark.parametrize("name", graphs())
def test_components_in_few_rounds(spark, monkeypatch, name):
    n, edges = graphs()[name]
    rounds, step = [], components._larger_to_smallest
    monkeypatch.setattr(components, "_larger_to_smallest", lambda e: rounds.append(1) or step(e))
    links = spark.createDataFrame(edges + edges[:5], "src long, dst long")
    found = {r.id: r.component for r in components.connected_components(spark.range(n), links).collect()}
    assert found == plain_components(n, edges) and len(rounds) <= 12
