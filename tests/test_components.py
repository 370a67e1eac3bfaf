"""Connected components, long chains included."""

from __future__ import annotations

from curbside.operators.components import connected_components


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (300, None)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).groupBy("component").count().collect()
    assert sorted(r["count"] for r in found) == [30, 41]
