"""Connected components of long chains, stars and odd edges."""

from __future__ import annotations

from readerscope.operators.graph import connected_components


def test_chain_star_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(130)]
    star = [(1000, i) for i in range(1001, 1050)]
    odd = [(5, 5), (2000, 2000), (None, 3), (6, 5), (5, 6)]
    edges = spark.createDataFrame([*reversed(chain), *star, *odd], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(131)}, **{i: 1000 for i in range(1000, 1050)}}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
