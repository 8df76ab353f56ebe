"""Connected components against known graphs, whatever the order of the ids."""

import pytest

from leadflow.operators.components import connected_components


def components(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(df, "a", "b").collect()}


@pytest.mark.parametrize("length", [24, 5000])
def test_chain_with_falling_ids_is_one_component(spark, length):
    """The smallest id sits at one end and the others fall with their distance from it: 1, n, n-1, ..., 2."""
    chain = [1, *range(length, 1, -1)]
    assert components(spark, list(zip(chain, chain[1:], strict=False))) == dict.fromkeys(chain, 1)


def test_stars_loops_repeats_and_nulls(spark):
    edges = [(7, 3), (7, 5), (7, 5), (9, 9), (20, 10), (10, 30), (None, 3), (4, None)]
    assert components(spark, edges) == {3: 3, 5: 3, 7: 3, 9: 9, 10: 10, 20: 10, 30: 10}


def test_no_edges(spark):
    assert components(spark, []) == {}
