import pytest

from orderlens.operators.hierarchy import ancestors, depths, parent_links, subtree_sums

# A chain 1 <- 2 <- ... <- 60; the cycle 70 -> 71 -> 72 -> 70 with the branch 81 -> 80 -> 70; 90 manages itself and
# 91; the parent of 95 is unknown; 99 stands alone.
PARENTS = {1: None, **{n: n - 1 for n in range(2, 61)}, 70: 71, 71: 72, 72: 70, 80: 70, 81: 80, 90: 90, 91: 90,
           95: 1000, 99: None}


@pytest.fixture(scope="module")
def links(spark):
    return parent_links(spark.createDataFrame(list(PARENTS.items()), "id long, above long"), "id", "above")


def test_ancestors(links):
    found = {(node, above): level for node, above, level in ancestors(links).collect()}
    expected = {(n, m): n - m for n in range(1, 61) for m in range(1, n)}
    expected |= {(70, 71): 1, (70, 72): 2, (71, 72): 1, (71, 70): 2, (72, 70): 1, (72, 71): 2, (91, 90): 1,
                 (80, 70): 1, (80, 71): 2, (80, 72): 3, (81, 80): 1, (81, 70): 2, (81, 71): 3, (81, 72): 4}
    assert found == expected


def test_depths(links):
    found = {node: tuple(rest) for node, *rest in depths(links).collect()}
    assert found == {**{n: (1, n - 1, False) for n in range(2, 61)},
                     **{n: (None, None, True) for n in (70, 71, 72, 80, 81, 90, 91)}}


def test_subtree_sums(spark, links):
    values = spark.createDataFrame([(n, n) for n in PARENTS], "node long, total long")
    found = {row["node"]: row["total"] for row in subtree_sums(links, values, ["total"]).collect()}
    circle = 70 + 71 + 72 + 80 + 81
    assert found == {**{n: sum(range(n, 61)) for n in range(1, 61)}, 70: circle, 71: circle, 72: circle, 80: 161, 81: 81,
                     90: 181, 91: 91, 95: 95, 99: 99}


def test_no_links(spark):
    links = parent_links(spark.createDataFrame([(1, None)], "id long, above long"), "id", "above")
    assert ancestors(links).count() == depths(links).count() == 0
    values = spark.createDataFrame([(1, 5)], "node long, total long")
    assert [tuple(row) for row in subtree_sums(links, values, ["total"]).collect()] == [(1, 5)]
