"""Connected components against a plain search, within one task and across many."""

import random

import pytest

from clicklens.llm.components import connected_components


def smallest_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        todo = [] if node in found else [node]
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = node
                todo += near[x]
    return found


@pytest.mark.parametrize("at_once", [8, 1000])
def test_components_of_chains_stars_and_random_links(spark, at_once):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(100, 130)] + [(200, 200 + i) for i in range(1, 30)]
    links += [(pick.randrange(300, 360), pick.randrange(300, 360)) for _ in range(45)]
    links = [x for x in links if x[0] != x[1]]
    pick.shuffle(links)
    frame = spark.createDataFrame(links + links[:5] + [(7, 7), (None, 3)], "a long, b long").repartition(4)
    rows = connected_components(frame, at_once).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == smallest_reachable(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
