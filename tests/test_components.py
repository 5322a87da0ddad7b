import random

import pytest

from newsmart.operators import components


def _expected(links):
    group = {}

    def root(x):
        while group.setdefault(x, x) != x:
            x = group[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return sorted((x, root(x)) for x in group)


@pytest.mark.parametrize("many_links", [1_000_000, 5])
def test_components_of_random_links_chains_and_stars(spark, monkeypatch, many_links):
    monkeypatch.setattr(components, "MANY_LINKS", many_links)
    draw = random.Random(2)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)]
    links += [(1000 + i, 1001 + i) for i in range(20)] + [(2000, 2000 + i) for i in range(30)] + [(None, 4), (5, 5)]
    found = components.connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y")
    assert sorted(map(tuple, found.collect())) == _expected(links)


def test_groups_linked_with_their_smallest_member_take_no_steps(spark, monkeypatch):
    monkeypatch.setattr(components, "_large_star", None)
    links = [(i % 7, 7 + i) for i in range(60)]
    found = components.connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y")
    assert sorted(map(tuple, found.collect())) == _expected(links)


def test_steps_end_with_the_first_that_leaves_only_stars(spark, monkeypatch):
    steps, star = [], components._large_star
    monkeypatch.setattr(components, "_large_star", lambda *links: steps.append(1) or star(*links))
    links = [(1, 3), (2, 3), (2, 4), (4, 5)]
    found = components.connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y")
    assert sorted(map(tuple, found.collect())) == _expected(links)
    assert len(steps) == 1
