"""Connected components of long chains, stars and separate groups."""

from __future__ import annotations

import random

import pytest

from ridelake.llm import components
from ridelake.llm.components import connected_components


@pytest.mark.parametrize("few", [10_000, 100])
def test_chains_stars_and_repeated_links(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    chain = [(i, i + 1) for i in range(300)]
    star = [(1_000, i) for i in range(1_001, 1_400)]
    shuffled = [*range(2_000, 2_200)]
    random.Random(1).shuffle(shuffled)
    links = chain + star + [*zip(shuffled, shuffled[1:])] + [(-5, 9_000), (9_000, -5), (9_000, -5), (7_777, 7_777)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = dict.fromkeys(range(301), 0) | dict.fromkeys(range(1_000, 1_400), 1_000)
    assert found == expected | dict.fromkeys(shuffled, 2_000) | {-5: -5, 9_000: -5}


def test_no_links(spark):
    found = connected_components(spark.createDataFrame([], "a long, b long"))
    assert (found.columns, found.collect()) == (["node", "component"], [])
