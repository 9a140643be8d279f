from collections import defaultdict
from itertools import pairwise

import pytest

from freshtable.operators import components
from freshtable.session import scoped_settings
from tests.builders import make_df
from tests.comparison import collect_rows

EDGE_SCHEMA = "a BIGINT, b BIGINT"


@pytest.mark.parametrize("links_in_memory", [components._LINKS_IN_MEMORY, 100])
def test_finds_connected_components_in_single_or_multiple_passes(
    spark, monkeypatch, links_in_memory
):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", links_in_memory)
    chain, star = range(600), range(1000, 1300)
    pairs = [(node, node + 1) for node in range(2000, 2100, 2)]
    edges = [*pairwise(chain), *((1000, node) for node in star), *pairs, *pairs]

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        labels_df = components.connected_components(make_df(spark, EDGE_SCHEMA, edges))
    nodes_by_label = defaultdict(list)
    for node, label in sorted(collect_rows(labels_df)):
        nodes_by_label[label].append(node)
    assert sorted(nodes_by_label.values()) == list(map(list, [chain, star, *pairs]))
