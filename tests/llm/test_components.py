import pytest

from passcast.llm import components
from tests.llm.helpers import components as expected

CHAIN = [(i, i + 1) for i in range(300)]
APART = [(7000 + i * i % 101, 7000 + i * 37 % 101) for i in range(60)]


@pytest.mark.parametrize("task_edges", [1 << 20, 50])
def test_components_are_named_by_their_smallest_node(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    edges = CHAIN + APART
    links = [(a, b) for a, b in edges if a != b]
    nodes = {n for link in links for n in link}
    df = spark.createDataFrame(edges, "a long, b long").repartition(6)
    found = [tuple(r) for r in components.connected_components(df).collect()]
    assert len(found) == len(nodes)
    assert dict(found) == expected(links, nodes)


def test_a_graph_that_one_task_can_hold_needs_no_further_steps(spark, monkeypatch):
    written = []
    keep = components.checkpointed
    monkeypatch.setattr(components, "checkpointed", lambda df: written.append(1) or keep(df))
    df = spark.createDataFrame(CHAIN, "a long, b long").repartition(6)
    assert components.connected_components(df).count() == 301
    assert len(written) <= 2
