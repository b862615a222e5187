import random
from itertools import combinations

import pytest

from munipanel.operators import components
from munipanel.plans import identity
from munipanel.sources import scratch
from tests.compare import assert_rows_equal


def reference_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in component_by_node.items()]


@pytest.fixture
def steps(monkeypatch):
    """Return a list that records one entry per graph contraction step."""
    calls = []
    original_contract = components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda *args: calls.append(1) or original_contract(*args),
    )
    return calls


def test_components_of_random_graph_with_hub_self_loops_and_duplicate_edges(frame):
    rng = random.Random(3)
    edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(330)]
    edges += [(5000, leaf) for leaf in range(1000, 1200)] + [(7000, 7000)] + edges[:20]
    actual = components.connected_components(frame(edges, "a long, b long"))
    assert_rows_equal(actual, reference_components(edges))


def test_cliques_and_stars_centred_on_min_node_converge_in_one_step(frame, steps):
    edges = [*combinations(range(20), 2), *((leaf, 100) for leaf in range(101, 400))]
    actual = components.connected_components(frame(edges, "a long, b long"))
    assert_rows_equal(actual, reference_components(edges))
    assert len(steps) == 1


def test_long_sorted_chain_converges_in_few_steps(frame, steps):
    chain_df = frame([(n, n + 1) for n in range(1000)], "a long, b long")
    assert_rows_equal(
        components.connected_components(chain_df), [(n, 0) for n in range(1001)]
    )
    assert len(steps) <= 14


def test_unreferenced_intermediate_outputs_are_deleted(frame, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    chain_df = frame([(n, n + 1) for n in range(50)], "a long, b long")
    assert components.connected_components(chain_df).count() == 51
    assert len(list(tmp_path.iterdir())) == 2


def test_resolve_ignores_placeholders_and_distinguishes_identifier_types(frame):
    # The CPF and NIS values are synthetic.
    pairs = [
        ("12", "34"),
        ("56", "34"),
        ("56", "78"),
        ("000", "90"),
        ("000", "91"),
        ("34", "111"),
    ]
    payments_df = frame(
        [*pairs, (None, None)], "cpf_favorecido string, nis_favorecido string"
    )
    assert_rows_equal(
        identity.resolve(payments_df),
        [
            ("cpf", "12", "cpf:12", 4),
            ("cpf", "56", "cpf:12", 4),
            ("nis", "34", "cpf:12", 4),
            ("nis", "78", "cpf:12", 4),
            ("cpf", "34", "cpf:34", 1),
            ("nis", "90", "nis:90", 1),
            ("nis", "91", "nis:91", 1),
        ],
    )
