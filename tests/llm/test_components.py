import random

import pytest

from tests.llm.made_up_corpus import reference_components
from tests.support import rows
from trialtide.llm.components import connected_components
from trialtide.runtime import create_local_df


@pytest.mark.parametrize("in_numpy", [True, False])
def test_components_match_reference_for_chain_star_and_isolated_edges(
    cluster_like, in_numpy
):
    rng = random.Random(0)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 400)),
        (7000, 7000),
        (900, 901),
        (901, 900),
    ]
    actual = connected_components(
        create_local_df(cluster_like, edges, "a bigint, b bigint"), in_numpy
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert rows(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
