import random
from itertools import islice, pairwise

import numpy as np
import pytest

from tests.support.compare import assert_rows
from weekbeat.columns import AGENT_COL, WORKFLOW_COL
from weekbeat.operators.components import connected_components
from weekbeat.operators.effects import refine_effects
from weekbeat.operators.flows import solve_steady_state_inflows
from weekbeat.workspace import materialize


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(-100, 900), 1000)
    star = [(2500, leaf) for leaf in range(2000, 2500)]
    edges = spark.createDataFrame(
        [*pairwise(chain), *star, *star, (7777, 7777)], "a long, b long"
    )

    assert_rows(
        connected_components(edges, "a", "b"),
        [(node, -100) for node in range(-99, 900)]
        + [(node, 2000) for node in range(2001, 2501)],
    )


def test_inflows_converge_on_cyclic_graph(spark):
    edges = [
        (1, 2, 0.5),
        (2, 1, 0.8),
        (3, 1, 0.4),
        *((node, node, 0.0) for node in (1, 2, 3)),
    ]
    transitions = spark.createDataFrame(edges, "source long, target long, rate double")

    inflows = dict(solve_steady_state_inflows([transitions], tolerance=0.001).collect())

    assert inflows == pytest.approx({1: 11 / 3, 2: 17 / 6, 3: 1}, rel=0.001)


def test_intermediate_effects_are_within_reported_error_bound(spark):
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.6, size=(30, 12)) ** 3
    counts[0, 0] = 100_000
    excess = counts * rng.normal(0, 10, size=counts.shape)
    weights = np.diag(np.concatenate([counts.sum(axis=1), counts.sum(axis=0)]) + 10.0)
    adjacency = np.block([[np.zeros((30, 30)), counts], [counts.T, np.zeros((12, 12))]])
    totals = np.concatenate([excess.sum(axis=1), excess.sum(axis=0)])
    exact = np.linalg.solve(weights + adjacency, totals)
    cells = spark.createDataFrame(
        [
            (a, 30 + w, int(counts[a, w]), float(excess[a, w]))
            for a, w in np.argwhere(counts).tolist()
        ],
        [AGENT_COL, WORKFLOW_COL, "rows", "excess"],
    )

    for effects in islice(refine_effects(materialize(cells), 10.0), 5):
        estimates = effects.agents.union(effects.workflows).collect()
        assert (
            max(abs(value - exact[node]) for node, value in estimates) <= effects.error
        )
