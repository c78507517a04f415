import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from flowwarden.llm.embeddings import (
    cosine_upper_bounds,
    near_duplicate_vectors,
    quantise,
)
from flowwarden.sources.tables import create_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import find_connected_components, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors):
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in vectors.items()
        if vector
        and None not in vector
        and any(vector)
        and all(map(math.isfinite, vector))
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.9
    ]
    components = find_connected_components(vectors, edges)
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    return [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in components.items()
    ]


@pytest.mark.parametrize("block_vectors", [4096, 30])
def test_near_duplicates_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(4, 16))[rng.integers(4, size=160)] + rng.normal(
        0, 0.4, (160, 16)
    )
    near_threshold = [[0.9 + sign * 1e-11, sign * math.sqrt(0.19)] for sign in (1, -1)]
    vectors = [
        *clustered.tolist(),
        *[clustered[0].tolist()] * 40,
        *(
            [1.0, 0.0],
            [1.0, -0.0],
            [1e300, 0.0],
            [1e-300, 0.0],
            [1.0, 0.0, 0.0],
            *near_threshold,
        ),
        *[None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]] * 2,
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True))
    vectors_df = with_conflicting_columns(
        create_dataframe(spark, [*rows, *rows[:5], (None, [1.0, 0.0])], VECTORS_SCHEMA)
    )
    assert_rows_equal(
        near_duplicate_vectors(vectors_df, block_vectors=block_vectors),
        brute_force(dict(rows)),
    )


@pytest.mark.parametrize("dimensions", [1, 2, 64, 1500])
def test_cosine_upper_bounds_hold_and_are_tight(dimensions):
    vectors = np.random.default_rng(2).standard_t(3, size=(300, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = (
        cosine_upper_bounds(quantise(vectors), quantise(vectors))
        - unit_vectors @ unit_vectors.T
    )
    assert slack.min() >= 0
    assert np.median(slack) < 0.07


def test_empty_table(spark):
    assert (
        near_duplicate_vectors(create_dataframe(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )
