"""Test the recall of graph-based approximate nearest-neighbour search against brute force."""

import numpy as np
import pytest

from gangway.llm import plans
from gangway.llm.neighbours import GraphIndex
from gangway.llm.proximity_graph import GraphSettings, build_graph, search_graph
from gangway.session import create_local_df
from tests.helpers import read_table_rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            key: np.cumsum(np.multiply(vec, vectors[query_id]))[-1]
            for key, vec in vectors.items()
        }
        top_k = sorted(
            vectors.keys() - {query_id}, key=lambda key: (-scores[key], key)
        )[:k]
        rows += [
            (query_id, rank, key, scores[key])
            for rank, key in enumerate(top_k, start=1)
        ]
    return sorted(rows)


def test_embedding_neighbours_match_brute_force(spark, small_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(small_dir, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [key for key in vectors if key % 20 == 0], 20
    )
    assert sorted(plans.find_neighbours(spark, small_dir).collect()) == expected


@pytest.mark.parametrize(
    "shape", ["sphere", "uneven lengths", "clusters", "one dense cluster"]
)
def test_recall_when_shard_size_far_exceeds_beam_width(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4200, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(sigma=0.5, size=(4200, 1))
    elif shape == "clusters":
        vectors = vectors[rng.integers(30, size=4200)] + 0.2 * vectors
    elif shape == "one dense cluster":
        vectors[::3] = vectors[1] + 0.05 * vectors[::3]
    queries, vectors = vectors[:200], vectors[200:]

    settings = GraphSettings()
    graph = build_graph(vectors, settings)
    assert graph.shape == (4000, settings.degree + 1)
    beams = search_graph(vectors, graph, queries, 96)
    ground_truth = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean([np.isin(top_k, beam) for top_k, beam in zip(ground_truth, beams)])
        > 0.95
    )


def test_search_breaks_ties_across_shards_and_blocks(spark, many_partitions):
    values = np.random.default_rng(1).integers(1, 4, size=(240, 4)).astype(float)
    values[::3] = 3
    vectors = dict(enumerate(values.tolist()))
    vectors_df = with_clashing_columns(create_local_df(spark, vectors.items(), SCHEMA))
    index = GraphIndex.build(vectors_df, shard_rows=70)
    neighbours_df = index.search(
        vectors_df.filter("vec_id % 10 = 0"), 12, block_rows=10
    )
    assert index.shards == 4
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(
        vectors, range(0, 240, 10), 12
    )


def test_excludes_invalid_vectors(spark):
    large = 2.0**100
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [-2, 1]),
        (2, [large, large]),
        (None, [1, 1]),
        (3, [1, 1, 1]),
    ]
    rows += enumerate([None, [], [0, 0], [1, None], [1, np.nan], [1, np.inf]], start=4)
    vectors_df = create_local_df(spark, rows, SCHEMA)
    neighbours_df = GraphIndex.build(vectors_df).search(vectors_df, 20)
    valid = {0: [1.0, 0.0], 1: [-2.0, 1.0], 2: [large, large]}
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(valid, valid, 20)
    assert GraphIndex.build(vectors_df.limit(0)).search(vectors_df, 20).collect() == []
