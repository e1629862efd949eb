"""Test near-duplicate groups against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gangway.llm import minhash, plans, residual_links
from gangway.llm.components import connected_components
from gangway.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from gangway.session import create_local_df
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
    words,
)


def reference_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def find_similar_pairs(shingle_sets: dict, threshold_pct: int) -> list:
    return [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingle_sets.items(), 2
        )
        if left_set
        and 100 * len(left_set & right_set) >= threshold_pct * len(left_set | right_set)
    ]


def brute_force_clusters(
    texts: dict, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size, 0) + bool(tokens))
        }

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    roots = reference_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, threshold_pct)
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def make_near_duplicates(
    seed: int, count: int, num_words: int, max_edits: int
) -> list[str]:
    """Return edited copies of a base text, excluding the original. Copies often share edits."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        edited = words(seed, num_words)
        for pos in rng.sample(range(0, num_words, 7), rng.randint(1, max_edits)):
            edited[pos] = rng.choice(["one", "other", ""])
        texts.append(" ".join(edited))
    return texts


def test_document_groups_match_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    actual = sorted(plans.group_near_duplicates(spark, small_dir).collect())
    assert actual == brute_force_clusters(texts, 3, 85)
    assert not all(row.kept for row in actual)


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_handles_duplicates_variants_chains_and_boilerplate(
    spark, many_partitions, size, percent
):
    chain_words = words("chain", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        *[generate_text("hot", 30)] * 150,
    ]
    texts += make_near_duplicates(1, 120, 100, 7) + make_near_duplicates(2, 20, 22, 2)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{generate_text('shared', 80)} {generate_text(i, i % 25)}" for i in range(100)
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), shingle_words=size, similarity=percent / 100
    )
    assert sorted(groups_df.collect()) == brute_force_clusters(
        dict(enumerate(texts)), size, percent
    )


def test_similarity_threshold_is_inclusive(spark):
    spans = [(0, 17), (0, 20), (100, 116), (100, 119)]
    docs_df = make_documents(
        spark, [" ".join(map(str, range(*span))) for span in spans]
    )
    groups_df = find_near_duplicate_groups(docs_df, shingle_words=1, similarity=0.85)
    assert [row.component_id for row in sorted(groups_df.collect())] == [0, 0, 2, 3]


def test_residual_links_alone_connect_all_similar_sets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        residual_links, "_BLOCK_SHINGLES", 6 * residual_links._LEAST_SHINGLES
    )
    shingles, offsets = minhash.compute_shingle_sets(
        pa.array(make_near_duplicates(3, 90, 100, 7)), 3
    )
    shingle_sets = {
        key: set(hashes.tolist())
        for key, hashes in enumerate(np.split(shingles, offsets[1:-1]))
    }
    rows = [(key, list(hashes), key) for key, hashes in shingle_sets.items()]
    df = create_local_df(
        spark, rows, "key bigint, shingles array<bigint>, component bigint"
    )
    edges = residual_links.find_residual_links(
        df, Fraction(85, 100), str(tmp_path)
    ).collect()
    expected = reference_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, 85)
    )
    assert 1 < len(set(expected.values())) < 80
    assert reference_connected_components(shingle_sets, edges) == expected


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    starts = [pair * 10**5 + shift for pair in range(60) for shift in (0, size // 3)]
    texts = pa.array(" ".join(map(str, range(start, start + size))) for start in starts)
    signatures = minhash.compute_signatures(*minhash.compute_shingle_sets(texts, 1))
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)


def test_connected_components_on_long_path_and_large_star(
    spark, many_partitions, tmp_path
):
    path = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    edges_df = create_local_df(spark, edges, "a bigint, b bigint").repartition(5)
    roots_df = connected_components(edges_df, str(tmp_path), links_per_group=150)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots_df.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (6, text_b),
        (None, text_a),
        (7, None),
        (8, None),
    ]
    docs_df = with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )
    groups = (
        find_near_duplicate_groups(docs_df)
        .select("doc_id", "component_id", "kept")
        .collect()
    )
    assert sorted(groups, key=str) == [
        *[(5, 5, True)] * 3,
        (6, 5, False),
        (7, 7, True),
        (8, 8, True),
        (None, None, False),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (5, max(text_a, text_b)),
        (7, None),
        (8, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
