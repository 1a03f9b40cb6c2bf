import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    make_documents_with_ids,
)
from tests.support import collect_sorted_rows, table
from wattscreen.llm.components import connected_components
from wattscreen.llm.near_copies import near_copy_classes
from wattscreen.llm.shingles import build_ranked_sets
from wattscreen.llm.tasks import select_id_and_bytes
from wattscreen.llm.token_groups import TokenGroupIndex, store_group
from wattscreen.runtime.session import map_concurrently


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(
    texts, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, len(words) > 0))
            }
        )
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    component_ids = reference_components(range(len(shingle_sets)), edges)
    degrees = Counter(chain(*edges))
    return [
        (doc_id, len(shingles), component_ids[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def assert_matches_brute_force(spark, texts, shingle_size, threshold_pct, **kwargs):
    find_clusters = partial(
        near_copy_classes,
        make_documents(spark, texts),
        shingle_size,
        threshold_pct / 100,
        **kwargs,
    )
    (without_counts, with_counts), expected = map_concurrently(
        spark, find_clusters, [False, True]
    ), brute_force_near_duplicates(texts, shingle_size, threshold_pct)
    assert collect_sorted_rows(without_counts) == [row[:3] for row in expected]
    assert collect_sorted_rows(with_counts) == expected


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_handles_duplicates_chains_boilerplate_and_long_texts(spark, length, percent):
    words = generate_text(1, 400).split()
    footer = generate_text(2, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(words[start : start + 100]) for start in range(0, 100, 4)),
    ]
    texts += [
        f"{replace_random_words(generate_text(seed % 9, 150), seed % 5, seed)} {footer}"
        for seed in range(60)
    ]
    texts += [
        generate_text(20, 50_000),
        replace_random_words(generate_text(20, 50_000), 300, seed=1),
        f"{generate_text(20, 30_000)} {generate_text(21, 20_000)}",
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, texts, length, percent)


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{index}" for index in range(num_shingles + 2))

    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 90),
        make_numbered_text("b", 100),
        make_numbered_text("b", 89),
    ]
    clusters = near_copy_classes(make_documents(spark, texts), 3, 0.9)
    assert collect_sorted_rows(clusters) == [
        (0, 100, 0),
        (1, 90, 0),
        (2, 100, 2),
        (3, 89, 3),
    ]


@pytest.mark.parametrize("percent", [60, 100])
def test_small_sets_of_common_words(spark, percent):
    assert_matches_brute_force(
        spark,
        [generate_text(seed, 2 + seed % 9, vocabulary=22) for seed in range(200)],
        1,
        percent,
    )


def test_cluster_spanning_many_groups(spark):
    texts = [
        replace_random_words(generate_text(1, 150), 1 + seed % 4, seed)
        for seed in range(150)
    ]
    texts += [replace_random_words(text, 1, seed=999) for text in texts[2:40:4]]
    assert_matches_brute_force(
        spark,
        [*texts, *[generate_text(1, 150)] * 80, generate_text(2, 150)],
        3,
        90,
        group_shingles=1500,
    )


def test_shingle_ranking_does_not_depend_on_block_size(spark):
    docs = select_id_and_bytes(
        make_documents(
            spark,
            [
                None,
                *(
                    replace_random_words(generate_text(seed % 7, 80), seed % 3, seed)
                    for seed in range(40)
                ),
            ],
        )
    )
    single_block_rows, multi_block_rows = (
        sorted(build_ranked_sets(docs, 3, Fraction(9, 10), block_size).collect())
        for block_size in (10**6, 1500)
    )
    assert single_block_rows == multi_block_rows and any(
        row.prefix for row in single_block_rows
    )


def test_duplicate_group_yields_spanning_tree_instead_of_all_pairs():
    shingles = np.arange(20, dtype="u8").tobytes()
    shingle_sets = pa.table(
        {
            "group": [1] * 50,
            "doc_id": range(50),
            "copies": [1] * 50,
            "shingles": [shingles] * 50,
        }
    )
    rows = (
        TokenGroupIndex(store_group(shingle_sets))
        .links(shingle_sets, Fraction(9, 10))
        .to_pylist()
    )
    edges = [(row["doc_id"], row["other_id"]) for row in rows if not row["n_links"]]
    assert len(edges) < 100 and set(
        reference_components(range(50), edges).values()
    ) == {0}
    assert [row["n_links"] for row in rows if row["n_links"]] == [49] * 50


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, component)
        for node, component in component_ids.items()
        if node != component
    )
    assert (
        collect_sorted_rows(
            connected_components(table(spark, "one long, other long", edges))
        )
        == expected
    )


def test_handles_edge_case_inputs_and_rejects_invalid_threshold(spark):
    docs = make_documents_with_ids(
        spark,
        [(None, "a b"), (5, "A  b"), (-7, "a b"), (-7, "a b"), (-7, "sorts last")],
    )
    assert collect_sorted_rows(near_copy_classes(docs)) == [(-7, 1, -7), (5, 1, -7)]
    assert near_copy_classes(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        near_copy_classes(docs, threshold=0)


def test_search_joins_shingles_only_once(spark, monkeypatch):
    texts = [
        generate_text(1, 300),
        replace_random_words(generate_text(1, 300), 1, 1),
        generate_text(2, 300),
    ]
    docs = make_documents(spark, texts)
    joined_columns = []
    original_join = type(docs).join

    def spy_join(left, right, *args):
        joined_columns.extend([*left.columns, *right.columns])
        return original_join(left, right, *args)

    monkeypatch.setattr(type(docs), "join", spy_join)
    assert collect_sorted_rows(
        near_copy_classes(docs, count_links=True)
    ) == brute_force_near_duplicates(texts, 5, 80)
    assert joined_columns.count("shingles") == 1
