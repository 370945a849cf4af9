import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.components import EDGE_SCHEMA, connected_components
from tallyworks.llm.confirmation import SimilarityConfig, verify_candidates
from tallyworks.llm.lsh_forest import LshForest
from tallyworks.llm.near_duplicates import group_near_duplicates
from tallyworks.llm.queries import near_duplicate_groups
from tallyworks.llm.shingles import ShingleSets
from tallyworks.workspace import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_SETTINGS,
    make_documents,
    mutate_words,
    split_lowercase_words,
    generate_words,
    text,
    with_placeholder_columns,
)
from tests.support import settings, values


def make_shingles(content: str | None) -> set:
    tokens = split_lowercase_words(content)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def find_expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def deduplicate_brute_force(texts: dict, threshold: str) -> list[tuple]:
    shingle_sets = {doc_id: make_shingles(content) for doc_id, content in texts.items()}
    min_jaccard = Fraction(threshold)

    def is_near_duplicate(a: set, b: set) -> bool:
        return not a.isdisjoint(b) and len(a & b) >= min_jaccard * len(a | b)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    roots = sorted(find_expected_components(shingle_sets, edges).items())
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert values(near_duplicate_groups(spark, sample_dir)) == deduplicate_brute_force(
        sample_texts, "0.85"
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    base = generate_words(1, 104)
    texts = [text(base), text(base[:89]).upper(), text(base[:77]), text(base[:66])]
    result = group_near_duplicates(
        make_documents(spark, texts, ids=[9, 5, 7, 1]), SimilarityConfig(0.85)
    )
    expected = [
        (1, 62, 1, True),
        (5, 85, 5, True),
        (7, 73, 5, False),
        (9, 100, 5, False),
    ]
    assert values(result) == expected


@pytest.mark.parametrize("block_documents", [12, 1000])
def test_clusters_near_threshold_match_brute_force(spark, block_documents):
    rng, texts = random.Random(1), []
    for cluster_id, edit_range in enumerate([(0, 5), (2, 4), (1, 2)]):
        base = generate_words(cluster_id, 200)
        for _ in range(70):
            positions = rng.sample(range(0, 200, 9), rng.randint(*edit_range))
            texts.append(
                text(
                    mutate_words(base, positions, rng.choice("xyz"))[rng.randrange(9) :]
                )
            )
    texts += [
        text(generate_words(7, 900)[start : start + 200]) for start in range(0, 600, 12)
    ]
    texts += [
        text(generate_words(8, 150), generate_words(seed // 2, 25 + seed % 2))
        for seed in range(100, 160)
    ]
    rng.shuffle(texts)
    with settings(spark, MULTI_PARTITION_SETTINGS):
        config = SimilarityConfig(0.85, block_documents=block_documents)
        result = group_near_duplicates(make_documents(spark, texts), config)
    assert values(result) == deduplicate_brute_force(dict(enumerate(texts)), "0.85")


@pytest.mark.parametrize("crowd", [2000, 100_000])
def test_detects_pair_at_threshold_among_many_documents_with_shared_passage(
    spark, crowd
):
    passage = generate_words(1, 44)
    # With these suffixes, other documents sort between the pair in every LSH tree.
    texts = [text(passage, generate_words(seed, 5)) for seed in (1220, 1221)]
    assert deduplicate_brute_force(dict(enumerate(texts)), "0.8")[1] == (
        1,
        45,
        0,
        False,
    )
    texts += [text(passage, generate_words(10_000 + i, 40)) for i in range(crowd)]
    result = group_near_duplicates(make_documents(spark, texts))
    assert values(result.filter("NOT kept")) == [(1, 45, 0, False)]


@pytest.mark.parametrize("tasks", [1, 5, 40])
def test_candidates_are_independent_of_partition_and_batch_boundaries(spark, tasks):
    forest = LshForest(trees=1, stride=96)
    signatures = np.random.default_rng(1).integers(1, 255, (165, 96), np.uint8)
    signatures[:, :4] = np.repeat([1, 2, 3], [32, 33, 100])[:, None]
    # In the smallest region, only the first and last signatures are similar.
    signatures[31] = signatures[0]
    signatures[[0, 31], 4] = 0, 255
    signatures_df = spark.createDataFrame(
        pa.table(
            {"doc_id": range(165), "signature": [row.tobytes() for row in signatures]}
        )
    )
    with settings(
        spark, {**MULTI_PARTITION_SETTINGS, "spark.sql.shuffle.partitions": str(tasks)}
    ):
        edges = values(forest.candidate_links(signatures_df, 0.8, stored))
    roots = find_expected_components(range(165), edges)
    assert list(roots.values()) == [*range(31), 0, *[32] * 33, *[65] * 100]


def test_edge_cases_and_very_long_texts_match_brute_force(spark):
    base = generate_words(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        "a b c d",
        "a b c d e",
        "ä b",
        "Ä b",
    ]
    texts += [
        text(base),
        text(base[:90_000]),
        text(base[:50_000], generate_words(2, 50_000)),
    ]
    docs = with_placeholder_columns(
        make_documents(spark, texts), "root node digest kept block"
    )
    assert values(group_near_duplicates(docs)) == deduplicate_brute_force(
        dict(enumerate(texts)), "0.8"
    )


def test_null_ids_are_kept_and_duplicate_rows_get_same_result(spark):
    docs = make_documents(spark, ["the same"] * 6, ids=[None, None, 2, 2, 3, 3])
    expected = [(None, 1, None, True), (2, 1, 2, True), (3, 1, 2, False)]
    assert values(group_near_duplicates(docs)) == [
        row for row in expected for _ in range(2)
    ]
    assert group_near_duplicates(docs.limit(0)).collect() == []


def test_rows_with_same_id_merge_their_components(spark):
    first = generate_words(1, 200)
    second = generate_words(2, 200)
    texts = [
        first,
        second,
        first,
        second,
        mutate_words(second, [7]),
        generate_words(3, 200),
    ]
    docs = make_documents(spark, list(map(text, texts)), ids=[1, 2, 5, 5, 9, 10])
    assert values(group_near_duplicates(docs), "doc_id component_id kept") == [
        (1, 1, True),
        (2, 1, False),
        (5, 1, False),
        (5, 1, False),
        (9, 1, False),
        (10, 10, True),
    ]


def test_rows_with_skewed_id_are_compared_in_small_blocks(spark):
    hot_id_texts = [text(generate_words(seed, 100)) for seed in range(60)]
    other_texts = [
        text(mutate_words(generate_words(41, 100), [7])),
        text(generate_words(99, 100)),
    ]
    docs = make_documents(
        spark,
        [*hot_id_texts, *hot_id_texts[:1] * 200, *other_texts],
        ids=[*[5] * 260, 8, 9],
    )
    candidates = spark.createDataFrame([(8, 5), (9, 5)], EDGE_SCHEMA)
    stored_dfs = []

    def store_and_capture(df):
        stored_dfs.append(stored(df))
        return stored_dfs[-1]

    edges = verify_candidates(
        docs, candidates, SimilarityConfig(block_documents=8), store_and_capture
    )
    assert values(edges.distinct()) == [(8, 5)]
    # For unrelated texts, the mean similarity is 1 / (number of texts in the block).
    comparisons = next(df for df in stored_dfs if "centrality" in df.columns)
    centralities = values(comparisons, "centrality")
    assert len(centralities) == 62
    assert min(centralities) > 1 / 20


def test_minhash_match_rate_has_binomial_mean_and_std():
    match_rates = []
    for seed in range(400):
        base = generate_words(seed, 104)
        first, second = ShingleSets(
            pa.array([text(base), text(base[:84])]), 5
        ).signatures(96)
        match_rates.append((first == second).mean())
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
    assert np.std(match_rates) == pytest.approx((0.8 * 0.2 / 96) ** 0.5, rel=0.15)


def test_only_oversized_regions_are_split():
    forest = LshForest(min_depth=2, region_size=3)
    regions = forest.regions(np.array([2, 2, 0, 9, 3, 4, 2, 5, 1]))
    assert regions.tolist() == [0, 0, 0, 1, 1, 2, 2, 3, 3, 4]


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1200)),
        (-1, -1),
    ]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]
    with settings(spark, MULTI_PARTITION_SETTINGS):
        result = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA), stored)
    roots = find_expected_components({node for edge in edges for node in edge}, edges)
    assert values(result) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
