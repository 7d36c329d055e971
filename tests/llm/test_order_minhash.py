import random
from itertools import combinations

from smogcast.llm.components import find_component_roots
from smogcast.llm.order_minhash import (
    OrderMinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from smogcast.llm.tables import scratch
from smogcast.session import create_small_df
from tests.llm.support import documents, generate_text, words
from tests.llm.test_kernels import lcs_length


def shingles(text):
    tokens = text.lower().split()
    return [hash(tuple(tokens[i : i + 5])) for i in range(max(len(tokens) - 4, 1))]


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force_clusters(texts):
    sequences = [shingles(text) for text in texts]

    def is_similar(a, b):
        matches = lcs_length(a, b) if not set(a).isdisjoint(b) else 0
        return 5 * matches >= 4 * (len(a) + len(b) - matches)

    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(sequences[a], sequences[b])]
    return find_connected_components(range(len(texts)), edges)


def test_clusters_match_brute_force_pairwise_alignment(spark):
    rng, texts = random.Random(0), []
    for seed in range(3):
        variants = [words(seed, 70)]
        for variant_id in range(20):
            edited = list(rng.choice(variants))
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                edited[rng.randrange(70)] = f"edit{variant_id}"
            variants.append(edited)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    halves = generate_text(10, 100), generate_text(11, 100)
    texts += [
        " ".join(halves),
        " ".join(halves[::-1]),
        "ha " * 60,
        "ha " * 70,
        "ha " * 200,
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), OrderMinHashConfig(tile_rows=3)
    )
    expected = brute_force_clusters(texts)
    assert {row.doc_id: row.class_id for row in clusters_df.collect()} == expected
    assert list(expected.values())[-5:] == [63, 64, 65, 65, 67]
    assert 10 < len(set(expected.values())) < 50


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    text = generate_text(1, 50)
    long_doc_words = words(2, 60_000)
    edited = " ".join(
        "other" if i % 100 == 0 else word for i, word in enumerate(long_doc_words)
    )
    retained_rows = [
        (1, None),
        (4, text),
        (7, "two words"),
        (8, "two swords"),
        (9, " ".join(long_doc_words)),
    ]
    duplicate_rows = [(2, ""), (3, " \n"), (4, text), (5, text.upper()), (10, edited)]
    docs_df = documents(
        spark,
        [*retained_rows, *duplicate_rows, (None, text)],
        kept="mine",
        n="mine",
        node="mine",
    )
    actual = drop_near_duplicates(docs_df).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        [(*row, "mine", "mine", "mine") for row in [*retained_rows, (None, text)]],
        key=str,
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_paths_stars_and_self_loops(spark):
    path = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 120)),
        (300, 300),
    ]
    with scratch(spark) as save:
        actual = find_component_roots(
            create_small_df(spark, edges, "a bigint, b bigint"), save
        ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
