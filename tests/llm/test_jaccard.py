import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowguard.llm.jaccard import JaccardJoin
from rowguard.llm.voronoi import LEFT, N_PIVOTS, RIGHT, WITH_ITSELF, Member, MetricJoin
from tests.llm import brute_force
from tests.llm.corpus import (
    make_near_duplicate,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    assert_same_rows,
    split_words,
)

CONFLICTING_COLUMNS = [
    "key",
    "row",
    "leader",
    "digest",
    "block",
    "copies",
    "component_id",
    "n_shingles",
]


def make_near_duplicate_rows():
    """Build rows with a dense near-duplicate cluster, a long transitive chain, borderline pairs and templated texts."""
    rng = random.Random(6)
    original = generate_prose(rng, 100)
    template = generate_prose(rng, 30)
    chain = split_words(generate_prose(rng, 400))
    texts = [original] * 4 + [
        make_near_duplicate(rng, original, rng.randint(1, 4), choices=2)
        for _ in range(120)
    ]
    texts += [
        " ".join(chain[start : start + 70])
        for start in range(0, 300, 3)
        if not 140 < start < 155
    ]
    texts += [f"{template} {generate_prose(rng, rng.randint(1, 8))}" for _ in range(40)]
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("ppqq", [14, 12, 18, 15])
    ]
    rng.shuffle(texts)
    return make_edge_case_rows() + list(enumerate(texts, 100))


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return set(components.values())


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([50, 80, 90, 100]), st.booleans())
def test_recursive_join_finds_all_matching_pairs(seed, percent, two_sided):
    rng = random.Random(seed)
    spread = rng.choice([5, 40, 200])
    shingle_sets = [
        {n for n in range(20) if n < 1 or rng.random() < 0.93} for _ in range(150)
    ]
    shingle_sets = [
        {n + offset for n in shingle_set}
        for shingle_set, offset in zip(shingle_sets, rng.choices(range(spread), k=150))
    ]
    sides = rng.choices([LEFT, RIGHT] if two_sided else [WITH_ITSELF], k=150)
    members = [
        Member(n, sides[n], rng.random(), np.array(sorted(shingle_sets[n]), np.uint64))
        for n in range(150)
    ]
    true_edges = {
        (b, a)
        for a, b in combinations(range(150), 2)
        if brute_force.meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], percent
        )
    }
    required_edges = {
        (a, b) for a, b in true_edges if not two_sided or sides[a] != sides[b]
    }
    all_edges, spanning_edges = (
        {edge[:2] for edge in MetricJoin(percent, all_links).join(members)}
        for all_links in (True, False)
    )
    assert required_edges <= all_edges <= true_edges and spanning_edges <= true_edges
    assert find_connected_components(
        range(150), spanning_edges
    ) == find_connected_components(range(150), spanning_edges | required_edges)


def test_dense_near_duplicate_cluster_takes_linear_work():
    members = [
        Member(n, WITH_ITSELF, 0, np.array([*range(50), 100 + n], np.uint64))
        for n in range(2000)
    ]
    edges, placements = MetricJoin(80, all_links=False).split(
        members, members[:N_PIVOTS]
    )
    assert len(edges) <= N_PIVOTS * len(members)
    assert set(placements.sides) == {LEFT}, "no smaller region has a pair left to test"


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_bytes=20_000, part_shingles=9000),
        JaccardJoin(width=2, percent=55),
    ],
)
def test_components_match_brute_force(spark, join):
    rows = make_near_duplicate_rows()
    expected = brute_force.components(rows, join.width, join.percent)
    assert_same_rows(
        join.components(
            create_documents_df(spark, rows, CONFLICTING_COLUMNS)
        ).collect(),
        expected,
    )


def test_finds_all_pairs_between_equivalence_classes(spark):
    texts = [text for _, text in make_near_duplicate_rows()]
    shingle_sets = list(map(brute_force.shingles, texts))
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    expected_pairs = [
        (a, b)
        for a, b in combinations(sorted(set(class_ids)), 2)
        if brute_force.meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    pairs_df, membership_df = JaccardJoin(part_shingles=15_000).pairs(
        create_documents_df(spark, list(enumerate(texts)))
    )
    assert_same_rows(membership_df.collect(), enumerate(class_ids))
    assert_same_rows(
        pairs_df.collect(),
        [
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            )
            for a, b in expected_pairs
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rng = random.Random(7)
    first, second, third = (generate_prose(rng, 200) for _ in range(3))
    expected = [
        (2, make_near_duplicate(rng, first, 1)),
        (5, second),
        (None, third),
        (7, None),
        (8, None),
        (9, ""),
    ]
    docs_df = create_documents_df(
        spark,
        [*expected, (3, first), (None, first), (4, first.upper()), *[(5, second)] * 40],
        CONFLICTING_COLUMNS,
    )
    deduplicated_df = JaccardJoin(block_bytes=20_000).drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_empty_table(spark):
    assert JaccardJoin().components(create_documents_df(spark, [])).collect() == []
