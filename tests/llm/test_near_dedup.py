import random
from itertools import combinations

import pytest

from tests.llm.corpus import create_df, words
from weektally.llm.groups import find_connected_components
from weektally.llm.minhash import MinHash
from weektally.llm.near_dedup import drop_near_duplicates, near_duplicate_groups


def expected_components(ids, edges) -> dict:
    components = {doc_id: {doc_id} for doc_id in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def brute_force(
    rows: list[tuple], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets[doc_id] = {
            b" ".join(tokens[start : start + shingle_size]) for start in starts
        }
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    roots = expected_components(shingle_sets, edges)
    return sorted(
        (i, len(shingles), roots[i], roots[i] == i)
        for i, shingles in shingle_sets.items()
    )


def collect_results(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


def generate_near_duplicates(rng: random.Random) -> list[tuple]:
    """Generate near-threshold copies, a long revision chain, and short texts with boilerplate."""
    texts = []
    for group_size in (2, 2, 3, 5, 20, 120):
        original = words(rng, 120)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 5))
            for _ in range(group_size)
        ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    boilerplate = words(rng, 60)
    texts += [boilerplate + words(rng, rng.randint(5, 60)) for _ in range(80)]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "width, percent, tile_rows", [(5, 75, 512), (5, 75, 7), (2, 90, 16)]
)
def test_groups_match_brute_force(spark, width, percent, tile_rows):
    rows = generate_near_duplicates(random.Random(tile_rows))
    result = near_duplicate_groups(
        create_df(spark, rows), MinHash(width, percent / 100), tile_rows
    )
    assert collect_results(result) == brute_force(rows, width, percent)


def test_handles_edge_case_texts_and_pair_at_exact_threshold(spark, many_tasks):
    rng = random.Random(2)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    long_doc = words(rng, 150_000)
    texts = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:78],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Été A",
        "Été\ta ",
        "été a",
        "a b c d",
        "a b c d e",
        "z " * 50,
    ]
    rows = list(enumerate([*map(" ".join, texts), *edge_cases]))
    result = collect_results(near_duplicate_groups(create_df(spark, rows)))
    assert result == brute_force(rows)
    assert [row[2] for row in result] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        10,
        12,
        13,
        14,
        15,
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "c"),
        (3, "c d e f g h"),
        (None, "a b"),
    ]
    schema = "doc_id int, text string, kept string, version string, row string"
    result = drop_near_duplicates(
        create_df(spark, [(*row, *"kvr") for row in rows], schema)
    )
    expected = [(1, "a b", *"kvr"), (3, "c d e f g h", *"kvr"), (None, "a b", *"kvr")]
    assert sorted(map(tuple, result.collect()), key=str) == expected


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_df(spark, [])).collect() == []


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(90)]
    components = find_connected_components(
        create_df(spark, edges, "one bigint, other bigint"), links_per_task=60
    )
    assert dict(components.collect()) == expected_components(
        {i for edge in edges for i in edge}, edges
    )


def test_rejects_parameters_that_cannot_meet_false_negative_rate():
    assert MinHash().min_collisions == 71
    with pytest.raises(ValueError):
        MinHash(coordinates=4)
