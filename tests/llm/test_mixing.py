import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import create_df
from weektally.llm.mixing import capped_shares, mix_sources
from weektally.llm.queries import training_mix

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "c", None], [12, 4, 1, 3], k=400)
    rows = [(i, "w " * rng.randint(0, 60), source) for i, source in enumerate(sources)]
    return create_df(spark, [*rows, (400, "long\n" * 20_000, "hot")], SCHEMA)


def test_capped_shares_redistributes_excess_within_caps():
    assert capped_shares(60, [3, 1, 2], [100, 100, 100]) == [30, 10, 20]
    assert capped_shares(60, [3, 1, 2], [6, 100, 30]) == [6, 24, 30]
    assert capped_shares(60, [1, 0, 1], [5, 100, 0]) == [5, 0, 0]
    with pytest.raises(ValueError):
        capped_shares(1, [-1], [1])


def test_blocks_have_equal_size_and_sources_interleave_proportionally(
    documents, many_tasks
):
    weights = {"hot": 5, "b": 2, "c": 2, None: 1}
    mix = mix_sources(documents, weights, budget=1.2, max_epochs=3, block_tokens=32)
    segments = sorted(mix.pieces.collect(), key=lambda segment: segment[:2])
    blocks = defaultdict(list)
    tokens_by_source = Counter()
    tokens_by_doc_epoch = Counter()
    for segment in segments:
        assert segment.place == sum(
            previous.length for previous in blocks[segment.slot]
        )
        assert segment.start == tokens_by_doc_epoch[segment.doc_id, segment.epoch]
        blocks[segment.slot].append(segment)
        tokens_by_source[segment.source] += segment.length
        tokens_by_doc_epoch[segment.doc_id, segment.epoch] += segment.length

    assert tokens_by_source == {
        row.source: round(row.target) for row in mix.sources.collect()
    }
    assert list(blocks) == list(range(len(blocks)))
    assert sum(sum(s.length for s in block) != 32 for block in blocks.values()) <= len(
        weights
    )
    sizes = {row.doc_id: row.size for row in mix.sizes.collect()}
    assert sum(
        length != sizes[doc_id] for (doc_id, _), length in tokens_by_doc_epoch.items()
    ) <= len(weights)
    block_sources = [block[0].source for block in blocks.values()]
    for source, count in Counter(block_sources).items():
        for start in range(0, len(block_sources) - 100, 37):
            assert (
                abs(
                    block_sources[start : start + 100].count(source)
                    - 100 * count / len(block_sources)
                )
                < 4
            )


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(documents):
    usage = training_mix(documents).usage()
    repartitioned_usage = training_mix(documents.repartition(7)).usage()
    assert sorted(usage.collect()) == sorted(repartitioned_usage.collect())
    plan = usage._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_training_mix_matches_hand_computed_values(spark):
    rows = [(1, "a b", "B"), (2, "w " * 30, "a"), (3, "w\t" * 8, None)]
    rows += [(4, None, "é"), (5, "", "a")]
    mix = training_mix(create_df(spark, rows, SCHEMA))
    assert sorted(mix.usage().collect()) == [
        (1, 2, 2, 4.0, 4, "B"),
        (2, 30, 30, 40.0, 40, "a"),
        (3, 8, 8, 16.0, 16, None),
        (4, 0, 0, 0.0, 0, "é"),
        (5, 0, 30, 40.0, 0, "a"),
    ]
    resampled_df = mix.repeat(create_df(spark, rows, SCHEMA))
    assert sorted(row.doc_id for row in resampled_df.collect()) == [1, 1, 2, 3, 3]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (*row, *"skp") for row in [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s")]
    ]
    documents = create_df(
        spark, rows, f"{SCHEMA}, size string, key string, passes string"
    )
    mix = mix_sources(documents, {"s": 1}, budget=2, max_epochs=2)
    assert set(mix.usage().select("doc_id", "size", "taken").collect()) == {
        (1, 4, 8),
        (None, 1, 2),
    }
    assert Counter(mix.repeat(documents).collect()) == Counter(rows * 2)


def test_empty_input_returns_no_rows_and_too_many_sources_raises(spark, documents):
    assert training_mix(create_df(spark, [], SCHEMA)).usage().collect() == []
    with pytest.raises(ValueError, match="more than 3 sources"):
        mix_sources(documents, {}, max_sources=3)
