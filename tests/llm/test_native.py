"""Mixing and sharding over small made-up collections."""

from collections import Counter

import pytest

from sensorflow.llm import mixing, sharding

DOCS = "doc_id long, source string, text string, shard string, size int"


def made_up(spark, n=400):
    rows = [(i, "ab"[i % 3 == 0] if i % 40 else None, "word " * (i % 37), "x", 1) for i in range(n)]
    return spark.createDataFrame([*rows, (None, "a", "one two", "x", 1), (7, "b", None, "x", 1), rows[5], rows[5]], DOCS)


def test_targets_stop_at_the_limit_and_reshare(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90), ("c", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30, "b": 170 * 2 / 7, "c": 0, None: 170 * 5 / 7})


def test_mix_comes_near_targets_and_repeats(spark):
    docs = made_up(spark)
    rows = mixing.copies_to_take(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
    assert Counter(map(str, rows)) == Counter(map(str, mixing.copies_to_take(docs.repartition(3)).collect()))
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_shards_are_near_equal_and_slots_gapless(spark):
    docs = made_up(spark, 2000)
    rows = sharding.shard_slots(docs, shards=4).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) < 0.1 * sum(sizes.values()) / 4
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    by_row = {(r.doc_id, r.text): r.shard for r in sharding.sharded(docs, shards=4).collect()}
    assert Counter(by_row.values()).keys() == {0, 1, 2, 3}


def test_one_text_with_most_rows_is_divided(spark):
    docs = spark.createDataFrame([(i, "same text" if i % 3 else f"text {i}") for i in range(3000)], "doc_id long, text string")
    counts = Counter(r.shard for r in sharding.sharded(docs, shards=8).collect())
    assert len(counts) == 8 and max(counts.values()) < 1.3 * min(counts.values())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert mixing.copies_to_take(empty).count() == mixing.mixed(empty).count() == 0
    assert sharding.shard_slots(empty).count() == sharding.sharded(empty).count() == 0
