"""Passages that documents share, over small made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sensorflow.llm import passages

DOCS = "doc_id long, text string, start int, key string"


def prose(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, " ".join(t) if t is not None else None, 1, "x") for i, t in rows], DOCS)


def edited(rng, passage, inserted):
    at = len(passage) // 2
    return passage[:at] + prose(rng, inserted) + passage[at:]


@pytest.mark.parametrize("edited_first", [False, True])
def test_passages_with_inserted_words(spark, edited_first):
    rng = random.Random(1)
    rows, wanted = [], {}
    for case in range(120):
        passage = prose(rng, 70)
        texts = [prose(rng, 60) + passage + prose(rng, 60), prose(rng, 30) + edited(rng, passage, case % 6) + prose(rng, 80)]
        ids = (2 * case, 2 * case + 1)
        rows += zip(ids, reversed(texts) if edited_first else texts)
        wanted[ids[1], ids[0]] = case % 6
    found = {(r.doc_id, r.other_doc_id): r for r in passages.shared_passages(table(spark, rows)).collect()}
    assert set(found) <= set(wanted)
    assert all(pair in found for pair, inserted in wanted.items() if inserted == 0)
    assert len(found) >= 0.9 * len(wanted)
    assert sum(wanted[pair] == 5 for pair in found) >= 0.8 * 20
    assert all(r.similarity >= 0.8 and r.length >= 50 for r in found.values())


def test_exact_passages_against_all_stretches(spark):
    rng = random.Random(2)
    common = [prose(rng, n) for n in (49, 50, 51, 70)]
    rows = [(i, sum((prose(rng, rng.randrange(30)) + rng.choice(common) for _ in range(3)), prose(rng, 9))) for i in range(40)]
    rows += [(40, rows[3][1]), (41, None), (42, []), (43, common[1]), (None, common[1]), (7, prose(rng, 80)), (7, common[3])]
    got = passages.shared_passages(table(spark, rows)).collect()
    earliest, held = {}, set()
    for doc, words in sorted((r for r in rows if r[0] is not None and r[1]), key=lambda r: r[0]):
        for i in range(len(words) - 49):
            stretch = tuple(words[i : i + 50])
            if earliest.setdefault(stretch, doc) != doc:
                held.add((doc, earliest[stretch]))
    assert held <= {(r.doc_id, r.other_doc_id) for r in got}
    assert all(r.doc_id > r.other_doc_id for r in got)


def test_one_passage_in_many_documents(spark):
    rng = random.Random(3)
    passage = prose(rng, 50)
    rows = [(i, [f"before{i}x{k}" for k in range(40)] + passage + [f"after{i}x{k}" for k in range(40)]) for i in range(300)]
    got = passages.shared_passages(table(spark, rows)).collect()
    assert {(r.doc_id, r.other_doc_id) for r in got} == {(i, 0) for i in range(1, 300)}
    assert all((r.start, r.length, r.other_start) == (40, 50, 40) for r in got)


def test_long_empty_and_monotonous_texts(spark):
    rng = random.Random(4)
    long = prose(rng, 60_000)
    rows = [(1, long), (2, long[30_000:30_080]), (3, ["la"] * 300), (4, ["la"] * 200), (5, ["la"] * 20)]
    got = {(r.doc_id, r.other_doc_id): r for r in passages.shared_passages(table(spark, rows)).collect()}
    assert set(got) == {(2, 1), (4, 3)} and got[2, 1].other_start == 30_000 and got[2, 1].length == 80
    assert passages.shared_passages(table(spark, rows).limit(0)).count() == 0


def test_alike_piece():
    text = np.arange(200)
    changed = np.concatenate((text[50:80], [900, 901, 902, 903, 904], text[80:120]))
    start, length, other_start, other_length, common = passages.alike_piece(text, changed, 46, 0.8)
    assert (start, length, other_start, other_length, common) == (50, 70, 0, 75, 70)
    assert passages.alike_piece(text, np.concatenate((text[:30], np.arange(900, 960))), 46, 0.8) is None


def test_all_nearly_equal_passages_are_paired():
    rng = random.Random(6)
    passage = prose(rng, 90)
    rows = []
    for i in range(6):  # each differs from the others by a word of its own
        own = passage[:45] + [f"own{i}"] + passage[46:]
        rows.append((i, prose(rng, 40) + own + prose(rng, 40)))
    runs = [np.array([hash(tuple(words[k : k + 5])) & 0x7FFFFFFF for k in range(len(words) - 4)], np.int32) for _, words in rows]
    step = pa.table({"low": [0] * 6, "high": [0] * 6, "own": [0] * 6, "doc": range(6), "place": [50] * 6, "begin": [0] * 6,
                     "earlier": pa.array([[]] * 6, pa.list_(pa.int64())), "runs": pa.array(runs, pa.list_(pa.int32()))})
    found = [piece[:2] for piece in passages._links(step, 46, 0.8)]
    assert found == [(i, 0) for i in range(1, 6)]  # each is connected to all others, by no more pairs than that takes
    step = step.set_column(step.column_names.index("earlier"), "earlier", pa.array([[], [7], [], [7], [8], []], pa.list_(pa.int64())))
    assert (3, 1) not in {piece[:2] for piece in passages._links(step.take([1, 3]), 46, 0.8)}


def test_pairs_of_nearly_equal_passages_grow_with_the_documents(spark):
    rng = random.Random(7)
    passage = prose(rng, 120)
    rows = [(i, prose(rng, 30) + passage[:60] + [f"own{i}"] + passage[61:] + prose(rng, 30)) for i in range(60)]
    rows += [(100, prose(rng, 200)), (101, prose(rng, 90))]
    got = passages.shared_passages(table(spark, rows)).collect()
    assert {r.doc_id for r in got} == set(range(1, 60)) and {r.class_id for r in got} == {0}
    assert len({(r.doc_id, r.other_doc_id) for r in got}) < 4 * 60


def test_text_that_repeats_itself_is_one_passage(spark):
    rng = random.Random(8)
    shared = ["la", "li"] * 100 + prose(rng, 10)
    rows = [(i, prose(rng, 30) + shared + prose(rng, 30)) for i in range(1, 20)]
    got = passages.shared_passages(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.other_doc_id, r.start, r.length, r.other_start) for r in got) == [
        (i, 1, 30, 210, 30) for i in range(2, 20)]
    rows.append((0, ["la", "li"] * 25))  # every other stretch of the others is here already
    got = passages.shared_passages(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.other_doc_id) for r in got) == sorted([(i, 0) for i in range(1, 20)] + [(i, 1) for i in range(2, 20)])


def test_copied_pieces_that_overlap_keep_all_their_words():
    repeated, rest = (0, 172, 0, 172, 172), (131, 54, 131, 54, 54)
    assert passages.joined_pieces([repeated, rest], 0.8) == [(0, 185, 0, 1.0)]
    assert passages.joined_pieces([repeated, (100, 60, 500, 60, 60)], 0.8) == [(0, 172, 0, 1.0)]
