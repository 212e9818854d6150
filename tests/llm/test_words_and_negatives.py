"""License notices, spelling variants and hard negatives against plain Python over small made-up rows."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import licenses, negatives, spelling

APACHE = "Licensed under the Apache License, Version 2.0."
FILLER = "plain words under the sun of any kind "


def scanned(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, labels string, row int")
    return {r.doc_id: r for r in licenses.license_scan(docs).collect()}


def scan_by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    places, own, labels, score = [], set(), set(), 0.0
    for phrase, label in licenses.PHRASES.items():
        wanted = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
        places += at
        own |= {label} if at else set()
    for start in range(0, max(len(words), 1), licenses.STEP):
        block = set(words[start:start + 2 * licenses.STEP])
        for label, notice in licenses.NOTICES:
            known = set(licenses.text_words(notice))
            held = len(known & block) / len(known)
            if held >= 0.9:
                labels.add(label)
                score = max(score, held)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(own)),
            ",".join(sorted(own | labels)), 1.0 if places else score)


def test_license_scan_matches_a_scan_of_all_blocks(spark):
    random.seed(5)
    notices = [text for _, text in licenses.NOTICES]
    texts = [None, "", "...", APACHE, APACHE, "ALL rights\nreserved; all rights reserved", "cc by cc by", "cc-by.É cc by", "all rights"]
    for _ in range(60):
        words = (FILLER * random.randint(0, 12)).split()
        notice = random.choice(notices).split()
        for _ in range(random.randint(0, 3)):  # words lost from the notice
            notice.pop(random.randrange(len(notice)))
        at = random.randint(0, len(words))
        texts.append(" ".join([*words[:at], *notice, *words[at:]]))
    texts.append(FILLER * 20_000 + APACHE)
    got = scanned(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) == scan_by_hand(text)


def test_license_scan_of_nothing_and_too_long_notices(spark):
    assert scanned(spark, []) == {}
    with pytest.raises(ValueError):
        licenses.license_scan(spark.createDataFrame([(1, "a")], "doc_id long, text string"), notices=[("x", "a " * 25)])


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("tile_words", [4096, 5])
def test_variants_match_all_pairs(spark, tile_words):
    random.seed(7)
    letters = "abcdeéñz"
    counts = {"a" * 3000: 2, "a" * 2999 + "b": 40, "A" * 8: 3, "kitten日": 5, "kitten本": 90, "kittens": 1000}
    while len(counts) < 150:
        word = "".join(random.choices(letters, k=random.randint(6, 9)))
        counts[word] = random.choice([1, 2, 3, 30, 400])
        for _ in range(3):
            at = random.randrange(len(word))
            counts[word[:at] + random.choice(["", random.choice(letters)]) + word[at + 1:]] = random.choice([1, 2, 3, 30])
    rows = spark.createDataFrame([(w, n, 0) for w, n in counts.items()] + [(None, 3, 0)], "word string, times int, n int")
    words = rows.select("n", "word", F.explode(F.sequence(F.lit(1), "times")).alias("block"))
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in kept if is_near(v, w)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: b if b and kept[b] >= 10 * kept[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    wanted = {(w, form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    got = spelling.variants(words, tile_words=tile_words).collect()
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted


def test_variants_of_no_words_and_runs_of_letters(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).isEmpty()
    texts = spark.createDataFrame([("Élan Vital42ABC_été日ÿ×",), (None,), ("",)], "text string")
    runs = [r[0] for r in texts.select(spelling.letter_runs(F.col("text"), 3)).collect()]
    assert runs == [["Élan", "vital", "abc", "été"], [], []]


@pytest.mark.parametrize("largest", [3, 300, 10**6, 10**8])
def test_packed_scores_are_exact(largest):
    numbers = np.random.default_rng(3).integers(-largest, largest, (60, 17))
    assert (negatives.packed_scores(numbers[:9], numbers) == numbers[:9] @ numbers.T).all()


@pytest.mark.parametrize("group_rows", [8192, 20])
def test_hard_negatives_match_all_pairs(spark, group_rows):
    random.seed(9)
    rows = [(i, [random.uniform(-1, 1) for _ in range(6)], i % 3) for i in range(120)]
    rows += [(200 + i, rows[10 + i % 2][1], i % 4) for i in range(30)]  # copies: ties between ids
    odd = [(300, None, 1), (310, [1.0, None], 1), (320, [math.nan] * 6, 1), (330, [math.inf] * 6, 1), (340, [0.5], None),
           (None, [0.5], 1), (350, [], 1), (360, [0.9], 2)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, vector string, rank int")
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, group_rows=group_rows).collect()
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in [*rows, odd[-2], odd[-1]]]
    wanted = []
    for i, v, label in usable:
        if i % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(v, w)), j, m) for j, w, m in usable)
            for p, j, _ in [s for s in scores if s[2] == label and s[1] != i][:5]:
                close = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
                wanted += [(i, j, rank, s[1], -p, -s[0]) for rank, s in enumerate(close, 1)]
    assert sorted(map(tuple, got)) == sorted(wanted) and wanted


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).isEmpty()
