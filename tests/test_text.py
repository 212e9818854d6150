from collections import Counter, defaultdict

import brute

from sensorflow.functions.tokens import line_tokens
from sensorflow.plans import text


def test_token_edge_cases(spark):
    lines = ["a  b", " a", "a b  ", "", "  ", "a\tb", "A a a,", "x　y z\r", "hello java"]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = [r.t for r in df.select(line_tokens(df["value"]).alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a", "b"], [""], [], ["a\tb"], ["A", "a", "a,"],
                   ["x　y", "z\r"], ["hello", "java"]]
    assert got == [brute.tokens(s) for s in lines]


def test_word_count_matches_counter(spark, sf01):
    got = {r.word: r.cnt for r in text.word_count(spark, sf01).collect()}
    assert got == dict(brute.word_counts(sf01))


def test_word_count_on_odd_rows(spark, odd):
    got = {r.word: r.cnt for r in text.word_count(spark, odd).collect()}
    assert got == dict(brute.word_counts(odd))


def test_counts_by_file_sum_to_totals(spark, sf001):
    per_file = defaultdict(Counter)
    for r in brute.rows(sf001, "text_lines"):
        per_file[r["file_name"]].update(brute.tokens(r["value"]))
    got = {(r.file_name, r.word): r.cnt for r in text.word_count_by_file(spark, sf001).collect()}
    assert got == {(f, w): c for f, cs in per_file.items() for w, c in cs.items()}


def test_line_tokens_law(spark, odd):
    toks = defaultdict(list)
    for r in text.line_tokens(spark, odd).collect():
        toks[(r.file_name, r.line_no)].append((r.pos, r.word))
    for r in brute.rows(odd, "text_lines"):
        got = [w for _, w in sorted(toks.get((r["file_name"], r["line_no"]), []))]
        assert got == brute.tokens(r["value"])


def test_top_words(spark, sf01):
    counts = brute.word_counts(sf01)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r.rank, r.word, r.cnt) for r in text.top_words(spark, sf01).orderBy("rank").collect()]
    assert got == [(i + 1, w, c) for i, (w, c) in enumerate(want)]


def test_running_totals(spark, sf001):
    seen = Counter()
    want = {}
    for r in sorted(brute.rows(sf001, "text_lines"), key=lambda r: (r["file_name"].encode(), r["line_no"])):
        for pos, w in enumerate(brute.tokens(r["value"])):
            seen[w] += 1
            want[(r["file_name"], r["line_no"], pos)] = (w, seen[w])
    got = {(r.file_name, r.line_no, r.pos): (r.word, r.total) for r in text.word_running_totals(spark, sf001).collect()}
    assert got == want


def test_running_totals_across_small_chunks(spark, sf001):
    from sensorflow.operators.text import word_running_totals
    from sensorflow.sources.tables import read_table

    lines = read_table(spark, sf001, "text_lines")
    a = {tuple(r) for r in word_running_totals(lines, lines_per_chunk=3).collect()}
    b = {tuple(r) for r in word_running_totals(lines, lines_per_chunk=100000).collect()}
    assert a == b


def test_frequent_words_guarantees(spark, sf01):
    counts = brute.word_counts(sf01)
    n = sum(counts.values())
    got = {r.word: r.cnt_approx for r in text.frequent_words_approx(spark, sf01).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.0005 * n


def test_frequent_words_with_tiny_summaries(spark, sf001):
    from sensorflow.operators.text import frequent_words
    from sensorflow.sources.tables import read_table

    lines = read_table(spark, sf001, "text_lines").repartition(3)
    counts = brute.word_counts(sf001)
    n = sum(counts.values())
    got = {r.word: r.cnt_approx for r in frequent_words(lines, support=0.02, error=0.01).collect()}
    for w, c in counts.items():
        if c >= 0.02 * n:
            assert w in got and counts[w] - got[w] <= 0.01 * n
        if c < 0.01 * n:
            assert w not in got


def test_vocabulary_size(spark, sf01):
    per_file = defaultdict(set)
    n_tokens = Counter()
    for r in brute.rows(sf01, "text_lines"):
        t = brute.tokens(r["value"])
        per_file[r["file_name"]].update(t)
        per_file[None].update(t)
        n_tokens[r["file_name"]] += len(t)
        n_tokens[None] += len(t)
    for r in text.vocabulary_size_approx(spark, sf01).collect():
        exact = len(per_file[r.file_name])
        assert r.tokens == n_tokens[r.file_name]
        assert abs(r.distinct_approx - exact) <= 0.05 * exact
