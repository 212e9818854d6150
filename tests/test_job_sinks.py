"""What the jobs hand to their sinks: printed lines, published records, saved positions, appended rows."""

import pytest

from sensorflow.plans import telemetry, text


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


class Kept:
    """A sink that keeps the rows of every call."""

    def __init__(self):
        self.calls = []

    def __call__(self, df):
        self.calls.append(df.collect())


def test_words_of_files(spark, scratch):
    with open(f"{scratch}/a.txt", "w", newline="") as f:
        f.write("to be or\nnot to be\n")
    shown = Kept()
    got = {r.word: r.cnt for r in text.word_count_of_files(spark, scratch, shown).collect()}
    assert got == {"to": 2, "be": 2, "or": 1, "not": 1} == {r.word: r.cnt for r in shown.calls[0]}


def test_published_readings(spark, odd):
    sent = Kept()
    got = telemetry.reading_publish(spark, odd, sent)
    assert rows(got) == sorted(map(tuple, sent.calls[0]), key=str)
    assert sorted(int(r.key) for r in sent.calls[0]) == list(range(got.count()))
