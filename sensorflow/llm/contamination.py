"""Find and remove test passages in a training collection with a suffix automaton of the test items.

The automaton accepts every run of words of every item.  Reading a document's words through it
gives, at each word, the length of the longest run of item words that ends there; where it reaches
the window length, or covers a shorter item whole, those words are contaminated.  Only stretches in
which every word occurs in some item are read at all.

Words are runs of letters a-z, digits and all characters outside ASCII, after lower-casing A-Z.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_WORD_BYTES = bytes(b if WORD.match(bytes([b])) else 0x20 for b in range(256)).lower()

HITS = "n_words long, n_hit long, items array<string>, clean_text string"
HIT_NAMES = ["n_words", "n_hit", "items", "clean_text"]
PART = "n_words long, edges array<int>, items array<string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class ItemAutomaton:
    """A suffix automaton over the words of several items, with the items behind each window."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        read = [(str(item), [self.ids.setdefault(w, len(self.ids)) for w in words(text)]) for item, text in items]
        read = [(item, ids) for item, ids in read if ids]
        for _, ids in read:
            last = 0
            for word in ids:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(ids) for _, ids in read)])
        self.windows: dict[int, set[str]] = {}
        self.whole: dict[int, list[tuple[int, str]]] = {}
        for item, ids in read:
            for _, state, length in self.follow(ids):
                if length >= window:
                    self.windows.setdefault(self._holding(state, window), set()).add(item)
            if len(ids) < window:
                self.whole.setdefault(state, []).append((len(ids), item))

    def _extend(self, last: int, word: int) -> int:
        """Add a word after state ``last`` and return the state of the run that now ends there."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            after = self.next[last][word]
            exact = self.length[after] == self.length[last] + 1
            self.link[new] = after if exact else self._split(last, word, after)
        return new

    def _split(self, last: int, word: int, state: int) -> int:
        """Give the shorter runs of ``state`` a state of their own."""
        copy = self._state(dict(self.next[state]), self.length[last] + 1, self.link[state])
        self.link[state] = copy
        while last >= 0 and self.next[last].get(word) == state:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _holding(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a longer run."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def follow(self, ids: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest item run ending at each word."""
        state = length = 0
        for i, word in enumerate(ids):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield i, state, length

    def known_stretches(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of item words long enough to hold a window."""
        breaks = np.flatnonzero(np.concatenate(([True], ids < 0, [True])))
        long = np.flatnonzero(np.diff(breaks) > self.shortest)
        return [(int(breaks[i]), int(breaks[i + 1]) - 1) for i in long]

    def matches(self, ids: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurring window, and the items of those windows."""
        change, items = np.zeros(len(ids) + 1, np.int64), set()
        for begin, end in self.known_stretches(ids):
            for i, state, length in self.follow(ids[begin:end].tolist()):
                if length >= self.window:
                    change[begin + i + 1 - self.window] += 1
                    change[begin + i + 1] -= 1
                    items |= self.windows[self._holding(state, self.window)]
                while self.whole and state:
                    for size, item in self.whole.get(state, ()):
                        if size <= length:
                            change[begin + i + 1 - size] += 1
                            change[begin + i + 1] -= 1
                            items.add(item)
                    state = self.link[state]
        return np.cumsum(change[:-1]) > 0, items

    def check(self, text: str | None) -> tuple[int, list[int], list[str]]:
        """Words, the edges of runs of contaminated words (first word, word behind the last, ...), and items found."""
        found = words(text)
        ids = np.fromiter(map(self.ids.get, found, repeat(-1)), np.int64, len(found))
        hit, items = self.matches(ids)
        return len(found), _edges(hit).tolist() if items else [], sorted(items)


def _edges(hit: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))


def _united(text: str | None, found: list[tuple[int, list[int], list[str]]]) -> tuple[int, int, list[str], str | None]:
    """What several automata found in one text: words, contaminated words, items, and the text without them."""
    n_words = found[0][0]
    hit = np.zeros(n_words, bool)
    for _, edges, _ in found:
        for first, after in zip(edges[::2], edges[1::2]):
            hit[first:after] = True
    items = sorted(set().union(*(items for _, _, items in found)))
    return n_words, int(hit.sum()), items, _without(text, hit) if items else text


def _without(text: str, hit: np.ndarray) -> str:
    """``text`` without the passages from the first to the last word of each contaminated run."""
    raw = text.encode("utf-8", "surrogatepass")
    spans = [m.span() for m in WORD.finditer(raw)]
    kept, at = [], 0
    for first, after in _edges(hit).reshape(-1, 2):
        kept.append(raw[at : spans[first][0]])
        at = spans[after - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def _checker(automaton: ItemAutomaton) -> Column:
    """Hits of a text in one automaton that holds all items."""

    @F.pandas_udf(HITS)
    def check(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_united(t, [automaton.check(t)]) for t in texts], columns=HIT_NAMES)

    return check.asNondeterministic()


def _part_checker(automaton: ItemAutomaton) -> Column:
    """What one of several automata finds in a text."""

    @F.pandas_udf(PART)
    def check(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([automaton.check(t) for t in texts], columns=["n_words", "edges", "items"])

    return check.asNondeterministic()


def _uniter() -> Column:
    """The hits of a text from what all automata found."""

    @F.pandas_udf(HITS)
    def unite(texts: pd.Series, parts: pd.Series) -> pd.DataFrame:
        rows = [_united(t, [(p["n_words"], p["edges"], p["items"]) for p in found]) for t, found in zip(texts, parts)]
        return pd.DataFrame(rows, columns=HIT_NAMES)

    return unite


def with_hits(docs: DataFrame, items: DataFrame, window: int = 10, words_per_automaton: int = 2_000_000) -> DataFrame:
    """Add ``hits``: ``n_words, n_hit, items`` (ids as text, sorted) and ``clean_text`` of each text.

    ``items`` has ``item_id, text``.  A window is ``window`` consecutive words of an item, or a shorter
    item whole.  Items too many for one automaton are split over several; each reads the original text,
    and what they find is united.  Items without words match nothing; a null document has no words.  A
    column called ``hits`` is replaced.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("item_id is not null")
    volume = items.agg(F.sum(F.octet_length("text") / 2)).first()[0] or 0
    blocks = max(1, math.ceil(volume / words_per_automaton))
    if blocks == 1:
        return docs.withColumn("hits", _checker(_automaton(items, window))("text"))
    of_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    parts = [_part_checker(_automaton(items.filter(of_block == b), window))("text") for b in range(blocks)]
    return docs.withColumn("hits", _uniter()("text", F.array(*parts)))


def _automaton(items: DataFrame, window: int) -> ItemAutomaton:
    return ItemAutomaton(((r.item_id, r.text) for r in items.collect()), window)


def decontaminated(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.0) -> DataFrame:
    """``docs`` without test passages, in the same columns.

    Documents of which more than ``max_coverage`` of the words are contaminated go; others lose the
    contaminated passages.  Documents without words stay as they are.
    """
    name = "__hits"
    checked = with_hits(docs.select("text", F.struct("*").alias("__row")), items, window).withColumnRenamed("hits", name)
    kept = checked.filter(F.col(f"{name}.n_hit") <= F.col(f"{name}.n_words") * max_coverage)
    return kept.select(
        *[(F.col(f"{name}.clean_text") if c == "text" else F.col("__row")[c]).alias(c) for c in docs.columns]
    )
