"""Words that differ by one letter, and the usual form of each rare variant.

Words are compared by how often they hold each letter.  One inserted, deleted
or replaced letter changes at most two of these counts, by one each, so the
squared distance of two near words is at most two; it comes from a matrix
product over a block of words.  Pairs that pass are compared letter by letter.

Letters are divided into four sets.  As at most two counts differ, near words
hold exactly the same letters of two sets at least, and only words that do meet
in a block.  Small blocks are compared together; a large block is cut into
tiles, and each pair of tiles is compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.storage import saved

LETTER_SETS = 4
MEETINGS = list(combinations(range(LETTER_SETS), 2))
COUNTED_LETTERS = 32
TILE_WORDS = 4096
# Everything but a-z and U+00C0 to U+00FF; as a negated class it takes five times as long.
NO_LOWER_LETTERS = r"[\x00-\x60\x7B-\xBF\x{100}-\x{10FFFF}]+"
# Words compared at once, and code points held for them.
STEP_WORDS = 1024
STEP_POINTS = 1 << 20

# The first meeting of two words whose one or two changed letters are of the given sets.
FIRST_MEETING = np.array([[next(i for i, pair in enumerate(MEETINGS) if not {a, b} & set(pair))
                           for b in range(LETTER_SETS)] for a in range(LETTER_SETS)])
NEAR = "word string, n_near long, best_n long, best string"


def word_counts(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: how often each word of the column ``word`` occurs; short, rare and null words are left out."""
    long_enough = words.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _with_letter_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeat each word for every two sets of letters, with ``block``: its letters of these sets."""
    for frame in frames:
        ordered = [sorted(word) for word in frame["word"]]
        letters = [["".join(c for c in word if ord(c) % LETTER_SETS == s) for word in ordered] for s in range(LETTER_SETS)]
        for number, (a, b) in enumerate(MEETINGS):
            yield frame.assign(block=[f"{number}{x}|{y}" for x, y in zip(letters[a], letters[b])])


def meeting_words(counted: DataFrame, tile_words: int) -> DataFrame:
    """Each word once for every pair of tiles it takes part in.

    ``cell`` names the pair of tiles and ``meeting`` the two sets of letters.
    ``apart`` is the word's tile in a pair of different ones, else -1.
    """
    blocked = saved(counted.mapInPandas(_with_letter_sets, "word string, n long, block string"), "letter_blocks")
    sizes = blocked.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / tile_words).cast("int").alias("tiles"))
    large = sizes.where("tiles > 1")
    tile = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    tiled = blocked.join(large, "block", "left").fillna(1, ["tiles"]).withColumn("tile", tile)
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    low, high = F.least("tile", "_other"), F.greatest("tile", "_other")
    return tiled.select("word", "n", "block", "tile", other.alias("_other")).select(
        F.xxhash64("block", low, high).alias("cell"), F.substring("block", 1, 1).cast("int").alias("meeting"),
        F.when(low == high, -1).otherwise(F.col("tile")).alias("apart"), F.char_length("word").alias("length"), "word", "n")


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each row of code points (0 is padding) holds each letter; rare letters share columns."""
    column = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % (COUNTED_LETTERS - 26))
    rows = np.broadcast_to(np.arange(len(codes))[:, None], codes.shape)
    held = codes > 0
    flat = np.bincount(rows[held] * COUNTED_LETTERS + column[held], minlength=len(codes) * COUNTED_LETTERS)
    return flat.reshape(len(codes), COUNTED_LETTERS).astype(np.float32)


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` and ``y`` in one product: |x|^2 - 2xy + |y|^2."""
    one_x, one_y = np.ones((len(x), 1), np.float32), np.ones((len(y), 1), np.float32)
    norm_x, norm_y = (x * x).sum(axis=1, keepdims=True), (y * y).sum(axis=1, keepdims=True)
    return np.hstack([-2 * x, norm_x, one_x]) @ np.hstack([y, one_y, norm_y]).T


def one_edit(short: np.ndarray, long: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows differ by one replaced letter or, where ``longer`` is set, by one that ``long`` has more.

    Both have the same width, with at least one column of padding.  Also gives
    for each row the first meeting that such a pair of words has.
    """
    differs = short != long
    replaced = ~longer & (differs.sum(axis=1) == 1)
    first = differs.argmax(axis=1)
    behind = np.arange(short.shape[1] - 1) >= first[:, None]
    inserted = longer & ~((short[:, :-1] != long[:, 1:]) & behind).any(axis=1)
    rows = np.arange(len(short))
    new = long[rows, first] % LETTER_SETS
    old = np.where(longer, new, short[rows, first] % LETTER_SETS)
    return replaced | inserted, FIRST_MEETING[old, new]


def _steps(lengths: np.ndarray) -> list[tuple[int, int]]:
    """Cut words sorted by length into runs that are small enough to be compared at once."""
    runs, start = [], 0
    for i, length in enumerate(lengths.tolist()):
        if i > start and (i - start >= STEP_WORDS or (i - start + 1) * length > STEP_POINTS):
            runs.append((start, i))
            start = i
    return [*runs, (start, len(lengths))]


def _codes(words: np.ndarray, width: int) -> np.ndarray:
    return words.astype(f"U{width}").view(np.uint32).reshape(len(words), width)


def _pairs(words: np.ndarray, lengths: np.ndarray, cell: np.ndarray, meeting: np.ndarray,
           apart: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of near words of the same cell, each pair once; the words are sorted by length.

    A pair that meets in several blocks counts in the first.  Words of a cell
    with two tiles are only compared with those of the other tile.
    """
    runs = _steps(lengths)
    for a, left in enumerate(runs):
        for right in runs[a:]:
            if lengths[right[0]] > lengths[left[1] - 1] + 1:
                break
            width = int(lengths[right[1] - 1]) + 1
            x, y = _codes(words[left[0]:left[1]], width), _codes(words[right[0]:right[1]], width)
            i, j = np.divmod(np.flatnonzero(squared_distances(letter_counts(x), letter_counts(y)) <= 2), len(y))
            gi, gj = i + left[0], j + right[0]
            keep = (gi < gj) & (cell[gi] == cell[gj]) & ((apart[gi] < 0) | (apart[gi] != apart[gj]))
            i, j, gi, gj = i[keep], j[keep], gi[keep], gj[keep]
            gap = lengths[gj] - lengths[gi]
            step = STEP_POINTS // width + 1
            for part in (slice(at, at + step) for at in range(0, len(i), step)):
                near, first = one_edit(x[i[part]], y[j[part]], gap[part] == 1)
                near &= (gap[part] <= 1) & (first == meeting[gi[part]])
                yield gi[part][near], gj[part][near]


def _near_words(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """For each word that has near words in its cell: their number, and the most frequent one."""
    order = np.argsort(rows["length"].to_numpy(), kind="stable")
    words, n, lengths, cell, meeting, apart = (
        rows[name].to_numpy()[order] for name in ("word", "n", "length", "cell", "meeting", "apart"))
    found = [pair for pair in _pairs(words, lengths, cell, meeting, apart) if len(pair[0])]
    if not found:
        return
    i, j = np.concatenate([p[0] for p in found]), np.concatenate([p[1] for p in found])
    # Places in the order of preference: most frequent first, of equals the smallest word.
    preferred = np.array(sorted(range(len(words)), key=lambda k: (-n[k], words[k])))
    place = np.empty(len(words), dtype=np.int64)
    place[preferred] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, i, place[j])
    np.minimum.at(best, j, place[i])
    count = np.bincount(i, minlength=len(words)) + np.bincount(j, minlength=len(words))
    near = np.flatnonzero(count)
    chosen = preferred[best[near]]
    yield pd.DataFrame({"word": words[near], "n_near": count[near], "best_n": n[chosen], "best": words[chosen]})


def _cells_of_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the words of each cell; rows come sorted by ``cell``.

    Whole cells are gathered until they make up a step, so that small ones share one product.
    """
    gathered: list[pd.DataFrame] = []
    for frame in frames:
        cell = frame["cell"].to_numpy()
        before = gathered[-1]["cell"].iloc[-1] if gathered else ~cell[0]
        starts = np.flatnonzero(cell != np.concatenate([[before], cell[:-1]]))
        last, waiting = 0, sum(map(len, gathered))
        for start in starts.tolist():
            if waiting + start - last >= STEP_WORDS:
                yield from _near_words(pd.concat([*gathered, frame.iloc[last:start]]))
                gathered, last, waiting = [], start, 0
        gathered.append(frame.iloc[last:])
    if gathered:
        yield from _near_words(pd.concat(gathered))


def near_words(counted: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``word, n_near, best, best_n``: each of the distinct words in ``counted`` that has near words.

    ``n_near`` counts them, and ``best`` is the one of largest ``n``, of equals the smallest.
    """
    cells = meeting_words(counted, tile_words).repartition("cell").sortWithinPartitions("cell")
    top = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return cells.mapInPandas(_cells_of_partition, NEAR).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), top.alias("_top")).select(
        "word", "n_near", "_top.best", (-F.col("_top.less")).alias("best_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that starts at each ``word`` (columns ``word, form``) ends.

    Every round doubles the distance that a word looks ahead.
    """
    ahead = saved(forms.select("word", F.col("form").alias("root")), "word_forms")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = ahead.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next")
        step = saved(step, "word_roots")
        ahead = step.drop("_next")
        if step.where("_next IS NOT NULL").isEmpty():
            return ahead


def variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10,
             tile_words: int = TILE_WORDS) -> DataFrame:
    """The distinct words of the column ``word`` with their usual forms.

    Returns ``word, form, root, n, n_near, form_n`` for words of at least
    ``min_length`` letters that occur ``min_count`` times.  Words are near when
    they differ by exactly one inserted, deleted or replaced code point.
    ``form`` is the most frequent near word (of equals the smallest), if it
    occurs at least ``times`` as often as the word, else null; ``root`` is where
    following the forms ends.  Null words are left out; no words give no rows.
    ``times`` must be above 1, so that no chain of forms comes back to its start.
    """
    counted = saved(word_counts(words, min_length, min_count), "word_counts")
    near = saved(counted.join(near_words(counted, tile_words), "word", "left"), "near_words")
    usual = F.col("best_n") >= times * F.col("n")
    known = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                        F.when(usual, F.col("best")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n"))
    ends = roots(known.where("form IS NOT NULL"))
    return known.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def letter_runs(text: Column, min_length: int = 1) -> Column:
    """The maximal runs of at least ``min_length`` letters A-Z, a-z and U+00C0 to U+00FF in a text, A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(lower, NO_LOWER_LETTERS), lambda run: F.char_length(run) >= min_length)
