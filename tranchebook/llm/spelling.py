"""Spelling variants: words one edit apart, grouped under the most frequent.

A word is a point whose coordinates count its letters. One inserted, deleted
or replaced letter moves the point by two at most, so the near words of a
word lie in few boxes of a k-d tree over these points. The upper part of a
tree, one for each word length, deals the words out to tasks; the lower part
is grown inside each task. Words that are close enough in their counts are
then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.session import checkpointed

#: Coordinates of a word. Letters share one if their code points differ by a multiple of it, which keeps the distance bound.
LETTERS = 32
#: About as many words of one length are dealt to a task.
TASK_WORDS = 5_000
#: Words that the upper trees are fitted to, at most; all words are searched.
SAMPLE_WORDS = 100_000
LEAF_WORDS = 48
MORE, FEWER = LETTERS, LETTERS + 1


class Split(NamedTuple):
    """Words with at most ``most`` of a letter go ``low``, the others ``high``; leaves are any other value."""

    letter: int
    most: int
    low: Any
    high: Any


def code_points(words: list[str], length: int) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(codes), LETTERS), np.int32)
    rows = np.arange(len(codes))
    for column in codes.T:
        counts[rows, column % LETTERS] += 1
    return counts


def grow(counts: np.ndarray, rows: np.ndarray, size: int, leaf: Callable[[np.ndarray], Any]) -> Any:
    """A k-d tree over ``rows`` with up to ``size`` of them in a leaf, more only where their counts are equal."""
    if len(rows) > size:
        points = counts[rows]
        most = np.floor(points.mean(axis=0)).astype(np.int32)
        low = points <= most
        letter = int(np.argmin(np.abs(low.mean(axis=0) - 0.5)))
        if not low[:, letter].all():
            return Split(letter, int(most[letter]), grow(counts, rows[low[:, letter]], size, leaf),
                         grow(counts, rows[~low[:, letter]], size, leaf))
    return leaf(rows)


def reach(counts: np.ndarray, more: int, fewer: int) -> np.ndarray:
    """Search states of words whose near words have ``more`` letters added and ``fewer`` taken away."""
    return np.hstack([counts, np.full((len(counts), 1), more, np.int32), np.full((len(counts), 1), fewer, np.int32)])


def visit(tree: Any, states: np.ndarray, rows: np.ndarray) -> Iterator[tuple[Any, np.ndarray]]:
    """The leaves whose boxes are within reach, each with the rows that reach it."""
    if not len(rows):
        return
    if not isinstance(tree, Split):
        yield tree, rows
        return
    at = states[:, tree.letter]
    for branch, away, kind in ((tree.low, at - tree.most, FEWER), (tree.high, tree.most + 1 - at, MORE)):
        away = np.maximum(away, 0)
        inside = states[:, kind] >= away
        moved, away = states[inside], away[inside]
        # The state moves to the nearest point of the box, so a later split of the same letter adds only what is missing.
        moved[:, tree.letter] += away if kind == MORE else -away
        moved[:, kind] -= away
        yield from visit(branch, moved, rows[inside])


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of ``b`` differ from those of ``a`` by one replaced, or one further, letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    front = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= a.shape[1]


def _deal(trees: dict[int, Any]) -> Callable:
    """Send every word to its own part and to all parts that may hold near words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), object)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                counts = letter_counts(code_points(words[rows].tolist(), length))
                own = np.zeros(len(rows), np.int64)
                for part, found in visit(trees.get(length, 0), reach(counts, 0, 0), np.arange(len(rows))):
                    own[found] = part
                for other, fewer in ((length, 1), (length + 1, 0)):
                    for part, found in visit(trees.get(other, 0), reach(counts, 1, fewer), np.arange(len(rows))):
                        chosen = batch.take(pa.array(rows[found]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), x, np.int64)) for x in (other, part)]
                            + [pa.array((own[found] == part) & (other == length)), *chosen.columns],
                            ["length", "part", "own", "word", "n"])
    return run


def _search(key: tuple, table: pa.Table) -> pa.Table:
    """For each word sent to a part: how many near words the part has, and the first of them by rank."""
    length = key[0].as_py()
    table = table.sort_by([("n", "descending"), ("word", "ascending")])
    words = np.array(table["word"].to_pylist(), object)
    own = table["own"].to_numpy()
    short = np.fromiter(map(len, words), np.int64, len(words)) < length
    near, first = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    home = np.flatnonzero(own)
    codes = code_points(words[home].tolist(), length)
    counts = letter_counts(codes)
    tree = grow(counts, np.arange(len(home)), LEAF_WORDS, lambda rows: rows)
    for asked, size in ((np.flatnonzero(~short), length), (np.flatnonzero(short), length - 1)):
        letters = code_points(words[asked].tolist(), size)
        points = letter_counts(letters)
        apart = 2 if size == length else 1
        for leaf, found in visit(tree, reach(points, 1, apart - 1), np.arange(len(asked))):
            for start in range(0, len(leaf), 1024):  # a leaf is larger only where many words have equal counts
                box = leaf[start:start + 1024]
                for begin in range(0, len(found), 4096):
                    rows = found[begin:begin + 4096]
                    a, b = points[rows].astype(float), counts[box].astype(float)
                    x, y = np.nonzero((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T) <= apart)
                    x, y = rows[x], box[y]
                    right = one_edit(letters[x], codes[y])
                    x, y = asked[x[right]], home[y[right]]
                    np.add.at(near, x, 1)
                    np.minimum.at(first, x, y)
                    if apart == 1:  # the longer word is asked for shorter ones nowhere else
                        np.add.at(near, y, 1)
                        np.minimum.at(first, y, x)
    kept = np.flatnonzero((near > 0) | own)
    best = np.where(near[kept] > 0, first[kept], 0)
    none = near[kept] == 0
    n = table["n"].to_numpy()
    return pa.table({"word": pa.array(words[kept].tolist(), pa.string()), "n": n[kept], "near": near[kept],
                     "best": pa.array(words[best].tolist(), pa.string(), mask=none),
                     "best_n": pa.array(n[best], pa.int64(), mask=none)})


def _upper_trees(words: DataFrame) -> dict[int, Any]:
    """For every length the splits that deal its words out, fitted to a bounded sample."""
    share = min(1.0, SAMPLE_WORDS / max(words.count(), 1))
    sample = [r.word for r in words.where(F.abs(F.xxhash64("word") % 1_000_000) < int(share * 1_000_000))
              .select("word").limit(2 * SAMPLE_WORDS).collect()]
    trees = {}
    for length in sorted(set(map(len, sample))):
        own = [w for w in sample if len(w) == length]
        parts = iter(range(len(own)))
        trees[length] = grow(letter_counts(code_points(own, length)), np.arange(len(own)),
                             max(2, int(TASK_WORDS * share)), lambda _: next(parts))
    return trees


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word reaches by following forms."""
    found = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = checkpointed(found.join(ahead, "root", "left"))
        found = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            return found


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) of a text; a null text has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit("([A-Za-zÀ-ÿ]+)"), F.lit(1)), F.array().cast("array<string>"))


def lower_ascii(word: Column) -> Column:
    """The word with A-Z in lower case and all other letters as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def spelling_variants(words: DataFrame, word_column: str = "word", least_length: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """Group words with the frequent word that they are probably a misspelling of.

    ``words`` has one row per occurrence; other columns and null words are
    ignored. Words count if they have ``least_length`` code points and occur
    ``least_count`` times. Two are near if one inserted, deleted or replaced
    code point turns one into the other. Returns one row per word:

    * ``n``, its occurrences, and ``n_near``, the number of its near words
    * ``form``, its near word with the most occurrences (the first by code
      points on a tie) if that has ``ratio`` times as many as the word, or
      else null, and ``form_n``, that word's occurrences
    * ``root``, the word reached by following forms to the last

    An empty table gives an empty result.
    """
    counted = checkpointed(words.select(F.col(word_column).cast("string").alias("word"))
                           .where(F.char_length("word") >= max(least_length, 1)).groupBy("word")
                           .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    dealt = counted.mapInArrow(_deal(_upper_trees(counted)), "length long, part long, own boolean, word string, n long")
    near = dealt.groupBy("length", "part").applyInArrow(_search, "word string, n long, near long, best string, best_n long")
    first = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))))
    formed = checkpointed(near.groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), first.alias("first"))
                          .withColumn("first", F.when(-F.col("first.n") >= ratio * F.col("n"), F.col("first")))
                          .select("word", F.col("first.word").alias("form"), "n", "n_near", (-F.col("first.n")).alias("form_n")))
    return (formed.join(_roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
