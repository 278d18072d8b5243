"""Spelling variants against comparison of all pairs. All words are made up."""

import random
from collections import Counter

from tranchebook.llm import spelling


def edits(word, letters):
    """All texts one edit away from a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(words, least_length, least_count, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= least_length and n >= least_count}
    letters = set("".join(counts))
    rows = {}
    for word, n in counts.items():
        near = sorted((w for w in edits(word, letters) if w in counts), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= ratio * n else None
        rows[word] = [form, word, n, len(near), counts.get(form)]
    for word, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {w: tuple(r) for w, r in rows.items()}


def found(spark, words, **options):
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n long").repartition(6)
    rows = spelling.spelling_variants(df, **options).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


def test_variants_equal_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 60)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 5)
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcdeéÿ×") for _ in range(rng.randint(3, 9))) for _ in range(60)]
    words = [None, "", "x" * 3000, "x" * 3001, "x" * 3001]
    for stem in stems:
        words += [stem] * rng.choice([1, 5, 40, 300])
        for _ in range(12):
            word = stem
            for _ in range(rng.randint(1, 2)):
                word = rng.choice(sorted(edits(word, "abcé")))
            words += [word] * rng.choice([1, 2, 5, 9])
    # Anagrams have equal counts, so no split parts them.
    words += ["".join(rng.sample("abcdef", 6)) for _ in range(400)]
    got = found(spark, words, least_length=3, least_count=1, ratio=3)
    want = expected(words, 3, 1, 3)
    assert got == want
    assert len({r[1] for r in want.values()} - {r[0] for r in want.values()}) > 10


def test_chains_ties_and_empty_tables(spark):
    words = ["abcdef"] * 125 + ["abcdeg"] * 25 + ["abcdhg"] * 5 + ["abcdhx"] + ["zzzzz1"] * 25 + ["zzzzz2"] * 25 + ["zzzzz"] * 5
    got = found(spark, words, least_length=5, least_count=1)
    assert got["abcdhx"] == ("abcdhg", "abcdef", 1, 1, 5)
    assert got["zzzzz"] == ("zzzzz1", "zzzzz1", 5, 2, 25)
    assert found(spark, []) == {}
    assert found(spark, [None, "short"]) == {}


def test_runs_of_letters(spark):
    df = spark.createDataFrame([("Été d'ÀB3c×÷—Ω",), (None,), ("",)], "t string")
    runs = [r.r for r in df.select(spelling.letter_runs(df.t).alias("r")).collect()]
    assert runs == [["Été", "d", "ÀB", "c×÷"], [], []]
    df = spark.createDataFrame([("ÉTÉ",), ("ABC",)], "t string")
    assert [r.r for r in df.select(spelling.lower_ascii(df.t).alias("r")).collect()] == ["ÉtÉ", "abc"]
