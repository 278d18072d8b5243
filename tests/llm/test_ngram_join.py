"""Similar documents against a brute-force comparison of all pairs. All texts are made up."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from tranchebook.llm.graph import components
from tranchebook.llm.ngram_join import similar_documents
from tranchebook.llm.words import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text, size=5):
    words = WORD.findall(lower(text))
    if not words:
        return set()
    width = min(size, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = smallest_reachable(ids, links)
    return {i: (len(sets[i]), root[i]) for i in ids}


def made_up_texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one", "One", "one two", "two one", "a b c d", "A b\tc\x0bd", "a b c d e", " x"]
    for length in (5, 6, 7, 8, 9, 12, 20, 40, 90, 300, 1200):
        for _ in range(4):
            words = [rng.choice(vocabulary) for _ in range(length)]
            texts.append(" ".join(words))
            for edits in (1, max(1, length // 60), max(1, length // 35), max(1, length // 15)):
                changed = list(words)
                for _ in range(edits):
                    at = rng.randrange(len(changed))
                    changed[at:at + 1] = rng.choice([[], ["new"], [changed[at], "more"]])
                texts.append("\n".join(changed))
            texts.append(" ".join(words + [rng.choice(vocabulary)]))
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    rows = made_up_texts(seed)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as a", "'x' as segment")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(empty).collect() == []
    text = "the same six words once again"
    rows = [(None, text), (4, text), (4, text), (2, text.upper()), (9, None), (None, None)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in got) == [
        (-1, 0, -1), (-1, 2, -1), (2, 2, 2), (4, 2, 2), (4, 2, 2), (9, 0, 9)]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(500, 399), (8, 8)]
    rng.shuffle(links)
    links = [(b, a) if rng.random() < 0.5 else (a, b) for a, b in links]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == smallest_reachable(nodes, [(a, b) for a, b in links if a != b])


def test_hashing_words_takes_little_memory_beside_the_text():
    texts = pa.array(["word" * 25 + " "] * 20_000)
    tracemalloc.start()
    try:
        word_hashes(texts)
        assert tracemalloc.get_traced_memory()[1] < 6 * texts.nbytes
    finally:
        tracemalloc.stop()
