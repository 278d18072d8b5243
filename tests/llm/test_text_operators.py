"""Language, scores, packing, token files, lines and benchmark search. All texts are made up."""

import math
import os
import random
import tracemalloc
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tranchebook.llm import packing, suffix_tree, templates, token_files
from tranchebook.llm.language import language, learn_profiles
from tranchebook.llm.line_dedup import _keys, near_lines, remove_repeated_lines
from tranchebook.llm.suffix_tree import score_texts
from tranchebook.llm.words import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LANGUAGES = {"aa": "the quick brown fox jumps over lazy dogs while birds sing".split(),
             "bb": "der schnelle braune fuchs springt über faule hunde während vögel singen".split()}


def documents(seed=1, count=120):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choice(LANGUAGES[lang]) for _ in range(rng.randint(8, 60))), lang)
            for i in range(count) for lang in [rng.choice(sorted(LANGUAGES))]]


def test_words_are_split_and_folded_by_ascii_rules():
    texts = ["Aé b\tB\x0bc", None, "", "  ", "x" * 3_000_000 + " y", "b aé"]
    hashes, counts = word_hashes(pa.array(texts))
    assert counts.tolist() == [4, 0, 0, 0, 2, 2]
    assert hashes[0] == hashes[7] and hashes[1] == hashes[2] == hashes[6] and len(set(hashes.tolist())) == 5


def test_language_of_held_out_texts(spark):
    rows = documents()
    df = spark.createDataFrame(rows + [(None, "the fox", "aa"), (900, None, "aa"), (901, " 12 !", None)],
                               "doc_id long, text string, lang string")
    profiles = learn_profiles(df.where("doc_id % 2 = 0"))
    got = {r.doc_id: r for r in df.select("doc_id", "lang", language(F.col("text"), profiles).alias("x"))
           .select("doc_id", "lang", "x.*").collect()}
    held = [r for i, r in got.items() if i is not None and i < 900 and i % 2]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert (got[900].lang_pred, got[901].lang_pred, got[901].accepted) == ("und", "und", False)
    numbers = spark.createDataFrame([("½ ² Ⅷ ٣ !",)], "text string").select(language(F.col("text"), profiles).alias("x")).first().x
    assert (numbers.lang_pred, numbers.score, numbers.accepted) == ("und", 0.0, False)
    assert {r[0] for r in df.select(language(F.col("text"), {})["lang_pred"]).distinct().collect()} == {"und"}


def test_scores_against_word_counts(spark):
    rows = [(i, t) for i, t, _ in documents(2)] + [(500, None), (501, "Never-seen wörds"), (None, "the fox"), (3, "")]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id % 5 = 1").collect()
    tokens = [(i, WORD.findall((t or "").lower()) + [None]) for i, t in rows]
    counts = Counter(t for i, words in tokens if i is None or i % 5 != 1 for t in words)
    total, unit = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    want = sorted((i or -1, len(w), sum(t in counts for t in w), round(sum(math.log10(counts[t] + 0.5) - unit for t in w), 6))
                  for i, w in tokens)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {total} and all(r.score < 0 for r in got)
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), "false").collect() == []


def test_packing_keeps_everything_and_shrinks_bins(spark):
    rng = random.Random(4)
    costs = {8: 8.0, 16: 15.0, 64: 64.0}
    lengths = [rng.randint(1, 64) for _ in range(300)]
    bins = packing.pack(lengths, costs)
    assert sorted(i for _, items in bins for i in items) == list(range(300))
    for size, items in bins:
        used = sum(lengths[i] for i in items)
        assert used <= size and costs[size] == min(c for n, c in costs.items() if n >= used)
    assert sum(size for size, _ in bins) <= 1.05 * sum(lengths)
    rows = [(i, n) for i, n in enumerate(lengths)] + [(1000, 200), (1001, None), (1002, 0), (None, 5), (7, lengths[7])]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, n long"), F.col("n"), costs=costs,
                                 window=50).collect()
    pieces = sorted((p.doc_id or -1, p.start, p.length) for r in got for p in r.pieces)
    assert pieces == sorted([(i or -1, s, min(64, n - s)) for i, n in rows if n for s in range(0, n, 64)])
    assert len({r.sequence_id for r in got}) == len(got)


def least_cost(lengths, costs):
    """The least cost of any way to split the items into bins."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    found = []
    for mask in range(1 << len(rest)):
        inside = first + sum(n for i, n in enumerate(rest) if mask >> i & 1)
        if inside <= max(costs):
            found.append(min(c for size, c in costs.items() if size >= inside)
                         + least_cost([n for i, n in enumerate(rest) if not mask >> i & 1], costs))
    return min(found)


def test_lengths_are_chosen_by_their_cost():
    lengths, costs = [600] * 300, packing.COSTS
    cost = sum(costs[size] for size, _ in packing.pack(lengths, costs))
    assert cost <= min(costs[size] * -(-300 // (size // 600)) for size in costs)
    rng = random.Random(7)
    for _ in range(60):
        costs = {4: 4.0, 8: rng.uniform(5, 9), 16: rng.uniform(9, 20)}
        lengths = [rng.randint(1, 16) for _ in range(rng.randint(1, 7))]
        assert sum(costs[size] for size, _ in packing.pack(lengths, costs)) <= 1.5 * least_cost(lengths, costs)


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    ids = np.random.default_rng(1).integers(0, 1 << 16, 1001).astype(np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids, 2, bits), 1001, 2, bits) == ids).all()


def test_token_files_equal_direct_encoding(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["a|b | c", "<|endoftext|> x", "İstanbul ΟΔΟΣ é́", "\u00a0x\u2003y", "it's 1234 --- ok", "|", None, "", " "]
    rows = [(i * 2, t) for i, (_, t, _) in enumerate(documents(3, 60))] + [(i * 2 + 1, t) for i, t in enumerate(odd)]
    rows += [(None, "null id"), (4, "again")]
    files = token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"),
                                          tmp_path.as_uri(), file, end_id=1).collect()
    tokenizer, got = Tokenizer.from_file(file), []
    for row in sorted(files):
        got += [(doc, ids.tolist()) for doc, ids in token_files.read_file(row.path)]
    want = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows]
    assert [i for i, _ in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert sorted(map(str, got)) == sorted(map(str, want))
    read, start = token_files.read_token_files(spark.createDataFrame(files)).collect(), 0
    crcs = {doc: zlib.crc32(np.array(ids, "<u4").tobytes()) for doc, ids in got if doc != 4}
    assert [r.doc_id for r in sorted(read, key=lambda r: r.start)] == [doc for doc, _ in got]
    for row in sorted(read, key=lambda r: r.start):
        assert row.start == start and row.ids_crc32 == crcs.get(row.doc_id, row.ids_crc32)
        start += row.n_tokens


def test_words_are_encoded_right_after_others_were_forgotten(monkeypatch):
    monkeypatch.setattr(token_files, "CACHE_WORDS", 6)
    encode = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ["one two, three", "two, one four's", "one five six 7", "seven one two,", "eight nine", "one four's J\u030c ten",
                 "a b c d e f g", "a b c d e f g", "one a b"]:
        assert encode(pa.array([text]))[0].tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_later_tasks_know_the_words_of_earlier_ones(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(spark.createDataFrame([(i, "some words") for i in range(100)], "doc_id long, text string"),
                                  tmp_path.as_uri(), file, end_id=1).collect()

    def known(batches):
        import sys
        for _ in batches:
            encoders = sys.modules["tranchebook.llm.token_files"]._ENCODERS if "tranchebook.llm.token_files" in sys.modules else {}
            yield pa.RecordBatch.from_pydict({"n": [sum(len(e.keys) for e in encoders.values())]})

    assert max(r.n for r in spark.range(0, 16, 1, 16).mapInArrow(known, "n long").collect()) >= 2


def test_repeated_lines_go(spark):
    long = "A made-up line that is long enough to count"
    rows = [(1, f"{long}\nunique line number one of this text"), (2, f"  {long} \nYes.\nYes."), (3, long.replace("is", "iz")),
            (4, None), (5, ""), (None, "another line that only appears in one text"), (6, f"{long}!!!"), (7, "Yes.")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("places", F.lit(1)).withColumn("row", F.lit(2))
    got = remove_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "places", "row", "lines_removed"]
    texts = {r.doc_id: (r.text, r.lines_removed) for r in got.collect()}
    assert texts == {1: (rows[0][1], 0), 2: ("Yes.\nYes.", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0),
                     None: (rows[5][1], 0), 6: (rows[6][1], 0), 7: ("Yes.", 0)}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_near_lines_equal_brute_force(spark, edits):
    rng = random.Random(edits)
    lines = {"".join(rng.choice("abü ") for _ in range(rng.randint(20, 45))) for _ in range(8)}
    for line in sorted(lines):
        for _ in range(25):
            new = list(line)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(new))
                new[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
            lines.add("".join(new))

    lines = sorted(lines)
    df = spark.createDataFrame([*enumerate(lines), (0, lines[0])], "line_key long, line string")
    want = {(a, b) for b in range(len(lines)) for a in range(b) if distance(lines[a], lines[b]) <= edits}
    got = [tuple(r) for r in near_lines(df, edits).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_long_lines_may_differ_in_a_word(spark):
    rng = random.Random(3)
    words = LANGUAGES[sorted(LANGUAGES)[0]]
    lines = set()
    for size in (14, 15, 16, 17, 30, 60):
        line = [rng.choice(words) for _ in range(size)]
        lines.add(" ".join(line))
        for _ in range(15):
            new, at = list(line), rng.randrange(size)
            new[at:at + 1] = rng.choice([["xyz"], [], [new[at], "q"], [new[at][:1], new[at][1:]], [new[at] + "s"], ["a", "longer", "change"]])
            lines.add(" ".join(new))
    lines = sorted(lines)
    got = {tuple(r) for r in near_lines(spark.createDataFrame([*enumerate(lines)], "line_key long, line string"), 1).collect()}
    for b in range(len(lines)):
        for a in range(b):
            one, two = lines[a].split(" "), lines[b].split(" ")
            permitted = max(1, min(len(lines[a]), len(lines[b])) // 20) if min(len(one), len(two)) >= 16 else 1
            if distance(lines[a], lines[b]) > permitted:
                assert (a, b) not in got
            elif distance(one, two) <= 1 or distance(lines[a], lines[b]) <= 1:
                assert (a, b) in got, (lines[a], lines[b])


def test_long_lines_are_compared_without_arrays_of_words(spark):
    line = " ".join(map(str, range(20)))
    keys = _keys(spark.createDataFrame([(1, line), (2, line.replace("19", "x"))], "line_key long, line string"), 1, 2)
    assert "split(" not in keys._jdf.queryExecution().optimizedPlan().toString()
    assert [r["count"] for r in keys.where("own").groupBy("key").count().orderBy("count").collect()] == [1, 1, 2]


def test_benchmark_items_with_other_values(spark):
    item = ("Anna buys 12 apples for 3 dollars each at the small market near the old bridge, then Anna gives 5 of "
            "them to her brother who walks home along the river")
    other = item.replace("Anna", "Peter").replace("12", "40").replace("dollars", "euros")
    broken = other.replace("then Peter", "then Maria")
    docs = [(1, f"Some words first. {item} And more words."), (2, f"x y {other}"), (3, broken), (4, None), (5, "12 13 " * 30),
            (6, "an unrelated text about ships that sail slowly over the calm sea at night without lights"), (None, item)]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("windows", F.lit(0))
    bench = spark.createDataFrame([(9, item), (10, None), (None, item), (11, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.same_values for r in templates.find_items(df, bench).collect()}
    assert got == {(1, 9): True, (2, 9): False}


def test_short_shared_runs_are_found_wherever_they_stand(spark):
    run = "seven grey geese fly low over cold lakes"
    docs = [(i, " ".join(["word"] * i + [run, "and", "rest"])) for i in range(8)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(1, f"at dawn {run} until noon")], "item_id long, text string")
    assert {r.doc_id for r in templates.find_items(df, bench).collect()} == set(range(8))


def test_texts_without_a_match_are_not_shuffled(spark, monkeypatch):
    # Made-up texts, one of which holds the item. Without broadcasts by size the matches are joined by a shuffle, as many are.
    item = "seven grey geese fly low over cold lakes"
    docs = [(i, f"{i} ships sail slowly over the calm sea at night without any lights") for i in range(300)]
    df = spark.createDataFrame([*docs, (300, item)], "doc_id long, text string")
    plans = []

    def keep(frame):
        found = frame.checkpoint()
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(templates, "checkpointed", keep)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = templates.find_items(df, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [(r.doc_id, r.item_id) for r in got] == [(300, 1)]
    plan = plans[-1][:plans[-1].find("Initial Plan")]
    assert "LeftSemi" in plan
    assert plan.index("Exchange hashpartitioning(doc_id") < plan.index("LeftSemi")


def test_leaks_with_merged_or_single_changed_values(spark):
    # Made-up items and copies of them with changed values.
    item = "a farmer puts 3 red and 5 green pears on 3 plates in his kitchen"
    docs = [(1, item.replace("3", "4").replace("5", "4")), (2, item.replace("on 3", "on 7")),
            (3, "a farmer puts 8 red and 9 green pears on 7 plates in his kitchen")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: r.same_values for r in templates.find_items(df, bench).collect()}
    assert got == {1: False, 2: False}


@pytest.mark.parametrize(("unit", "other"), [("hours", "weeks"), ("heures", "jours"), ("stunden", "tage"), ("horas", "años")])
def test_units_of_all_languages_are_exchangeable(spark, unit, other):
    forms = spark.createDataFrame([(f"x 3 {unit} y",), (f"x 5 {other} y",)], "text string").select(templates.template(F.col("text")))
    assert {r[0] for r in forms.collect()} == {"x 0 U y"}


def test_words_that_look_like_units(spark):
    texts = spark.createDataFrame([("l'eau s'il 3 l, 5kg; 2 (m) mes lampes",)], "text string")
    assert texts.select(templates.template(F.col("text"))).first()[0] == "l'eau s'il 0 U, 0U; 0 (U) mes lampes"


def test_scores_do_not_depend_on_partitions(spark):
    df = spark.createDataFrame([(i, t) for i, t, _ in documents(6)], "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in score_texts(df.repartition(n), "doc_id % 5 = 1").collect()} for n in (1, 60))
    assert one == pytest.approx(many)


def test_rare_contexts_count_in_a_large_corpus(spark):
    phrase = "red owls hunt at night"
    df = spark.createDataFrame([(0, "x " * 2_000_000), *((i, phrase) for i in range(1, 5))], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(df, "doc_id = 4").collect()}
    assert got[4].score > got[4].base_score / 2


def test_scores_do_not_depend_on_groups(spark, monkeypatch):
    """Words after frequent ones are divided among groups, and few words are common."""
    df = spark.createDataFrame([(i, t) for i, t, _ in documents(6)] + [(900, None), (901, "unseen the fox")], "doc_id long, text string")
    whole = {r.doc_id: r for r in score_texts(df, "doc_id % 5 = 1").collect()}
    for name, value in (("COMMON_WORDS", 5), ("GROUP_WORDS", 20), ("WHOLE_WORDS", 40), ("DEALT_BYTES", 500)):
        monkeypatch.setattr(suffix_tree, name, value)
    for row in score_texts(df, "doc_id % 5 = 1").collect():
        assert (row.n_tokens, row.n_known) == (whole[row.doc_id].n_tokens, whole[row.doc_id].n_known)
        assert (row.base_score, row.score) == pytest.approx((whole[row.doc_id].base_score, whole[row.doc_id].score))


def test_scoring_sends_every_word_once(spark):
    """Packed with the words before it, a word takes less than ten bytes."""
    rng = random.Random(5)
    texts = pa.array([" ".join(f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(2000)) for _ in range(50)])
    hashes, counts = word_hashes(texts)
    words, n = np.unique(np.append(hashes, suffix_tree.END), return_counts=True)
    common = suffix_tree._common(pa.table({"word": words.view(np.int64), "n": n, "alone": n / n.sum()}))
    rows = pa.table({"doc_id": range(50), "held_out": [False] * 50, "text": texts})
    groups = suffix_tree.Groups(8, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    df = spark.createDataFrame(rows.to_pandas()).coalesce(1).mapInArrow(suffix_tree._dealt(common, groups), suffix_tree.DEALT)
    got = df.selectExpr("sum(size) words", "sum(length(words) + length(rare)) bytes").first()
    assert got.words == counts.sum() + 50 and got.bytes < 10 * got.words


def test_judging_a_large_group_takes_bounded_memory(spark):
    """Also where every second word is the same one, a word takes less than 100 bytes while its group is judged."""
    rng = random.Random(6)
    texts = pa.array([" ".join(f"the w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(5000)) for _ in range(100)])
    hashes, counts = word_hashes(texts)
    words, n = np.unique(np.append(hashes, np.full(100, suffix_tree.END)), return_counts=True)
    common = suffix_tree._common(pa.table({"word": words.view(np.int64), "n": n, "alone": n / n.sum()}))
    rows = pa.table({"doc_id": range(100), "held_out": [False] * 100, "text": texts})
    none = np.zeros(0, np.uint64)
    dealt = (spark.createDataFrame(rows.to_pandas()).coalesce(1)
             .mapInArrow(suffix_tree._dealt(common, suffix_tree.Groups(1, none, none)), suffix_tree.DEALT).toArrow())
    counted = pa.table({name: pa.array([], pa.int64()) for name in ("context", "word", "n", "n_word", "alone")})
    judge = suffix_tree._judged(common, none, int(n.sum()))
    tracemalloc.start()
    try:
        judge(dealt, counted)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 * (counts.sum() + 100)


def test_packed_words_are_read_back():
    codes = np.array([[0, 191, 192, 255], [256, 16383, 16384, 1 << 20], [1, 2, 3, (1 << 28) - 1], [0, 0, 0, 0]], np.uint32)
    for part in (codes, codes[:, :1] * 0):
        text = np.arange(part.shape[1], dtype=np.uint32) * 70_000
        packed = pa.scalar(suffix_tree._packed_words(part, text), pa.binary())
        got = suffix_tree._unpacked_words(packed, part.shape[1])
        assert np.array_equal(got[0], part) and np.array_equal(got[1], text)


def test_short_documents_get_short_sequences_by_default(spark):
    docs = spark.createDataFrame([(i, 500) for i in range(100)] + [(100, 3000)], "doc_id long, n long").coalesce(1)
    got = packing.pack_documents(docs, F.col("n")).collect()
    assert {r.sequence_length for r in got} == {1024, 4096}
