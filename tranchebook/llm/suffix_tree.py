"""Scoring of texts with a probabilistic suffix tree.

The tree predicts the next word of a text from the longest known context: the
run of up to ``WORDS`` words before it. A context stays in the tree only if
its next words differ enough from those of the same context without its
oldest word: a likelihood-ratio test with a penalty for each next word.
Probabilities are smoothed with those of the next shorter context, down to
single words and from there to spelling, which a second suffix tree over
letters predicts in the same way. So a word never seen still has a
probability that follows the language, and all probabilities sum to one.

Words are runs of characters other than ASCII white space, A-Z lower-cased;
the end of a text is a word of its own. Beside the tree's score, every text
gets the score of a plain word-frequency model for comparison.

Every word of every text is sent once, with the words before it, to the task
that has all words after the same word. This task can count and judge all
contexts that end there, so runs of words are neither stored nor joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.llm.words import U64, distinct, mix, numbered, slices, small_batches, spellings, word_hashes
from tranchebook.session import stored

WORDS = 3
LETTERS = 5
#: Least number of times that a run of words occurs to enter the tree, however large the corpus.
LEAST_RUNS = 2
#: Least share of all letters of distinct words at which a run of letters enters the tree of spellings.
SPELLING_SHARE = 2e-6
#: Most words whose counts are sent to every task, the most frequent ones. Those of rarer words are joined.
COMMON_WORDS = 1 << 19
#: About the bytes of text that are dealt at once; they take many times that memory.
DEALT_BYTES = 3 << 20
#: About the number of words that are judged at once.
GROUP_WORDS = 1_000_000
#: Most occurrences of a word up to which all that follows it is judged at once; else it is divided further.
WHOLE_WORDS = 1_500_000
#: About the number of words of a group that are looked at together while it is judged.
PART_WORDS = 1 << 17
#: Codes below this take one byte when words are sent to their groups.
SHORT_CODES = 192
#: Least number of groups, so that small corpora are spread over all cores too.
LEAST_GROUPS = 64
#: Part of a count that is left to the shorter context.
DISCOUNT = 0.5
#: Least probability of a word, so that it has a logarithm.
LEAST_SHARE = 1e-300
END = U64(1)
START_MARK = 32
#: Sums of logarithms are kept as whole numbers of this part, so their order doesn't matter.
UNIT = 2.0 ** -28
#: Leading bits of a hash by which common words are looked up.
LOOKUP_BITS = 20


@dataclass
class Level:
    """Contexts of one length: their keys in order, the weight each leaves to its
    shorter context, and the keys and shares of context and next symbol."""

    contexts: np.ndarray
    rest: np.ndarray
    pairs: np.ndarray
    shares: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _pair(context: np.ndarray, following: np.ndarray) -> np.ndarray:
    return mix(context ^ mix(following + U64(7)))


def follow(levels: list[Level], contexts: list[np.ndarray], following: np.ndarray,
           shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities after the longest known contexts, from those without a context.

    Also returns the weight that is left to the probability without context.
    """
    shares, rest = shares.copy(), np.ones(len(shares))
    for level, context in zip(levels, contexts, strict=False):
        at, inside = _find(level.contexts, context)
        where = np.flatnonzero(inside)
        place, seen = _find(level.pairs, _pair(context[where], following[where]))
        left = level.rest[at[where]]
        rest[where] *= left
        shares[where] = left * shares[where] + (np.where(seen, level.shares[place], 0) if len(level.pairs) else 0)
    return shares, rest


def letter_contexts(found: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """For each letter the packed 1 to ``LETTERS`` letters before it in its word; zero beyond its start."""
    since = _since(len(found), ends)
    before = np.concatenate([np.full(LETTERS, START_MARK, np.uint8), found])
    keys, key = [], np.zeros(len(found), U64)
    for back in range(1, LETTERS + 1):
        key = key | before[LETTERS - back:len(before) - back].astype(U64) << U64(8 * back - 8)
        keys.append(np.where(since >= back, key, U64(0)))
    return keys


def _since(n: int, ends: np.ndarray) -> np.ndarray:
    """Number of symbols from the mark before each text up to each symbol."""
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
    return np.arange(n) - np.repeat(starts, ends - starts + 1) + 1


def _with_ends(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with the end word after each text, and the ends' positions."""
    ends = np.cumsum(counts + 1) - 1
    found = np.full(len(words) + len(counts), END)
    inside = np.ones(len(found), bool)
    inside[ends] = False
    found[inside] = words
    return found, ends


RUNS = "depth int, context long, following long, n long"


def _runs(symbols: np.ndarray, contexts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of contexts (next symbol -1) and of contexts with their next symbols."""
    for depth, context in enumerate(contexts, 1):
        for pairs in (False, True):
            first, n = distinct(_pair(context, symbols) if pairs else context)
            first, n = first[context[first] > 0], n[context[first] > 0]
            yield _table(depth, context[first], symbols[first].astype(np.int64) if pairs else np.full(len(first), -1), n)


def _table(depth: int, context: np.ndarray, following: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), depth, np.int32)), pa.array(context.view(np.int64)),
                                       pa.array(following), pa.array(n)], ["depth", "context", "following", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spellings of all words and their counts in texts that aren't held out."""
    for batch in batches:
        for rows in slices(batch, "text"):
            words, counts = word_hashes(rows.column(1))
            learned = ~rows.column(0).to_numpy(zero_copy_only=False)
            first, number = numbered(words)
            n = np.bincount(number, np.repeat(learned, counts), len(first))
            yield pa.RecordBatch.from_arrays([_spelled_out(rows.column(1), first),
                                              pa.array(np.append(n, learned.sum()).astype(np.int64))], ["spelling", "n"])


def _spelled_out(column: pa.Array, chosen: np.ndarray) -> pa.Array:
    """The chosen words, each with a blank after it, and a null for the end word."""
    letters, ends = spellings(column, chosen) if len(chosen) else (np.zeros(0, np.uint8), np.zeros(0, np.int64))
    offsets = np.concatenate([[0], ends + 1]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(chosen), pa.py_buffer(offsets), pa.py_buffer(letters))
    return pa.concat_arrays([words, pa.nulls(1, pa.string())])


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of letters and their runs in words that each come once."""
    for batch in batches:
        for rows in slices(batch, "spelling"):
            letters, ends = spellings(rows.column(0), np.arange(rows.num_rows))
            n = np.bincount(letters, minlength=256)
            values = np.flatnonzero(n)
            yield _table(0, np.zeros(len(values), U64), values, n[values])
            yield from _runs(letters, letter_contexts(letters, ends))


def grow(runs: pa.Table, symbols: np.ndarray, shares: np.ndarray, total: int) -> list[Level]:
    """The levels of a tree from the counts of its runs.

    ``symbols`` (in order) and ``shares`` are the probabilities without context.
    """
    columns = {name: runs[name].to_numpy() for name in runs.column_names}
    levels: list[Level] = []
    parents: list[tuple[np.ndarray, np.ndarray]] = []
    for depth in range(1, int(columns["depth"].max(initial=0)) + 1):
        table = {k: v[columns["depth"] == depth] for k, v in columns.items()}
        whole = table["following"] == -1
        order = np.argsort(table["context"][whole].view(U64))
        contexts, size = (table[k][whole][order] for k in ("context", "n"))
        contexts, shorter = contexts.view(U64), table["shorter"][whole][order].view(U64)
        at, inside = _find(contexts, table["context"][~whole].view(U64))
        at, n, following = at[inside], table["n"][~whole][inside], table["following"][~whole][inside].view(U64)
        part = (n - DISCOUNT) / size[at]
        rest = 1 - np.bincount(at, part, len(contexts))
        place, known = _find(symbols, following)
        before, _ = follow(levels, [x[at] for x in _chain(parents, shorter)], following,
                           np.where(known, shares[place], 0.5 / total))
        gain = np.bincount(at, n * np.log((part + rest[at] * before) / before), len(contexts))
        gain = gain + (size - np.bincount(at, n, len(contexts))) * np.log(np.maximum(rest, 1e-12))
        stays = gain > 0.5 * math.log(total) * np.bincount(at, minlength=len(contexts))
        stays &= np.bincount(at, minlength=len(contexts)) > 0
        pairs = _pair(contexts[at], following)[stays[at]]
        order = np.argsort(pairs)
        levels.append(Level(contexts[stays], rest[stays], pairs[order], part[stays[at]][order]))
        parents.append((contexts, shorter))
    return levels


def _chain(parents: list[tuple[np.ndarray, np.ndarray]], shorter: np.ndarray) -> list[np.ndarray]:
    """The contexts of every shorter length, shortest first, given the next shorter ones."""
    chain = []
    for contexts, up in reversed(parents):
        chain.append(shorter)
        at, inside = _find(contexts, shorter)
        shorter = np.where(inside, up[at], U64(0)) if len(up) else np.zeros(len(shorter), U64)
    return chain[::-1]


@dataclass
class Spelling:
    """Probabilities of single letters and the tree of their runs."""

    letters: np.ndarray
    levels: list[Level]

    def of(self, column: pa.Array, chosen: np.ndarray) -> np.ndarray:
        """Probability of the chosen words' letters, from start to the blank after."""
        if not len(chosen):
            return np.zeros(0)
        found, ends = spellings(column, chosen)
        shares, _ = follow(self.levels, letter_contexts(found, ends), found.astype(U64), self.letters[found])
        return 10 ** np.add.reduceat(np.log10(shares), np.concatenate([[0], ends[:-1] + 1]))


def _spelled(spelling: Spelling):
    """Hashes of words, which come once each, with the probabilities of their letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "spelling"):
                inside = np.flatnonzero(rows.column(0).is_valid().to_numpy(zero_copy_only=False))
                spelled, words = np.zeros(rows.num_rows), np.full(rows.num_rows, END)
                spelled[inside] = spelling.of(rows.column(0), np.arange(len(inside)))
                words[inside], _ = word_hashes(rows.column(0))
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), rows.column(1), pa.array(spelled)],
                                                 ["word", "n", "spelled"])
    return run


@dataclass
class Groups:
    """How words are dealt into groups by the word before them.

    What follows one of the ``frequent`` words (in order) is divided into
    ``parts`` by the word before that.
    """

    number: int
    frequent: np.ndarray
    parts: np.ndarray

    def of(self, last: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        at, frequent = _find(self.frequent, last)
        part = np.zeros(len(last), U64)
        part[frequent] = mix(earlier[frequent] + U64(3)) % self.parts[at[frequent]]
        return self.part(last, part)

    def part(self, last: np.ndarray, part: np.ndarray) -> np.ndarray:
        return (mix(mix(last + U64(5)) + part) % U64(self.number)).astype(np.int32)


@dataclass
class Common:
    """The most frequent words in order, their codes from 1 on, and by code their hashes, counts and probabilities.

    Code 0 stands for no word. ``starts`` has the place of the first word for each value of the leading bits.
    """

    words: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    n: np.ndarray
    alone: np.ndarray

    def code(self, wanted: np.ndarray) -> np.ndarray:
        """Codes of words; 0 for rarer ones."""
        at = self.starts[(wanted >> U64(64 - LOOKUP_BITS)).astype(np.int64)]
        behind = np.flatnonzero(self.words[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.words[at[behind]] < wanted[behind]]
        return np.where(self.words[at] == wanted, self.codes[at], np.uint32(0))


def _common(table: pa.Table) -> Common:
    order = np.argsort(-table["n"].to_numpy(), kind="stable")
    hashes = table["word"].to_numpy().view(U64)[order]
    by_hash = np.argsort(hashes)
    words = np.append(hashes[by_hash], ~U64(0))
    starts = np.searchsorted(words, np.arange(1 << LOOKUP_BITS, dtype=U64) << U64(64 - LOOKUP_BITS)).astype(np.int32)
    return Common(words, np.append(by_hash + 1, 0).astype(np.uint32), starts, np.append(U64(0), hashes),
                  np.append(0, table["n"].to_numpy()[order]), np.append(1.0, table["alone"].to_numpy()[order]))


def _packed(numbers: np.ndarray) -> bytes:
    """Rows of numbers, compressed byte by byte: first all lowest bytes of a row, then the next."""
    parts = numbers.view(np.uint8).reshape(*numbers.shape, numbers.itemsize)
    return pa.compress(np.ascontiguousarray(parts.transpose(0, 2, 1)).tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.BinaryScalar, rows: int, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = np.frombuffer(pa.decompress(packed.as_buffer(), rows * size * width, "zstd"), np.uint8)
    return parts.reshape(rows, width, size).transpose(0, 2, 1).copy().view(kind)[:, :, 0]


def _packed_words(codes: np.ndarray, text: np.ndarray) -> bytes:
    """Codes of words and a number for each, compressed in four parts after the lengths of these.

    The first byte is a short code or has bits 14 to 19 of a longer one, whose other bits follow apart.
    """
    longer = codes >= SHORT_CODES
    rest = codes[longer]
    parts = [np.where(longer, SHORT_CODES + (codes >> 14 & 63), codes), rest >> 8 & 63, rest & 255,
             np.append(text.view(np.uint8).reshape(-1, 4).T, rest >> 20)]
    packed = [pa.compress(part.astype(np.uint8).tobytes(), "zstd", asbytes=True) for part in parts]
    return np.array([len(part) for part in packed], np.uint32).tobytes() + b"".join(packed)


def _unpacked_words(packed: pa.BinaryScalar, size: int) -> tuple[np.ndarray, np.ndarray]:
    data = packed.as_buffer()
    edges = np.cumsum([16, *np.frombuffer(data, np.uint32, 4)]).tolist()

    def part(number: int, length: int) -> np.ndarray:
        found = pa.decompress(data[edges[number]:edges[number + 1]], length, "zstd") if length else b""
        return np.frombuffer(found, np.uint8).astype(np.uint32)

    codes = part(0, (WORDS + 1) * size)
    longer = np.flatnonzero(codes >= SHORT_CODES)
    last = part(3, 4 * size + len(longer))
    codes[longer] = ((codes[longer] - SHORT_CODES) << 14 | part(1, len(longer)) << 8 | part(2, len(longer))
                     | last[4 * size:] << 20)
    text = last[:4 * size].astype(np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]
    return codes.reshape(WORDS + 1, size), text


def _before(found: np.ndarray, ends: np.ndarray, most: int = WORDS) -> list[np.ndarray]:
    """For each word those 1 to ``most`` places before it; 0 beyond the end word before its text."""
    since = _since(len(found), ends)
    earlier = []
    for back in range(1, most + 1):
        moved = np.concatenate([np.full(min(back, len(found)), found[ends[0]] if len(ends) else 0, found.dtype), found[:-back]])
        earlier.append(np.where(since >= back, moved, found.dtype.type(0)))
    return earlier


WANTED = "group int, context long, word long, n long"


def _wanted(common: Common, groups: Groups):
    """What a group can't count itself: its rarer words, and all pairs with a frequent first word (group -1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", DEALT_BYTES):
                words, counts = word_hashes(rows.column(1))
                found, ends = _with_ends(words, counts)
                last, earlier = _before(found, ends, 2)
                rare = np.flatnonzero(common.code(found) == 0)
                group = groups.of(last[rare], earlier[rare])
                first, _ = distinct(mix(found[rare]) + group.astype(U64))
                rare, none = rare[first], np.zeros(len(first), np.int64)
                yield _wanted_rows(group[first], none, found[rare], none)
                if len(groups.frequent):
                    learned = np.repeat(~rows.column(0).to_numpy(zero_copy_only=False), counts + 1)
                    inside = np.flatnonzero(learned & _find(groups.frequent, last)[1])
                    first, n = distinct(_pair(last[inside], found[inside]))
                    first = inside[first]
                    yield _wanted_rows(np.full(len(first), -1, np.int32), last[first], found[first], n)
    return run


def _wanted_rows(group, context, word, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(group), pa.array(context.view(np.int64)), pa.array(word.view(np.int64)),
                                       pa.array(n)], ["group", "context", "word", "n"])


TEXT = pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                  ("base", pa.float64())])
DEALT = ("group int, slice long, size int, words binary, rare binary, "
         "texts array<struct<doc_id: long, held_out: boolean, n_tokens: long, n_known: long, base: double>>")


def _dealt(common: Common, groups: Groups):
    """All words with those before them, packed by group, and one row with the texts of each slice.

    ``words`` holds the codes of a word and of those before it and the number
    of its text; codes above the common ones number the hashes in ``rare``.
    """
    most = len(common.hashes) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in slices(batch, "text", DEALT_BYTES):
                words, counts = word_hashes(rows.column(2))
                found, ends = _with_ends(words, counts)
                codes = common.code(found)
                owner, n = np.repeat(np.arange(len(counts)), counts + 1), common.n[codes]
                texts = pa.StructArray.from_arrays([
                    rows.column(0), rows.column(1), pa.array(counts + 1),
                    pa.array(np.bincount(owner, n > 0, len(counts)).astype(np.int64)),
                    pa.array(np.bincount(owner, np.where(codes > 0, np.log10(n + 0.5), 0), len(counts)))], fields=list(TEXT))
                unknown = codes == 0
                others, number = numbered(found[unknown])
                others = found[unknown][others]
                codes[unknown] = most + 1 + number
                group = groups.of(*_before(found, ends, 2))
                del words, found, n, unknown, number
                order = np.argsort(group, kind="stable")
                group, held = group[order], rows.column(1).to_numpy(zero_copy_only=False)
                fields = np.stack([x[order] for x in (codes, *_before(codes, ends), (2 * owner + held[owner]).astype(np.uint32))])
                starts = np.flatnonzero(np.diff(group, prepend=-1))
                sizes, packed, rare = np.diff(starts, append=len(order)), [], []
                for start, size in zip(starts, sizes, strict=True):
                    part = fields[:, start:start + size].copy()
                    part[-1] = np.diff(part[-1], prepend=np.uint32(0))
                    unknown = part[:-1] > most
                    used, number = np.unique(part[:-1][unknown], return_inverse=True)
                    part[:-1][unknown] = most + 1 + number
                    packed.append(_packed_words(part[:-1], part[-1]))
                    rare.append(others[used - most - 1].tobytes())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(group[starts], slice_id % groups.number).astype(np.int32)),
                    pa.array(np.full(len(starts) + 1, slice_id)), pa.array(np.append(sizes, 0).astype(np.int32)),
                    pa.array([*packed, None], pa.binary()), pa.array([*rare, None], pa.binary()),
                    pa.ListArray.from_arrays(pa.array([*[0] * (len(starts) + 1), len(counts)], pa.int32()), texts)],
                    ["group", "slice", "size", "words", "rare", "texts"])
                slice_id += 1
    return run


JUDGED = pa.schema([("slice", pa.int64()), ("texts", pa.list_(TEXT)), ("size", pa.int32()), ("sums", pa.binary())])


def _judged(common: Common, frequent: np.ndarray, total: int):
    """Judges the contexts of a group and adds up, for every text, the logarithms of its words' probabilities.

    ``sums`` holds the number of a text, its score, and of its rarer words the known ones and their part of the base.
    """
    most = len(common.hashes) - 1

    def run(dealt: pa.Table, counted: pa.Table) -> pa.Table:
        whole, dealt = dealt.filter(pc.is_null(dealt["words"])), dealt.filter(pc.is_valid(dealt["words"]))
        found = [pa.table([whole["slice"], whole["texts"], whole["size"], pa.nulls(len(whole), pa.binary())], schema=JUDGED)]
        if not len(dealt):
            return found[0]
        context, word, n, n_word, alone = (counted[k].to_numpy() for k in ("context", "word", "n", "n_word", "alone"))
        context, word = context.view(U64), word.view(U64)
        single, pairs = np.flatnonzero(context == 0), np.flatnonzero(context != 0)
        single = single[np.argsort(word[single])]
        others = np.concatenate([np.frombuffer(x.as_buffer(), U64) for x in dealt["rare"]])
        others, number = np.unique(others, return_inverse=True)
        hashes = np.append(common.hashes, others)
        at, inside = _find(word[single], others)
        at = single[at[inside]]
        rare_n, shares = np.zeros(len(others), np.int64), np.ones(len(others))
        rare_n[inside], shares[inside] = n_word[at], alone[at]
        shares = np.append(common.alone, shares)
        stops = np.cumsum(dealt["size"].to_numpy(), dtype=np.int64)
        codes, texts = np.empty((WORDS + 1, stops[-1]), np.uint32), np.empty(stops[-1], np.uint32)
        used = 0
        for stop, size, packed, rare in zip(stops, dealt["size"].to_numpy(), dealt["words"], dealt["rare"], strict=True):
            row, text = _unpacked_words(packed, size)
            texts[stop - size:stop] = np.cumsum(text, dtype=np.uint32)
            for back, code in enumerate(row):
                unknown = np.flatnonzero(code > most)
                code[unknown] = most + 1 + number[used + code[unknown] - most - 1]
                codes[back, stop - size:stop] = code
            used += len(rare.as_buffer()) // 8
        code = common.code(word[pairs])
        counts = Counts(context[pairs], word[pairs], n[pairs], np.where(code > 0, common.alone[code], alone[pairs]))
        logs = np.empty(len(texts))
        for where, often, often_n, following in _parts(codes, texts, hashes, shares, frequent, common, counts):
            real = len(where)
            part = np.zeros((WORDS + 1, real + len(following.n)), U64)
            part[:, :real], part[0, real:], part[1, real:] = hashes[codes[:, where]], following.word, following.context
            logs[where] = judge(part, np.append(shares[codes[0, where]], following.alone),
                                np.append(1 - (texts[where] & 1).astype(np.int64), following.n), real, often, often_n, total)
        begins = np.append(True, texts[1:] != texts[:-1])
        begins[stops[:-1]] = True
        begins = np.flatnonzero(begins)
        rare = np.flatnonzero(codes[0] > most)
        owner, rare_n = np.searchsorted(begins, rare, side="right") - 1, rare_n[codes[0, rare] - most - 1]
        sums = np.stack([(texts[begins] >> 1).astype(np.int64), np.rint(np.add.reduceat(logs, begins) / UNIT).astype(np.int64),
                         np.bincount(owner, rare_n > 0, len(begins)).astype(np.int64),
                         np.rint(np.bincount(owner, np.log10(rare_n + 0.5), len(begins)) / UNIT).astype(np.int64)])
        edges = np.searchsorted(begins, np.append(0, stops))
        parts = [sums[:, start:stop].copy() for start, stop in zip(edges[:-1], edges[1:], strict=True)]
        for part in parts:
            part[0] = np.diff(part[0], prepend=0)
        found.append(pa.table([dealt["slice"], pa.nulls(len(dealt), pa.list_(TEXT)), pa.array(np.diff(edges).astype(np.int32)),
                               pa.array([_packed(part) for part in parts], pa.binary())], schema=JUDGED))
        return pa.concat_tables(found)
    return run


@dataclass
class Counts:
    """How often words follow contexts of one word, and the words' probabilities without context."""

    context: np.ndarray
    word: np.ndarray
    n: np.ndarray
    alone: np.ndarray

    def after(self, context: np.uint64) -> Counts:
        inside = self.context == context
        return Counts(self.context[inside], self.word[inside], self.n[inside], self.alone[inside])


def _parts(codes: np.ndarray, texts: np.ndarray, hashes: np.ndarray, shares: np.ndarray, frequent: np.ndarray,
           common: Common, counts: Counts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Counts]]:
    """The places of a group's words in parts that can be judged one at a time, which takes less memory.

    Contexts with different last words don't touch each other. Where very many
    words follow the same one, they are counted first and then divided by the
    word before that. Each part comes with its frequent last word, how often
    that occurs and what follows it, if it was divided so.
    """
    last, none = codes[1], np.zeros(0, U64)
    size = np.bincount(last, minlength=len(hashes))
    shared = np.isin(hashes, frequent)
    divided = np.flatnonzero((size > 0) & (shared | (size > PART_WORDS)))
    number = len(last) // PART_WORDS + 1
    part = (last % np.uint32(number)).astype(np.int32)
    whole = np.ones(len(hashes), bool)
    whole[divided] = False
    part[~whole[last]] = -1
    for i in range(number):
        where = np.flatnonzero(part == i)
        if len(where):
            yield where, none, none.astype(np.int64), Counts(none, none, none.astype(np.int64), none.astype(np.float64))
    for code in divided:
        where, often = np.flatnonzero(last == code), hashes[code:code + 1]
        if shared[code]:
            times, following = common.n[code:code + 1], counts.after(often[0])
        else:
            n = np.bincount(codes[0, where[texts[where] & 1 == 0]], minlength=len(hashes))
            times, kept = n.sum(keepdims=True), np.flatnonzero(n >= LEAST_RUNS)
            following = Counts(np.full(len(kept), often[0]), hashes[kept], n[kept], shares[kept])
        number = len(where) // PART_WORDS + 1
        part_of = codes[2, where] % number
        for i in range(number):
            if len(inside := where[part_of == i]):
                yield inside, often, times, following


def judge(hashes: np.ndarray, before: np.ndarray, times: np.ndarray, texts: int, frequent: np.ndarray,
          frequent_n: np.ndarray, total: int) -> np.ndarray:
    """Log10 probability of each of the first ``texts`` words after those before it.

    ``hashes`` has the words, then those 1 to ``WORDS`` places before them (0:
    none), ``before`` their probabilities without context and ``times`` how
    often each counts. Words after ``frequent`` ones, which come ``frequent_n``
    times, are counted from the rows behind the first ``texts``.

    A context in the tree leaves a part of each next word's probability to the
    shorter context; a next word known there gets its own share beside it.
    """
    logs = np.log10(before[:texts])
    where, context = np.arange(len(before)), np.zeros(len(before), U64)
    for depth in range(1, WORDS + 1):
        inside = hashes[depth][where] > 0
        where, context = where[inside], mix(context[inside] + hashes[depth][where[inside]] + U64(depth))
        if not len(where):
            break
        n, (first, own) = times[where], numbered(context)
        at, often = _find(frequent, hashes[1][where])
        if depth == 1:
            n = np.where(often & (where < texts), 0, n)
        size = np.bincount(own, n, len(first))
        if depth == 1 and len(frequent):
            size = np.where(often[first], frequent_n[at[first]], size)
        # Longer contexts are at most as frequent, so what is too rare here needs no further look.
        stays = size[own] >= LEAST_RUNS
        where, context, n, own = where[stays], context[stays], n[stays], own[stays]
        if not len(where):
            break
        one, pair = numbered(_pair(context, hashes[0][where]))
        n = np.bincount(pair, n, len(one))
        kept, parent, shorter = n >= LEAST_RUNS, own[one], before[where[one]]
        seen, kinds = np.bincount(parent, n * kept, len(size)), np.bincount(parent, kept, len(size))
        rest = (size - seen + DISCOUNT * kinds) / np.maximum(size, 1)
        share = np.where(kept, (n - DISCOUNT) / np.maximum(size[parent], 1), 0) + rest[parent] * shorter
        gain = np.bincount(parent, np.where(kept, n * np.log(np.where(kept, share, 1) / np.where(kept, shorter, 1)), 0), len(size))
        gain += (size - seen) * np.log(np.where(kinds > 0, rest, 1))
        tree = (kinds > 0) & (gain > 0.5 * math.log(max(total, 2)) * kinds)
        judged = tree[parent]
        change = np.where(judged, np.log10(np.where(judged, share / shorter, 1)), 0)[pair]
        real = where < texts
        logs[where[real]] += change[real]
        before[where] = np.where(judged & kept, share, shorter)[pair]
    return logs


def _added(table: pa.Table) -> pa.Table:
    """The texts of a slice with the sums from all groups."""
    texts = table["texts"].combine_chunks().flatten()
    doc_id, held_out, n_tokens, n_known, base = texts.flatten()
    total = np.zeros((3, len(texts)), np.int64)
    parts = table.filter(pc.is_valid(table["sums"]))
    for size, packed in zip(parts["size"].to_pylist(), parts["sums"], strict=True):
        text, *sums = _unpacked(packed, 4, size, np.int64)
        total[:, np.cumsum(text)] += sums
    return pa.table({"doc_id": doc_id, "held_out": held_out, "n_tokens": n_tokens, "n_known": n_known.to_numpy() + total[1],
                     "base": base.to_numpy() + total[2] * UNIT, "score": total[0] * UNIT})


def _learn_spelling(words: DataFrame) -> Spelling:
    letters = stored(words.where("spelling is not null and n > 0").select("spelling").mapInArrow(_count_letters, RUNS)
                     .groupBy("depth", "context", "following").agg(F.sum("n").alias("n")).where("depth = 0 or n > 1"))
    single, total = np.full(256, 0.5), 0
    for row in letters.where("depth = 0").collect():
        single[row.following] += row.n
        total += row.n
    single /= single.sum()
    frequent = (letters.where((F.col("depth") > 0) & (F.col("n") >= SPELLING_SHARE * total))
                .withColumn("shorter", F.expr("context & (shiftleft(1L, 8 * (depth - 1)) - 1)")))
    return Spelling(single, grow(frequent.toArrow(), np.arange(256, dtype=U64), single, max(total, 2)))


def _least_common(words: DataFrame) -> int:
    """The least count at which no more than ``COMMON_WORDS`` words are common."""
    counts = words.groupBy("n").agg(F.count("*").alias("words")).toArrow().sort_by([("n", "descending")])
    fits = np.cumsum(counts["words"].to_numpy()) <= COMMON_WORDS
    return int(counts["n"].to_numpy()[fits].min(initial=np.iinfo(np.int64).max))


def score_texts(documents: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under a suffix tree and under word frequencies.

    The models learn from the rows for which the SQL condition ``held_out`` is
    not true; all rows are scored.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``
    (with the end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word frequencies, half a count added to every word) and
    ``score`` (the tree). A null text counts as empty; repeated rows are
    scored each; other columns are ignored.

    Groups of words grow in number with the corpus, not in size. Only the
    most frequent words, bounded in number, go to all tasks; rarer ones are
    joined.
    """
    # A batch a little smaller than what is dealt at once isn't cut again.
    small_batches(documents.sparkSession, str(DEALT_BYTES * 9 // 10))
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
                            F.col(text_column).cast("string").alias("text"))
    learned = stored(docs.select("held_out", "text").mapInArrow(_count, "spelling string, n long")
                     .groupBy("spelling").agg(F.sum("n").alias("n")))
    totals = learned.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("kinds")).first()
    total, kinds = totals.n, totals.kinds
    alone = (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * F.col("spelled")) / max(total, 1)
    words = stored(learned.mapInArrow(_spelled(_learn_spelling(learned)), "word long, n long, spelled double")
                   .select("word", "n", F.greatest(alone, F.lit(LEAST_SHARE)).alias("alone")))
    frequently = (F.col("n") >= _least_common(learned)) | (F.col("word") == int(END))
    common = _common(words.where(frequently).toArrow())
    often = common.n[common.codes] > WHOLE_WORDS
    groups = Groups(max(LEAST_GROUPS, total // GROUP_WORDS), common.words[often],
                    (common.n[common.codes][often] // GROUP_WORDS + 1).astype(U64))
    shared = [(int(word.view(np.int64)), int(group)) for word, parts in zip(groups.frequent, groups.parts, strict=True)
              for group in np.unique(groups.part(np.full(int(parts), word), np.arange(int(parts), dtype=U64)))]
    shared = documents.sparkSession.createDataFrame(shared, "context long, shared int")
    # Dealt by word alone, the pairs can be added up and joined where they are.
    counted = (docs.select("held_out", "text").mapInArrow(_wanted(common, groups), WANTED).repartition("word")
               .groupBy("word", "context", "group").agg(F.sum("n").alias("n")).where(f"context = 0 or n >= {LEAST_RUNS}")
               .join(words.where(~frequently).withColumnRenamed("n", "n_word"), "word", "left").join(F.broadcast(shared), "context", "left")
               .select(F.coalesce("shared", "group").alias("group"), "context", "word", "n", "n_word", "alone"))
    judged = (docs.mapInArrow(_dealt(common, groups), DEALT).groupBy("group").cogroup(counted.groupBy("group"))
              .applyInArrow(_judged(common, groups.frequent, total),
                            f"slice long, {DEALT[DEALT.index('texts'):]}, size int, sums binary"))
    unit = math.log10(total + 0.5 * (kinds + 1))
    return (judged.groupBy("slice")
            .applyInArrow(_added, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * F.lit(unit)).alias("base_score"), "score"))
