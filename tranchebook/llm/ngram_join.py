"""Join of documents whose sets of word n-grams are similar (Jaccard).

Two documents with a and b distinct shingles and a Jaccard similarity of t
or more differ in at most ``(a + b) * (1 - t) / (1 + t)`` shingles. The
shingles of a document are dealt by hash over one segment more than that, and
each segment keeps the XOR of its shingles' hashes. A differing shingle
changes one segment, so the number of unequal segments never exceeds the
number of differing shingles, and similar documents must agree in a segment
(pigeonhole). Documents are compared only within their size band, where all
use the same number of segments.

Agreeing documents are then checked with a parity sketch (each shingle flips
one of 1,024 bits; the Hamming distance is a lower bound of the difference)
and finally with their whole shingle sets, so a reported link is exact.

Of a long document, ``SEGMENTS`` segments are joined; a short one is dealt
several times until it has as many. Segments with a single shingle are left
out but for the shortest documents: one common phrase would fill them alike
in documents that have nothing else in common. At the threshold more than a
quarter of the segments agree in two or more shingles, so a pair exactly on
it is missed with a chance below one in a million, and a closer pair far more
rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.llm.graph import components
from tranchebook.llm.words import U64, mix, shingle_hashes, slices, small_batches, word_hashes
from tranchebook.session import checkpointed

SEGMENTS = 48
SKETCH_BITS = 1024
#: Text whose shingles a task holds at once.
SLICE_BYTES = 1 << 20
_SEEDS = mix(np.arange(1, 1 << 12, dtype=U64))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingle hashes of one document, ascending."""
    found = np.sort(shingle_hashes(words, size))
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def segment_keys(shingles: np.ndarray, percent: int, segments: int = SEGMENTS) -> np.ndarray:
    """Join keys of a shingle set: one per used segment of each size band it belongs to."""
    n = len(shingles)
    if not n:
        return shingles
    band = (n - 1).bit_length()
    bands = [band, band + 1] if n * 100 > percent << band else [band]
    keys = []
    for band in bands:
        parts = (2 << band) * (100 - percent) // (100 + percent) + 1
        if parts == 1:
            continue
        deals = -(-segments // parts)
        seeds = _SEEDS[64 * band:64 * band + deals]
        dealt = mix(shingles[None, :] ^ seeds[:, None])
        at = (dealt % U64(parts)).astype(np.int64)
        if deals == 1:
            used = at[0] < segments
            at, dealt = at[0][used], dealt[0][used]
        else:
            at, dealt = (at + parts * np.arange(deals)[:, None]).ravel(), dealt.ravel()
        if not len(at):
            continue
        order = np.argsort(at, kind="stable")
        at = at[order]
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        key = mix(np.bitwise_xor.reduceat(dealt[order], first) + _SEEDS[at[first]] + U64(band))
        keys.append(key[np.diff(first, append=len(at)) > 1] if parts > 4 else key)
    return np.concatenate(keys) if keys else shingles[:0]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles that fall on each of the sketch's bits."""
    odd = np.bincount((shingles >> U64(54)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64), kind))


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for rows in slices(batch, "text", SLICE_BYTES):
        hashes, counts = word_hashes(rows.column(1))
        ends = np.cumsum(counts)
        yield rows, [shingle_set(hashes[e - c:e], size) for e, c in zip(ends, counts, strict=True)]


def _describe(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in _sets(batch, size):
                spread = [mix(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=U64) for s in spread], U64).view(np.int64)),
                    pa.array(np.array([np.bitwise_xor.reduce(mix(s)) for s in spread], U64).view(np.int64)),
                    _lists([parity_sketch(s) for s in sets], pa.int64()),
                    _lists([segment_keys(s, percent) for s in sets], pa.int64()),
                ], ["doc_id", "n_shingles", "set_sum", "set_xor", "sketch", "segment_keys"])
    return run


def _whole_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in _sets(batch, size):
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"])
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                one, two = (np.frombuffer(v.as_buffer(), dtype=U64) for v in (x, y))
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _close(percent: int) -> Column:
    """Whether sizes and parity sketches of the rows x and y allow the similarity."""
    apart = " + ".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(SKETCH_BITS // 64))
    return F.expr(f"""least(x.n_shingles, y.n_shingles) * 100 >= greatest(x.n_shingles, y.n_shingles) * {percent}
        and ({apart}) * {100 + percent} <= (x.n_shingles + y.n_shingles) * {100 - percent}""")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate pairs (a, b) whose shingle sets are similar enough."""
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(_confirm(percent), "a long, b long").distinct())


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that share ``percent`` or more of their ``size``-word shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct
    shingles; a text with fewer words is one shingle) and ``component_id``,
    the smallest id reachable over links, the document's own included.

    Null, empty and blank texts have no shingles and link with nothing. Rows
    that repeat an id count as one document. Rows without an id are returned
    with a null component and link with nothing. Other columns are ignored.

    Documents with equal shingle sets are first reduced to one. Candidates
    are then compared with the first document of each agreeing segment, which
    joins large groups of near copies at a linear cost; only candidates still
    in different groups after that are compared pair by pair.
    """
    small_batches(documents.sparkSession)
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text"))
    described = checkpointed(docs.mapInArrow(
        _describe(size, percent),
        "doc_id long, n_shingles long, set_sum long, set_xor long, sketch array<long>, segment_keys array<long>"))
    filled = described.where("doc_id is not null and n_shingles > 0")
    equal = ["n_shingles", "set_sum", "set_xor"]
    classes = filled.groupBy(*equal).agg(F.min("doc_id").alias("first_id"))
    # A row stands for its set if it has the set's smallest id.
    heads = filled.join(classes, equal).where("doc_id = first_id").dropDuplicates(["doc_id", *equal])

    members = heads.select("doc_id", F.explode("segment_keys").alias("segment"))
    same = "over (partition by segment)"
    shared = checkpointed(
        members.selectExpr("segment", "doc_id", f"min(doc_id) {same} as low", f"max(doc_id) {same} as high")
        .where("low < high").select("segment", "doc_id", "low"))
    members = shared.select("doc_id").distinct()
    facts = checkpointed(heads.select("doc_id", "n_shingles", "sketch").join(members, "doc_id", "left_semi"))
    sets = checkpointed(docs.join(members, "doc_id", "left_semi")
                        .mapInArrow(_whole_sets(size), "doc_id long, shingles binary"))

    stars = shared.where("doc_id > low").select(F.col("low").alias("a"), F.col("doc_id").alias("b")).distinct()
    near = (stars.join(facts.alias("x"), F.expr("a = x.doc_id")).join(facts.alias("y"), F.expr("b = y.doc_id"))
            .where(_close(percent)).select("a", "b").distinct())
    links = checkpointed(_verified(near, sets, percent))

    groups = components(links)
    open_ = (shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("segment", "doc_id", F.coalesce("component", "doc_id").alias("component"))
             .selectExpr("*", f"min(component) {same} as least", f"max(component) {same} as most")
             .where("least < most").join(facts, "doc_id")
             .select("segment", "doc_id", "component", "n_shingles", "sketch"))
    open_ = checkpointed(open_)
    rest = (open_.alias("x").join(open_.alias("y"), F.expr("x.segment = y.segment and x.component < y.component")
                                  & _close(percent))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
            .distinct())
    more = _verified(rest, sets, percent)
    groups = components(groups.where("node <> component").toDF("a", "b").union(more))

    known = (classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select(*equal, F.coalesce("component", "first_id").alias("component")))
    return (described.select("doc_id", *equal).join(known, equal, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))
