"""Near-duplicate vectors through an index of pivot permutations.

A bounded sample of vectors serves as reference points (pivots). Every vector
is described by its nearest pivots in order of nearness. An inverted list for
each pivot holds the vectors that have it among their nearest. Vectors are
compared if they share enough pivots, and every link is verified by its exact
cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.llm.graph import components
from tranchebook.session import checkpointed

NEAREST = 8
SHARED = 2
BLOCK = 1024
MOST_PIVOTS = 8192


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equal lengths as unit vectors."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, count: int, apart: float = 0.8) -> np.ndarray:
    """Up to ``count`` unit vectors, no two with a cosine above ``apart``.

    They come from the first rows by hash, so a large group of near copies
    gives one pivot, not many that would all describe the same place.
    """
    share = min(1.0, 3 * count / max(vectors.count(), 1))
    rows = [r.vector for r in vectors.where(F.abs(F.xxhash64("node")) <= min(int(share * 2 ** 63), 2 ** 63 - 1))
            .select("vector").limit(4 * MOST_PIVOTS).collect()]
    chosen = np.zeros((0, len(rows[0]) if rows else 1))
    for row in rows:
        row = np.array(row) / np.linalg.norm(row)
        if len(row) == chosen.shape[1] and (not len(chosen) or (chosen @ row).max() <= apart):
            chosen = np.vstack([chosen, row])
            if len(chosen) == count:
                break
    return chosen


def _describe(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = min(NEAREST, len(pivots))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                near = _matrix(rows.column(1)) @ pivots.T
                first = np.argpartition(-near, count - 1, axis=1)[:, :count]
                first = np.take_along_axis(first, np.argsort(-np.take_along_axis(near, first, 1), axis=1), 1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, first.size + 1, count, dtype=np.int32)),
                                                 pa.array(first.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "pivots"])
    return run


def _compare(least: float, shared: int):
    """Links within a list's pair of blocks: for each vector their number and the group it falls in."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        pivot, left_block, right_block = (k.as_py() for k in key)
        table = table.combine_chunks()
        block = table["block"].to_numpy()
        vectors = _matrix(table["vector"].chunk(0))
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        near = table["pivots"].chunk(0).flatten().to_numpy().reshape(len(node), -1)
        a, b = np.flatnonzero(block == left_block), np.flatnonzero(block == right_block)
        links, group = np.zeros(len(node), np.int64), np.arange(len(node))
        found_a, found_b = [], []
        for start in range(0, len(a), 64):  # so the pairs of a dense group take little memory
            rows = a[start:start + 64]
            x, y = np.nonzero(vectors[rows] @ vectors[b].T >= least)
            x, y = rows[x], b[y]
            if left_block == right_block:
                x, y = x[x < y], y[x < y]
            same = near[x][:, :, None] == near[y][:, None, :]
            both = same.any(axis=2)
            # A pair stands in the list of each shared pivot and counts in the first.
            first = np.where(both, near[x], np.iinfo(np.int32).max).min(axis=1, initial=np.iinfo(np.int32).max)
            counts = (both.sum(axis=1) >= min(shared, near.shape[1])) & (first == pivot)
            x, y = x[counts], y[counts]
            links += np.bincount(x, copies[y], len(node)).astype(np.int64)
            links += np.bincount(y, copies[x], len(node)).astype(np.int64)
            # Most of a group's pairs tell nothing new about who belongs together.
            new = group[x] != group[y]
            while new.any():
                x, y = x[new], y[new]
                low, high = np.minimum(group[x], group[y]), np.maximum(group[x], group[y])
                np.minimum.at(group, high, low)
                while (group != group[group]).any():
                    group = group[group]
                new = group[x] != group[y]
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "links": links[linked], "head": node[group[linked]]})
    return run


def linked_vectors(embeddings: DataFrame, least: float = 0.95, id_column: str = "vec_id",
                   vector_column: str = "embedding", pivots: int | None = None, shared: int = SHARED) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more and group them.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors it
    is linked with), ``component_id`` (the smallest id reachable over links, its
    own included) and ``kept`` (true for the vector with that id). Vectors
    that are null, zero or hold null or non-finite components link with
    nothing, and vectors only link with others of the same length. Repeated
    rows are vectors of their own. A null id counts as larger than any other.

    The number of pivots follows the square root of the rows, so lists and
    comparisons grow slowly; ``pivots`` sets it. Equal vectors are compared
    once. A long list is cut into blocks that are compared two by two, in
    tasks of bounded size, and a task returns a row for each vector, not for each link.
    """
    rows = checkpointed(embeddings.select(F.col(id_column).cast("long").alias("vec_id"),
                                          F.col(vector_column).cast("array<double>").alias("vector"))
                        .withColumn("row", F.monotonically_increasing_id()))
    usable = rows.where("""size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x)
        and abs(x) < double('infinity')) and exists(vector, x -> abs(x) > 1e-150)""")
    equal = usable.groupBy("vector").agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    classes = checkpointed(equal.withColumn("size", F.size("vector")))
    found = None
    for (size,) in classes.select("size").distinct().collect():
        own = classes.where(F.col("size") == size).drop("size").select("node", "vector", "copies")
        count = pivots or min(MOST_PIVOTS, max(16, 2 * math.isqrt(own.count())))
        described = checkpointed(own.mapInArrow(
            _describe(choose_pivots(own, count)), "node long, vector array<double>, copies long, pivots array<int>"))
        lists = described.select("*", F.explode("pivots").alias("pivot"))
        lengths = lists.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        placed = (lists.join(F.broadcast(lengths), "pivot")
                  .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        part = (placed.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
                .select("pivot", "one", "two", "node", "vector", "copies", "pivots", "block")
                .groupBy("pivot", "one", "two")
                .applyInArrow(_compare(least, shared), "node long, links long, head long"))
        found = part if found is None else found.union(part)
    if found is None:
        found = rows.select(F.col("row").alias("node"), F.lit(0).cast("long").alias("links"),
                            F.col("row").alias("head")).limit(0)
    found = checkpointed(found)
    groups = components(found.select("node", "head"))
    facts = (classes.select("node", "vector", "copies")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    joined = rows.join(facts, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", -F.col("row") - 1).alias("component"))
    least_id = joined.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (joined.join(least_id, "component")
            .select("vec_id", "n_links", "component_id",
                    F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")))
