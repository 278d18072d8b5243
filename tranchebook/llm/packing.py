"""Best-fit packing of documents into training sequences of several lengths.

Documents are placed from the longest to the shortest, each into the open
sequence that it fills best. Where none has room, a new sequence is opened.
Its length is chosen for all of them together, by the cost that the whole
packing comes to. At the end every sequence shrinks to the cheapest permitted
length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.llm.words import slices, text_buffer, word_starts

#: Length at which attention costs as much as all other layers: six times a model width of 2,048.
EVEN_LENGTH = 12_288
#: Cost of a training step over each permitted length: a linear part, and attention, which grows with the square.
COSTS = {n: n + n * n / EVEN_LENGTH for n in (1024, 2048, 4096, 8192)}
WINDOW = 200_000
PACKED = "sequence_length long, used long, pieces array<struct<doc_id: long, start: long, length: long>>"


def pack(lengths: Sequence[int], costs: Mapping[int, float]) -> list[tuple[int, list[int]]]:
    """Place items into bins: the length of each bin and the numbers of its items.

    ``costs`` has the cost of every permitted length; no item is longer than
    the greatest. What a bin will hold depends on all items that follow, so
    the permitted lengths are judged together: the items are packed once for
    each least length to open, and the packing with the least cost is kept.
    """
    packings = [_fill(lengths, sorted(costs), least, costs) for least in sorted(costs)]
    return min(packings, key=lambda bins: sum(costs[size] for size, _ in bins))


def _fill(lengths: Sequence[int], permitted: list[int], least: int, costs: Mapping[int, float]) -> list[tuple[int, list[int]]]:
    """Best-fit packing that opens bins of ``least`` or, for longer items, of the shortest length that holds them.

    Items of equal length are placed in their order.
    """
    order = np.argsort(-np.asarray(lengths, dtype=np.int64), kind="stable").tolist()
    bins: list[list[int]] = []
    room: dict[int, list[int]] = {}
    some = 0  # bit r is set if a bin has room for exactly r
    for item in order:
        length = int(lengths[item])
        fits = some >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            place = room[free].pop()
            if not room[free]:
                some ^= 1 << free
            bins[place].append(item)
        else:
            place, free = len(bins), next(c for c in permitted if c >= max(length, least))
            bins.append([item])
        free -= length
        room.setdefault(free, []).append(place)
        some |= 1 << free
    used = [sum(int(lengths[i]) for i in items) for items in bins]
    return [(min((c for c in permitted if c >= n), key=lambda c: (costs[c], c)), items)
            for n, items in zip(used, bins, strict=True)]


def _sequences(costs: dict[int, float], window: int):
    most = max(costs)

    def packed(ids: list, lengths: list[int]) -> pa.RecordBatch:
        pieces = [(doc, start, min(most, n - start)) for doc, n in zip(ids, lengths, strict=True)
                  for start in range(0, n, most)]
        bins = pack([p[2] for p in pieces], costs)
        piece = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])
        return pa.RecordBatch.from_arrays([
            pa.array([size for size, _ in bins], pa.int64()),
            pa.array([sum(pieces[i][2] for i in items) for _, items in bins], pa.int64()),
            pa.array([[dict(zip(("doc_id", "start", "length"), pieces[i], strict=True)) for i in items]
                      for _, items in bins], pa.list_(piece))], ["sequence_length", "used", "pieces"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        lengths: list[int] = []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            lengths += batch.column(1).to_pylist()
            while len(ids) >= window:
                yield packed(ids[:window], lengths[:window])
                ids, lengths = ids[window:], lengths[window:]
        if ids:
            yield packed(ids, lengths)
    return run


def pack_documents(documents: DataFrame, length: Column, id_column: str = "doc_id",
                   costs: Mapping[int, float] | None = None, window: int = WINDOW) -> DataFrame:
    """Pack documents of the given lengths into sequences.

    ``costs`` maps each permitted sequence length to its cost; by default
    ``COSTS``, where long sequences cost more a token. A document longer than the greatest permitted
    length is cut into pieces of that length and a rest.

    Returns one row per sequence: ``sequence_id``, ``sequence_length``,
    ``used`` and ``pieces``, a list of ``doc_id``, ``start`` and ``length``.
    Every row with a length above zero is packed whole and once, repeated rows
    each on their own; rows with a null or smaller length are left out. An id
    may be null.

    Every partition packs its own rows, ``window`` at a time, so nothing is
    shuffled and no task holds more than that; each window leaves at most a
    few sequences part-filled.
    """
    costs = dict(costs or COSTS)
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), length.cast("long").alias("n"))
    return (rows.where("n > 0").mapInArrow(_sequences(costs, window), PACKED)
            .select(F.monotonically_increasing_id().alias("sequence_id"), "*"))


def word_count(text: Column) -> Column:
    """Number of words of a text and one for its end, the length of a document in a sequence."""
    def run(texts: pa.Array) -> pa.Array:
        counts = []
        for rows in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            raw, offsets = text_buffer(rows.column(0))
            counts.append(np.diff(np.searchsorted(word_starts(raw, offsets), offsets)) + 1)
        return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())

    return F.arrow_udf(run, "long")(text.cast("string"))
