"""Chat training texts from trees of replies.

Every message names the message it answers. Self-joins that double their
reach each time give every message its root and the sum of scores on its way
there; the leaves of a tree are ranked by that sum, and the messages between
the chosen leaves and their roots are gathered in the same doubling steps. So
a thread of a thousand turns takes ten joins.

A turn is written as ``### role: text``, a line feed, ``</turn>`` and a line
feed. Where a text holds ``### `` or ``</turn>`` itself, one backslash goes
before it (and before any backslashes already there), so a text never looks
like a mark and reads back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.session import checkpointed

END = "\n</turn>\n"
_CONTROL = re.compile(r"(?<!\\)(\\*)(?=### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")
_ROLE_CODES = {"\\": "\\\\", ":": "\\c", "\n": "\\n", "#": "\\h", "<": "\\l"}
_ROLE_CHARS = {v: k for k, v in _ROLE_CODES.items()}
SPANS = "array<struct<start: long, stop: long>>"
_MESSAGE = re.compile(r"### ([^:]*): (.*?)\n</turn>\n", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text) if "### " in text or "</turn>" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]], trained: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and the spans (in characters) of the trained role's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = "### " + "".join(_ROLE_CODES.get(c, c) for c in role) + ": "
        body = escape(text)
        if role == trained:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(re.sub(r"\\.", lambda m: _ROLE_CHARS[m[0]], m[1], flags=re.S), unescape(m[2]))
            for m in _MESSAGE.finditer(text)]


def _formatted(trained: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):  # one at a time: a thread may be long
                one = batch.slice(row, 1).to_pylist()[0]
                text, spans = format_turns([(t["role"], t["text"]) for t in one["turns"]], trained)
                yield pa.RecordBatch.from_arrays([
                    pa.array([one["root_id"]], pa.int64()), pa.array([one["leaf_id"]], pa.int64()),
                    pa.array([one["score"]], pa.float64()), pa.array([text]),
                    pa.array([[{"start": a, "stop": b} for a, b in spans]],
                             pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                    ["root_id", "leaf_id", "score", "text", "loss_spans"])
    return run


def format_branches(messages: DataFrame, branches: int | None = 1, trained: str = "assistant") -> DataFrame:
    """Write the best branches of every reply tree as conversations.

    ``messages`` has ``message_id`` (unique), ``parent_id`` (null for the first
    message), ``role``, ``text`` and ``score``. A message whose parent is
    missing begins a tree of its own; messages that answer each other in a
    circle have no beginning and are left out. Null roles and texts count as
    empty, null scores as zero.

    Returns one row per chosen branch: ``root_id``, ``leaf_id``, ``score`` (the
    sum along the branch), ``text`` and ``loss_spans``, the character spans of
    the texts of role ``trained``. ``branches`` leaves are chosen for each
    tree, by score, then by id; null takes all.
    """
    nodes = checkpointed(messages.select(
        F.col("message_id").cast("long").alias("node"), F.col("parent_id").cast("long").alias("up"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")).where("node is not null"))
    known = nodes.select(F.col("node").alias("up"), F.lit(True).alias("known"))
    state = checkpointed(nodes.join(known, "up", "left").select(
        "node", F.when(F.col("known"), F.col("up")).alias("up"), F.col("node").alias("root"), "score"))
    leaves = nodes.select("node").join(nodes.select(F.col("up").alias("node")), "node", "left_anti")
    jumps, waiting = [], state.where("up is not null").count()
    while waiting:
        jumps.append(state.where("up is not null").select("node", "up"))
        above = state.toDF("up", "next", "top", "more")
        state = checkpointed(state.join(above, "up", "left").select(
            "node", F.col("next").alias("up"), F.coalesce("top", "root").alias("root"),
            (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score")))
        before, waiting = waiting, state.where("up is not null").count()
        if waiting == before:  # only circles are left
            break
    ends = state.where("up is null").join(leaves, "node").select(F.col("node").alias("leaf"), "root", "score")
    if branches is not None:
        best = Window.partitionBy("root").orderBy(F.desc("score"), "leaf")
        ends = ends.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).drop("rank")
    ends = checkpointed(ends)
    on_way = ends.select("leaf", F.col("leaf").alias("node"), F.lit(0).cast("long").alias("back"))
    for k, jump in enumerate(jumps):
        on_way = checkpointed(on_way.union(
            on_way.join(jump, "node").select("leaf", "up", F.col("back") + F.lit(1 << k).cast("long"))))
    turns = (on_way.join(nodes, "node").groupBy("leaf")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("back")).alias("place"), "role", "text"))).alias("turns")))
    return (ends.join(turns, "leaf").select(F.col("root").alias("root_id"), F.col("leaf").alias("leaf_id"), "score",
                                            "turns")
            .mapInArrow(_formatted(trained), f"root_id long, leaf_id long, score double, text string, loss_spans {SPANS}"))


def _digests(texts: pa.Array, spans: pa.Array) -> pa.Array:
    found = []
    for text, marks in zip(texts, spans, strict=True):
        text, turns, loss, chars, count = text.as_py(), hashlib.sha256(), hashlib.sha256(), 0, 0
        for role, body in read_turns(text):
            turns.update(f"{role}\n{body}\n".encode())
            count += 1
        for mark in marks.as_py():
            body = unescape(text[mark["start"]:mark["stop"]])
            loss.update(body.encode())
            chars += len(body)
        found.append({"n_turns": count, "turns_sha256": turns.hexdigest(), "loss_chars": chars,
                      "loss_sha256": loss.hexdigest(), "formatted_chars": len(text)})
    return pa.array(found, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


DIGESTS = "n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long"


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given turn by turn, and describe what reads back from the texts.

    Each turn answers the one before it; equal turn numbers follow by role and
    text, a null one comes first. Returns one row per ``conv_id`` with the
    number of turns, digests of all turns and of the trained texts, and lengths.
    """
    turns = checkpointed(conversations.select("conv_id", "turn", "role", "text")
                         .withColumn("message_id", F.monotonically_increasing_id()))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "message_id")
    messages = turns.withColumn("parent_id", F.lag("message_id").over(order)).withColumn("score", F.lit(0.0))
    return (format_branches(messages).join(turns.select("conv_id", F.col("message_id").alias("root_id")), "root_id")
            .select("conv_id", F.arrow_udf(_digests, f"struct<{DIGESTS}>")("text", "loss_spans").alias("d"))
            .select("conv_id", "d.*"))
