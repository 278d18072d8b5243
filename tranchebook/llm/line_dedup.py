"""Removal of lines that repeat, exactly or with a few edits, across documents.

Near repeats are found by segments. Permitted edits grow with the line: a short
line may differ in single characters, a long one in whole words, so it is taken
as a sequence of words. A line is cut into one segment more than the permitted
number of edits. Edits can touch all segments but one, so a line within that
many edits holds one of the segments whole, at a place that differs by few
characters or words. Segments are indexed by line length, number and content;
every line looks up the substrings it could share with lines of its own length
and a little shorter.

Many variants of one line share such a segment. Lines that share one are
therefore not paired yet but cut again, into many short segments, of which
near lines share all that the edits leave. Lines that meet there are verified
by their edit distance, computed within a band as wide as the permitted edits.

Everything runs as DataFrame expressions. Whole lines travel only where they
share a segment with another line; elsewhere hashes stand for them.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.llm.filters import perhaps_among
from tranchebook.session import checkpointed

LEAST_CHARS = 20
#: Lines with so many words may differ in words, others in characters.
LONG_WORDS = 16
#: Long lines may differ in one of so many characters.
CHARS_AN_EDIT = 20
#: Short segments that lines within one edit share. More edits share fewer, as the ways to place them multiply.
SHARED_SEGMENTS = 15


def _remains(edits: int, segments: int) -> list[tuple[int, tuple[tuple[int, int, int], ...]]]:
    """What edits in ``edits`` of the segments can leave of a line.

    Each is the number of characters (or words) by which the other line is
    shorter, and the runs of segments left: their first, the one after their
    last, and the number of characters by which the edits before moved them.
    """
    found = set()
    for less, touched, moves in product(range(edits + 1), combinations(range(segments), edits),
                                        product(range(-edits, edits + 1), repeat=edits)):
        if sum(moves) != less or sum(map(abs, moves)) > edits:
            continue
        runs, begin, shift = [], 0, 0
        for end, move in zip((*touched, segments), (*moves, 0), strict=True):
            if end > begin:
                runs.append((begin, end, shift))
            begin, shift = end + 1, shift + move
        found.add((less, tuple(runs)))
    return sorted(found)


def _keys(lines: DataFrame, edits: int, segments: int) -> DataFrame:
    """Hashes of all that edits in ``edits`` of the segments would leave of each line.

    Own keys are made of the line's own segments. The others are made of the
    substrings that equal another line's segments if the edits moved them.
    Lines of ``LONG_WORDS`` words count as long and as short ones, so that a
    blank more or less doesn't part them from shorter lines.
    Returns ``line_key``, ``key`` and ``own``.
    """
    def start(segment: str) -> str:
        """Start (from 0) of a segment; the last ones take the odd characters or words."""
        return f"cast(size div {segments} * {segment} + greatest(0, size % {segments} - {segments} + {segment}) as int)"

    def words(i: int) -> str:
        """The words of a run. Searching for blanks is slow, so runs at an end of the line are cut on one side only."""
        head = f"if(after{i} = length, line, substring_index(line, ' ', after{i}))"
        return f"if(first{i} = 0 and after{i} > 0, {head}, substring_index({head}, ' ', first{i} - after{i}))"

    remains = _remains(edits, segments)
    most = range(max(len(runs) for _, runs in remains))
    rows = []
    for less, runs in remains:
        name = " ".join(f"{a}-{b}" for a, b, _ in runs)
        own = less == 0 and not any(shift for *_, shift in runs)
        # Fewer runs are filled up with empty ones.
        places = [x for run in (*runs, *[(0, 0, 0)] * (len(most) - len(runs))) for x in run]
        rows.append(f"struct({less}, '{name}', {str(own).lower()}, {', '.join(map(str, places))})")
    columns = [f"{x}{i}" for i in most for x in ("first", "after", "shift")]
    # One row for each remainder keeps the expression below short enough to be compiled.
    cut = (lines.selectExpr("line_key", "line", "octet_length(line) - octet_length(replace(line, ' ', '')) + 1 as n_words")
           .selectExpr("line_key", "line", "n_words", f"""explode(if(n_words < {LONG_WORDS}, array(false),
                if(n_words > {LONG_WORDS}, array(true), array(false, true)))) as long""")
           .selectExpr("line_key", "line", "long", "if(long, n_words, length(line)) as length",
                       f"inline(array({', '.join(rows)})) as (less, name, own, {', '.join(columns)})")
           .withColumn("size", F.col("length") - F.col("less"))
           .selectExpr("line_key", "line", "long", "length", "name", "own", "size",
                       *[f"{start(f'{x}{i}')} + shift{i} as {x}{i}" for i in most for x in ("first", "after")]))
    inside = " and ".join(f"first{i} >= 0 and after{i} <= length" for i in most)
    characters = ", ".join(f"substring(line, first{i} + 1, after{i} - first{i})" for i in most)
    return cut.where(inside).selectExpr(
        "line_key", f"if(long, xxhash64(size, name, {', '.join(map(words, most))}), xxhash64(size, name, {characters})) as key", "own")


def _meeting(lines: DataFrame, edits: int) -> tuple[DataFrame, DataFrame]:
    """The keys under which near lines meet, and the texts of the lines that have such keys."""
    coarse = _keys(lines, edits, edits + 1)
    shared = checkpointed(coarse.groupBy("key")
                          .agg(F.min("line_key").alias("low"), F.max("line_key").alias("high"), F.max("own").alias("own"))
                          .where("low <> high and own").select("key"))
    sharing = checkpointed(perhaps_among(coarse.select("line_key", "key"), shared, "key").distinct()
                           .join(shared, "key", "left_semi").select("line_key").distinct())
    texts = checkpointed(perhaps_among(lines, sharing, "line_key").dropDuplicates(["line_key"])
                         .join(sharing, "line_key", "left_semi").select("line_key", "line"))

    return checkpointed(_keys(texts, edits, edits + max(SHARED_SEGMENTS // edits ** 2, 1) if edits else 1).distinct()), texts


def _near(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """The pairs ``a`` and ``b`` of which the edit distance is permitted."""
    return (pairs.distinct().join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
            .where(f"""levenshtein(line_a, line_b, if(least(size(split(line_a, ' ')), size(split(line_b, ' '))) >= {LONG_WORDS},
                greatest({edits}, least(length(line_a), length(line_b)) div {CHARS_AN_EDIT}), {edits})) >= 0""").select("a", "b"))


def near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs of different lines within ``edits`` edits of each other.

    Edits insert, delete or replace a character. If both lines have at least
    ``LONG_WORDS`` words, an edit may concern a whole word, as long as at most
    one in ``CHARS_AN_EDIT`` characters of the shorter line changes. All such
    pairs are found, and some that change no more characters but in more words.

    ``lines`` has ``line_key``, a hash of the line, and ``line``; repeated rows
    count once. Returns ``a`` and ``b``, the keys of both lines, a < b.
    """
    fine, texts = _meeting(lines, edits)
    met = (fine.where("own").select("key", F.col("line_key").alias("a"))
           .join(fine.select("key", F.col("line_key").alias("b")), "key").where("a <> b")
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    return _near(met, texts, edits)


def later_lines(lines: DataFrame, firsts: DataFrame, edits: int) -> DataFrame:
    """The ``line_key`` of every line with an earlier one within ``edits`` edits (see ``near_lines``).

    ``firsts`` has the place ``first`` of each line. Many variants of a line meet
    under one key. Each is compared with the first of them, and only lines that
    aren't near that one with all earlier lines.
    """
    fine, texts = _meeting(lines, edits)
    placed = checkpointed(fine.join(firsts.select("line_key", "first"), "line_key"))

    def later(pairs: DataFrame) -> DataFrame:
        ordered = pairs.where("x <> y").selectExpr("if(first_x < first_y, x, y) as a", "if(first_x < first_y, y, x) as b")
        return _near(ordered, texts, edits).select(F.col("b").alias("line_key")).distinct()

    leaders = placed.where("own").groupBy("key").agg(F.min_by("line_key", "first").alias("x"), F.min("first").alias("first_x"))
    gone = checkpointed(later(leaders.join(placed.selectExpr("key", "line_key as y", "first as first_y"), "key")))
    left = placed.join(gone, "line_key", "left_anti").selectExpr("key", "line_key as y", "first as first_y", "own as own_y")
    others = (left.join(placed.selectExpr("key", "line_key as x", "first as first_x", "own as own_x"), "key")
              .where("first_x < first_y and (own_x or own_y)"))
    return gone.union(later(others))


def repeated_lines(documents: DataFrame, edits: int = 1, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Places of the lines that an earlier line repeats.

    ``documents`` has ``document_key``, ``doc_id`` and ``text``. Lines are
    ordered by document id, then by their place. Returns ``document_key`` and
    ``places``, the numbers (from 0) of the lines to remove.
    """
    line = F.trim("line")
    lines = (documents.select("document_key", "doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .select("document_key", "doc_id", "place", line.alias("line"), F.xxhash64(line).alias("line_key"))
             .where(F.length("line") >= least_chars))
    order = F.struct("doc_id", "document_key", "place")
    firsts = checkpointed(lines.groupBy("line_key").agg(F.min(order).alias("first"), F.count("*").alias("n")))
    # Of two near lines the one that begins later goes, everywhere.
    later = later_lines(lines.select("line_key", "line"), firsts, edits).withColumn("near", F.lit(True))
    judged = checkpointed(firsts.join(later, "line_key", "left").where("n > 1 or near")
                          .select("line_key", F.when(F.col("near").isNull(), F.col("first")).alias("kept")))
    return (perhaps_among(lines.select("line_key", "document_key", "place", order.alias("here")), judged, "line_key")
            .join(judged, "line_key")
            .where("kept is null or here <> kept").groupBy("document_key")
            .agg(F.collect_set("place").alias("places")))


def remove_repeated_lines(documents: DataFrame, edits: int = 1, least_chars: int = LEAST_CHARS,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without lines that an earlier line already has.

    A line goes if an earlier one, by document id and place, equals it or is
    within ``edits`` edits, blanks at its ends aside: inserted, deleted or
    changed characters of short lines and words of long ones (``near_lines``). Lines under ``least_chars`` characters stay: headings and
    single words repeat by nature.

    Returns all rows and columns with the shortened text, and ``lines_removed``.
    A null or empty text stays as it is. A null id comes before all others.
    Rows that repeat both id and text count as one document and stay alike.
    """
    names = [c for c in documents.columns if c != "lines_removed"]
    docs = documents.select(F.struct(*names).alias("row"), F.xxhash64(id_column, text_column).alias("document_key"))
    text = F.col("row")[text_column]
    gone = repeated_lines(docs.select("document_key", F.col("row")[id_column].alias("doc_id"), text.alias("text")),
                          edits, least_chars)
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(F.col("places"), i)), "\n")
    return (docs.join(gone, "document_key", "left")
            .select(*[(F.when(F.col("places").isNull(), text).otherwise(kept) if c == text_column
                       else F.col("row")[c]).alias(c) for c in names],
                    F.coalesce(F.size("places"), F.lit(0)).alias("lines_removed")))
