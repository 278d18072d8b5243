"""Language identification by compression.

For every language a sample of labelled text becomes a zstandard raw-content
dictionary. A text is compressed once with each dictionary and belongs to the
language whose dictionary leaves the fewest bytes. Texts are cut into blocks,
each compressed on its own, so that a long text doesn't teach the compressor
its own language and hide the difference. Where the two best languages are
too close, the text is rejected.
"""

from __future__ import annotations

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.llm.words import small_batches

BLOCK_CHARS = 4096
LEVEL = 3
#: Exponent that turns ratios of compressed sizes into shares between 0 and 1.
SHARPNESS = 24
_NOT_LETTERS = regex.compile(r"\P{L}+")
RESULT = "struct<lang_pred: string, score: double, accepted: boolean>"


def letters(text: str | None) -> str:
    """The text in lower case with everything but letters turned into single spaces."""
    return _NOT_LETTERS.sub(" ", (text or "").lower()).strip()


def learn_profiles(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   lang_column: str = "lang", documents_per_language: int = 600,
                   chars_per_document: int = 400) -> dict[str, bytes]:
    """Dictionary content of every language found in ``labelled``.

    At most ``documents_per_language`` documents are used for a language, the
    ones whose hashed id comes first, with a piece of ``chars_per_document``
    characters of each; repeated pieces count once. Rows without text,
    language or id teach nothing.
    """
    small_batches(labelled.sparkSession)
    docs = labelled.select(F.col(id_column).alias("i"), F.col(text_column).alias("t"), F.col(lang_column).alias("l"))
    taught = docs.where("i is not null and l is not null and t is not null").select("i", "l")
    # The first ids by hash are among those below a limit that lets four times as many pass,
    # so a task ranks few rows however many a language has. There is one limit for each language.
    limits = taught.groupBy("l").agg((F.lit(4.0 * documents_per_language) / F.count("*")).alias("share"))
    first = Window.partitionBy("l").orderBy(F.xxhash64("i"), "i")
    chosen = (taught.join(F.broadcast(limits), "l").where((F.xxhash64("i") / 2.0 ** 63 + 1) / 2 <= F.col("share")).select("i", "l")
              .withColumn("n", F.row_number().over(first)).where(F.col("n") <= documents_per_language).select("i", "l"))
    # The chosen ids are few by construction: a fixed number for each language.
    pieces = (docs.join(F.broadcast(chosen), ["i", "l"])
              .select("l", F.substring("t", 1, chars_per_document).alias("t")).distinct().collect())
    profiles: dict[str, list[str]] = {}
    for row in sorted(pieces):
        if words := letters(row.t):
            profiles.setdefault(row.l, []).append(words)
    return {lang: " ".join(texts).encode() for lang, texts in sorted(profiles.items())}


class Classifier:
    """Compressors of all languages, made once for each Python worker."""

    def __init__(self, profiles: dict[str, bytes], least_margin: float) -> None:
        self.profiles = profiles
        self.least_margin = least_margin
        self.compressors: list[tuple[str, zstandard.ZstdCompressor]] = []

    def __getstate__(self) -> tuple:
        return self.profiles, self.least_margin

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def _open(self) -> None:
        for lang, content in self.profiles.items():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self.compressors.append((lang, zstandard.ZstdCompressor(
                level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)))

    def __call__(self, text: str | None) -> dict:
        if not self.compressors:
            self._open()
        text = letters(text)
        if not text or not self.compressors:
            return {"lang_pred": "und", "score": 0.0, "accepted": False}
        blocks = [text[i:i + BLOCK_CHARS].encode() for i in range(0, len(text), BLOCK_CHARS)]
        # A frame has a few bytes of its own in any language.
        sizes = sorted((sum(len(c.compress(b)) - 5 for b in blocks), lang) for lang, c in self.compressors)
        best = sizes[0][0]
        score = 1 / sum((best / size) ** SHARPNESS for size, _ in sizes)
        margin = 1 - best / sizes[1][0] if len(sizes) > 1 else 1.0
        return {"lang_pred": sizes[0][1], "score": score, "accepted": margin >= self.least_margin}


def language(text: Column, profiles: dict[str, bytes], least_margin: float = 0.002) -> Column:
    """The language of a text, as a struct.

    ``lang_pred`` is the language of the smallest encoding (the first by name
    on a tie), ``score`` its share against the others, 0 to 1. ``accepted`` is
    false where the second-best encoding is less than ``least_margin`` larger.
    A text that is null or has no letter is ``und`` with score 0, rejected.
    """
    classify = Classifier(profiles, least_margin)

    def run(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])
        return pa.array([classify(t.as_py()) for t in texts], kind)

    return F.arrow_udf(run, RESULT)(text.cast("string"))
