"""Search for benchmark items in documents, also with other numbers, names or units.

Texts become templates: every number, capitalised word and unit of measure is
replaced by a placeholder of its type. Hashed windows of the templates are
joined. Where windows of an item meet a document, the values behind the
placeholders are compared: an item with new parameters mostly replaces the same
value by the same new one, and a copy keeps most values; texts that only share
a form do neither.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.llm.filters import perhaps_among
from tranchebook.session import checkpointed, stored

WINDOW = 8
#: Least number of plain words in a window; fewer would fit any text of that form.
PLAIN_WORDS = 4
#: Windows of items that are sent to every task at once.
BLOCK = 1_000_000
#: Units of measure and money in English, French, German and Spanish, singular and plural. French "an" and
#: "once" are left out: they are frequent words of the other languages.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "metre", "metres",
         "meter", "meters", "g", "mg", "kg", "gram", "grams", "ounce", "ounces", "pound", "pounds", "ton", "tons",
         "ml", "l", "litre", "litres", "liter", "liters", "gallon", "gallons", "s", "ms", "min", "h", "second",
         "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year",
         "years", "dollar", "dollars", "cent", "cents", "euro", "euros", "percent", "degree", "degrees",
         "pouce", "pouces", "pied", "pieds", "mètre", "mètres", "gramme", "grammes", "onces", "livre",
         "livres", "tonne", "tonnes", "seconde", "secondes", "heure", "heures", "jour", "jours",
         "semaine", "semaines", "mois", "ans", "année", "années", "centime", "centimes", "degré", "degrés",
         "zoll", "fuß", "meile", "meilen", "gramm", "unze", "unzen", "pfund", "tonnen", "gallone", "gallonen", "sekunde",
         "sekunden", "minuten", "stunde", "stunden", "tag", "tage", "tagen", "woche", "wochen", "monat", "monate",
         "monaten", "jahr", "jahre", "jahren", "prozent", "grad",
         "pulgada", "pulgadas", "pie", "pies", "yarda", "yardas", "milla", "millas", "metro", "metros", "gramo", "gramos",
         "onza", "onzas", "libra", "libras", "tonelada", "toneladas", "litro", "litros", "galón", "galones", "segundo",
         "segundos", "minuto", "minutos", "hora", "horas", "día", "días", "semana", "semanas", "mes", "meses", "año",
         "años", "dólar", "dólares", "centavo", "centavos", "céntimo", "céntimos", "grado", "grados")
#: The units by first letter, so that a word is compared with few of them.
_UNIT = "|".join(f"{first}(?:{'|'.join(unit[1:] for unit in units)})"
                 for first, units in groupby(sorted(set(UNITS)), key=lambda unit: unit[0]))
_APART = r"[^\p{L}\p{N}]+"


def template(text: Column) -> Column:
    """The text with numbers as 0, capitalised words as N and units as U.

    A unit is one only after a number: ``l`` and ``s`` are also words of their own, as in "l'eau".
    """
    text = F.regexp_replace(text, r"\p{N}+", "0")
    text = F.regexp_replace(text, r"(?<!\p{L})\p{Lu}\p{L}*", "N")
    return F.regexp_replace(text, rf"(?<=0[^\p{{L}}\p{{N}}]{{0,3}})(?:{_UNIT})(?!\p{{L}})", "U")


def _windows(words: str) -> Column:
    """Place and hash of the window at every word of a column of words.

    It takes a column's name: an expression would be computed again for each window.
    """
    last = F.size(words) - WINDOW
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        i.alias("place"), F.xxhash64(F.slice(words, i + 1, WINDOW)).alias("window"))))


def find_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``windows``
    (matching windows of the best occurrence) and ``same_values`` (false where
    numbers, names or units were exchanged). Any run of ``WINDOW`` template
    words, ``PLAIN_WORDS`` of them plain, is compared wherever it stands; shorter
    items are not searched. Null texts and ids match nothing; repeated rows count once.

    Only the items' windows are sent to the tasks, in blocks of bounded size, so
    neither documents nor their windows are shuffled to find a match.
    """
    docs = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).dropna()
    items = checkpointed(
        benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).dropna()
        .select("item_id", F.split("text", _APART).alias("item_words"), F.split(template(F.col("text")), _APART).alias("form"))
        .select("item_id", "item_words", "form", F.inline(_windows("form")))
        .withColumn("plain", F.size(F.filter(F.slice("form", F.col("place") + 1, WINDOW), lambda w: ~w.rlike("^[0NU]*$"))))
        .where(F.col("plain") >= PLAIN_WORDS)
        .select("item_id", F.col("place").alias("item_place"), "window",
                F.slice("item_words", F.col("place") + 1, WINDOW).alias("item_values"),
                F.slice("form", F.col("place") + 1, WINDOW).alias("form")).distinct())
    shown = (docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                         F.split(template(F.col("text")), _APART).alias("form"))
             .select("doc_id", "text_key", F.inline(_windows("form"))))
    hits = None
    blocks = items.count() // BLOCK + 1
    for block in range(blocks):
        part = items.select("window").distinct().where(F.pmod("window", F.lit(blocks)) == block)
        found = shown.join(F.broadcast(part), "window")
        hits = found if hits is None else hits.union(found)
    hits = checkpointed(hits)

    # Read from a file, the matches have a known size: where they are few, they are broadcast and no text is shuffled.
    matched = stored(hits.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("place", "window")).alias("found")))
    # Where they are many, only texts that may hold one are shuffled.
    values = (perhaps_among(docs.withColumn("text_key", F.xxhash64("text")), matched, "text_key")
              .join(matched, ["doc_id", "text_key"])
              .select("doc_id", F.split("text", _APART).alias("words"), "found")
              .select("doc_id", F.inline(F.transform("found", lambda f: F.struct(
                  f["place"].alias("place"), f["window"].alias("window"),
                  F.slice("words", f["place"] + 1, WINDOW).alias("values"))))))
    slots = F.filter(F.arrays_zip("form", "item_values", "values", F.sequence(F.lit(0), F.lit(WINDOW - 1)).alias("at")),
                     lambda s: s["form"].rlike("^[0NU]+$"))
    pairs = values.join(items, "window").select(
        "doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"), "place",
        F.transform(slots, lambda s: F.struct((F.col("item_place") + s["at"]).alias("at"), s["item_values"].alias("was"),
                                              s["values"].alias("now"))).alias("slots"))
    occurrence = ["doc_id", "item_id", "shift"]
    pairs = checkpointed(pairs.withColumn("verbatim", F.forall("slots", lambda s: s["was"] == s["now"])))
    windows = pairs.groupBy(occurrence).agg(
        F.count_distinct("place").alias("windows"),
        F.count_distinct(F.when(F.col("verbatim"), F.col("place"))).alias("verbatim"))
    # A value that an item has once can be replaced by any other; only repeated ones tell a mapping.
    agreed = (pairs.select(*occurrence, F.inline("slots")).distinct()
              .groupBy(*occurrence, "was", "now").agg(F.count("*").alias("n"))
              .groupBy(*occurrence, "was").agg(F.sum("n").alias("n"), F.max("n").alias("most"),
                                               F.sum(F.expr("if(was = now, n, 0)")).alias("kept"))
              .groupBy(occurrence).agg(F.sum("n").alias("slots"), F.sum("kept").alias("kept"),
                                       F.sum(F.expr("if(n > 1, n, 0)")).alias("repeated"),
                                       F.sum(F.expr("if(n > 1, most, 0)")).alias("agreeing")))
    return (windows.join(agreed, occurrence, "left")
            .where("slots is null or repeated = 0 or 2 * agreeing > repeated or 2 * kept >= slots or 2 * verbatim > windows")
            .groupBy("doc_id", "item_id")
            .agg(F.max("windows").alias("windows"), F.max(F.expr("verbatim = windows")).alias("same_values")))
