"""Benchmark leaks by template: questions are found with other numbers, names and units too.

A text becomes a template in which numbers, units after numbers and
capitalised words are typed placeholders. Windows of templates are joined by
hash, and the values that fill the placeholders must correspond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclim.session import checkpoint_dir

#: Words that name a unit when they follow a number.
UNITS = (
    "mm", "cm", "m", "km", "g", "kg", "mg", "t", "l", "ml", "s", "ms", "min", "h", "w", "kw", "kwh", "v", "a", "c", "f", "k", "eur", "usd",
    "percent", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "ounce", "ounces", "pound", "pounds", "gallon", "gallons",
    "metre", "metres", "meter", "meters", "kilometre", "kilometres", "kilometer", "kilometers", "gram", "grams", "kilogram", "kilograms",
    "litre", "litres", "liter", "liters", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month",
    "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent", "cents", "degree", "degrees",
)
NAME, NUMBER, UNIT = "@", "#", "%"


def plain_words(text: Column) -> Column:
    """Letters and digits of a text, words separated by single spaces; decimal and thousands marks inside numbers go."""
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=[0-9])[.,](?=[0-9])", "")
    return F.trim(F.regexp_replace(joined, r"[^\p{L}\p{N}]+", " "))


def template(words: Column, names: bool = True) -> Column:
    """``plain_words`` in lower case with a placeholder for each number, unit and, with ``names``, capitalised word; no word is added or lost."""
    named = F.regexp_replace(words, r"(?<![^ ])\p{Lu}[^ ]*", NAME) if names else words
    counted = F.regexp_replace(named, r"(?<![^ ])\p{N}[^ ]*", NUMBER)
    return F.lower(F.regexp_replace(counted, rf"(?<=# )(?i:{'|'.join(UNITS)})(?![^ ])", UNIT))


def window_hashes(tokens: Column, width: int) -> Column:
    """Hash of the ``width`` tokens from each position on; none for a text that is shorter."""
    positions = F.sequence(F.lit(0), F.size(tokens) - width)
    hashed = F.transform(positions, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)]))
    return F.when(F.size(tokens) >= width, hashed)


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """One row ``item_at, hash`` for each window of each item's templates, with and without ``names``, and their number ``n``.

    Windows of placeholders only are left out: all lists of names or numbers share them.
    """
    def worded(tokens: Column, at: Column) -> Column:
        return F.exists(F.slice(tokens, at + 1, width), lambda token: ~token.isin(NAME, NUMBER, UNIT))

    forms = None
    for names in (True, False):
        tokens = items.select("item", F.lit(names).alias("names"), F.split(template(plain_words(F.col("item_text")), names), " ").alias("tokens"))
        hashes = F.transform(window_hashes(F.col("tokens"), width), lambda h, at: F.struct(at.alias("item_at"), h.alias("hash")))
        held = tokens.select("item", "names", F.filter(hashes, lambda w: worded(F.col("tokens"), w["item_at"])).alias("windows"))
        forms = held if forms is None else forms.unionByName(held)
    return forms.select("item", "names", F.size("windows").alias("n"), F.inline("windows"))


def text_windows(texts: DataFrame, width: int) -> DataFrame:
    """One row ``doc_at, hash`` for each window of each text's templates; windows without names are the same in both."""
    words = texts.select("doc", plain_words(F.col("doc_text")).alias("words"))
    tokens = words.select("doc", *[F.split(template(F.col("words"), names), " ").alias(column) for names, column in ((True, "named"), (False, "plain"))])
    hashes = tokens.select("doc", F.arrays_zip(*[window_hashes(F.col(column), width).alias(column) for column in ("named", "plain")]).alias("hashes"))
    # The outer form keeps Spark from testing the size of the array, and so from making it, a second time.
    each = hashes.select("doc", F.posexplode_outer("hashes").alias("doc_at", "both")).where("both is not null")
    both = F.when(F.col("both.named") == F.col("both.plain"), F.array("both.named")).otherwise(F.array("both.named", "both.plain"))
    return each.select("doc", "doc_at", F.explode(both).alias("hash"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, min_share: float = 0.8, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values.

    Returns one row for each document and item: ``id_column, item_column``,
    ``share`` of the item's windows of ``width`` template words found together in
    the document, ``agreement`` of its names and units, and ``verbatim``,
    whether all of these are as in the item. Both shares are ``min_share`` or more.

    Windows count together within a stretch of twice the item's length.
    Agreement is the number of an item's distinct names and units over the number of
    distinct pairs of one in the item and one in the document: 1 if each
    is replaced by one other throughout. It is taken for each alignment of
    item and document, and one that agrees is enough. Each number stands for itself, since two
    that are equal in a question needn't be equal in its copy.

    Capitalised words count as names, whose values may differ, and also as plain
    words in any letter case; an item that either reading finds is reported.

    Items of fewer than ``width`` words are too short to be told from ordinary
    text and never match; nor does a null text or id. Rows that repeat an id
    count as one document or item. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc"), F.col(text_column).alias("doc_text"))
    items = benchmark.where(F.col(item_column).isNotNull()).groupBy(F.col(item_column).alias("item")).agg(F.max(item_text_column).alias("item_text"))
    hits = text_windows(texts, width).join(item_windows(items, width), "hash")
    # A passage lies whole in one of the stretches that start at every multiple of the item's length.
    length = F.col("n") + width
    stretch = F.floor(F.col("doc_at") / length)
    stretches = hits.select("doc", "item", "names", "n", F.explode(F.array(stretch - 1, stretch)).alias("stretch"), F.struct("item_at", "doc_at").alias("hit"))
    near = stretches.groupBy("doc", "item", "names", "n", "stretch").agg(F.collect_set("hit").alias("hits")).withColumn(
        "share", F.size(F.array_distinct(F.transform("hits", lambda h: h["item_at"]))) / F.col("n")
    ).where(F.col("share") >= min_share)
    return _checked(alignments(near).checkpoint(), texts, items, width, min_share).select(
        F.col("doc").alias(id_column), F.col("item").alias(item_column), "share", "agreement", "verbatim"
    )


def alignments(near: DataFrame) -> DataFrame:
    """One row for each offset between item and document, with the hit of each item window that lies nearest to it.

    Parallel phrases match each other's places too. At the offset of a copy,
    each window keeps its own place; words inserted before it only move it.
    """
    offsets = F.array_distinct(F.transform("hits", lambda h: h["doc_at"] - h["item_at"]))
    each = near.select("doc", "item", "names", "share", "hits", F.explode(offsets).alias("offset"))
    ranked = each.select("doc", "item", "names", "share", F.sort_array(F.transform("hits", lambda h: F.struct(
        h["item_at"].alias("item_at"), F.abs(h["doc_at"] - h["item_at"] - F.col("offset")).alias("off"), h["doc_at"].alias("doc_at")))).alias("hits"))
    first = F.filter("hits", lambda h, i: (i == 0) | (F.get("hits", i - 1)["item_at"] != h["item_at"]))
    return ranked.select("doc", "item", "names", "share", F.transform(first, lambda h: F.struct(h["item_at"].alias("item_at"), h["doc_at"].alias("doc_at"))).alias("hits")).distinct()


def _checked(best: DataFrame, texts: DataFrame, items: DataFrame, width: int, min_share: float) -> DataFrame:
    """Compare the values that fill an item's placeholders with those in the document."""
    words = plain_words(F.col("item_text"))
    item_words = items.select("item", F.split(words, " ").alias("item_words"), *[F.split(template(words, names), " ").alias(f"slots_{names}") for names in (True, False)])
    leaking = texts.join(best.select("doc").distinct(), "doc", "left_semi").select("doc", F.split(plain_words(F.col("doc_text")), " ").alias("doc_words"))
    places = best.join(item_words, "item").join(leaking, "doc").select(
        "doc", "item", "names", "share", F.when(F.col("names"), F.col("slots_True")).otherwise(F.col("slots_False")).alias("slots"), "item_words", "doc_words",
        F.flatten(F.transform("hits", lambda h: F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.struct(
            (h["item_at"] + k).alias("i"), (h["doc_at"] + k).alias("d"))))).alias("places"),
    )
    filled = F.filter(F.array_distinct("places"), lambda p: F.get("slots", p["i"]).isin(NAME, NUMBER, UNIT))

    def cased(word: Column) -> Column:
        return F.when(F.col("names"), word).otherwise(F.lower(word))

    pairs = F.array_distinct(F.transform(filled, lambda p: F.struct((F.get("slots", p["i"]) == NUMBER).alias("number"), cased(F.get("item_words", p["i"])).alias("old"), cased(F.get("doc_words", p["d"])).alias("new"))))
    values = places.select("doc", "item", "share", pairs.alias("pairs")).withColumn("replaced", F.filter("pairs", lambda p: ~p["number"]))
    agreement = F.when(F.size("replaced") == 0, 1.0).otherwise(F.size(F.array_distinct("replaced.old")) / F.size("replaced"))
    return values.select(
        "doc", "item", "share", agreement.alias("agreement"), F.forall("pairs", lambda p: p["old"] == p["new"]).alias("verbatim")
    ).where(F.col("agreement") >= min_share).groupBy("doc", "item").agg(
        F.max("share").alias("share"), F.max("agreement").alias("agreement"), F.max("verbatim").alias("verbatim")
    )
