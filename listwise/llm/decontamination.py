"""Finds benchmark questions in documents, also when their numbers, names or units were changed.

Numbers, names and units become typed placeholders, so a question and its
re-parameterised copies share one template; in a longer run of them, as in a
table or a list, all but the first few keep their values. Windows of eight template tokens
are hashed and joined between documents and benchmark items. Where enough
windows match in a row, the placeholders' own values are compared: in a
re-parameterised copy most values of the item stand for one value of the
document and back. Where the plain words alone match long enough, any values do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwise.llm.bounded import broadcast_if_small
from listwise.session import checkpoint_root

WINDOW = 8  # tokens; a power of two
MATCHED_WINDOWS = 6  # in one alignment: 13 tokens
RUN = 4  # placeholders in a row; those after them keep their values
PLAIN_WORDS = WINDOW + MATCHED_WINDOWS - 1  # so many equal words need no agreement of values
UNITS = ("mm cm m km in ft mi g kg t lb oz ml l s min h hr hrs ms kb mb gb w kw v hz mph kmh "
         "meter meters metre metres kilometer kilometers kilometre kilometres centimeters mile "
         "miles inch inches foot feet yard yards gram grams kilogram kilograms pound pounds ounce "
         "ounces ton tons liter liters litre litres second seconds minute minutes hour hours day "
         "days week weeks month months year years dollar dollars euro euros cent cents percent "
         "degrees").split()
NAME_MARK = "\u0001"
NUMBER, NAME, UNIT = 1, 2, 3


def _tokens(text: Column) -> Column:
    """Lower-cased words and numbers, these with their points and commas.

    A capitalised word inside a sentence keeps a name mark; a run of them is one token.
    """
    clean = F.coalesce(text.cast("string"), F.lit(""))
    named = F.regexp_replace(clean, r"(?<=[\p{L}\p{N},;:] )(?=\p{Lu}\p{Ll})", NAME_MARK)
    named = F.regexp_replace(named, rf"({NAME_MARK}[\p{{L}}\p{{M}}]+) (?={NAME_MARK})", "$1")
    parts = F.split(F.lower(named), rf"(?:[^\p{{L}}\p{{M}}\p{{N}}{NAME_MARK}.,]++|(?<!\d)[.,]|[.,](?!\d))++"
                                    r"|(?<=\d)(?=\p{L})")
    return F.filter(parts, lambda t: t != "")


def _template(tokens: Column) -> Column:
    """A code for each token: small numbers for placeholders, hashes for plain words."""
    def is_number(token: Column) -> Column:
        return (token >= "0") & (token < ":")

    def code(token: Column, place: Column) -> Column:
        return (F.when(is_number(token), F.lit(NUMBER).cast("long"))
                .when(F.substring(token, 1, 1) == NAME_MARK, F.lit(NAME).cast("long"))
                .when(token.isin(UNITS) & (place > 0)
                      & is_number(F.get(tokens, F.greatest(place - 1, F.lit(0)))),
                      F.lit(UNIT).cast("long"))
                .otherwise(F.xxhash64(token)))

    return F.transform(tokens, code)


def _with_values_in_runs() -> Column:
    """The codes, but hashes of their own tokens for placeholders that follow ``RUN`` others."""
    def follows_run(code: Column, place: Column) -> Column:
        inside = code.between(NUMBER, UNIT)
        for back in range(1, RUN + 1):
            inside = inside & F.get("_codes", place - back).between(NUMBER, UNIT)
        return inside

    return F.transform("_codes", lambda code, i: F.when(
        follows_run(code, i), F.xxhash64(F.get("_tokens", i))).otherwise(code))


def _joined_runs(span: int) -> Column:
    """A hash at each place for the run of twice ``span`` codes there, from those of its halves."""
    return F.transform("_codes", lambda code, i: F.xxhash64(code, F.get("_codes", i + span)))


def _windows(rows: DataFrame, key: str) -> DataFrame:
    """key, window (hash) and place of every run of ``WINDOW`` template tokens."""
    rows = rows.select(key, _tokens(F.col("text")).alias("_tokens"))
    rows = rows.select(key, "_tokens", _template(F.col("_tokens")).alias("_codes"))
    rows = rows.select(key, _with_values_in_runs().alias("_codes"))
    span = 1
    while span < WINDOW:
        rows = rows.select(key, _joined_runs(span).alias("_codes"))
        span *= 2
    # The outer form keeps the optimiser from repeating the transforms in a filter on the array.
    return (rows.select(key, F.size("_codes").alias("_size"), F.posexplode_outer("_codes")
                        .alias("_place", "_window"))
            .where(F.col("_place") <= F.col("_size") - WINDOW).drop("_size"))


def _mostly_one_to_one(pairs: Column) -> Column:
    """Whether over half of the distinct pairs (own, other) are left once each value has one partner.

    One pair is taken away for each further partner of a value on either side.
    """
    count = F.size(F.array_distinct(pairs))
    partners = (F.size(F.array_distinct(F.transform(pairs, lambda p: p["own"])))
                + F.size(F.array_distinct(F.transform(pairs, lambda p: p["other"]))))
    return (count == 0) | (2 * (2 * count - partners) < count)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document (doc_id) and benchmark item (item_id) that it holds.

    ``first_token`` and ``tokens`` say where the longest match lies, ``slots``
    how many placeholders it has and ``changed`` how many of them differ from
    the item's. A match is at least 13 template tokens long, or the whole item
    if that is shorter; items under eight tokens are too short to tell from
    ordinary prose and match nothing, like null and empty texts. Repeated rows
    of a document or an item count as one; null ids match nothing.
    """
    checkpoint_root(docs.sparkSession)
    items = (benchmark.select("item_id", "text").where(F.col("item_id").isNotNull()))
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    item_windows = (_windows(items, "item_id").distinct()
                    .withColumnRenamed("_place", "_item_place").checkpoint())
    needed = item_windows.groupBy("item_id").agg(
        F.least(F.countDistinct("_item_place"), F.lit(MATCHED_WINDOWS)).alias("_needed"))
    shift = F.col("_place") - F.col("_item_place")
    runs = (_windows(docs, "doc_id").join(broadcast_if_small(item_windows), "_window")
            .groupBy("doc_id", "item_id", shift.alias("_shift"))
            .agg(F.countDistinct("_place").alias("_matched"), F.min("_place").alias("_first"),
                 F.max("_place").alias("_last"))
            .join(needed, "item_id").where("_matched >= _needed").drop("_needed").checkpoint())

    hits = runs.select("doc_id").distinct()
    doc_tokens = (docs.join(broadcast_if_small(hits), "doc_id", "left_semi")
                  .select("doc_id", _tokens(F.col("text")).alias("_own")))
    item_tokens = items.select("item_id", _tokens(F.col("text")).alias("_item"))
    length = F.col("_last") - F.col("_first") + WINDOW
    both = (doc_tokens.join(runs, "doc_id").withColumn("_length", length)
            .withColumn("_own", F.slice("_own", F.col("_first") + 1, F.col("_length")))
            .join(item_tokens, "item_id")
            .withColumn("_item", F.slice("_item", F.col("_first") - F.col("_shift") + 1,
                                         F.col("_length")))
            .withColumn("_own_codes", _template(F.col("_own")))
            .withColumn("_item_codes", _template(F.col("_item"))))
    slots = F.filter(
        F.transform("_own", lambda token, i: F.struct(
            token.alias("own"), F.get("_item", i).alias("other"),
            ((F.get("_own_codes", i) == F.get("_item_codes", i))
             & F.get("_own_codes", i).between(NUMBER, UNIT)).alias("slot"))),
        lambda pair: pair["slot"])
    plain = F.size(F.filter(F.zip_with("_own_codes", "_item_codes", lambda own, other: (own == other)
                                       & ~own.between(NUMBER, UNIT)), lambda same: same))
    return (both.withColumn("_slots", slots).withColumn("_plain", plain)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.when(_mostly_one_to_one(F.col("_slots")) | (F.col("_plain") >= PLAIN_WORDS), F.struct(
                F.col("_length").alias("tokens"), (-F.col("_first")).alias("first"),
                F.size("_slots").alias("slots"),
                F.size(F.filter("_slots", lambda p: p["own"] != p["other"])).alias("changed"))))
                .alias("_best"))
            .where(F.col("_best").isNotNull())
            .select("doc_id", "item_id", (-F.col("_best.first")).alias("first_token"),
                    "_best.tokens", "_best.slots", "_best.changed"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; a null id stays."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(leaked), "doc_id", "left_anti").select(docs.columns)
