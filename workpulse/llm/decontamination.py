"""Benchmark items inside training documents, also with their numbers and names changed.

Numbers, names and units become typed placeholders, so a question and its
re-parameterised copy share one template. Windows of five template words are
joined by hash. A copy must then be consistent: each value of the item has to
stand for the same value of the document everywhere, also where words were added.
Windows of the plain words, in lower case, are joined as well, so an unchanged
copy is found whatever its numbers and letter case. All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workpulse.llm.shared import read_table, stored, texts

#: Words in a template window. Inside longer texts, fewer words cannot be told from chance, so
#: items of fewer words match only documents that hold nothing else.
WINDOW = 5
#: Literal words that a window with placeholders must hold besides them.
LITERALS = 2
#: Share of an item's words that matching windows must cover.
MIN_COVERED = 0.8

# Placeholders are single control characters, which sort before all words.
NAME, NUMBER, UNIT, WORDS_FROM = "\x02", "\x03", "\x04", "\x05"
#: Marks a capitalised word that opens a sentence, which may be a name.
OPENER = "\x06"
UNITS = "km|m|cm|mm|kg|g|mg|l|ml|s|ms|min|h|hours?|minutes?|seconds?|days?|weeks?|years?|miles?|feet|ft|lbs?|dollars?|euros?|percent"


def template_windows(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, at, window, slots``: hash and placeholder values of each window of a text.

    Each place has a window of its plain words, without values, and one of its
    template if that holds placeholders and enough literal words. The capitalised
    word that opens a sentence counts as a name in texts with any other placeholder.
    """
    # A capital after a lower-case word or a comma starts a name.
    marked = F.regexp_replace("text", r"([\p{Ll},;] )(\p{Lu})", f"$1{NAME}$2")
    opened = F.regexp_replace(marked, r"(^|[\x20\x09-\x0D])\p{Punct}*(\p{Lu})", f"$1{OPENER}$2")
    plain = F.regexp_replace(opened, r"\p{Punct}+", "")
    named = F.regexp_replace(F.col("plain"), f"[{NAME}{OPENER}]" + r"[^\x20\x09-\x0D]+", NAME)
    counted = F.regexp_replace(named, r"[0-9][^\x20\x09-\x0D]*", NUMBER)
    template = F.lower(F.regexp_replace(counted, f"(?i){NUMBER} (?:{UNITS})(?=[\\x20\\x09-\\x0D]|$)", f"{NUMBER} {UNIT}"))
    rows = texts(documents).select("doc_id", plain.alias("plain")).select("doc_id", "plain", template.alias("template"))
    words = rows.select(
        "doc_id", _words(F.lower(F.translate("plain", NAME + OPENER, ""))).alias("words"),
        _words(F.col("template")).alias("template"), F.col("plain").rlike(f"[{NAME}0-9]").alias("has_slots"),
    )
    hashed = lambda array: f"xxhash64({', '.join(f'get({array}, i + {k})' for k in range(WINDOW))})"
    at = [f"get(template, i + {k})" for k in range(WINDOW)]
    values = ", ".join(f"if({t} < '{WORDS_FROM}', get(words, i + {k}), null)" for k, t in enumerate(at))
    literals = " + ".join(f"int({t} >= '{WORDS_FROM}')" for t in at)
    # A text of fewer words is one window.
    starts = f"slice(template, 1, greatest(size(template) - {WINDOW - 1}, least(size(template), 1)))"
    unchanged = f"transform({starts}, (t, i) -> struct(i as at, {hashed('words')} as window, '' as slots))"
    changeable = (
        f"filter(transform({starts}, (t, i) -> struct(i as at, if({literals} between {LITERALS} and {WINDOW - 1},"
        f" {hashed('template')}, null) as window, concat_ws(' ', {values}) as slots)), w -> w.window is not null)"
    )
    windows = F.expr(f"if(has_slots, concat({unchanged}, {changeable}), {unchanged})")
    exploded = words.select("doc_id", F.size("template").alias("n_words"), F.explode(windows).alias("w"))
    return exploded.select("doc_id", "n_words", "w.at", "w.window", "w.slots")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    Returns ``doc_id, item_id, covered, reworded``: the share of the item's
    words found, and whether any number, name or unit differs. Clean documents
    have no row. NULL and empty texts match nothing; repeated rows count once.
    """
    items = template_windows(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    items = stored(
        items.select(
            F.col("doc_id").alias("item_id"), F.col("n_words").alias("item_words"), F.col("at").alias("item_at"),
            "window", F.col("slots").alias("item_slots"),
        ).distinct(),
        "benchmark-windows",
    )
    # Written, so Spark knows their size and broadcasts them if they are few.
    matches = template_windows(documents).select("doc_id", "at", "window", "slots").join(items, "window")
    # One alignment: the document's words lie a fixed distance from the item's.
    aligned = matches.groupBy("doc_id", "item_id", "item_words", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("found"),
        F.collect_set(F.when(F.col("slots") != "", F.struct("item_slots", "slots"))).alias("values"),
    )
    pairs = F.expr(
        "array_distinct(flatten(transform(values, v -> arrays_zip(split(v.item_slots, ' '), split(v.slots, ' ')))))"
    )
    consistent = "size(array_distinct(transform(pairs, p -> p['0']))) = size(pairs)"
    alignments = aligned.withColumn("pairs", pairs).where(consistent)
    # Alignments less than an item apart may be parts of one copy with words added or left out. They count
    # together if their values agree, and else each for itself.
    order = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(order) >= F.col("item_words"), F.lit(False)).cast("int")
    grouped = alignments.withColumn("apart", apart).withColumn("copy", F.sum("apart").over(order))
    copies = grouped.groupBy("doc_id", "item_id", "item_words", "copy").agg(
        F.collect_list(F.struct("found", "pairs")).alias("each"), F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"),
        F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"),
    )
    counted = copies.withColumn("part", F.explode(F.expr(f"if({consistent}, array(struct(found, pairs)), each)"))).select(
        "doc_id", "item_id", "item_words", F.array_sort("part.found").alias("found"),
        F.expr("exists(part.pairs, p -> p['0'] != p['1'])").alias("changed"),
    )
    words = f"aggregate(transform(found, (s, j) -> least({WINDOW}, coalesce(get(found, j + 1) - s, {WINDOW}))), 0, (a, b) -> a + b)"
    covered = F.least(F.expr(words) / F.col("item_words"), F.lit(1.0))
    return (
        counted.select("doc_id", "item_id", covered.alias("covered"), "changed")
        .where(F.col("covered") >= MIN_COVERED)
        .groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"), F.max("changed").alias("reworded"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
