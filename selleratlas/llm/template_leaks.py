"""Benchmark items in documents, also with other numbers, names and units.

Numbers, names and units become typed placeholders; windows of the resulting
template words are hashed and joined with those of the benchmark. What stood in
the placeholders must then fit together: an item that only swapped its values
has one value in the document for each value in the item. Common phrases with
placeholders fail that check.

All steps are DataFrame functions. An item shorter than a window is one window
of its own length. Items of fewer than ``least_words`` and null texts match
nothing, as a few common words tell nothing of where they come from. Rows without a ``doc_id`` can't be named and are not
examined. Rows that share an id count as one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selleratlas.llm.storage import if_small, stored

NUMBER = r"\d+(?:[.,:]\d+)*"
UNIT = r"#( ?)(?:mm|cm|km|m|mg|kg|g|ml|l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|years?|miles?|meters?|metres?|dollars?|euros?|percent)\b"
#: A capitalised word that doesn't begin a sentence.
NAME = r" (?<![.!?:] )\p{Lu}\p{Ll}+"
SLOT = "[#%@]"


def template(text: Column) -> Column:
    """The text with placeholders ``#``, ``%`` and ``@``; the number of words stays."""
    marked = F.regexp_replace(F.regexp_replace(text, SLOT, "_"), NUMBER, "#")
    return F.lower(F.regexp_replace(F.regexp_replace(marked, UNIT, "#$1%"), NAME, " @"))


def _words(text: Column) -> Column:
    return F.split(text, r"\s+")


def _windows(words: Column, width: int | Column) -> Column:
    """A hash for each run of ``width`` words."""
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    return F.when(F.size(words) >= width, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width))))


def leaked_items(docs: DataFrame, benchmark: DataFrame, width: int = 8, share: float = 0.3, least_words: int = 4) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_windows`` of the item, ``n_matched`` and ``changed`` (other values in its slots).

    Reports a document that holds at least ``share`` of an item's windows.
    Takes ``doc_id``, ``text`` and ``item_id``, ``text``.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.col("text").alias("item_text")).distinct()
    keyed = items.select("item_id", F.xxhash64("item_text").alias("item_key"), _words(template(F.col("item_text"))).alias("words"))
    keyed = keyed.where(F.size("words") >= least_words).withColumn("span", F.least(F.size("words"), F.lit(width)))
    n_windows = (F.size("words") - F.col("span") + 1).alias("n_windows")
    keys = stored(keyed.select("item_id", "item_key", "span", n_windows, F.posexplode(_windows(F.col("words"), F.col("span"))).alias("item_pos", "hash")), "item-windows")
    words = docs.select("doc_id", _words(template(F.col("text"))).alias("words"))
    spans = [r.span for r in keys.select("span").distinct().collect()] or [width]  # at most ``width`` of them
    held = reduce(DataFrame.union, [words.select("doc_id", F.posexplode(_windows(F.col("words"), span)).alias("pos", "hash")) for span in sorted(spans)])
    # Equal windows on one diagonal are one passage.
    runs = held.join(if_small(keys), "hash").groupBy("doc_id", "item_id", "item_key", "n_windows", "span", (F.col("pos") - F.col("item_pos")).alias("shift"))
    runs = stored(runs.agg(F.collect_set("item_pos").alias("places"), F.min("item_pos").alias("first"), F.max("item_pos").alias("last")), "benchmark-runs")

    texts = docs.join(if_small(runs.select("doc_id").distinct()), "doc_id", "left_semi").distinct()
    met = runs.join(texts, "doc_id").join(items.withColumn("item_key", F.xxhash64("item_text")), ["item_id", "item_key"])
    length = F.col("last") - F.col("first") + F.col("span")
    cut = lambda words, start: F.slice(words, start + 1, length)
    first, there = F.col("first"), F.col("first") + F.col("shift")
    text, item = F.col("text"), F.col("item_text")
    words = F.arrays_zip(
        cut(_words(template(item)), first).alias("t"), cut(_words(template(text)), there).alias("u"), cut(_words(item), first).alias("old"), cut(_words(text), there).alias("new"),
    )
    slots = F.array_distinct(F.transform(F.filter(words, lambda w: (w["t"] == w["u"]) & w["t"].rlike(SLOT)), lambda w: F.struct(w["old"].alias("old"), w["new"].alias("new"))))
    met = met.select("doc_id", "item_id", "item_key", "n_windows", "shift", "places", slots.alias("slots"))
    fit = met.where(F.size("slots") == F.size(F.array_distinct("slots.old")))
    fit = fit.withColumn("changed", F.exists("slots", lambda s: s["old"] != s["new"]))
    # A fragment that a document repeats is still one part of the item.
    held = fit.select("doc_id", "item_id", "item_key", "n_windows", "changed", F.explode("places").alias("place"))
    found = held.groupBy("doc_id", "item_id", "item_key", "n_windows").agg(F.count_distinct("place").alias("n_matched"), F.max("changed").alias("changed"))
    found = found.where(F.col("n_matched") >= F.col("n_windows") * share)
    return found.groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"), F.max("n_matched").alias("n_matched"), F.min("changed").alias("changed"))
