"""Documents linked by the Jaccard similarity of their word shingles.

Equal sets are first merged into classes. Each class then lists its shingles
rare first, by a corpus-wide frequency sketch; two sets that are similar enough
must share a shingle within short prefixes of those lists, so classes meet by
joining prefixes only. Length and positional bounds drop most meetings. The
suffix bound then compares how many shingles two sets have in each of 64 hash
ranges, and only pairs that pass it are verified on the whole sets.

A crowd of near copies shares its prefixes. Every class therefore first meets
one central member of each of its prefixes' groups; afterwards only members of
different components still meet, and of these never two from the largest.

Sets hold 64-bit hashes. Null, empty and wordless texts have no shingles and
link with nothing. Rows that share a ``doc_id`` count as one document with
several texts; a row without an id takes its copies' component, or null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from selleratlas.llm.components import connected_components
from selleratlas.llm.shingles import mixed, shingle_sets
from selleratlas.llm.storage import if_small, stored

SKETCH_BITS = 18
SUFFIX_BITS = 6
BATCH_ROWS = 512


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _texts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(at, BATCH_ROWS)
            yield part.column(0), shingle_sets(part.column(1).to_pylist(), width)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64))


def _outline(shingles: np.ndarray) -> np.ndarray:
    """How many of the shingles are in each of equal hash ranges."""
    return np.bincount((shingles >> np.uint64(64 - SUFFIX_BITS)).astype(np.int64), minlength=1 << SUFFIX_BITS)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """A row per document with its set's size, 128-bit key and outline, and each task's share of the frequency sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "key_1", "key_2", "outline", "slot", "seen"]
        sketch = np.zeros(1 << SKETCH_BITS, np.int64)
        for ids, sets in _texts(batches, width):
            sketch += np.bincount(_slots(np.concatenate(sets)), minlength=len(sketch))
            keys = [np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64), np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64)]
            none, outlines = pa.nulls(len(sets), pa.int64()), pa.array([_outline(s) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array([len(s) for s in sets], pa.int64()), *(pa.array(k.view(np.int64)) for k in keys), outlines, none, none], names)
        slots = np.flatnonzero(sketch)
        none = pa.nulls(len(slots), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.nulls(len(slots), pa.list_(pa.int64())), pa.array(slots), pa.array(sketch[slots])], names)

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, key_1 long, key_2 long, outline array<long>, slot long, seen long")


def _prefixes(docs: DataFrame, width: int, percent: int, sketch: np.ndarray) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _texts(batches, width):
            rare = [s[np.lexsort((s, sketch[_slots(s)]))][: len(s) - -(-percent * len(s) // 100) + 1] for s in sets]
            yield pa.RecordBatch.from_arrays([ids, pa.array([len(s) for s in sets], pa.int64()), _lists(rare)], ["id", "n", "prefix"])

    return docs.mapInArrow(cut, "id long, n long, prefix array<long>")


def _linked(met: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``, ``a_text``, ``b_text``) whose whole sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, x = None, None
        for batch in batches:
            keep = []
            for centre, text, other in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if centre != last or last is None:  # pairs stand by their first text, which is read once
                    (x,), last = shingle_sets([text.as_py()], width), centre
                (y,) = shingle_sets([other.as_py()], width)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common > 0 and common * (100 + percent) >= (len(x) + len(y)) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return met.select("a", "b", "a_text", "b_text").mapInArrow(verify, "a long, b long")


def _needed(n: Column, m: Column, percent: int) -> Column:
    """Fewest common shingles of sets of sizes n and m that are similar enough."""
    return F.ceil((n + m) * F.lit(percent) / F.lit(100 + percent))


def _may_link(n: Column, pos: Column, m: Column, other: Column, percent: int) -> Column:
    """Length and positional bounds for a shingle at these places of two rare-first lists."""
    lengths = (F.least(n, m) * 100) >= (F.greatest(n, m) * percent)
    return lengths & (F.least(n - pos, m - other) >= _needed(n, m, percent))


def _members(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is in some pair."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-members")
    return rows.join(if_small(ids), "id", "left_semi")


def _met(pairs: DataFrame, rows: DataFrame, value: str) -> DataFrame:
    """Pairs (``a``, ``b``) with the ``value`` of both sides, from ``rows`` (``id``, ``value``)."""
    side = lambda name: rows.select(F.col("id").alias(name), F.col(value).alias(f"{name}_{value}"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _verified(pairs: DataFrame, outlines: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that link; only texts in some pair that passes the suffix bound are read again."""
    pairs = stored(pairs.distinct(), "pairs")
    common = F.aggregate(F.zip_with("a_outline", "b_outline", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda x, y: x + y)
    total = F.aggregate(F.concat("a_outline", "b_outline"), F.lit(0).cast("long"), lambda x, y: x + y)
    near = _met(pairs, _members(pairs, outlines), "outline").where(common * (100 + percent) >= total * percent)
    near = stored(near.select("a", "b").distinct(), "near-pairs")

    # Texts take half the space of their sets, and few are in a pair that is left.
    return _linked(_met(near, _members(near, docs.withColumnRenamed("doc_id", "id")), "text"), width, percent)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents link when their sets' Jaccard similarity is at least
    ``percent`` / 100; ``component_id`` is the smallest id that links reach.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(_signatures(docs, width), "signatures")
    rows = signed.where("slot IS NULL").select("doc_id", "n_shingles", "key_1", "key_2")
    outlines = signed.where("n_shingles > 0").select(F.col("doc_id").alias("id"), "outline")
    seen = signed.where("slot IS NOT NULL").groupBy("slot").agg(F.sum("seen").alias("seen")).toPandas()
    sketch = np.zeros(1 << SKETCH_BITS, np.int64)
    sketch[seen["slot"].to_numpy(np.int64)] = seen["seen"].to_numpy(np.int64)
    keys = ["n_shingles", "key_1", "key_2"]
    classes = stored(rows.where("n_shingles > 0").groupBy(keys).agg(F.min("doc_id").alias("class_id")), "classes")

    listed = _prefixes(docs, width, percent, sketch).where("n > 0").join(classes.select(F.col("class_id").alias("id")), "id", "left_semi")
    index = listed.select("id", "n", F.posexplode("prefix").alias("pos", "shingle"))
    # Most shingles have one owner and go. A group's member with the fewest rarer shingles before this one is closest to what the group shares.
    group = Window.partitionBy("shingle")
    index = index.select("*", F.count("*").over(group).alias("owners"), F.min(F.struct("pos", "id", "n")).over(group).alias("centre"))
    index = stored(index.where("owners > 1").drop("owners"), "shared-prefixes")

    pair = [F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")]
    central = index.where(_may_link(F.col("n"), F.col("pos"), F.col("centre.n"), F.col("centre.pos"), percent))
    central = central.withColumn("other", F.col("centre.id")).where("id <> other").select(pair)
    links = stored(_verified(central, outlines, docs, width, percent), "central-links")

    found = stored(connected_components(links), "central-components")
    index = index.drop("centre").join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("part", F.coalesce("component_id", "id")).drop("component_id")
    index = stored(index, "prefix-components")
    sizes = index.groupBy("shingle", "part").agg(F.count("*").alias("size"))
    mixed_groups = sizes.groupBy("shingle").agg(F.max_by("part", F.struct("size", "part")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    index = stored(index.join(mixed_groups.drop("parts"), "shingle"), "mixed-prefixes")
    x, y = index.where("part <> largest").alias("x"), index.alias("y")
    once = (F.col("y.part") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id"))
    bounds = _may_link(F.col("x.n"), F.col("x.pos"), F.col("y.n"), F.col("y.pos"), percent)
    rest = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") != F.col("y.part")) & once & bounds)
    rest = rest.select(F.col("x.id").alias("id"), F.col("y.id").alias("other")).select(pair)
    links = stored(_verified(rest, outlines, docs, width, percent), "other-links")

    # Only the components found so far take part in the second search, each as its smallest id.
    part = lambda end: found.select(F.col("node").alias(end), F.col("component_id").alias(f"{end}_part"))
    between = links.join(part("a"), "a", "left").join(part("b"), "b", "left").select(F.coalesce("a_part", "a").alias("a"), F.coalesce("b_part", "b").alias("b"))
    joined = connected_components(between).select(F.col("node").alias("part"), F.col("component_id").alias("whole"))
    classes = classes.join(found, F.col("class_id") == F.col("node"), "left").withColumn("part", F.coalesce("component_id", "class_id"))
    classes = classes.join(joined, "part", "left").select(*keys, F.coalesce("whole", "part").alias("component_id"))
    return rows.join(classes, keys, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
