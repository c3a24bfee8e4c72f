"""Near-copy vectors found by sorting random projections.

Each pass gives a vector the signs of its products with random directions as
one long number, and sorts by it: vectors at a small angle agree in the leading
signs and so tend to stand near each other. Only a bounded window of neighbours
is compared, by exact cosine, and links of all passes are united.

Vectors that share a direction would agree in most signs, near copies or not. So
a label's mean is subtracted before projecting, and a label gets as many passes
as its size and the length of its mean call for.

A window sees few members of a large group, which is enough to connect it. The
number of links is then counted inside each group, block against block, without
listing pairs. Equal vectors are one vector with a weight throughout.

Vectors are compared only with others of the same label and length. Null, zero
or non-finite vectors, null labels and null ids link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selleratlas.llm.components import connected_components
from selleratlas.llm.storage import if_small, stored

SIGNS = 60
BLOCK = 256
#: More labels than this are joined with their centres by a shuffle.
LABELS_IN_MEMORY = 10_000


def _padded(column: pa.Array) -> np.ndarray:
    """Lists as rows in double precision, short ones padded with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(sizes), int(sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _unit_rows(column: pa.Array) -> np.ndarray:
    """The same with each row scaled to length 1."""
    rows = _padded(column)
    # A first division by the largest part keeps squares in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _centres(vectors: DataFrame) -> DataFrame:
    """``kind``, its number of vectors ``n`` and the ``centre`` of its vectors of length 1."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, (kinds, of) = _unit_rows(batch.column(1)), np.unique(batch.column(0).to_numpy(), return_inverse=True)
            width = np.diff(batch.column(1).offsets.to_numpy())
            for i, kind in enumerate(kinds):
                total = rows[of == i].sum(axis=0)[: width[of == i][0]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), kind)), pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), (of == i).sum()))], ["kind", "at", "x", "n"])

    sums = vectors.select("kind", "vector").mapInArrow(add, "kind long, at long, x double, n long").groupBy("kind", "at").agg(F.sum("x").alias("x"), F.sum("n").alias("n"))
    parts = F.array_sort(F.collect_list(F.struct("at", (F.col("x") / F.col("n")).alias("x"))))
    return sums.groupBy("kind").agg(F.max("n").alias("n"), parts["x"].alias("centre"))


def passes_needed(n: Column, shared: Column, cosine: float, window: int, missed: float, least: int, most: int) -> Column:
    """Passes after which a lone pair at ``cosine`` among ``n`` vectors is missed with a chance of ``missed``.

    ``shared`` is the mean cosine of all vectors, which is their centre's squared
    length. Without it, the pair's angle is wider. Two vectors meet if they agree in
    the signs that split ``n`` vectors into runs as long as the window.
    """
    left = F.greatest((cosine - shared) / F.greatest(1 - shared, F.lit(1e-9)), F.lit(0.0))
    meet = F.pow(1 - F.acos(left) / np.pi, F.greatest(F.log2(n / window), F.lit(0.0)))
    return F.least(F.greatest(F.ceil(np.log(missed) / F.log(F.greatest(1 - meet, F.lit(1e-9)))), F.lit(least)), F.lit(most)).cast("int")


def _signed(vectors: DataFrame, seed: int) -> DataFrame:
    """Each vector once per pass, with that pass's signs. Takes also ``centre`` and ``passes``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _unit_rows(batch.column(2))
            rows -= _padded(batch.column(3))
            passes = batch.column(4).to_numpy()
            for turn in range(passes.max(initial=0)):
                directions = np.random.default_rng((seed, turn)).standard_normal((rows.shape[1], SIGNS))
                now = np.flatnonzero(passes > turn)
                signs = (rows[now] @ directions > 0) @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))
                ids, kind, vector = (batch.column(i).take(pa.array(now)) for i in range(3))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(now), turn, np.int32)), ids, kind, pa.array(signs), vector], ["turn", "id", "kind", "signs", "vector"])

    return vectors.select("id", "kind", "vector", "centre", "passes").mapInArrow(sign, "turn int, id long, kind long, signs long, vector array<double>")


def _neighbours(signed: DataFrame, window: int, cosine: float) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()[0]
            turn, ids, kind = (whole.column(i).to_numpy() for i in (0, 1, 2))
            rows, old = _unit_rows(whole.column(4)), 0 if last is None else last.num_rows
            a, b = [], []
            for step in range(1, min(window, len(ids) - 1) + 1):
                near = np.flatnonzero((np.einsum("ij,ij->i", rows[:-step], rows[step:]) >= cosine) & (kind[:-step] == kind[step:]) & (turn[:-step] == turn[step:]))
                near = near[near + step >= old]
                a.append(ids[near])
                b.append(ids[near + step])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
            last = whole.slice(max(0, whole.num_rows - window))

    # The id splits long runs of equal signs between tasks.
    order = ["turn", "kind", "signs", "id"]
    return signed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long")


def _link_counts(members: DataFrame, cosine: float) -> DataFrame:
    """Links of each ``id`` inside its ``component_id``. Takes also ``copies`` and ``vector``."""
    blocks = members.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = members.join(blocks, "component_id").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    spread = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = lambda right, i, j: spread.select("component_id", F.col(i).alias("i"), F.col(j).alias("j"), F.lit(right).alias("right"), "id", "copies", "vector")
    order = ["component_id", "i", "j"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(part: pa.RecordBatch) -> pa.RecordBatch:
            right, ids, copies, rows = part.column(3).to_numpy(), part.column(4).to_numpy(), part.column(5).to_numpy(), _unit_rows(part.column(6))
            x, y = np.flatnonzero(right == 0), np.flatnonzero(right == 1)
            near = (rows[x] @ rows[y].T >= cosine) & (ids[x][:, None] != ids[y])
            return pa.RecordBatch.from_arrays([pa.array(ids[x]), pa.array(near @ copies[y])], ["id", "n"])

        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()[0]
            keys = np.stack([whole.column(i).to_numpy() for i in range(3)], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
            for start, end in zip(starts, starts[1:]):
                yield links(whole.slice(start, end - start))
            rest = whole.slice(starts[-1])
        if rest is not None:
            yield links(rest)

    pairs = side(0, "own", "other").union(side(1, "other", "own"))
    return pairs.repartition(*order).sortWithinPartitions(*order).mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def near_copy_vectors(
    vectors: DataFrame, cosine: float = 0.98, passes: int = 16, window: int = 16, seed: int = 42, missed: float = 0.01, most_passes: int = 64,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    ``component_id`` is the smallest id that links reach; ``kept`` marks it. Each
    label gets ``passes`` passes, and more up to ``most_passes`` where a lone pair would be
    missed with a chance above ``missed``.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(broken, F.lit(True)) & F.exists("vector", lambda x: x != 0)
    key = F.when(sound, F.struct(F.xxhash64("label", F.size("vector")).alias("kind"), F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit("second"), "vector").alias("h2")))
    rows = stored(rows.withColumn("key", key), "vectors")
    merged = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"))
    merged = stored(merged, "distinct-vectors")
    own = rows.where("key IS NOT NULL").join(merged, "key").where("vec_id = id").dropDuplicates(["id", "key"])
    own = stored(own.select("id", "copies", F.col("key.kind").alias("kind"), "vector"), "own-vectors")

    centres = _centres(own)
    shared = F.aggregate("centre", F.lit(0.0), lambda total, x: total + x * x)
    centres = stored(centres.select("kind", "centre", passes_needed(F.col("n"), shared, cosine, window, missed, passes, most_passes).alias("passes")), "centres")
    links = _neighbours(_signed(own.join(if_small(centres, LABELS_IN_MEMORY), "kind"), seed), window, cosine)
    found = stored(connected_components(links), "vector-components")
    members = own.join(found.withColumnRenamed("node", "id"), "id")
    counts = _link_counts(members, cosine)
    merged = merged.join(found.withColumnRenamed("node", "id"), "id", "left").join(counts, "id", "left")
    merged = merged.select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    out = rows.select("vec_id", "key").join(merged, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
