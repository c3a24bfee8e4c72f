"""Log probabilities of whole texts under a language model of the same corpus.

The model (see ``attention``) learns from all documents that aren't held out:
its bigram prior counts all their tokens, and its attention trains on all of
them, each task on its own documents. Vectors of the tasks are averaged by how
often each met a token, so only vocabulary-sized tables reach the driver.

A smoothed word-frequency score stands beside it for comparison. The most
frequent words are looked up in memory and all others by a join.

Null and empty texts hold one token, their end. Rows with equal or null ids are
all scored; a null id is never held out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selleratlas.llm.attention import Attention, Prior
from selleratlas.llm.shingles import word_hashes
from selleratlas.llm.storage import stored
from selleratlas.llm.subwords import encoder
from selleratlas.llm.token_blocks import pack, unpack

BATCH_ROWS = 256
#: Counts are sent on once a task has gathered this many tokens.
COUNTED_AT_ONCE = 1 << 21
END_WORD = np.uint64(1)
RARE = "array<struct<key: bigint, n: bigint>>"


def is_held_out(doc_id: Column) -> Column:
    """A tenth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _counted(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Distinct keys with their counts, some of them more than once."""
    waiting, size = [], 0

    def count() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    for array in arrays:
        waiting.append(array)
        size += len(array)
        if size >= COUNTED_AT_ONCE:
            yield count()
            waiting, size = [], 0
    if size:
        yield count()


def _total(counted: DataFrame, purpose: str) -> DataFrame:
    return stored(counted.groupBy("key").agg(F.sum("n").alias("n")), purpose)


def _frequent(counts: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The least count that at most ``most`` keys reach, and those keys in order with their counts."""
    by_count = counts.groupBy("n").agg(F.count("*").alias("keys")).toArrow().sort_by([("n", "descending")])
    n, keys = by_count["n"].to_numpy(), by_count["keys"].to_numpy()
    fits = int((np.cumsum(keys) <= most).sum())
    least = int(n[fits - 1]) if fits else int(n[0]) + 1 if len(n) else 1
    top = counts.where(F.col("n") >= least).toArrow().sort_by("key")
    return least, top["key"].to_numpy(), top["n"].to_numpy()


def word_scores(docs: DataFrame, smoothing: float = 0.1, words_in_memory: int = 500_000) -> DataFrame:
    """Adds ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` to ``docs`` (``doc_id``, ``text_key``, ``text``, ``held_out``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(np.append(word_hashes(t.as_py() or ""), END_WORD).view(np.int64) for batch in batches for t in batch.column(0))

    counts = _total(docs.where("NOT held_out").select("text").mapInArrow(count, "key long, n long"), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = tokens + smoothing * (distinct + 1)
    least, keys, seen = _frequent(counts, words_in_memory)
    known = docs.sparkSession.sparkContext.broadcast((keys, np.log10((seen + smoothing) / total)))
    names = ["row", "doc_id", "text_key", "held_out", "n_tokens", "n_known", "score", "key"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (keys, logs), row = known.value, TaskContext.get().partitionId() << 40
        for part in _parts(batches):
            words = [np.append(word_hashes(t.as_py() or ""), END_WORD) for t in part.column(2)]
            sizes = np.array([len(w) for w in words])
            words, owner = np.concatenate(words).view(np.int64), np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(keys, words), max(0, len(keys) - 1))
            found = keys[at] == words if len(keys) else np.zeros(len(words), bool)
            score = np.bincount(owner[found], logs[at[found]], len(sizes))
            rows = np.arange(row, row + len(sizes))
            yield pa.RecordBatch.from_arrays([
                pa.array(rows), part.column(0), part.column(1), part.column(3), pa.array(sizes), pa.array(np.bincount(owner[found], minlength=len(sizes))),
                pa.array(score), pa.nulls(len(sizes), pa.int64())], names)
            rest = np.flatnonzero(~found)
            none = lambda kind: pa.nulls(len(rest), kind)
            yield pa.RecordBatch.from_arrays([
                pa.array(rows[owner[rest]]), none(pa.int64()), none(pa.int64()), none(pa.bool_()), none(pa.int64()), none(pa.int64()), none(pa.float64()),
                pa.array(words[rest])], names)
            row += len(sizes)

    schema = "row long, doc_id long, text_key long, held_out boolean, n_tokens long, n_known long, score double, key long"
    looked_up = stored(docs.select("doc_id", "text_key", "text", "held_out").mapInArrow(look_up, schema), "word-scores")
    rare = looked_up.where("key IS NOT NULL").groupBy("row", "key").agg(F.count("*").alias("times"))
    rare = rare.join(counts.where(F.col("n") < least), "key", "left")
    log = F.log10((F.coalesce("n", F.lit(0)) + smoothing) / F.lit(total))
    rare = rare.groupBy("row").agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more"), F.sum(F.col("times") * log).alias("rest"))
    out = looked_up.where("key IS NULL").join(rare, "row", "left")
    return out.select(
        "doc_id", "text_key", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
    )


def _bigrams(tokens: DataFrame, size: int, end_id: int, pairs_in_memory: int) -> tuple[Prior, DataFrame]:
    """The prior of all ``tokens`` (``text_key``, ``held_out``, ``packed``) that aren't held out, with ids below ``size``.

    It lists the most frequent pairs. ``tokens`` come back with a column ``rare``,
    the counts of each text's other pairs.
    """

    def of(packed: pa.Scalar) -> np.ndarray:
        ids = unpack(packed.as_py())
        return np.append(end_id, ids[:-1]).astype(np.int64) << 32 | ids

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(of(p) for batch in batches for p in batch.column(0))

    counts = _total(tokens.where("NOT held_out").select("packed").mapInArrow(pairs, "key long, n long"), "token-pairs")
    least, keys, seen = _frequent(counts, pairs_in_memory)
    begins = counts.groupBy(F.shiftright("key", 32).alias("token")).agg(F.sum("n").alias("n"), F.count("*").alias("followers")).toArrow()
    singles, followers = np.zeros((2, size))
    singles[begins["token"].to_numpy()], followers[begins["token"].to_numpy()] = begins["n"].to_numpy(), begins["followers"].to_numpy()
    prior = Prior.from_counts(keys, seen, singles, followers)
    if len(keys) == followers.sum():
        return prior, tokens.withColumn("rare", F.lit(None).cast(RARE))
    listed = tokens.sparkSession.sparkContext.broadcast(keys)

    def unlisted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = listed.value
        for part in _parts(batches):
            each = [np.unique(of(p)) for p in part.column(1)]
            owner, wanted = np.repeat(np.arange(len(each)), [len(e) for e in each]), np.concatenate(each)
            rest = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] != wanted if len(keys) else np.ones(len(wanted), bool)
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner[rest])), pa.array(wanted[rest])], ["text_key", "key"])

    # Equal rows share a text_key; one list of pairs serves them all.
    rare = tokens.select("text_key", "packed").mapInArrow(unlisted, "text_key long, key long").distinct()
    rare = rare.join(counts.where(F.col("n") < least), "key").groupBy("text_key").agg(F.collect_list(F.struct("key", "n")).alias("rare"))
    return prior, stored(tokens.join(rare, "text_key", "left"), "token-ids-with-pairs")


def _with_rare(prior: Prior, rare: pa.ListArray) -> Prior:
    pairs = rare.flatten()
    return prior.also(pairs.field("key").to_numpy(), pairs.field("n").to_numpy())


def _learned(tokens: DataFrame, prior: Broadcast[Prior], end_id: int) -> Attention:
    """Attention trained on all ``tokens`` (``packed``, ``rare``)."""
    fresh = Attention.fresh(len(prior.value.single))
    shared = tokens.sparkSession.sparkContext.broadcast(fresh)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, met = shared.value, 0
        model = Attention(start.now.copy(), start.before.copy(), start.none.copy(), start.distance)
        for part in _parts(batches):
            met = met + model.train([unpack(p.as_py()) for p in part.column(0)], end_id, _with_rare(prior.value, part.column(1)))
        rows = np.flatnonzero(met)
        if len(rows):
            values = np.concatenate([model.now[rows], model.before[rows], model.none[rows, None]], axis=1) * met[rows, None]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(met[rows]), pa.array(list(values), pa.list_(pa.float64()))], ["token", "met", "v"])

    trained = tokens.select("packed", "rare").mapInArrow(train, "token long, met double, v array<double>")
    width = 2 * fresh.now.shape[1] + 1
    mean = [(F.sum(F.col("v")[i]) / F.sum("met")).alias(f"v{i}") for i in range(width)]
    means = trained.groupBy("token").agg(*mean).toArrow()
    rows, values = means["token"].to_numpy(), np.stack([means[f"v{i}"].to_numpy() for i in range(width)], axis=1)
    fresh.now[rows], fresh.before[rows], fresh.none[rows] = values[:, : width // 2], values[:, width // 2 : -1], values[:, -1]
    return fresh


def text_scores(docs: DataFrame, end_id: int = 1, tokenizer_path: str | None = None, pairs_in_memory: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for every row of ``docs`` (``doc_id``, ``text``).

    Scores are log10 probabilities. Counts of token pairs beyond the
    ``pairs_in_memory`` most frequent are joined to the texts that hold them.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumns({"text_key": F.xxhash64("text", "doc_id"), "held_out": is_held_out(F.col("doc_id"))})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, end = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for part in _parts(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([pack(subwords.encode(t.as_py()) + end) for t in part.column(2)], pa.binary())], ["text_key", "held_out", "packed"])

    tokens = stored(docs.select("text_key", "held_out", "text").mapInArrow(encode, "text_key long, held_out boolean, packed binary"), "token-ids")
    size = max(end_id + 1, encoder(tokenizer_path).tokenizer.get_vocab_size())
    found, tokens = _bigrams(tokens, size, end_id, pairs_in_memory)
    prior = docs.sparkSession.sparkContext.broadcast(found)
    learned = docs.sparkSession.sparkContext.broadcast(_learned(tokens.where("NOT held_out"), prior, end_id))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            texts = [unpack(p.as_py()) for p in part.column(1)]
            scores = learned.value.scores(texts, end_id, _with_rare(prior.value, part.column(2)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["text_key", "score"])

    # Equal rows have equal scores, so one of them is enough.
    scores = tokens.select("text_key", "packed", "rare").mapInArrow(score, "text_key long, score double").groupBy("text_key").agg(F.min("score").alias("score"))
    return word_scores(docs).join(scores, "text_key").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
