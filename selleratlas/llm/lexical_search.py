"""Ranked search for many texts at once, straight from the documents, without an index.

All terms of the items searched for go into one Aho-Corasick automaton, each
between two blanks so that it matches whole terms only. One scan of a document
then counts every term that any item asks for. The counts are stored, the
corpus statistics are added up from them, and each task scores its documents
against all items and keeps the best of every item; Spark picks the best of
those.

A block of items takes up to ``BLOCK_BYTES`` of text, which bounds the
automaton sent to the executors; more items mean more blocks, not a larger one.

Terms are runs of ASCII letters and digits and of all other letters, A-Z
lower-cased. Scores are whole numbers and so don't depend on the order of work.
A null or empty document has no terms, counts nowhere and is never found, an item
without terms finds nothing, and equal items are one. Items that share an id
are one item with all their terms. Documents without an id count in the
statistics but aren't listed; items without an id are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from selleratlas.llm.storage import stored

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Every byte outside a term becomes a blank, A-Z become a-z.
FOLDED = bytes((c if TERM.match(bytes([c])) else 0x20) for c in range(256)).lower()
BLOCK_BYTES = 4_000_000
BATCH_ROWS = 512


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


def term_automaton(words: list[bytes]) -> ahocorasick.Automaton:
    """Finds whole terms in folded text; each gives its place in ``words``."""
    automaton = ahocorasick.Automaton()
    for at, word in enumerate(words):
        automaton.add_word(f" {word.decode('latin-1')} ", at)  # a letter for each byte
    automaton.make_automaton()
    return automaton


def _counted(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """Each document's number of terms, and which of ``words`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = term_automaton(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part, sizes, found = batch.slice(start, BATCH_ROWS), [], []
                for text in part.column(1):
                    folded = b" %b " % (text.as_py() or b"").translate(FOLDED)
                    blank = np.frombuffer(folded, np.uint8) == 0x20
                    sizes.append(int(np.count_nonzero(blank[:-1] & ~blank[1:])))
                    found.append(Counter(at for _, at in automaton.iter(folded.decode("latin-1"))) if sizes[-1] and len(automaton) else {})
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array([x for f in found for x in part_of(f)], kind)) for part_of, kind in ((dict.keys, pa.int32()), (dict.values, pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "tf"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<long>").where("n > 0")


def _best(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores of each item; equal scores by id."""
    order = np.lexsort((ids, -scores, items))
    first = np.searchsorted(items[order], items[order])
    return order[np.arange(len(order)) - first < top]


def _scored(counted: DataFrame, weights: np.ndarray, average: tuple[int, int], top: int) -> DataFrame:
    """Best documents of each task. ``weights`` has a row per term and a column per item."""
    shared = counted.sparkSession.sparkContext.broadcast(weights)
    n_docs, all_terms = average

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                ids, n, held, tf = part.column(0).to_numpy(), part.column(1).to_numpy(), part.column(2), part.column(3)
                row = np.repeat(np.arange(len(ids)), np.diff(held.offsets.to_numpy()))
                length = 75 + 25 * n * n_docs // all_terms
                held, tf = held.flatten().to_numpy(), tf.flatten().to_numpy()
                used, column = np.unique(held, return_inverse=True)
                # Sums of whole numbers below 2 ** 53 are exact in doubles, in any order.
                share = np.zeros((len(ids), len(used)))
                share[row, column] = 1_000_000_000 * tf // (1000 * tf + 12 * length[row])
                scores = share @ weights[used]
                doc, item = np.nonzero(scores > 0)
                new = [item, ids[doc], scores[doc, item].astype(np.int64)]
                best = [np.concatenate(pair) for pair in zip(best, new)]
                keep = _best(*best, top)
                best = [values[keep] for values in best]
        yield pa.RecordBatch.from_arrays([pa.array(best[0].astype(np.int32)), *map(pa.array, best[1:])], ["item", "doc_id", "score"])

    return counted.where("doc_id IS NOT NULL").mapInArrow(score, "item int, doc_id long, score long")


def _found(docs: DataFrame, items: dict[int, Counter], top: int) -> DataFrame:
    """The ``top`` documents of each of ``items``, which fit into one automaton."""
    spark = docs.sparkSession
    words = sorted(set().union(*items.values()))
    place = {word: at for at, word in enumerate(words)}
    counted = stored(_counted(docs, words), "term-counts")
    n_docs, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(words), np.int64)
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()  # a row per word searched for
    df[held["term"].to_numpy(np.int64)] = held["count"].to_numpy(np.int64)
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1)))
    weights = np.zeros((len(words), len(items)))
    for column, wanted in enumerate(items.values()):
        for word, times in wanted.items():
            weights[place[word], column] = times * weight[place[word]]
    ids = F.broadcast(spark.createDataFrame(list(enumerate(items)), "item int, item_id long"))  # a row per item of this block
    return _scored(counted, weights, (n_docs, all_terms), top).join(ids, "item").select("item_id", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for each row of ``items`` (``item_id``, ``text``).

    ``docs`` has ``doc_id`` and ``text``. The score is BM25 in whole numbers
    (k1 = 1.2, b = 0.25), for term frequencies and lengths relative to the corpus.
    """
    wanted = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    wanted = stored(wanted.withColumn("bytes", F.octet_length("text")), "searched-items")
    total = wanted.agg(F.sum("bytes")).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    found = None
    for block in range(blocks):
        texts: dict[int, Counter] = {}
        for row in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            texts.setdefault(row["item_id"], Counter()).update(terms(row["text"]))
        part = stored(_found(docs, texts, top), "found-documents")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= top)
