"""Token ids of a corpus in entropy-coded blocks that decode on their own.

A folder holds two Parquet data sets: ``frequencies``, one static table of
token frequencies shared by all blocks, and ``blocks``. A block carries whole
documents in ascending ``doc_id`` order: their ids and lengths, the rANS words,
checkpoints of the coder's states and a CRC-32 of the token ids. Any block
decodes without its neighbours, and a damaged one is reported, not returned.

Documents with equal or null ids are all kept (null ids come first); a null or
empty text holds the end id only; an empty table gives an empty folder.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from selleratlas.llm.rans import Coded, Coder, FrequencyTable
from selleratlas.llm.storage import stored
from selleratlas.llm.subwords import encoder

BLOCK_TOKENS = 1 << 19
BATCH_ROWS = 256

PACKED = "doc_id long, packed binary"
BLOCKS = (
    "shard int, block int, first_token long, doc_ids array<long>, lengths array<long>, n_tokens long, lanes int, every int,"
    " states binary, offsets binary, words binary, crc32 long"
)
TOKENS = "doc_id long, start long, n_tokens long, token_ids binary"


def pack(ids: bytes) -> bytes:
    """Ids with their low bytes together and their high bytes together, compressed."""
    return zstandard.compress(np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def tokenized(docs: DataFrame, end_id: int, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id`` and compressed token ids, the end id last."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                packed = [pack(subwords.encode(t.as_py() or "") + end) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, PACKED)


def _frequencies(packed: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column(0):
                seen = np.bincount(unpack(value.as_py()))
                if len(seen) > len(total):
                    seen, total = total, seen
                total[: len(seen)] += seen
        symbols = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(symbols), pa.array(total[symbols])], ["symbol", "count"])

    return packed.select("packed").mapInArrow(count, "symbol long, count long").groupBy("symbol").agg(F.sum("count").alias("count"))


def _blocks(packed: DataFrame, table: FrequencyTable) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard = Coder(table), TaskContext.get().partitionId()
        block, first, ids, tokens, waiting = 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            joined = np.concatenate(tokens)
            c = coder.encode(joined)
            row = [
                shard, block, first, ids, [len(t) for t in tokens], c.n, c.lanes, c.every, c.states.tobytes(), c.offsets.tobytes(), c.words.tobytes(),
                zlib.crc32(joined.tobytes()),
            ]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for doc_id, value in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                tokens.append(unpack(value.as_py()))
                waiting += len(tokens[-1])
                if waiting >= BLOCK_TOKENS:
                    yield close()
                    block, first, ids, tokens, waiting = block + 1, first + waiting, [], [], 0
        if ids:
            yield close()

    many, one = pa.list_(pa.int64()), pa.binary()
    schema = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("doc_ids", many), ("lengths", many), ("n_tokens", pa.int64()),
        ("lanes", pa.int32()), ("every", pa.int32()), ("states", one), ("offsets", one), ("words", one), ("crc32", pa.int64()),
    ])
    return packed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "packed").mapInArrow(encode, BLOCKS)


def write_token_blocks(docs: DataFrame, folder: str, end_id: int = 1, tokenizer_path: str | None = None) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``; other columns are ignored) into ``folder``.

    Texts are tokenized once; the frequency table, bounded by the vocabulary,
    is the only thing that passes through the driver.
    """
    packed = stored(tokenized(docs, end_id, tokenizer_path), "token-ids")
    counts = _frequencies(packed).toPandas()
    table = FrequencyTable.from_counts(counts["symbol"].to_numpy(), counts["count"].to_numpy())
    spark = docs.sparkSession
    rows = list(zip(table.symbols.tolist(), table.freqs.astype(int).tolist()))
    spark.createDataFrame(rows, "symbol long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")
    _blocks(packed, table).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit ids. Blocks decode in
    parallel; a block whose CRC-32 differs raises an error that names it.
    """
    rows = spark.read.parquet(f"{folder}/frequencies").orderBy("symbol").toPandas()
    freqs = rows["frequency"].to_numpy(np.uint64)
    table = FrequencyTable(rows["symbol"].to_numpy("<u4"), freqs, int(freqs.sum()).bit_length() - 1 if len(freqs) else 16)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # One row for each written shard, so this window stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table)
        for batch in batches:
            for at in range(batch.num_rows):
                b = {name: batch.column(i)[at].as_py() for i, name in enumerate(batch.schema.names)}
                states = np.frombuffer(b["states"], "<u8").reshape(-1, b["lanes"])
                coded = Coded(b["n_tokens"], b["lanes"], b["every"], states, np.frombuffer(b["offsets"], "<i8"), np.frombuffer(b["words"], "<u4"))
                raw = coder.decode(coded).astype("<u4").tobytes()
                if zlib.crc32(raw) != b["crc32"]:
                    raise ValueError(f"block {b['block']} of shard {b['shard']} is damaged")
                lengths = np.array(b["lengths"], np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                texts = [raw[4 * s : 4 * e] for s, e in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(starts + b["shard_start"] + b["first_token"]), pa.array(lengths), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "token_ids"],
                )

    return blocks.join(shards, "shard").mapInArrow(decode, TOKENS)
