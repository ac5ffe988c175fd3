"""Token ids in compact files: Huffman coded blocks that can be read independently.

A token file is a folder of two Parquet tables. ``codes`` has the code length of each id that
occurs; lengths alone fix a canonical code. ``blocks`` has the documents in ascending order of id,
some hundred thousand tokens a row: the documents' ids and token counts, the coded bits, and the bit
where every 256th token begins. From these checkpoints all stretches of a block are decoded side by
side, each step looking up one token of every stretch in a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from claimwatch.llm.tokens import word_tokenizer
from claimwatch.session import checkpoint_root

MOST_BITS, STRETCH = 18, 256
BLOCKS = ("part int, before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "checkpoints array<long>, bits binary")


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``most`` bits for positive counts, by merging packages."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    packages, levels = weights, []
    for _ in range(most - 1):
        pairs = packages[:len(packages) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        at = np.argsort(both, kind="stable")
        packages = both[at]
        levels.append(at < len(weights))
    lengths, taken = np.zeros(len(weights), np.int64), 2 * len(weights) - 2
    for single in reversed(levels):
        own = int(single[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    lengths[:taken] += 1
    out = np.empty(len(weights), np.int64)
    out[order] = lengths
    return out


def canonical_codes(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in the order of their codes, and each one's code shifted up to ``MOST_BITS`` bits."""
    order = np.lexsort((ids, lengths))
    steps = 1 << (MOST_BITS - lengths[order])
    return order, np.cumsum(steps) - steps


class Codec:
    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order, codes = canonical_codes(ids, lengths)
        self.code, self.length = np.zeros((2, int(ids.max(initial=0)) + 1), np.uint64)
        self.code[ids[order]], self.length[ids[order]] = codes >> (MOST_BITS - lengths[order]), lengths[order]
        self.token_at = np.zeros(1 << MOST_BITS, np.uint32)
        self.bits_at = np.ones(1 << MOST_BITS, np.int64)
        span = 1 << (MOST_BITS - lengths[order])
        self.token_at[:span.sum()], self.bits_at[:span.sum()] = np.repeat(ids[order], span), np.repeat(lengths[order], span)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        length = self.length[ids]
        ends = np.cumsum(length)
        at = ends - length
        wide = self.code[ids] << (np.uint64(64) - (at & np.uint64(31)) - length)
        words = np.zeros(int(ends[-1]) // 32 + 2 if len(ids) else 1, np.uint64)
        place = (at >> np.uint64(5)).astype(np.int64)
        np.add.at(words, place, wide >> np.uint64(32))
        np.add.at(words, place + 1, wide & np.uint64(0xFFFFFFFF))
        return words.astype(">u4").tobytes(), at[::STRETCH].astype(np.int64)

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        data = np.frombuffer(bits + bytes(4), np.uint8).astype(np.uint32)
        wide = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at, out = checkpoints.copy(), np.empty((STRETCH, len(checkpoints)), np.uint32)
        for row in out[:n]:
            place = np.minimum(at >> 3, len(wide) - 1)  # the last stretch may be shorter
            code = wide[place] >> (32 - MOST_BITS - (at & 7)).astype(np.uint32) & np.uint32((1 << MOST_BITS) - 1)
            row[:] = self.token_at[code]
            at += self.bits_at[code]
        return out.T.reshape(-1)[:n]


def block(part: int, before: int, docs: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
    """A block whose ids are not coded yet, only packed."""
    counts = [len(x) // 4 for _, x in docs]
    ids = np.frombuffer(b"".join(x for _, x in docs), np.uint32)
    planes = np.concatenate([ids.view(np.uint8)[k::4] for k in range(4)])  # bytes of one rank lie together
    packed = ZstdCompressor(level=1).compress(planes.tobytes())
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([sum(counts)], pa.int64()),
        pa.array([[x for x, _ in docs]], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
        pa.array([packed], pa.binary())], ["part", "before", "n_tokens", "doc_ids", "doc_tokens", "ids"])


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).reshape(-1)


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_tokens: int = 1 << 18) -> None:
    """Encode documents and write their ids to a new folder, in ascending order of ``doc_id``.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is a definition for the
    ``tokenizers`` library as JSON text; ``end_id`` follows each document. A null text counts as
    empty, a null id comes first, repeated rows are all written. The code comes from the counts of
    all ids in all documents, of which one number for each id reaches the driver.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokenizer(tokenizer), np.uint32(end_id).tobytes()
        part, before, held, n_held = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                held.append((doc_id, words.ids(text.as_py() or "") + end))
                n_held += len(held[-1][1]) // 4
                if n_held >= block_tokens:
                    yield block(part, before, held)
                    before, held, n_held = before + n_held, [], 0
        if held:
            yield block(part, before, held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch["ids"]:
                n = np.bincount(unpack(row.as_py()))
                yield pa.RecordBatch.from_pydict({"id": np.flatnonzero(n), "n": n[n > 0]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ids, lengths)
        for batch in batches:
            for k in range(len(batch)):
                bits, checkpoints = codec.encode(unpack(batch["ids"][k].as_py()))
                yield pa.RecordBatch.from_arrays([*batch.slice(k, 1).columns[:-1], pa.array([checkpoints], pa.list_(pa.int64())), pa.array([bits], pa.binary())],
                                                 [x.split()[0] for x in BLOCKS.split(", ")])

    staged = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
              .mapInArrow(stage, BLOCKS[:BLOCKS.index("checkpoints")] + "ids binary").checkpoint())
    rows = staged.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, lengths = rows["id"].to_numpy(), code_lengths(rows["n"].to_numpy())
    codes = pa.table({"id": pa.array(ids, pa.int64()), "bits": pa.array(lengths, pa.int64())})
    spark.createDataFrame(codes).coalesce(1).write.parquet(f"{path}/codes")
    staged.mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read a token file: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and, if asked for, token_ids."""
    codes = spark.read.schema("id long, bits long").parquet(f"{path}/codes").toArrow()  # one row for each id of the vocabulary
    ids, lengths = codes["id"].to_numpy(), codes["bits"].to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ids, lengths)
        for batch in batches:
            for row in range(len(batch)):
                part, before, n, docs, counts, checkpoints, bits = (batch[k][row] for k in range(7))
                tokens = codec.decode(bits.as_py(), checkpoints.values.to_numpy(), n.as_py())
                ends = np.cumsum(counts.values.to_numpy())
                own = [tokens[a:b].tobytes() for a, b in zip(np.append(0, ends[:-1]), ends)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part.as_py()] * len(own), pa.int32()), "doc_id": docs.values, "start": before.as_py() + ends - counts.values.to_numpy(),
                    "n_tokens": counts.values, "ids_crc32": pa.array(map(crc32, own), pa.int64()),
                    "token_ids": pa.array(own if with_ids else [None] * len(own), pa.binary())})

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each file part
    ahead = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    docs = (blocks.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids_crc32 long, token_ids binary")
            .join(F.broadcast(parts.select("part", ahead.alias("ahead"))), "part")
            .select("doc_id", (F.col("start") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32", "token_ids"))
    return docs if with_ids else docs.drop("token_ids")
