"""How often every hash occurs over a whole corpus, told to each block of documents in a few bits.

Documents are dealt into blocks of a few megabytes. Each block sends its distinct hashes, sorted
and cut by their leading bits into buckets; a bucket adds up what all blocks sent and answers each
block with one small number per hash, in the order in which the hashes came. A hash that a third of
all documents share costs one entry per block, and no task holds more than one block or bucket.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``doc_id`` and ``text`` with the block of each row, and the number of leading hash bits that name a bucket."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    block = F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(count))
    return docs.select(block.alias("block"), "doc_id", "text"), max(1, int(count - 1).bit_length())


def census(blocks: DataFrame, hashes: Callable[[pa.Table], np.ndarray], bits: int, short: bool = False) -> DataFrame:
    """For each block and bucket one byte per distinct hash: the binary logarithm of its count, rounded down.

    ``hashes`` gives the hashes of a block, repeats included; zero means that the whole corpus holds
    a hash once. With ``short``, only 32 bits after the bucket's are compared, which halves the data
    sent: a rare hash may then seem more frequent, never less.
    """
    cut = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    kind = np.uint32 if short else np.uint64

    def send(table: pa.Table) -> pa.Table:
        values, counts = np.unique(hashes(table), return_counts=True)
        at = np.append(np.searchsorted(values, cut), len(values))
        sent = (values >> np.uint64(32 - bits)).astype(kind) if short else values
        counts = np.minimum(counts, 255).astype(np.uint8)
        full = np.flatnonzero(np.diff(at))
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), table["block"][0].as_py() if len(table) else 0), pa.int64()),
            "hashes": pa.array([sent[at[b]:at[b + 1]].tobytes() for b in full], pa.binary()),
            "counts": pa.array([counts[at[b]:at[b + 1]].tobytes() for b in full], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), kind) for x in table["hashes"]]
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table["counts"]])
        _, which = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(which, weights=counts)
        levels = np.log2(total).astype(np.uint8)[which]
        at = np.cumsum([0, *map(len, parts)])
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "levels": pa.array([levels[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())})

    return (blocks.groupBy("block").applyInArrow(send, "bucket int, block long, hashes binary, counts binary")
            .groupBy("bucket").applyInArrow(add_up, "block long, bucket int, levels binary"))


def levels_of(values: np.ndarray, told: pa.Table) -> np.ndarray:
    """The census's answer for each of a block's hashes, given all rows that it has for the block."""
    _, which = np.unique(values, return_inverse=True)
    told = told.sort_by("bucket")
    return np.frombuffer(b"".join(x.as_py() for x in told["levels"]), np.uint8)[which]
