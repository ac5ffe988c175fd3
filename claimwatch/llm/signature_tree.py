"""Set similarity join with trees of token bitmaps, for documents as sets of word shingles.

1. A census tells every document which of its shingles occur elsewhere. One that lacks too many of
   them to reach the threshold has no partner, and most documents end here.
2. Two sets that reach the threshold share one of their rarest shingles. Those link the remaining
   documents, each distinct set once, into families, and partners are always of one family.
3. Each family is searched with a signature tree. A node holds the OR-combined bitmaps of its sets
   and the range of their sizes; pairs of nodes are followed down together and dropped as soon as
   their common bits or sizes allow no pair that reaches the threshold, or all their sets are
   connected already. Pairs that remain are compared in full.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.llm.census import BLOCK_BYTES, census, in_blocks, levels_of
from claimwatch.llm.graph import components
from claimwatch.llm.words import hash_windows, hash_words, mix
from claimwatch.session import checkpoint_root

LEAF, FAN_OUT = 16, 4


def shingles(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and where each text's begin; a short text is one shingle."""
    words, bounds = hash_words(texts, fold_case=True)
    values, full = hash_windows(words, bounds, size)
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < size))
    for n in range(1, size):
        at = bounds[short[np.diff(bounds)[short] == n]]
        if len(at):
            whole, _ = hash_windows(words, bounds, n)
            values[at] = mix(whole[at] + np.uint64(n))
            full[at] = True
    which = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[full]
    values = values[full]
    order = np.lexsort((values, which))
    values, which = values[order], which[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (which[1:] != which[:-1])
    return values[new], np.searchsorted(which[new], np.arange(len(bounds)))


class SignatureTree:
    """Sorted sets of 64-bit tokens, with the sizes that they had before unshared tokens were left out."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int):
        bits = int(np.clip(1 << int(np.median(sizes) * 8).bit_length(), 512, 1 << 16))
        self.sets, self.sizes, self.percent = sets, sizes, percent
        self.bits = np.zeros((len(sets), bits // 64), np.uint64)
        for row, tokens in zip(self.bits, sets):
            on = np.zeros(bits, bool)
            on[tokens % np.uint64(bits)] = True
            row[:] = np.packbits(on).view(np.uint64)
        self.hidden = np.array([len(x) for x in sets]) - np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        self.part = np.arange(len(sets))
        self.levels = [self.combine(self.bits, sizes, sizes, self.hidden, LEAF)]
        while len(self.levels[-1][0]) > 1:
            self.levels.append(self.combine(*self.levels[-1], FAN_OUT))

    @staticmethod
    def combine(bits, least, most, hidden, width):
        at = np.arange(0, len(bits), width)
        return (np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(least, at),
                np.maximum.reduceat(most, at), np.maximum.reduceat(hidden, at))

    def connect(self) -> np.ndarray:
        """For each set the first set that links connect it with."""
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, i, j = stack.pop()
            bits, least, most, hidden = self.levels[level]
            width = LEAF * FAN_OUT ** level
            parts = self.part[i * width:(i + 1) * width], self.part[j * width:(j + 1) * width]
            if all((x == parts[0][0]).all() for x in parts):
                continue
            high = max(least[i], least[j])
            if i != j and (100 * min(most[i], most[j]) < self.percent * high or 100 * (
                    int(np.bitwise_count(bits[i] & bits[j]).sum()) + min(hidden[i], hidden[j])) < self.percent * high):
                continue
            if level:
                below = len(self.levels[level - 1][0])
                own = range(i * FAN_OUT, min((i + 1) * FAN_OUT, below)), range(j * FAN_OUT, min((j + 1) * FAN_OUT, below))
                stack += [(level - 1, a, b) for a in own[0] for b in own[1] if i != j or a <= b]
            else:
                self.compare(i * LEAF, j * LEAF)
        return self.part

    def compare(self, i: int, j: int) -> None:
        a, b = slice(i, i + LEAF), slice(j, j + LEAF)
        common = np.bitwise_count(self.bits[a, None] & self.bits[None, b]).sum(-1, dtype=np.int64)
        common += np.minimum(self.hidden[a, None], self.hidden[None, b])
        able = 100 * common >= self.percent * np.maximum(self.sizes[a, None], self.sizes[None, b])
        for x, y in np.argwhere(able & (self.part[a, None] != self.part[None, b])) + (i, j):
            if self.part[x] != self.part[y]:
                shared = len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True))
                if 100 * shared >= self.percent * (self.sizes[x] + self.sizes[y] - shared):
                    keep, drop = sorted((self.part[x], self.part[y]))
                    self.part[self.part == drop] = keep


def similar_documents(docs: DataFrame, percent: int = 75, size: int = 5, chunk: int = 4096,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Link documents whose shingle sets overlap by ``percent`` of their union, and follow the links.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns for each row doc_id, n_shingles
    and component_id, the smallest id reachable by links. Letters A-Z count as a-z. A text of fewer
    than ``size`` words is one shingle; a null, empty or blank text has none and no links. Repeated
    rows and equal texts are one set with many owners. An empty table gives an empty result.

    No link is missed: every step before the full comparison only drops pairs that cannot reach the
    threshold. A family above ``chunk`` sets is cut up, and each pair of its parts is one task's work.
    """
    blocks, bits = in_blocks(docs, block_bytes)

    def describe(key, table: pa.Table, told: pa.Table) -> pa.Table:
        values, at = shingles(table["text"], size)
        levels = levels_of(values, told) if len(values) else np.zeros(0, np.uint8)
        digests, tokens, rarest = [], [], []
        for a, b in zip(at[:-1], at[1:]):
            own, level = values[a:b], levels[a:b]
            shared = own[level > 0]
            room = (b - a) - -(-percent * (b - a) // 100) - (b - a - len(shared)) + 1
            able = b > a and room > 0
            digests.append(blake2b(own.tobytes(), digest_size=16).digest() if able else None)
            tokens.append(shared.tobytes() if able else None)
            rarest.append(shared[np.argsort(level[level > 0], kind="stable")[:room]].view(np.int64) if able else None)
        return pa.table({"doc_id": table["doc_id"], "n_shingles": np.diff(at), "same": pa.array(digests, pa.binary()),
                         "tokens": pa.array(tokens, pa.binary()), "rarest": pa.array(rarest, pa.list_(pa.int64()))})

    told = census(blocks, lambda table: shingles(table["text"], size)[0], bits, short=True)
    checkpoint_root(docs.sparkSession)
    sets = (blocks.groupBy("block").cogroup(told.groupBy("block"))
            .applyInArrow(describe, "doc_id long, n_shingles long, same binary, tokens binary, rarest array<long>").checkpoint())
    able = sets.where("same is not null")
    owners = able.groupBy("same").agg(F.min("doc_id").alias("first_id"), F.first("rarest").alias("rarest"))

    keys = owners.select("first_id", F.explode("rarest").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("first_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    families = components(keys.join(hubs, "key").select(F.col("first_id").alias("a"), "b"))
    parts = families.groupBy("component").agg(F.ceil(F.count("*") / chunk).cast("int").alias("parts"))

    part, other = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    units = (families.join(parts, "component").select(F.col("node").alias("doc_id"), "component", part.alias("part"), other.alias("other"))
             .select("doc_id", "component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))

    def search(table: pa.Table) -> pa.Table:
        ids, rows = np.unique(table["doc_id"].to_numpy(), return_index=True)  # rows may repeat
        table = table.take(rows)
        tokens, sizes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["tokens"]], table["n_shingles"].to_numpy()
        order = np.lexsort((ids, sizes, [x[0] for x in tokens]))  # sets with one smallest token are often alike
        first = SignatureTree([tokens[k] for k in order], sizes[order], percent).connect()
        return pa.table({"a": ids[order], "b": ids[order][first]})

    links = (units.join(able.select("doc_id", "n_shingles", "tokens"), "doc_id")
             .groupBy("component", "i", "j").applyInArrow(search, "a long, b long"))
    classes = owners.join(components(links), F.col("first_id") == F.col("node"), "left").select(
        "same", F.coalesce("component", "first_id").alias("component_id"))
    return (able.join(classes, "same").select("doc_id", "n_shingles", "component_id")
            .union(sets.where("same is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))
