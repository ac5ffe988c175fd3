"""Pack documents into training sequences of equal length by minimum bin slack."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from claimwatch.llm.tokens import word_tokenizer

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def least_slack(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to the capacity.

    Bit s of ``sums`` says that some choice among the lengths seen so far adds up to s. Counts are
    tried in powers of two, and the choice is read back from the sums before each step.
    """
    sums, mask, steps = 1, (1 << capacity + 1) - 1, []
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], capacity // length), 1
        while left and not sums >> capacity:
            times = min(times, left)
            steps.append((sums, length, times))
            sums |= sums << length * times & mask
            left, times = left - times, times * 2
        if sums >> capacity:
            break
    total, taken = sums.bit_length() - 1, defaultdict(int)
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            taken[length] += times
            total -= length * times
    return taken


class Packer:
    """Collects pieces of documents and gives them out as full sequences.

    A piece is (document's row, start, ids); rows are (doc_id, tokens in the document).
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next, self.left = capacity, first_sequence, defaultdict(list)
        self.n_left, self.out = 0, []

    def put(self, doc: tuple, start: int, ids: np.ndarray) -> None:
        self.left[len(ids)].append((doc, start, ids))
        self.n_left += 1

    def take(self, length: int) -> tuple:
        pieces = self.left[length]
        piece = pieces.pop()
        self.n_left -= 1
        if not pieces:
            del self.left[length]
        return piece

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids in pieces:
            self.out.append((doc[0], start, len(ids), crc32(ids), doc[1], self.next, offset, ids))
            offset += len(ids)
        self.next += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self.close([((doc_id, len(ids)), start, ids[start:start + self.capacity])])
        if whole < len(ids):
            self.put((doc_id, len(ids)), whole, ids[whole:])

    def fill(self, keep: int = 0) -> None:
        """Close sequences until at most ``keep`` pieces are left."""
        while self.n_left > keep:
            taken = least_slack({k: len(v) for k, v in self.left.items()}, self.capacity)
            for _ in range(min(len(self.left[k]) // n for k, n in taken.items())):
                pieces = [self.take(k) for k, n in taken.items() for _ in range(n)]
                slack = self.capacity - sum(len(x[2]) for x in pieces)
                if slack and self.n_left:  # only near the end: cut one more piece to fit
                    doc, start, ids = self.take(max(self.left))
                    pieces.append((doc, start, ids[:slack]))
                    self.put(doc, start + slack, ids[slack:])
                    slack = 0
                if slack:
                    self.close_last(pieces)
                else:
                    self.close(pieces)
                if not self.n_left or any(len(self.left.get(k, ())) < n for k, n in taken.items()):
                    break

    def close_last(self, pieces: list[tuple]) -> None:
        """Sequences with lengths that are powers of two, which need no padding."""
        total = sum(len(x[2]) for x in pieces)
        for room in (1 << k for k in reversed(range(total.bit_length())) if total >> k & 1):
            own = []
            while room:
                doc, start, ids = pieces.pop(0)
                own.append((doc, start, ids[:room]))
                if len(ids) > room:
                    pieces.insert(0, (doc, start + room, ids[room:]))
                room -= len(own[-1][2])
            self.close(own)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, window: int = 8192,
                   with_ids: bool = True) -> DataFrame:
    """Encode documents and pack them into sequences of at most ``capacity`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is a definition for the
    ``tokenizers`` library as JSON text. ``end_id`` follows each document. Returns a row for each
    piece: doc_id, start (the document's ids before it), length, ids_crc32, doc_tokens, sequence_id,
    offset in the sequence and, if asked for, token_ids (little-endian, 32 bits each).

    A long document fills whole sequences; its rest and short documents are chosen from a window of
    pieces so that each sequence has the least slack. Each partition packs its own documents, without
    a shuffle, and cuts its last tokens into sequences with powers of two as lengths, so nothing
    needs padding. A null or empty text is its end id alone. Repeated rows are packed as often as
    they come. An empty table gives an empty result.
    """
    def rows(packer: Packer) -> pa.RecordBatch:
        columns = list(zip(*packer.out)) or [()] * 8
        packer.out = []
        columns[7] = [x.tobytes() for x in columns[7]] if with_ids else [None] * len(columns[0])
        kinds = [pa.int64()] * 7 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], [x.split()[0] for x in SCHEMA.split(", ")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                packer.add(doc_id, np.frombuffer(words.ids(text.as_py() or "") + end, np.uint32))
                if packer.n_left >= window:
                    packer.fill(window // 2)
                if len(packer.out) >= 10_000:
                    yield rows(packer)
        packer.fill()
        yield rows(packer)

    out = docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
    return out if with_ids else out.drop("token_ids")
