"""Remove passages that recur anywhere in a corpus, found with automata over words.

Every window of ``size`` consecutive words is counted over all documents. Where windows in a row
recur, they form a recurring passage, which windows laid end to end (and one at its end) cover.
These become the patterns of an Aho-Corasick automaton: one for each block of documents, holding
the passages that the block has a part in, so that the automata together hold every recurring
passage and each document streams through one of them. Words are single letters to the automaton.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimwatch.llm.census import BLOCK_BYTES, census, in_blocks, levels_of
from claimwatch.llm.words import hash_windows, hash_words

SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, n_passages long, kept_text string"


def as_letters(words: np.ndarray, used: np.ndarray) -> str:
    """One letter for each word; words outside of ``used`` share the first letter."""
    known = np.unique(words[used])
    at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
    letters = np.where(known[at] == words, at % 1_000_000 + 1, 0) if len(known) else np.zeros(len(words), np.int64)
    letters += (letters >= 0xD800) * 0x800  # no surrogates
    return letters.astype("<u4").tobytes().decode("utf-32-le")


def covered_words(words: np.ndarray, bounds: np.ndarray, repeated: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a repeated window, and how many recurring passages begin in each text."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    first, last = edges[::2], edges[1::2] - 1
    if not len(first):
        return np.zeros(len(words), bool), np.zeros(len(bounds) - 1, np.int64)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, last + size, -1)
    letters = as_letters(words, np.cumsum(depth[:-1]) > 0)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for a, b in zip(first.tolist(), last.tolist()):
        for at in (*range(a, b, size), b):
            automaton.add_word(letters[at:at + size])
    automaton.make_automaton()
    depth[:] = 0
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        ends = np.fromiter((end for end, _ in automaton.iter(letters[a:b])), np.int64) + a
        ends = ends[repeated[ends - size + 1]]  # beyond a million words in a block, two may share a letter
        np.add.at(depth, ends - size + 1, 1)
        np.add.at(depth, ends + 1, -1)
    return np.cumsum(depth[:-1]) > 0, np.diff(np.searchsorted(first, bounds))


def remove_repeated_passages(docs: DataFrame, size: int = 35, with_text: bool = True,
                             block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Drop each word that a window of ``size`` words covers which also starts elsewhere in the corpus.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns for each row doc_id, n_words,
    n_removed, kept_sha256 (of the kept words joined by single spaces), n_passages and, if asked
    for, kept_text. All copies of a passage go, the first included, and windows are judged on the
    input. A null text counts as empty; a repeated row is a copy like any other; texts below
    ``size`` words stay whole; an empty table gives an empty result. Windows are told apart by
    64-bit hashes.
    """
    blocks, bits = in_blocks(docs, block_bytes)

    def windows(table: pa.Table) -> np.ndarray:
        values, full = hash_windows(*hash_words(table["text"]), size)
        return values[full]

    def remove(key, table: pa.Table, told: pa.Table) -> pa.Table:
        words, bounds = hash_words(table["text"])
        values, full = hash_windows(words, bounds, size)
        repeated = np.zeros(len(words), bool)
        if full.any():
            repeated[full] = levels_of(values[full], told) > 0
        gone, passages = covered_words(words, bounds, repeated, size)
        digests, texts = [], []
        for k, text in enumerate(table["text"]):
            own = ~gone[bounds[k]:bounds[k + 1]]
            kept = (text.as_py() or "").encode().split()
            kept = b" ".join(kept if own.all() else compress(kept, own.tolist()))
            digests.append(hashlib.sha256(kept).hexdigest())
            texts.append(kept.decode() if with_text else None)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(bounds), "n_removed": removed,
                         "kept_sha256": digests, "n_passages": passages, "kept_text": pa.array(texts, pa.string())})

    told = census(blocks, windows, bits)
    out = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(remove, SCHEMA)
    return out if with_text else out.drop("kept_text")
