"""Find runs: stretches of a text that repeat one group of words several times over.

The repeated suffixes of each text are sorted, and their tree of common prefixes (the LCP intervals)
is walked from the leaves up. A node holds the places of its suffixes in order, each with its class:
the word to the left of it. Where two nodes meet, places of different classes form maximal pairs,
whose common words can be extended neither to the left nor to the right. A pair whose distance is
small against its common words is a run as it stands.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwatch.llm.words import U, hash_windows, hash_words, mix, slices, span_hashes, text_bytes

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def sort_suffixes(words: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """The suffixes whose first ``least`` words recur in their text, in word order, text by text."""
    n = len(words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    heads, full = hash_windows(words, bounds, least)
    places = np.flatnonzero(full)
    heads = mix(heads[places] ^ mix(text[places].astype(np.uint64) + U(1)))
    order = np.argsort(heads)
    same = np.flatnonzero(heads[order[1:]] == heads[order[:-1]])
    repeated = np.zeros(n + least, bool)
    repeated[places[order[same]]] = repeated[places[order[same + 1]]] = True

    # A suffix is compared by ranks of the words behind those already compared, which double each
    # time. Those behind repeated heads have ranks too, by their first words.
    kept = np.flatnonzero(repeated)
    repeated[kept + least] = True
    ranked = np.flatnonzero(repeated[:n])
    end = bounds[1:][text[ranked]]
    columns = [np.where(ranked + k < end, words[np.minimum(ranked + k, n - 1)], U(0)) for k in range(least)]
    order = np.lexsort([*columns[::-1], text[ranked]])
    differs = np.ones(len(order), bool)
    differs[1:] = text[ranked][order[1:]] != text[ranked][order[:-1]]
    for column in columns:
        differs[1:] |= column[order[1:]] != column[order[:-1]]
    rank = np.zeros(n + 1, np.int64)
    rank[ranked[order]] = np.maximum.accumulate(np.where(differs, np.arange(1, len(order) + 1), 0))
    tied, size = kept, least
    while len(tied):
        behind = tied + size
        key = rank[tied] * (n + 2) + np.where(behind < bounds[1:][text[tied]], rank[np.minimum(behind, n)], 0)
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        at, old = np.arange(len(tied)), rank[tied]
        first = np.append(True, key[1:] != key[:-1])
        group = np.append(True, old[1:] != old[:-1])
        rank[tied] = old + np.maximum.accumulate(np.where(first, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        tied, size = tied[~first | ~np.append(first[1:], True)], size * 2
    return kept[np.argsort(rank[kept])]


def common_words(words: np.ndarray, bounds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the one before it; none across texts."""
    text = np.searchsorted(bounds, order, side="right")
    a, b = order[:-1], order[1:]
    room = np.where(text[1:] == text[:-1], bounds[text[1:]] - np.maximum(a, b), 0)
    found, spans = np.zeros(len(room), np.int64), span_hashes(words)
    for step in (1 << k for k in reversed(range(int(room.max(initial=0)).bit_length()))):
        fits = np.flatnonzero(found + step <= room)
        i, j = a[fits] + found[fits], b[fits] + found[fits]
        found[fits[spans(i, i + step) == spans(j, j + step)]] += step
    return np.append(0, found)


class Places:
    """Places in order, cut into short lists so that adding one stays cheap however many there are."""

    __slots__ = ("lists", "firsts", "n")

    def __init__(self, place: int):
        self.lists, self.firsts, self.n = [[place]], [place], 1

    def put(self, place: int) -> tuple[int | None, int | None]:
        """Add a place and return its neighbours."""
        k = max(bisect(self.firsts, place) - 1, 0)
        own = self.lists[k]
        at = bisect(own, place)
        before = own[at - 1] if at else None
        after = own[at] if at < len(own) else self.firsts[k + 1] if k + 1 < len(self.firsts) else None
        own.insert(at, place)
        self.firsts[k] = own[0]
        self.n += 1
        if len(own) > 2000:
            self.lists[k:k + 1] = own[:1000], own[1000:]
            self.firsts.insert(k + 1, own[1000])
        return before, after


def find_runs(words: np.ndarray, bounds: np.ndarray, min_length: int, min_exponent: int) -> dict[int, list[tuple[int, int, int]]]:
    """For each text with runs a list of (start, length, period), ordered by start and period."""
    needed = lambda period: max(min_length, min_exponent * period) - period
    least = min(map(needed, range(1, min_length + 1)))
    order = sort_suffixes(words, bounds, least)
    shared = common_words(words, bounds, order)
    word, begins = words.tolist(), set(bounds.tolist())
    runs: dict[tuple[int, int], int] = {}

    def join(a: Places, b: Places, common: int) -> Places:
        """Put the smaller node into the larger one. In a run, the places one period apart are neighbours."""
        if a.n < b.n:
            a, b = b, a
        last = None
        for place in chain.from_iterable(b.lists):
            before, after = a.put(place)
            for i, j in ((before if before != last else None, place), (place, after)):
                if i is not None and j is not None and common >= needed(j - i) and (i in begins or word[i - 1] != word[j - 1]):
                    span = i, j + common
                    runs[span] = min(j - i, runs.get(span, j - i))  # multiples of a period form pairs too
            last = place
        return a

    open_nodes: list[tuple[int, Places]] = []
    node = None
    for place, common in zip([*order.tolist(), -1], [*shared.tolist(), 0]):
        while open_nodes and open_nodes[-1][0] >= max(common, 1):
            above, left = open_nodes.pop()
            node = join(left, node, above)
        if common >= least:
            open_nodes.append((common, node))
        else:  # what lies higher up has too few words in common
            while open_nodes:
                above, left = open_nodes.pop()
                node = join(left, node, above)
        node = Places(place)
    found: dict[int, list] = {}
    starts = np.array([start for start, _ in runs], np.int64)
    for text, ((start, end), period) in zip((np.searchsorted(bounds, starts, side="right") - 1).tolist(), runs.items()):
        insort(found.setdefault(text, []), (start - int(bounds[text]), end - start, period), key=lambda run: (run[0], run[2]))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [word for word, inside in zip(words, np.cumsum(depth).tolist()) if not inside]


def periodic_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """List the runs of each text, and give the text with only the first period of each.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are longest stretches without
    space, tab or line break. A run is a stretch with smallest period q (words q apart are equal) of
    at least ``min_length`` words and ``min_exponent`` (2 or more) times q that no neighbouring word
    extends. Returns for each row doc_id, runs (start, length and period in words, ordered by start
    and period) and text (the words kept, joined by one space).

    Each text is searched whole, within one task. Words are compared by 64-bit hashes, which within
    one text practically never collide. A null or empty text has no runs and an empty text. Repeated
    rows are treated alike. An empty table gives an empty result.
    """
    if min_exponent < 2:
        raise ValueError("a run repeats its period at least twice")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch["text"])
            for first, last in slices(at):
                words, bounds = hash_words(batch["text"].slice(first, last - first))
                runs = find_runs(words, bounds, min_length, min_exponent)
                texts = []
                for k in range(first, last):
                    own = data[at[k]:at[k + 1]].tobytes().split()
                    texts.append(b" ".join(collapse(own, runs[k - first]) if k - first in runs else own))
                listed = [[dict(zip(("start", "length", "period"), run)) for run in runs.get(k, ())] for k in range(last - first)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(listed, pa.list_(pa.struct(
                        [(name, pa.int64()) for name in ("start", "length", "period")]))), pa.array(texts, pa.string())], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, runs {RUNS}, text string")


def run_digest(found: DataFrame) -> DataFrame:
    """One row of plain columns for each text: its number of runs, the longest one, and hashes of all runs and of the text."""
    def line(run: Column) -> Column:
        return F.concat_ws(",", run["start"], run["length"], run["period"])

    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256")))
