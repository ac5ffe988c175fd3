"""Quality rules: repetition inside a document, and lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.llm.words import BYTE_CODES, SPACE, hash_windows, mix, slices, span_hashes, text_bytes, word_spans
from claimwatch.session import checkpoint_root

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
HASHES = ["sketch", "content"]


def measure_slice(piece: np.ndarray, own: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each text of a slice, and its distinct lines with the words that they hold."""
    docs = len(own) - 1
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[own])
    spans = span_hashes(BYTE_CODES[piece])
    starts, ends = word_spans(piece, own)
    words, bounds = spans(starts, ends), np.searchsorted(starts, own)

    windows, full = hash_windows(words, bounds, 5)
    text_of = np.repeat(np.arange(docs), np.diff(bounds))
    _, which, times = np.unique(windows[full] ^ mix(text_of[full].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    twice = np.zeros(len(words), bool)
    twice[np.flatnonzero(full)] = times[which] > 1
    covered = twice.copy()
    for k in range(1, 5):
        covered[k:] |= twice[:max(0, len(words) - k)]
    begins = np.unique(np.concatenate([own[:-1], np.flatnonzero(piece == 10) + 1]))
    begins = begins[begins < len(piece)]
    stops = np.append(begins[1:], len(piece))
    stops = stops - (piece[stops - 1] == 10) if len(begins) else stops[:0]
    line_text = np.searchsorted(own, begins, side="right") - 1
    at = np.append(np.searchsorted(starts, begins), len(starts))
    held = np.diff(at)
    some = held > 0
    # A line's smallest window hash: most edits of a long line keep it. Shorter lines have only their own hash.
    last, owner = np.uint64(2 ** 64 - 1), line_text[some]
    lines = mix(span_hashes(words)(at[:-1][some], at[1:][some]) + held[some].astype(np.uint64))
    inside = np.arange(len(words)) + 5 <= np.repeat(at[1:], held)
    least = np.minimum.reduceat(np.where(inside, windows, last), at[:-1][some]) if some.any() else lines
    variants = np.where(least == last, lines, least)
    sketch = np.full(docs, last)
    np.minimum.at(sketch, owner, variants)
    content = mix(span_hashes(words)(bounds[:-1], bounds[1:]) + np.diff(bounds).astype(np.uint64))
    salt = mix(line_text[some].astype(np.uint64) + np.uint64(1))
    exact = np.unique(spans(begins[some], stops[some]) + (stops - begins)[some].astype(np.uint64) ^ salt, return_index=True)[1]
    _, first, which = np.unique(lines ^ salt, return_index=True, return_inverse=True)
    held = np.bincount(which, weights=held[some], minlength=len(first)).astype(np.int64)
    order = np.argsort(line_text[some][first], kind="stable")
    return {
        "n_words": np.diff(bounds), "word_chars": per_text(~SPACE[piece] & ((piece & 0xC0) != 0x80)), "n_symbols": per_text(SYMBOLS[piece]),
        "n_dup_lines": np.bincount(line_text[some], minlength=docs) - np.bincount(line_text[some][exact], minlength=docs),
        "n_repeat_words": np.diff(np.concatenate([[0], np.cumsum(covered)])[bounds]), "sketch": sketch.view(np.int64), "content": content.view(np.int64),
        "line_counts": np.bincount(line_text[some][first], minlength=docs), "lines": lines[first][order].view(np.int64), "line_words": held[order],
        "variants": variants[first][order].view(np.int64)}


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = text_bytes(batch["text"])
        for first, last in slices(at):
            own = measure_slice(data[at[first]:at[last]], at[first:last + 1] - at[first])
            ends = pa.array(np.concatenate([[0], np.cumsum(own["line_counts"])]), pa.int32())
            rows = batch.slice(first, last - first)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows["doc_id"], "host": rows["host"], **{k: own[k] for k in (*COUNTS, *HASHES)},
                "lines": pa.ListArray.from_arrays(ends, pa.array(own["lines"])),
                "line_words": pa.ListArray.from_arrays(ends, pa.array(own["line_words"])),
                "variants": pa.ListArray.from_arrays(ends, pa.array(own["variants"]))})


def each_line(rows: DataFrame, *columns: str) -> DataFrame:
    """A row for each distinct line of each document."""
    return rows.select(*columns, F.explode(F.arrays_zip("lines", "line_words", "variants")).alias("of")).select(
        *columns, F.col("of.lines").alias("line"), F.col("of.line_words").alias("words"), F.col("of.variants").alias("variant"))


def judge_quality(docs: DataFrame, min_words: int = 10, repeat_percent: int = 20, min_documents: int = 10,
                  share: float = 0.001, left_percent: int = 20) -> DataFrame:
    """Judge documents by their own repetition and by what is left without lines that their host repeats.

    Needs ``doc_id``, ``text`` and ``source``, the host; other columns are ignored. Returns for each
    row doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    n_common_words (words in removed lines). ``base_failed`` marks fewer than ``min_words`` words, or
    over ``repeat_percent`` of them in repeated five-word windows. Of the others, a document stays if
    ``left_percent`` of its words do without the common lines.

    A line, white space evened out, is common if at least ``min_documents`` different documents and
    the given share of its host's have it. Documents with the same words in the same order are one,
    so added copies change no verdict, and copies are judged alike.

    Near copies make each other's lines common. So that their text is not lost, one of them stays: of
    the documents to be dropped, those with at least 19 in 20 words in common lines or edited
    versions of them are grouped by their smallest line hash, and of each group of half of
    ``min_documents`` or more the one with the fewest edited words is kept, with its copies.

    A null text counts as empty, a null source as ''. An empty table gives an empty result.
    """
    lists = ["lines", "line_words", "variants"]
    checkpoint_root(docs.sparkSession)
    rows = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), "text")
            .mapInArrow(measure, f"doc_id long, host string, {', '.join(f'{k} long' for k in (*COUNTS, *HASHES))}, {', '.join(f'{k} array<long>' for k in lists)}")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    lines = each_line(rows, "row", "host", "content")
    hosts = rows.groupBy("host").agg(F.approx_count_distinct("content").alias("documents"))
    common = (lines.groupBy("host", "line", "content").agg(F.min("variant").alias("variant"))
              .groupBy("host", "line").agg(F.count("*").alias("different"), F.min("variant").alias("variant"))
              .where(F.col("different") >= min_documents)
              .join(hosts, "host").where(F.col("different") >= share * F.col("documents")).select("host", "line", "variant").checkpoint())
    removed = lines.join(common.select("host", "line"), ["host", "line"]).groupBy("row").agg(F.sum("words").alias("removed"))
    words, left = F.col("n_words"), F.col("n_words") - F.col("n_common_words")
    failed = (words < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * words)
    depleted = ~F.col("base_failed") & (100 * left < left_percent * words)
    judged = (rows.join(removed, "row", "left").withColumn("n_common_words", F.coalesce("removed", F.lit(0)))
              .withColumn("base_failed", failed).withColumn("depleted", depleted)
              .select("row", "doc_id", "host", *COUNTS, *HASHES, "base_failed", "depleted", "n_common_words",
                      *(F.when(F.col("depleted"), F.col(k)).alias(k) for k in lists)).checkpoint())
    spared = (each_line(judged.where("depleted"), "row", "host", *HASHES, "n_words", "n_common_words")
              .join(common.select("host", "variant").distinct(), ["host", "variant"])
              .groupBy("row", "host", *HASHES, "n_words", "n_common_words").agg(F.sum("words").alias("known"))
              .where(20 * F.col("known") >= 19 * words)
              .groupBy("host", *HASHES).agg(F.min(left).alias("edited"))
              .groupBy("host", "sketch").agg(F.count("*").alias("different"), F.min_by("content", F.struct("edited", "content")).alias("content"))
              .where(2 * F.col("different") >= min_documents).select("host", "content").distinct().withColumn("spared", F.lit(True)))
    columns = ["doc_id", *COUNTS, "base_failed"]
    return (judged.where(~F.col("depleted")).select(*columns, (~F.col("base_failed")).alias("kept"), "n_common_words")
            .union(judged.where("depleted").join(spared, ["host", "content"], "left")
                   .select(*columns, F.col("spared").isNotNull().alias("kept"), "n_common_words")))
