"""Exact de-duplication by sorting whole texts and comparing neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwatch.session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """The text without spaces, tabs, newlines, vertical tabs, form feeds and carriage returns; null gives ''."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and first row of each run of equal texts in a sorted partition.

    Only ids and digests of the run that is still open are held, never its texts.
    """
    held, begins, last, at_edge = [], [], None, True

    def closed(rows: pa.Table, begins: np.ndarray, last_too: bool) -> pa.RecordBatch:
        nonlocal at_edge
        first = np.flatnonzero(begins)
        run = np.cumsum(begins) - 1
        edge = np.zeros(len(first), bool)
        edge[0], edge[-1] = at_edge, last_too or (at_edge and len(first) == 1)
        at_edge = False
        out = pa.table({
            "doc_id": rows["doc_id"], "n_chars": rows["n_chars"], "text_sha256": rows["text_sha256"],
            "keep_id": rows["doc_id"].take(pa.array(first[run])), "keep_chars": rows["n_chars"].take(pa.array(first[run])),
            "group_size": np.diff(np.append(first, len(begins)))[run], "at_edge": edge[run],
            "first": np.asarray(begins)})
        return out.combine_chunks().to_batches()[0]

    for batch in batches:
        if not len(batch):
            continue
        texts = batch["content"]
        new = np.ones(len(batch), bool)
        new[0] = last is None or texts[0].as_py() != last
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        last = texts[-1].as_py()
        rows = pa.Table.from_batches([batch.select(["doc_id", "n_chars", "text_sha256"])])
        cut = np.flatnonzero(new)[-1] if new.any() else 0
        if new.any() and (cut or held):
            yield closed(pa.concat_tables([*held, rows[:cut]]), np.concatenate([*begins, new[:cut]]), False)
            held, begins = [], []
        held.append(rows[cut:])
        begins.append(new[cut:])
    if held:
        yield closed(pa.concat_tables(held), np.concatenate(begins), True)


def content_groups(docs: DataFrame) -> DataFrame:
    """Group texts that are equal but for white space, and choose the row of each group that stays.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns for each row doc_id, keep_id,
    group_size, kept and text_sha256 (of the text without white space). The longest original text
    stays, then the smallest id. Null counts as an empty text, and all empty texts are equal. Of
    repeated rows with one id each is counted and marked kept if its id stays. An empty table gives
    an empty result.

    Sampled splitters deal the rows into ranges of the sorted order, which each task sorts and reads
    once. The splitters hold a text's first bytes, a hash of the rest, length and id, so that copies
    of one text spread over many ranges; a run cut by a range's edge is put together afterwards,
    from at most two rows for each range.
    """
    content = without_white_space(F.col("text"))
    rows = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), content.alias("content"))
    order = [F.substring("content", 1, 16), F.xxhash64("content"), F.col("n_chars").desc(), F.col("doc_id")]
    runs = (rows.repartitionByRange(*order)
            .sortWithinPartitions(*order[:2], "content", *order[2:])
            .select("doc_id", "n_chars", "content", F.sha2(F.col("content"), 256).alias("text_sha256"))
            .mapInArrow(compare_neighbours, "doc_id long, n_chars long, text_sha256 string, keep_id long,"
                                            "keep_chars long, group_size long, at_edge boolean, first boolean"))
    checkpoint_root(docs.sparkSession)
    runs = runs.checkpoint()  # the ranges' edges and the rows must come from one and the same sort
    joined = (runs.where("at_edge and first").groupBy("text_sha256")
              .agg(F.min_by("keep_id", F.struct(-F.col("keep_chars"), "keep_id")).alias("whole_keep"),
                   F.sum("group_size").alias("whole_size")))
    whole = runs.join(F.broadcast(joined), "text_sha256", "left")  # at most two rows for each range
    keep = F.coalesce("whole_keep", "keep_id")
    return whole.select("doc_id", keep.alias("keep_id"), F.coalesce("whole_size", "group_size").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
