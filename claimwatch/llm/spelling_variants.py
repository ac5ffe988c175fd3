"""Group spelling variants: words one letter apart, each under the most frequent form near it.

A word's letters, counted but not ordered, are a binary vector with one place for each letter and
occurrence. One inserted or deleted letter changes one place of it, a replaced letter two. Letters are dealt
into a few parts, so that words one letter apart have equal vectors once the right one or two parts
are left out: a signature for each choice of the other parts finds them all by equality. As vectors
say nothing about order, a signature also holds the half of the word that the change leaves alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.session import checkpoint_root

#: For texts in Latin-1: A-Z become a-z, and what is no Latin letter becomes a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def letter_runs(text: str | None) -> list[str]:
    """The longest stretches of Latin letters (A-Z, a-z and U+00C0 to U+00FF), with A-Z alone in lower case."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).decode("latin-1").split()


def count_words(docs: DataFrame, min_length: int, most: int = 500_000) -> DataFrame:
    """Each word with its number of occurrences; a task holds at most ``most`` words and those of one text."""
    def rows(counts: Counter) -> pa.RecordBatch:
        kept = [(word, n) for word, n in counts.items() if len(word) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in kept], t) for k, t in enumerate((pa.string(), pa.int64()))], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(letter_runs(text.as_py()))
                if len(counts) > most:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vector_parts(letters: list[str], parts: int, left_out: int) -> Iterator[str]:
    """Ordered letters without those of ``left_out`` of the parts, for each choice of parts."""
    dealt = [""] * parts
    for letter in letters:
        dealt[ord(letter) % parts] += letter
    for choice in combinations(range(parts), parts - left_out):
        yield f"{choice[0]}{choice[-1]}{''.join([dealt[k] for k in choice])}"


def signatures(word: str) -> Iterator[tuple[int, str]]:
    """Signatures that find the word as the first (1), the second (2) or either (3) of two words one letter apart."""
    n, letters = len(word), sorted(word)
    middle = (n - 1) // 2
    for vector in vector_parts(letters, 4, 2):  # one letter replaced: two places differ
        yield 3, f"{n}={vector}<{word[:n // 2]}"
        yield 3, f"{n}={vector}>{word[n // 2:]}"
    for vector in vector_parts(letters, 3, 1):  # the second has one letter more: one place differs
        yield 1, f"{n}+{vector}<{word[:n // 2]}"
        yield 1, f"{n}+{vector}>{word[n // 2:]}"
        yield 2, f"{n - 1}+{vector}<{word[:middle]}"
        yield 2, f"{n - 1}+{vector}>{word[middle + 1:]}"


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (a, b) with their counts (a_n, b_n) that one inserted, deleted or replaced letter sets apart."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 2000) for k in range(0, batch.num_rows, 2000)):
                own = [(k, *s) for k, word in enumerate(part["word"].to_pylist()) for s in signatures(word)]
                at, role, text = zip(*own)
                yield pa.RecordBatch.from_arrays([part["word"].take(pa.array(at)), part["n"].take(pa.array(at)), pa.array(role, pa.int32()), pa.array(text)],
                                                 ["word", "n", "role", "signature"])

    signed = words.mapInArrow(sign, "word string, n long, role int, signature string").withColumn("signature", F.xxhash64("signature"))
    # Conditions on both sides at once leave the sides alike, so that words are signed and shuffled once.
    ordered = F.expr("a.role + 10 * b.role = 21 or a.role + 10 * b.role = 33 and a.word < b.word")
    pairs = signed.alias("a").join(signed.hint("merge").alias("b"), (F.col("a.signature") == F.col("b.signature")) & ordered & (F.levenshtein("a.word", "b.word", 1) == 1))
    return pairs.select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n")).distinct()


def follow(forms: DataFrame) -> DataFrame:
    """The last form (root) that each word reaches, from each word's next ``form``; steps double each time."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """For each frequent word the more frequent form of it that is one letter away.

    Needs ``text``; other columns are ignored. Words are stretches of Latin letters with at least
    ``min_length`` letters and ``min_count`` occurrences in all texts together. Returns word, n (its
    occurrences), n_near (words one inserted, deleted or replaced letter away), form (the most
    frequent of these, the first in code-point order of equals, if it is ``ratio`` times as frequent
    or more; else null), form_n (its occurrences) and root (what following forms ends at; the word
    itself without a form).

    Null and empty texts have no words. Repeated rows count as often as they come. An empty table
    gives an empty result.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent, so that following them ends")
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, min_length).where(F.col("n") >= min_count).checkpoint()
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    best = F.min(F.struct(-F.col("near_n"), F.col("near").alias("form")))
    near = near_words(words).select(both.alias("pair")).select("pair.*").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.col1") >= ratio * F.col("n"), F.struct(F.col("best.form"), (-F.col("best.col1")).alias("form_n"))).alias("best")).checkpoint()
    roots = follow(near.where("best is not null").select("word", "best.form"))
    return near.join(roots, "word", "left").select(
        "word", "n", "n_near", "best.form", "best.form_n", F.coalesce("root", "word").alias("root"))
