"""Runs of repeated words against a plain search of every period."""

import random

import pyarrow as pa
import pytest

from claimwatch.llm.periodic_runs import find_runs, periodic_runs, run_digest
from claimwatch.llm.words import hash_words


def plain_runs(words: list, min_length: int = 6, min_exponent: int = 4) -> list[tuple]:
    found = []
    for q in range(1, len(words) // min_exponent + 1):
        equal = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        while start < len(equal):
            end = equal.index(False, start)
            own = words[start:end + q]
            smaller = any(own[p:] == own[:-p] for p in range(1, q))
            if end > start and len(own) >= max(min_length, min_exponent * q) and not smaller:
                found.append((start, len(own), q))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("limits", [(6, 4), (4, 2), (3, 3)])
def test_runs_of_made_up_words(limits):
    rng = random.Random(5)
    texts = []
    for _ in range(600):
        words: list[str] = []
        while len(words) < rng.randint(0, 60):
            words += rng.choices("abcdef"[:rng.choice([2, 3, 6])], k=rng.randint(1, 6)) * rng.choice([1, 1, 2, 4, 5, 7])
            del words[len(words) - rng.randint(0, 2):]
        texts.append(" ".join(words))
    found = find_runs(*hash_words(pa.array(texts)), *limits)
    assert [found.get(k, []) for k in range(len(texts))] == [plain_runs(t.split(), *limits) for t in texts]


def test_work_stays_level_in_long_periodic_texts():
    for text, run in (("same " * 200_000, (0, 200_000, 1)), ("a b c " * 50_000 + "d", (0, 150_000, 3))):
        assert find_runs(*hash_words(pa.array([text])), 6, 4) == {0: [run]}


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " \n\t", 0), (None, "a b " * 4, 0), (5, "x\xa0y " * 7 + "\n z", 0), (5, "x\xa0y " * 7 + "\n z", 0), (6, "one", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.text) for r in periodic_runs(docs).collect()))
    periodic = (5, [(0, 7, 1)], "x\xa0y z")
    assert got == [(0, [(0, 8, 2)], "a b"), (1, [], ""), (2, [], ""), (3, [], ""), periodic, periodic, (6, [], "one")]
    assert periodic_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        periodic_runs(docs, min_exponent=1)


def test_digest_takes_the_longest_run_then_the_first(spark):
    text = "a " * 6 + "b c " * 4 + "d e " * 4 + "f"
    row = run_digest(periodic_runs(spark.createDataFrame([(1, text), (2, "no runs")], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 6, 8, 2, 4000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
