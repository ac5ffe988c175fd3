"""Spelling variants against a plain comparison of all words."""

import random
from collections import Counter

import pytest

from claimwatch.llm.spelling_variants import letter_runs, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def plain(texts: list, ratio: int = 2) -> dict:
    counts = Counter(word for text in texts for word in letter_runs(text))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if counts[b] >= ratio * counts[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {a: (counts[a], len(near[a]), form.get(a), counts.get(form.get(a)), root(a)) for a in counts}


def test_made_up_words(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcé", k=rng.randint(4, 8))) for _ in range(500)]
    texts = [None, "", "1 2", *[" ".join(rng.choices(words, [1 / (k + 1) for k in range(500)], k=400)) for _ in range(40)]]
    texts += ["chains " * 40 + "chain " * 20 + "chainz " * 80 + "chai5 " + "CHAINz " * 3 + "Éclairs éclairs " * 4] * 2
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, n int")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs).collect()}
    assert got == plain(texts)
    assert got["chain"][2:] == ("chainz", 166, "chainz") and "Éclairs" in got
    assert spelling_variants(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(docs, ratio=1)


def test_forms_are_followed_to_the_last(spark):
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb", "abbbbb", "bbbbbb"]
    docs = spark.createDataFrame([(" ".join([word] * 3 * 2 ** k),) for k, word in enumerate(chain)], "text string")
    rows = {r.word: (r.form, r.root) for r in spelling_variants(docs).collect()}
    assert rows == {word: (next_word, "bbbbbb") for word, next_word in zip(chain, [*chain[1:], None])}


def test_only_latin_letters_make_words():
    assert letter_runs("Ab-cÉÿ×÷ĀßZ’s\U0001f600x\u0085y_z") == ["ab", "cÉÿ×÷", "ßz", "s", "x", "y", "z"]
    assert letter_runs(None) == []
