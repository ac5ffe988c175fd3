"""Text operators against plain single-machine versions, on rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimwatch.llm.content_sort import content_groups
from claimwatch.llm.graph import components
from claimwatch.llm.hash_tree import shard_documents
from claimwatch.llm.line_frequency import judge_quality
from claimwatch.llm.packing import least_slack, pack_documents
from claimwatch.llm.preferences import preference_examples
from claimwatch.llm.private_spans import find_private_spans
from claimwatch.llm.repeated_passages import remove_repeated_passages
from claimwatch.llm.signature_tree import similar_documents
from claimwatch.llm.source_mix import mix_sources
from claimwatch.llm.token_file import code_lengths, read_token_file, write_token_file
from claimwatch.llm.tokens import read_tokenizer
from claimwatch.session import run_dir
from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, source string, n_words string, size string, kept string"  # names that results use too


def texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, original = prose(60), prose(300)
    near = original.split(" ")
    near[100] = "changed"
    return [
        None, "", " \t\n\x0b\f\r", "one", "One", "a b c d", "A  b\nc d", original, original, original.replace(" ", "\n", 3),
        " ".join(near), f"{prose(40)}\n{passage} {prose(50)}", f"{prose(30)} {passage}", f"{passage}\n{passage}", prose(9000), "same " * 80,
        "x" * 50_000, "\xa0   nb\x1csp  \n \n end<|endoftext|> Σ'ς don't", "line of its own\n" * 4 + "#|$", *[prose(rng.randint(1, 90)) for _ in range(30)],
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111 1111 1111 é +1 (234) 567-8901) +12 4111-1111-1111-1112"]  # invented data


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3, text, ("s1", "s2", None)[k % 3], "-", "-", "-") for k, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def plain():
    return {k * 3: text or "" for k, text in enumerate(texts())}


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def repeated(words: list, size: int, counts: Counter) -> list[bool]:
    marks = [False] * len(words)
    for k in range(len(words) - size + 1):
        if counts[tuple(words[k:k + size])] > 1:
            marks[k:k + size] = [True] * size
    return marks


def windows(words: list, size: int) -> list[tuple]:
    return [tuple(words[k:k + size]) for k in range(len(words) - size + 1)]


def test_repeated_passages(docs, plain):
    words = {k: t.encode().split() for k, t in plain.items()}
    counts = Counter(w for x in words.values() for w in windows(x, 35))
    got = by_id(remove_repeated_passages(docs, block_bytes=20_000))
    for k, own in words.items():
        marks = repeated(own, 35, counts)
        kept = b" ".join(w for w, gone in zip(own, marks) if not gone)
        assert (got[k].n_words, got[k].n_removed, got[k].kept_sha256) == (len(own), sum(marks), hashlib.sha256(kept).hexdigest())
        assert got[k].kept_text == kept.decode()


def test_content_groups(docs, plain):
    groups = defaultdict(list)
    for k, t in plain.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t)].append((-len(t), k))
    got = by_id(content_groups(docs))
    for content, rows in groups.items():
        for _, k in rows:
            assert (got[k].keep_id, got[k].group_size, got[k].kept) == (min(rows)[1], len(rows), k == min(rows)[1])
            assert got[k].text_sha256 == hashlib.sha256(content.encode()).hexdigest()


def test_quality_counts(docs, plain):
    got = by_id(judge_quality(docs))
    for k, t in plain.items():
        words, lines = t.encode().split(), [x for x in t.split("\n") if x.encode().split()]
        twice = sum(repeated(words, 5, Counter(windows(words, 5))))
        assert (got[k].n_words, got[k].word_chars, got[k].n_symbols, got[k].n_dup_lines, got[k].n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), twice)
        assert got[k].base_failed == (len(words) < 10 or 100 * twice > 20 * len(words))


def test_common_lines_deplete_documents_but_copies_do_not(spark):
    own = lambda k: " ".join(f"w{k}x{i}" for i in range(12))
    shared, copied = " ".join(f"menu{i}" for i in range(90)), "\n".join(own(f"c{i}") for i in range(5))
    rows = [(k, f"{shared}\n{own(k)}", "h") for k in range(30)] + [(100 + k, copied, "h") for k in range(30)]
    got = by_id(judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert not any(got[k].kept for k in range(30)) and all(got[100 + k].kept for k in range(30))


@pytest.mark.parametrize("n_lines", [1, 2, 3, 6])
def test_common_text_on_several_lines(spark, n_lines):
    menu = [f"menu{i}" for i in range(90)]
    shared = "\n".join(" ".join(menu[k::n_lines]) for k in range(n_lines))
    rows = [(k, f"{shared}\n" + " ".join(f"w{k}x{i}" for i in range(20)), "h") for k in range(200)]
    assert not any(r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect())


def test_added_copies_change_no_verdict(spark):
    menu = " ".join(f"menu{i}" for i in range(90))
    rows = [(k, f"{menu}\n" + " ".join(f"w{k}x{i}" for i in range(12)), "h") for k in range(40)]
    rows += [(100 + k, rows[0][1], "h") for k in range(30)]
    assert not any(r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect())


def test_one_of_many_near_copies_stays(spark):
    rows = []
    for k in range(60):
        words = [f"word{i}" for i in range(400)]
        words[k * 6] = f"edit{k}"
        rows.append((k, "\n".join(" ".join(words[i:i + 20]) for i in range(0, 400, 20)), "h"))
    got = by_id(judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert 1 <= sum(r.kept for r in got.values()) < 10


def test_similar_documents(docs, plain):
    sets = {}
    for k, t in plain.items():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), t).encode().split()
        sets[k] = set(windows(words, 5)) or ({tuple(words)} if words else set())
    part = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    for chunk in (4096, 2):
        got = by_id(similar_documents(docs, chunk=chunk, block_bytes=20_000))
        assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == {k: (len(sets[k]), part[k]) for k in sets}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(1000, 1001), (5, 5)], "a long, b long").repartition(8)
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {k: 0 for k in range(301)} | {1000: 1000, 1001: 1000}


def test_private_spans(docs, plain):
    last = max(plain)
    row = by_id(find_private_spans(docs))[last]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (2, 2, 1, 1)
    for span in row.spans.split(","):
        kind, a, b = span.split(":")
        assert plain[last][int(a):int(b)] in ("a@b.c", "_d@e.f", "1.2.3.4", "5.6.7.8", "4111 1111 1111 1111", "+1 (234) 567-8901"), kind


def test_credentials_short_ones_included(spark):
    # All credentials are made up for this test.
    rng = random.Random(3)
    word = lambda n: "".join(rng.choices("abcdefghkmnpqrstuvwxyz", k=n))
    mixed = lambda n: word(n - 3) + str(rng.randint(100, 999))
    rows, planted = [], {}
    for i in range(400):
        prose = " ".join(word(rng.randint(2, 9)) for _ in range(12))
        secret = mixed(rng.randint(7, 12)) if i % 2 else mixed(32)
        name = rng.choice(["password: ", "Password=", "passwd: ", "secret: '", "auth token = "])
        if i % 4 < 2:
            planted[i] = secret
            prose += f" {name}{secret}"
        else:  # not credentials: numbered names and links, and a name without a value
            prose += f" the password: see page {rng.randint(10, 99)} of {word(12)}-{word(6)}-{rng.randint(1, 9)} at {word(7)}{rng.randint(10, 99)}"
        rows.append((i, f"{prose} {word(5)}"))
    texts_of = dict(rows)
    found = {r.doc_id: [texts_of[r.doc_id][int(a):int(b)] for _, a, b in (s.split(":") for s in r.spans.split(",") if s)]
             for r in find_private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    caught = [i for i, secret in planted.items() if any(secret in s for s in found[i])]
    assert len(caught) >= 0.9 * len(planted)
    assert sum(bool(found[i]) for i in texts_of if i not in planted) <= 0.05 * len(planted)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(plain, name: str, end: int) -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return {k: np.array(tokenizer.encode(t, add_special_tokens=False).ids + [end], np.uint32) for k, t in plain.items()}


def test_packing(docs, plain):
    ids, pieces, sequences = encoded(plain, "byte_bpe_50k.json", 1), defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, read_tokenizer(tokenizer_path("byte_bpe_50k.json"))).collect():
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert (r.ids_crc32, r.doc_tokens, bytes(r.token_ids)) == (crc32(own), len(ids[r.doc_id]), own.tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in (*pieces.values(), *sequences.values()):
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
    assert {k: sum(n for _, n in v) for k, v in pieces.items()} == {k: len(v) for k, v in ids.items()}
    assert all((n := sum(x for _, x in v)) <= 2048 and n & (n - 1) == 0 for v in sequences.values())


def test_least_slack_is_optimal():
    rng = random.Random(3)
    for _ in range(200):
        counts = Counter(rng.randint(1, 30) for _ in range(rng.randint(1, 8)))
        sums = {0}
        for x in counts.elements():
            sums |= {s + x for s in sums if s + x <= 40}
        taken = least_slack(counts, 40)
        assert sum(k * n for k, n in taken.items()) == max(sums) and all(n <= counts[k] for k, n in taken.items())


def test_token_file_round_trip(spark, docs, plain):
    ids, path, at = encoded(plain, "word_bpe_49k.json", 2), run_dir(spark, "test", "tokens"), 0
    write_token_file(docs, path, read_tokenizer(tokenizer_path("word_bpe_49k.json")), block_tokens=700)
    got = by_id(read_token_file(spark, path))
    for k in sorted(ids):
        assert (got[k].start, got[k].n_tokens, bytes(got[k].token_ids)) == (at, len(ids[k]), ids[k].tobytes())
        at += len(ids[k])


def test_code_lengths_are_limited_and_complete():
    for counts in ([5], [1, 1], [2 ** k for k in range(30)], list(range(1, 500))):
        lengths = code_lengths(np.array(counts), 12)
        assert lengths.max() <= 12 and (len(counts) == 1 or sum(2.0 ** -lengths) == 1)


def test_shards(docs, plain):
    got = by_id(shard_documents(docs, buckets=4))
    slots = defaultdict(list)
    for k, r in got.items():
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24) and (r.size, r.text_crc32) == (len(plain[k].encode()) + 8, crc32(plain[k].encode()))
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_source_mix(docs, plain):
    sizes = {k: len(t.encode().split()) for k, t in plain.items()}
    totals = [sum(n for k, n in sizes.items() if k // 3 % 3 == s) for s in range(3)]
    got = by_id(mix_sources(docs, group=4))
    assert {k: r.taken for k, r in got.items()} == {k: r.taken for k, r in by_id(mix_sources(docs, group=4)).items()}
    for s in range(3):
        rows = [r for k, r in got.items() if k // 3 % 3 == s]
        assert all(r.source_size == totals[s] and r.size == sizes[r.doc_id] and r.taken in (0, r.size, 2 * r.size) for r in rows)
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(r.size for r in rows) and rows[0].target <= 2 * totals[s] + 1e-6


def test_preferences(spark):
    # Invented turns.
    chosen, rejected = [("user", "hi"), ("assistant", "yes <|end|>")], [("user", "hi"), ("assistant", "no"), (None, None)]
    rows = [(1, s, k, *t) for s, turns in (("chosen", chosen), ("rejected", rejected)) for k, t in enumerate(turns)]
    rows += [rows[0], (2, "chosen", 0, "user", "alone"), (3, "other", 0, "user", "x")]
    got = {r.pair_id: r for r in preference_examples(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2} and got[1].differs and got[1].prompt == "<|user|>\nhi<|end|>\n" and got[2].prompt == got[2].rejected == ""
    assert [got[1].chosen[a:b] for a, b in got[1].chosen_loss] == ["yes < |end|><|end|>"]
    assert [got[1].rejected[a:b] for a, b in got[1].rejected_loss] == ["no<|end|>"]


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_keep_documents_without_an_id(spark, name, stage):
    own = lambda k: " ".join(f"w{k}x{i}" for i in range(40))
    rows = [(None, own("a"), "s"), (None, own("b"), "s"), (None, "same " * 40, "s"), (7, own("c"), "s")]
    rows = rows if name == "quality" else rows[:2] + rows[3:]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = Counter(r.doc_id for r in stage(spark, table, "").collect())
    assert set(got) == {None, 7} and got[None] >= 2 and (name in ("mixture", "packing") or got[None] == 2)


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    for f in (remove_repeated_passages, content_groups, judge_quality, similar_documents, find_private_spans, shard_documents, mix_sources):
        assert f(none).count() == 0, f
    assert pack_documents(none, read_tokenizer(tokenizer_path("byte_bpe_50k.json"))).count() == 0
    path = run_dir(spark, "test", "empty_tokens")
    write_token_file(none, path, read_tokenizer(tokenizer_path("word_bpe_49k.json")))
    assert read_token_file(spark, path).count() == 0
