"""Find personal data and credentials: fixed patterns, and a classifier learnt from voting labelers.

Four kinds are found by pattern and checked by rule. Long words that mix letters and digits may be
credentials, which no one pattern covers; so may shorter ones that follow a name such as "password:".
Three labelers vote on each: its format, words from a
list near it, and how it stands in its context. Expectation-maximisation over the counts of votes
estimates how reliable each labeler is and how likely each combination is right; with these as
labels a naive Bayes classifier of the span itself is trained, which decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwatch.session import checkpoint_root

# A match can only begin where its first run of characters does, or where the last match ended.
# Saying so, and never giving back characters of a run, keeps the search linear on any text.
LOCAL, DIGIT = "[A-Za-z0-9._%+-]", "[0-9]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = rf"(?:\G|(?<!{DIGIT})){DIGIT}++\.{DIGIT}++\.{DIGIT}++\.{DIGIT}++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LONG_WORD = r"""[A-Za-z0-9_=:"'/+-]{%d,}+"""
# The search stops only at = and :, then looks back for a name.
NAMED_VALUE = r"""[=:](?<=(?i:passw(?:or)?d|passphrase|pwd|secret|token|api.?key|access.?key|private.?key)["']?\x20?[=:])[\x20"']{0,2}+[!-~&&[^"',;]]{%d,}+"""

FORMAT = r"""^[A-Z]{4}[A-Z0-9]{12,}$|[=:"'][0-9a-f]{12,}["']?$|[=:"'][A-Za-z0-9/+]{20,}["']?$"""
CREDENTIAL_WORDS = r"(?i)passw|passphrase|secret|token|credential|api.?key|access.?key|private.?key|akia|asia"
SPAN = "array<struct<start:int,end:int,match:string>>"


def spans(text: Column, pattern: str) -> Column:
    """All matches with their places in code points, from the matches and the text between them."""
    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        own = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.when(pair["match"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(own)).alias("found")).cast(f"struct<at:int,found:{SPAN}>"))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found")), step)["found"]


def luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    def value(place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return F.when(place % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


KINDS = {
    "email": (EMAIL, lambda text: text.contains("@"), lambda m: F.lit(True)),
    "ip": (IP, lambda text: text.rlike(r"[0-9]\.[0-9]"), lambda m: F.forall(F.split(m, r"\."), lambda x: x.cast("double") <= 255)),
    "card": (CARD, lambda text: text.rlike(r"[0-9][\x20-]?[0-9]"),
             lambda m: F.when(F.length(digits(m)).between(14, 19), luhn(digits(m))).otherwise(False)),
    "phone": (PHONE, lambda text: text.contains("+"), lambda m: F.length(digits(m)).between(10, 15)),
}


def valid_spans(text: Column, kind: str) -> Column:
    """The matches of a kind that pass its rule; most texts are spared the search."""
    pattern, maybe, valid = KINDS[kind]
    return F.when(maybe(text), F.filter(spans(text, pattern), lambda s: valid(s["match"]))).otherwise(F.array().cast(SPAN)).alias(kind)


VOTES = ["format", "listed", "context"]
TRAITS = ["length", "digits", "letters"]


def named_values(text: Column, least: int) -> Column:
    """What follows a credential's name and = or :, without quotes and the space between."""
    def value(span: Column) -> Column:
        match = F.regexp_replace(span["match"], "^[=:][\\x20\"']*", "")
        return F.struct((span["end"] - F.length(match)).alias("start"), span["end"].alias("end"), match.alias("match"))

    return F.transform(spans(text, NAMED_VALUE % least), value)


def candidates(text: Column, long: Column, named: Column) -> Column:
    """Words with letters and digits, the labelers' votes on them and the traits that the classifier sees.

    A named value that is part of a long word counts once, as that word.
    """
    def describe(span: Column) -> Column:
        match = span["match"]
        before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
        share = F.length(digits(match)) * 10 / F.length(match)
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), match.rlike(FORMAT).alias("format"),
            F.concat(before, match).rlike(CREDENTIAL_WORDS).alias("listed"),
            (match.rlike("[=:\"']") | before.rlike("[=:][\\x20\"']*$") | ~match.rlike("[a-z]")).alias("context"),
            F.least(F.length(match) / 8, F.lit(6)).cast("int").alias("length"), share.cast("int").alias("digits"),
            (match.rlike("[a-z]").cast("int") + 2 * match.rlike("[A-Z]").cast("int")).alias("letters"))

    mixed = lambda span: span["match"].rlike("[0-9]") & span["match"].rlike("[A-Za-z]")
    apart = lambda span: mixed(span) & ~F.exists(long, lambda w: mixed(w) & (w["start"] < span["end"]) & (span["start"] < w["end"]))
    return F.transform(F.concat(F.filter(long, mixed), F.filter(named, apart)), describe)


def label_model(counts: list[tuple[tuple[bool, ...], int]], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """For each combination of votes the chance that it is right, by expectation-maximisation."""
    share, rates = 0.5, [(0.8, 0.2)] * len(VOTES)  # how often a labeler says yes to right and wrong spans
    chance: dict[tuple[bool, ...], float] = {}
    total = sum(n for _, n in counts)
    for _ in range(rounds):
        for votes, _ in counts:
            yes = share * math.prod(r if v else 1 - r for v, (r, _) in zip(votes, rates))
            no = (1 - share) * math.prod(r if v else 1 - r for v, (_, r) in zip(votes, rates))
            chance[votes] = yes / (yes + no)
        right = sum(n * chance[v] for v, n in counts)
        share = (right + 1) / (total + 2)
        rates = [((sum(n * chance[v] for v, n in counts if v[k]) + 4) / (right + 5),
                  (sum(n * (1 - chance[v]) for v, n in counts if v[k]) + 1) / (total - right + 5)) for k in range(len(VOTES))]
    return chance


def find_private_spans(docs: DataFrame, threshold: float = 0.9, min_length: int = 16, min_named_length: int = 6) -> DataFrame:
    """Mark e-mail and IP addresses, payment cards, phone numbers and credentials in each text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns for each row doc_id, n_email,
    n_ip, n_card, n_phone, base_sha256 (of these four kinds' spans), spans (all, credentials
    included, as kind:start:end joined by commas; code points, end exclusive) and n_credential.
    A credential has at least ``threshold`` chance by the classifier and overlaps no other span. It
    holds a letter and a digit and has ``min_length`` characters, or ``min_named_length`` after a name
    such as password, token or api_key with = or :. A
    null text counts as empty. Repeated rows are marked alike; a table without candidates trains
    nothing. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = [valid_spans(text, kind) for kind in KINDS]
    digit = text.rlike("[0-9]")
    words = docs.select("doc_id", text.alias("text"), *found, F.when(digit, spans(text, LONG_WORD % min_length)).alias("long"),
                        F.when(digit, named_values(text, min_named_length)).alias("named"))
    rows = words.select("doc_id", *KINDS, candidates(F.col("text"), F.col("long"), F.col("named")).alias("unsure")).checkpoint()

    seen = rows.select(F.explode("unsure").alias("span")).select("span.*")
    table = seen.groupBy(*VOTES, *TRAITS).agg(F.count("*").alias("n"))  # votes and traits have few values each
    chance = label_model([(tuple(r[k] for k in VOTES), r["n"]) for r in table.groupBy(*VOTES).agg(F.sum("n").alias("n")).collect()])
    right, wrong, weights = 1.0, 1.0, {}
    for row in table.collect():
        p = chance[tuple(row[k] for k in VOTES)]
        right, wrong = right + p * row["n"], wrong + (1 - p) * row["n"]
        for trait in TRAITS:
            old = weights.setdefault(trait, {}).get(row[trait], (0.1, 0.1))
            weights[trait][row[trait]] = old[0] + p * row["n"], old[1] + (1 - p) * row["n"]

    def score(span: Column) -> Column:
        total = F.lit(math.log(right / wrong))
        for trait, values in weights.items():
            for value, (a, b) in sorted(values.items()):
                total = total + F.when(span[trait] == value, math.log(a / right) - math.log(b / wrong)).otherwise(0.0)
        return total

    order = [*KINDS, "credential"]
    place = lambda kind: lambda s: F.struct(s["start"].alias("start"), F.lit(order.index(kind)).alias("kind"), s["end"].alias("end"))
    base = F.array_sort(F.concat(*[F.transform(kind, place(kind)) for kind in KINDS]))
    added = F.filter(F.coalesce("unsure", F.array()), lambda s: (score(s) >= math.log(threshold / (1 - threshold))) & ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))) if weights else F.array().cast(SPAN)
    names = F.array(*map(F.lit, order))
    joined = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    return (rows.withColumn("base", base).withColumn("added", F.transform(added, place("credential")))
            .select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS], F.sha2(joined("base"), 256).alias("base_sha256"),
                    joined(F.array_sort(F.concat("base", "added"))).alias("spans"), F.size("added").cast("long").alias("n_credential")))
