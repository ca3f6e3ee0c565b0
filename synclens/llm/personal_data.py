"""Find personal data in texts by pattern and by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers are found by
their patterns.  Other numbers may be personal too, such as local phone numbers or national
ids.  Several labelers vote on each of them: its format, a list of words that name such
numbers, its surroundings and its make-up.  Expectation-maximisation over the vote counts of the
whole corpus estimates how far each labeler can be trusted, without any true label, and the
resulting probabilities train a naive Bayes classifier that decides on every number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclens.llm.spans import add_matches, listed, match_spans, outside
from synclens.llm.text import materialise

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![A-Za-z0-9+.])\(?(?:[0-9]++(?:[\x20()/.-]{1,2}+[0-9]++){1,6}+|[0-9]{7,}+)(?![A-Za-z0-9])",
}
BASE = ("email", "ip", "card", "phone")
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Words that come before personal numbers, and before other ones.
PERSONAL_WORDS = "phone|tel|telephone|call|mobile|cell|fax|ssn|passport|account|iban|licence|license"
OTHER_WORDS = "page|version|chapter|section|isbn|issn|order|invoice|year|total|price|figure|table"
# Shapes of local phone numbers and national ids, and of dates, amounts and versions.
PERSONAL_SHAPES = r"^\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
OTHER_SHAPES = r"^[0-9]{1,4}([/.-])[0-9]{1,2}\1[0-9]{1,4}$|^[0-9]+[.][0-9]+$|^[0-9]{1,3}([.\x20][0-9]{3})+$"
LABELERS = ("shape", "word", "near", "digits")
ROUNDS = 50


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def _is_card(match: Column) -> Column:
    number = digits(match)
    return F.when(F.length(number).between(16, 19), luhn(number)).otherwise(F.lit(False))


# How each labeler votes on a number: 1 personal, 0 not, -1 no opinion.
def _shape(match: Column, before: Column, after: Column) -> Column:
    return F.when(match.rlike(PERSONAL_SHAPES), 1).when(match.rlike(OTHER_SHAPES), 0).otherwise(-1)


def _word(match: Column, before: Column, after: Column) -> Column:
    lead = F.right(before, F.lit(24))
    return (F.when(lead.rlike(rf"(?i)\b({PERSONAL_WORDS})\b[^A-Za-z]*$"), 1)
            .when(lead.rlike(rf"(?i)\b({OTHER_WORDS})\b[^A-Za-z]*$"), 0).otherwise(-1))


def _near(match: Column, before: Column, after: Column) -> Column:
    around = F.concat_ws(" ", F.right(before, F.lit(60)), F.left(after, F.lit(60)))
    return F.when(around.rlike(r"@|\+[0-9]|(?i)\b(contact|name|address)\b"), 1).otherwise(0)


def _digits(match: Column, before: Column, after: Column) -> Column:
    return F.when(F.length(digits(match)).between(9, 12), 1).otherwise(0)


def _features(match: Column, before: Column, after: Column) -> Column:
    """What the classifier sees: digits, groups, and the separator used."""
    n = F.least(F.length(digits(match)), F.lit(16)).cast("string")
    groups = F.size(F.split(match, "[^0-9]+")).cast("string")
    return F.array(n, groups, F.regexp_extract(match, "[0-9]([^0-9])", 1))


def learn(counts: Sequence[tuple[tuple[int, ...], tuple[str, ...], int]]) -> set[tuple[str, ...]]:
    """Features of the numbers that are more likely personal than not.

    ``counts`` says how often each combination of votes and features occurs: a table whose
    size depends on the labelers and features alone.  Every labeler starts as right in
    seven of ten votes.
    """
    def normal(yes: float, no: float) -> float:
        return yes / (yes + no) if yes + no else 0.0

    total = sum(n for _, _, n in counts)
    if not total:
        return set()
    prior = 0.3
    trust = [{(vote, truth): 0.7 if vote == truth else 0.3 for vote in (0, 1) for truth in (0, 1)}
             for _ in LABELERS]
    personal: list[float] = []
    for _ in range(ROUNDS):
        personal = []
        for votes, _, _ in counts:
            odds = [1 - prior, prior]
            for table, vote in zip(trust, votes):
                if vote >= 0:
                    odds = [odds[truth] * table[vote, truth] for truth in (0, 1)]
            personal.append(normal(odds[1], odds[0]))
        prior = (sum(p * n for p, (_, _, n) in zip(personal, counts)) + 1) / (total + 4)
        for k, table in enumerate(trust):
            for truth in (0, 1):
                # Ten earlier votes, seven of them right, keep a labeler's meaning.
                seen = [3.0 + 4.0 * (vote == truth) for vote in (0, 1)]
                for p, (votes, _, n) in zip(personal, counts):
                    if votes[k] >= 0:
                        seen[votes[k]] += n * (p if truth else 1 - p)
                for vote in (0, 1):
                    table[vote, truth] = seen[vote] / sum(seen)
    weight: dict[tuple[int, str, int], float] = {}
    sides = [1.0, 1.0]
    for p, (_, features, n) in zip(personal, counts):
        for truth, part in ((1, p * n), (0, (1 - p) * n)):
            sides[truth] += part
            for k, value in enumerate(features):
                weight[k, value, truth] = weight.get((k, value, truth), 0.1) + part
    found = set()
    for features in {f for _, f, _ in counts}:
        odds = list(sides)
        for k, value in enumerate(features):
            odds = [odds[t] * weight.get((k, value, t), 0.1) / sides[t] for t in (0, 1)]
        if odds[1] > odds[0]:
            found.add(features)
    return found


def personal_spans(docs: DataFrame) -> DataFrame:
    """Find personal data in the whole text of every document.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty.  Returns per row
    ``doc_id``; ``n_email, n_ip, n_card, n_phone``, the matches of each pattern;
    ``base_sha256``, the digest of those spans listed as ``kind:start:end``; and ``spans``, the
    same list with the personal numbers that none of them touches.
    """
    rows = add_matches(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                       "text", PATTERNS)
    passes = {"ip": lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "card": _is_card,
              "phone": lambda m: F.length(digits(m)).between(8, 15)}
    votes = {"shape": _shape, "word": _word, "near": _near, "digits": _digits}
    rows = rows.select(
        "doc_id", *[match_spans(k, i, passes.get(k)).alias(k) for i, k in enumerate(BASE)],
        match_spans("number", len(BASE), lambda m: F.length(digits(m)) >= 7,
                    {**votes, "features": _features}).alias("number"))
    rows = rows.withColumn("base", F.concat(*BASE))
    rows = materialise(rows.withColumn("number", outside(F.col("number"), F.col("base"))),
                       "personal-spans")

    votes = F.array(*[F.col(f"s.{k}") for k in LABELERS])
    counts = rows.select(F.explode("number").alias("s")).groupBy(
        votes.alias("votes"), F.col("s.features").alias("features")).count()
    personal = learn([(tuple(v), tuple(f), n) for v, f, n in counts.collect()])

    order = ("rank", "start")
    chosen = F.array(*[F.lit("|".join(f)) for f in sorted(personal)]).cast("array<string>")
    added = F.filter("number", lambda s: F.array_contains(chosen, F.array_join(s["features"], "|")))
    plain = F.transform(added, lambda s: F.struct(*[s[k].alias(k) for k in ("start", "end", "kind", "rank")]))
    return rows.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(listed(F.col("base"), order), 256).alias("base_sha256"),
        listed(F.concat("base", plain), order).alias("spans"))
