"""Find credentials in texts by pattern and by entropy.

Assignments to secret-like names, cloud access keys and long hexadecimal strings are found by
their patterns.  Other keys look random: a window slides over every long token, and the
Shannon entropy of the characters in it is updated from the counts of the one character that
enters and the one that leaves.  A token counts when its highest entropy reaches the
threshold of its character class, unless the allow list explains it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclens.llm.spans import add_matches, listed, match_spans, outside

NAME = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
PATTERNS = {
    "assign": NAME + r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"[0-9a-f]{16,}+",
    # Long tokens that mix letters and digits.
    "entropy": r"(?<![A-Za-z0-9+/_=-])(?=[+/_=-]*+[A-Za-z][A-Za-z+/_=-]*+[0-9]|[+/_=-]*+[0-9][0-9+/_=-]*+[A-Za-z])"
               r"[A-Za-z0-9+/_=-]{20,}+",
}
WINDOW = 20
# Bits per character in the window from which a token looks random, by character class.
THRESHOLDS = {r"^[0-9a-fA-F-]+$": 3.2, r"^[A-Za-z0-9]+$": 3.7, r"^": 3.9}
# Identifiers, versioned names and paths of words are random-looking but no secrets.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
    r"|^([A-Za-z]+|[0-9]+)([_/=+-]+([A-Za-z]+|[0-9]+))*+$"
    r"|(?i)example|sample|placeholder|x{6}")


def window_entropy(token: Column, size: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``size`` neighbours in ``token``.

    With ``c`` copies of each character in a window, its entropy is ``log2(size) - sum(c *
    log2(c)) / size``.  A step changes that sum only by the counts of two characters.
    """
    def held(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    # How much one more copy of a character adds to the sum, by the copies there are.
    sums = [c * math.log2(c) if c else 0.0 for c in range(size + 1)]
    steps = F.array(*[F.lit(b - a) for a, b in zip(sums, sums[1:])])

    def enter(so_far: Column, char: Column) -> Column:
        # The window before the character enters, without the one that leaves.
        window = so_far["window"]
        kept = F.right(window, F.lit(size - 1))
        leaves = F.when(F.length(window) == size, F.get(steps, held(kept, F.left(window, F.lit(1))))).otherwise(0.0)
        total = so_far["total"] + F.get(steps, held(kept, char)) - leaves
        return F.struct(F.concat(kept, char).alias("window"), total.alias("total"), least(so_far).alias("least"))

    def least(so_far: Column) -> Column:
        return F.when(F.length(so_far["window"]) == size,
                      F.least(so_far["least"], so_far["total"])).otherwise(so_far["least"])

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    total = F.aggregate(F.split(token, ""), start, enter, least)
    return F.log2(F.lit(float(size))) - total / size


def _has_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, PATTERNS["assign"], 2)) >= 12


def _random(token: Column) -> Column:
    threshold = F.coalesce(*[F.when(token.rlike(k), F.lit(v)) for k, v in THRESHOLDS.items()])
    return F.when(token.rlike(ALLOWED), F.lit(False)).otherwise(window_entropy(token) >= threshold)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Find secrets in the whole text of every document.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty.  Returns per row
    ``doc_id``; ``n_assign, n_access, n_hex``, the matches of each pattern; ``base_sha256``,
    the digest of those spans listed as ``kind:start:end``; and ``spans``, the same list with
    the high-entropy tokens that none of them touches.
    """
    rows = add_matches(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                       "text", PATTERNS)
    rows = rows.select("doc_id", match_spans("assign", 0, _has_value).alias("assign"),
                       match_spans("access", 1).alias("access"), match_spans("hex", 2).alias("hex"),
                       match_spans("entropy", 3, _random).alias("entropy"))
    rows = rows.withColumn("base", F.concat("assign", "access", "hex"))
    spans = F.concat("base", outside(F.col("entropy"), F.col("base")))
    return rows.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(F.col("base"), ("start", "rank")), 256).alias("base_sha256"),
        listed(spans, ("start", "rank")).alias("spans"))
