"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measured
values and one bit for each rule that failed.  A policy is a named set of
rules, so a new policy, or the question what a single rule removes, is
answered from the bits without reading a text again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.llm.columns import add_columns, beside

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_shouted long")

#: Rule -> condition under which a document fails it, over the measured columns.  The position is the bit.
RULES: dict[str, str] = {
    "too_short": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "shouting": "10 * n_shouted > 3 * n_words",
}

#: Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_windows"),
    "v1": ("too_short", "repeated_windows", "symbols", "repeated_lines", "word_length", "shouting"),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text; null counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at exactly the six ASCII spaces
    n = len(words)
    windows = list(zip(words, words[1:], words[2:]))
    repeats = 0
    if len(set(windows)) < len(windows):
        seen: dict[tuple, int] = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        covered = -1
        for i, w in enumerate(windows):
            if seen[w] > 1:
                repeats += i + 2 - max(covered, i - 1)
                covered = i + 2
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    shouted = sum(w.endswith(b"!!") or len(w) > 3 and w.isupper() for w in words)
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, len(lines), shouted)


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in POLICIES[policy])


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measured values and ``failed_rules``, the bits of the failed rules.

    A null or empty text has no words and fails ``too_short``.  Columns named
    like a measure are replaced.
    """
    measured = add_columns(docs, [text], MEASURES, lambda texts: list(zip(*map(measure, texts))))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", reduce(lambda x, y: x.bitwiseOR(y), bits).cast("long"))


def passes(policy: str) -> Column:
    """True for ledger rows that fail none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """(rule, n_failed, n_only): documents that fail each rule, and those that only this rule rejects.

    Works on one row per distinct bit pattern, of which there are at most 2^rules.
    """
    patterns = (ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    return (patterns.select("bits", "n", F.inline(rules))
            .groupBy("rule").agg(
                F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only")))


def keep_good_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass ``policy``, with their own columns."""
    names = [*StructType.fromDDL(MEASURES).names, "failed_rules"]
    return beside(docs, names, lambda d: rule_ledger(d).where(passes(policy)))
