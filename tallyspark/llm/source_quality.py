"""What each quality rule would reject of every source, as a basis for mixing weights.

A text is measured once, with built-in functions only.  Its failed rules
become bits, and each source is summed up by pattern of bits, so the rules are
told apart on at most 32 rows a source however many documents it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import WS_CLASS, WS_RUN, is_blank, strip_ws

WORD_CHAR = "[^" + WS_CLASS[1:]
#: Rule -> condition under which it rejects a document.  The position is the bit.
RULES: dict[str, str] = {
    "word_count": "words < 50 OR words > 100000",
    "word_length": "chars < 3 * words OR chars > 10 * words",
    "symbols": "10 * hashes > words",
    "letters": "10 * with_letter < 8 * words",
    "repeated_lines": "10 * repeats > 3 * lines",
}


def source_quality(docs: DataFrame) -> DataFrame:
    """Documents and tokens of each source, and the shares that each rule and any rule rejects.

    Words are runs of characters other than Unicode white space.  Blank lines
    don't count, and lines are compared without white space at their ends.
    A null text counts as empty and fails ``word_count`` alone; a null source
    is a source of its own.
    """
    text = F.col("text")
    lines = F.filter(F.transform(F.split("text", "\n"), strip_ws), lambda line: ~is_blank(line))
    measured = docs.select("source", F.coalesce("text", F.lit("")).alias("text")).select(
        "source", F.regexp_count(text, F.lit(f"(?U){WORD_CHAR}++")).cast("long").alias("words"),
        F.length(F.regexp_replace("text", WS_RUN, "")).cast("long").alias("chars"),
        (F.length("text") - F.length(F.replace(text, F.lit("#"), F.lit("")))).alias("hashes"),
        # Each word is read up to its first letter, and only from its start.
        F.regexp_count(text, F.lit(f"(?U)(?<!{WORD_CHAR})(?:(?!\\p{{L}}){WORD_CHAR})*+\\p{{L}}")).cast("long").alias("with_letter"), lines.alias("all_lines"))
    counted = measured.select("source", "words", "chars", "hashes", "with_letter", F.size("all_lines").alias("lines"),
                              (F.size("all_lines") - F.size(F.array_distinct("all_lines"))).alias("repeats"))
    bits = [F.when((F.col("words") > 0) & F.expr(rule) if i else F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0))
            for i, rule in enumerate(RULES.values())]
    patterns = (counted.select("source", "words", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("failed"))
                .groupBy("source", "failed").agg(F.count(F.lit(1)).alias("n"), F.sum("words").alias("tokens")))
    masks = {rule: 1 << i for i, rule in enumerate(RULES)} | {"any": (1 << len(RULES)) - 1}
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask).alias("mask")) for rule, mask in masks.items()])
    hit = F.col("failed").bitwiseAND(F.col("mask")) != 0
    rejected = lambda c: F.sum(F.when(hit, F.col(c)).otherwise(F.lit(0)))
    return (patterns.select("source", "failed", "n", "tokens", F.inline(rules)).groupBy("source", "rule")
            .agg(F.sum("n").alias("documents"), F.sum("tokens").alias("total"), rejected("n").alias("rejected_documents"),
                 rejected("tokens").alias("rejected_tokens"))
            .select("source", "rule", "documents", F.col("total").alias("tokens"), "rejected_documents",
                    (F.col("rejected_documents") / F.col("documents")).alias("rejected_share"),
                    F.try_divide("rejected_tokens", "total").alias("rejected_token_share")))
