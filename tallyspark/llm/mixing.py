"""Mix sources by temperature, with DataFrame operations only.

A source with share p of all tokens gets a weight in proportion to p^x.  At
x = 1 the mix is the corpus as it is; towards x = 0 all sources weigh the
same, so small ones repeat.  The exponent is bisected to reach a target
entropy, or the most repetition allowed.  The weights are then realised as
blocks: each source's documents are put in random order, pass after pass, and
dealt over blocks that each hold the mix.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.columns import beside, quoted
from tallyspark.llm.storage import stored

#: Slices of a source's random order whose exact token counts place a document: at most this many rows per source.
SLICES = 256
#: Exponents tried in one pass over the shares; 15 halve the interval four times.
TRIED = 15
PASSES = 8


def token_estimate(text: Column) -> Column:
    """Words of a text, plus one for each document; null counts as empty."""
    return (F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("long")


def find_exponent(shares: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent in [0, 1] for ``shares`` (source, tokens), to about 1e-9.

    With ``entropy`` (bits), the largest exponent whose mix has at least that
    entropy.  With ``max_repeats``, the smallest exponent at which the source
    repeated most appears at most that many times as often as the one repeated
    least.  Exactly one must be given.  Where even the end of the interval
    can't reach the target, that end is the answer.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    tokens = F.col("tokens").cast("double")
    top, least, total = shares.agg(F.max(tokens), F.min(tokens), F.sum(tokens)).first()
    if not total or top == least:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * (i + 1) / (TRIED + 1) for i in range(TRIED)]
        if entropy is not None:
            sums = shares.agg(*[F.sum(F.pow(tokens / total, F.lit(x))) for x in tried],
                              *[F.sum(F.pow(tokens / total, F.lit(x)) * x * F.log2(tokens / total)) for x in tried]).first()
            small = [log2(sums[i]) - sums[TRIED + i] / sums[i] >= entropy for i in range(TRIED)]
        else:
            small = [(top / least) ** (1 - x) > max_repeats for x in tried]
        n = sum(small)
        low, high = [low, *tried][n], [*tried, high][n]
    return low if entropy is not None else high


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                budget: float | None = None, block_tokens: int = 1_000_000, seed: int = 0) -> DataFrame:
    """The drawn rows of ``docs`` with n_tokens, repeat, block and place.

    ``budget`` is the number of tokens to draw.  Left out, it is the smallest
    at which every document is drawn at least once.  A source is drawn in a
    random order, again and again until its part of the budget is reached;
    ``repeat`` counts the passes from 0.  Its draws are spread evenly over
    blocks of about ``block_tokens`` tokens; ``place`` orders a block at
    random.  Counts per source are exact to 1/256 of the source.

    A null or blank source is the source "".  A null or empty text has one
    token.  Repeated rows are drawn alike.  An empty table gives no rows.
    """
    random = lambda *c: F.pmod(F.xxhash64(F.lit(seed), *c), F.lit(1 << 52)) / F.lit(float(1 << 52))
    # Whole rows are one column meanwhile, so that no name of theirs meets one of these.
    keyed = (docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("row"))
             .withColumn("n_tokens", token_estimate(F.col("row.text")))
             .withColumn("_source", F.trim(F.coalesce(F.col("row.source").cast("string"), F.lit(""))))
             .withColumn("_order", random("row.doc_id", "row.text") * SLICES)
             .withColumn("_slice", F.floor("_order").cast("int")))
    slices = stored(keyed.groupBy("_source", "_slice").agg(F.sum("n_tokens").alias("_held")), "source-slices")
    shares = slices.groupBy("_source").agg(F.sum("_held").alias("tokens"))
    exponent = find_exponent(shares, entropy, max_repeats)
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    all_weight, once = shares.agg(F.sum(weight), F.max(F.col("tokens") / weight)).first()
    budget = budget or (once or 0.0) * (all_weight or 0.0)
    blocks = max(1, ceil(budget / block_tokens))
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = (slices.join(shares, "_source")
            .withColumn("_passes", weight / F.lit(all_weight or 1.0) * F.lit(budget) / F.col("tokens"))
            .withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0))))
    position = (F.col("_before") + (F.col("_order") - F.col("_slice")) * F.col("_held")) / F.col("tokens")
    # The last bits of a product must not cost a document its one draw.
    draws = F.ceil(F.col("_passes") - F.col("_position") - F.lit(1e-12)).cast("int")
    return (keyed.join(plan, ["_source", "_slice"]).withColumn("_position", position)
            .withColumn("_draws", draws).where("_draws > 0")
            .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.col("_draws") - 1)))
            .withColumn("block", F.least(F.floor((F.col("repeat") + F.col("_position")) / F.col("_passes") * blocks),
                                         F.lit(blocks - 1)).cast("long"))
            .withColumn("place", random("repeat", "row.doc_id", "row.text"))
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("n_tokens", "repeat", "block", "place")],
                    "n_tokens", "repeat", "block", "place"))


def mixed_documents(docs: DataFrame, max_repeats: float) -> DataFrame:
    """The drawn documents with the columns of ``docs`` only; every document is drawn at least once."""
    return beside(docs, ["n_tokens", "repeat", "block", "place"], lambda d: mix_sources(d, max_repeats=max_repeats))
