"""Mixing of sources by temperature, with the resulting weights laid out as a schedule.

A source's weight is its share of all tokens raised to an exponent and
normalised.  An exponent of 1 keeps the shares and 0 makes all sources equal; it
is found by bisection as the one that reaches a target entropy without repeating
any source more often than allowed.  A source then gets its weight's part of the
token budget: whole passes over its documents, and a last one cut where the
budget ends.  Each pass visits the documents in an order of its own, so the
schedule is a row of blocks that each hold every source in its proportion.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Entropy to reach, as a share of that of equal weights.
ENTROPY = 0.95
MAX_PASSES = 4.0
#: Tokens of a block of the schedule.
BLOCK_TOKENS = 1 << 20
#: Parts into which a source's pass is cut to find where its budget ends.
CUTS = 1 << 16
#: Sources whose weights the driver holds, one number each.
MAX_SOURCES = 1_000_000


def weights_for(shares: list[float], exponent: float) -> list[float]:
    """Normalised powers of the shares."""
    raised = [s**exponent for s in shares]
    return [r / math.fsum(raised) for r in raised]


def entropy(weights: list[float]) -> float:
    """Shannon entropy in nats."""
    return -math.fsum(w * math.log(w) for w in weights if w > 0)


def temperature_exponent(shares: list[float], target: float = ENTROPY, passes: float = MAX_PASSES, budget: float = 1.0) -> float:
    """The largest exponent up to 1 whose weights reach the target entropy, or the nearest that keeps every source within its passes.

    `budget` is in units of all tokens.  Entropy falls and the smallest source's
    passes fall as the exponent grows, so both limits are found by bisection.
    """

    def least(holds) -> float:
        low, high = 0.0, 1.0
        if holds(low):
            return low
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if holds(middle) else (middle, high)
        return high

    goal = target * math.log(len(shares)) if len(shares) > 1 else 0.0
    rich = 1.0 if entropy(shares) >= goal else least(lambda a: entropy(weights_for(shares, a)) < goal)
    allowed = max(passes, budget) * (1 + 1e-9)
    bearable = least(lambda a: max(budget * w / s for w, s in zip(weights_for(shares, a), shares, strict=True)) <= allowed)
    return max(rich, bearable)


def _order(*parts: Column | str) -> Column:
    return F.xxhash64(*parts)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    budget_tokens: int | None = None,
    target: float = ENTROPY,
    passes: float = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Schedule documents so that sources have temperature weights within a token budget.

    Returns a row for each visit of a document: the input's columns, `n_tokens`
    (words), `source_weight`, `pass` (from 0) and `block` (place in the schedule);
    input columns of these names are replaced.  The budget is all tokens unless
    given.  A source ends with the document that crosses its budget.  A null source is a
    source of its own; texts without a word weigh nothing and come in each whole
    pass; rows of equal id and text are separate documents.
    """
    made = ["n_tokens", "source_weight", "pass", "block"]
    docs = docs.drop(*made)
    words = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+"))
    docs = docs.withColumn("n_tokens", words.cast("long"))
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum("n_tokens").alias("n")).where("n > 0").limit(MAX_SOURCES + 1).collect()
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"{source_col} has over {MAX_SOURCES} values")
    total = sum(r.n for r in sizes)
    budget = total if budget_tokens is None else budget_tokens
    sizes.sort(key=lambda r: (r.source is not None, r.source))
    shares = [r.n / total for r in sizes]
    exponent = temperature_exponent(shares, target, passes, budget / total) if sizes else 1.0
    spark = docs.sparkSession
    plan = [(r.source, w, round(w * budget / r.n, 9)) for r, w in zip(sizes, weights_for(shares, exponent) if sizes else [], strict=True)]
    plan = spark.createDataFrame(plan, f"__source {docs.schema[source_col].dataType.simpleString()}, source_weight double, __visits double")
    visits = docs.join(F.broadcast(plan), F.col(source_col).eqNullSafe(F.col("__source")), "left").fillna(0.0, ["source_weight"]).fillna(1.0, ["__visits"])
    visits = visits.withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("__visits").cast("int") - 1)))
    # Only the last pass of a source can end early: its parts are summed, and the one where the budget ends is cut by document.
    key = _order(F.lit(seed), "pass", id_col, text_col)
    visits = visits.withColumn("__key", key).withColumn("__part", F.pmod(F.shiftright("__key", 20), F.lit(CUTS)))
    last = visits.where(F.col("pass") + 1 > F.col("__visits"))
    parts = last.groupBy("__source", "__part").agg(F.sum("n_tokens").alias("n"), F.first("__visits").alias("visits"), F.first("pass").alias("whole"))
    by_source = Window.partitionBy("__source")
    before = F.coalesce(F.sum("n").over(by_source.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("__source", "__part", before.alias("__before"), ((F.col("visits") - F.col("whole")) * F.sum("n").over(by_source)).alias("__quota"), "n")
    # One part for each source at most: those before it are whole, those after it are left out.
    ends = parts.where("__before < __quota and __before + n >= __quota").select(F.col("__source").alias("__s"), F.col("__part").alias("__end"), "__before", "__quota")
    last = last.join(F.broadcast(ends), F.col("__source").eqNullSafe(F.col("__s")), "left").where("__end is null or __part <= __end")
    inside = Window.partitionBy("__source", "__part").orderBy("__key", id_col).rowsBetween(Window.unboundedPreceding, -1)
    cut = last.where("__part = __end").withColumn("__sum", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).where("__before + __sum < __quota")
    columns = [*(F.col(f"`{c}`") for c in docs.columns), "source_weight", "pass", "__key"]
    chosen = visits.where(F.col("pass") + 1 <= F.col("__visits")).select(*columns)
    chosen = chosen.unionAll(last.where("__end is null or __part < __end").select(*columns)).unionAll(cut.select(*columns))
    blocks = max(1, math.ceil(budget / BLOCK_TOKENS))
    return chosen.withColumn("block", F.pmod(_order(F.lit(seed + 1), "__key"), F.lit(blocks))).drop("__key")
