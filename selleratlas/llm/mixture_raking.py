"""Sampling documents to target shares of source, language and topic.

Iterative proportional fitting scales the token weights of all (source,
language, topic) cells to one margin after the other until all fit. No cell can
give more tokens than it has, so weights are capped there; targets that can't be
met for that reason are approached as far as weights still move. A document then
stays with its cell's probability, drawn from a hash of its id: a rerun keeps
the same documents.

All steps are DataFrame functions; only cells, not documents, take part in the
fitting. Null values form a cell value of their own, null and empty texts count
as one token, and rows with equal ids are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from selleratlas.llm.storage import if_small, stored

MARGINS = ("source", "lang", "topic")
#: The first pattern found in a text names its topic.
TOPICS = (
    ("legal", r"(?i)\blicen[sc]ed?\b|all rights reserved"),
    ("contact", r"[\w.+-]+@[\w-]+\.\w+|\+?\d[\d ()-]{8,}\d"),
    ("web", r"https?://|www\."),
    ("listing", r" \| .* \| "),
)


def topic(text: Column) -> Column:
    named = F.lit("prose")
    for name, pattern in reversed(TOPICS):
        named = F.when(text.rlike(pattern), name).otherwise(named)
    return named


def token_count(text: Column) -> Column:
    """Words between white space, one at least."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1))


def tempered(cells: DataFrame, margin: str, exponent: float) -> DataFrame:
    """Target shares of a margin's values: token shares to a power, which lifts small values if below 1."""
    shares = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("share"))
    return shares.crossJoin(F.broadcast(shares.agg(F.sum("share").alias("total")))).select(margin, (F.col("share") / F.col("total")).alias("share"))


def raked(cells: DataFrame, targets: dict[str, DataFrame], share: float, sweeps: int, tolerance: float = 2e-3) -> DataFrame:
    """``cells`` (margins, ``tokens``) with a ``weight`` whose margins follow ``targets``; all weights add up to ``share`` of the tokens or less.

    Sweeps end early once one moves less than ``tolerance`` of all weight.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = cells.withColumn("weight", F.col("tokens") * share)
    for _ in range(sweeps):
        cells = cells.withColumn("before", F.col("weight"))
        for margin, target in targets.items():
            factor = cells.groupBy(margin).agg(F.sum("weight").alias("now")).join(target, margin)
            factor = factor.select(margin, F.when(F.col("now") > 0, F.col("share") * total * share / F.col("now")).otherwise(0).alias("factor"))
            cells = cells.join(factor, margin, "left").withColumn("weight", F.least(F.col("weight") * F.coalesce("factor", F.lit(1.0)), F.col("tokens"))).drop("factor")
        cells = stored(cells, "raked-cells")
        moved = cells.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0
        cells = cells.drop("before")
        if moved <= tolerance * total * share:
            break
    return cells


def mixed_documents(
    docs: DataFrame, exponents: dict[str, float] | None = None, targets: dict[str, DataFrame] | None = None, share: float = 0.8, sweeps: int = 30, seed: int = 42,
) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ``source``, ``lang``, others) that the draw keeps, with all their columns.

    ``targets`` gives shares for a margin's values (margin, ``share``); values
    that it leaves out keep what the other margins give them. A margin without one gets its token shares to the power in ``exponents``.
    A text column ``topic`` names the documents' topics; where it is absent or null, the first of ``TOPICS`` found in the text does.
    """
    exponents = {"source": 0.7, "lang": 0.9, "topic": 0.9} | (exponents or {})
    guessed = topic(F.coalesce("text", F.lit("")))
    named = F.coalesce(F.col("topic").cast("string"), guessed) if "topic" in docs.columns else guessed
    cell = {"source": F.coalesce("source", F.lit("")), "lang": F.coalesce("lang", F.lit("")), "topic": named}
    cells = stored(docs.select(token_count(F.col("text")).alias("tokens"), *(c.alias(m) for m, c in cell.items())).groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "mixture-cells")
    wanted = {m: stored((targets or {}).get(m) or tempered(cells, m, exponents[m]), "targets") for m in MARGINS}
    chance = raked(cells, wanted, share, sweeps)
    chance = chance.select(*(F.col(m).alias(f"_cell_{m}") for m in MARGINS), (F.col("weight") / F.col("tokens")).alias("_chance"))
    draw = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    marked = docs.withColumns({f"_cell_{m}": c for m, c in cell.items()} | {"_draw": draw})
    kept = marked.join(if_small(chance), [f"_cell_{m}" for m in MARGINS]).where("_draw < _chance")
    return kept.select(*docs.columns)
