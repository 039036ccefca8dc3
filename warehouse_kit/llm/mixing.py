"""Sample a corpus so that its tokens meet target shares on several marginals.

Token counts per cell (one cell for each combination of source, language, topic
and so on) are raked: scaled to each marginal's target in turn until all of them
hold. The sample's size is a stated share of all tokens. What is too rare for its
target is taken whole, and the rest of the sample comes from the other cells. The
raked count over the actual one is the chance with which each of the cell's
documents is drawn.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import stored
from warehouse_kit.operators.sizing import fits

WORD = "[^ \\t-\\r]+"
#: Share of all tokens that a sample holds: the more, the less room to move the shares.
KEEP = 0.8


def topic_of(text: Column, patterns: Mapping[str, str], default: str) -> Column:
    """Name of the first pattern that the text holds, else ``default``."""
    rules = [F.when(text.rlike(pattern), F.lit(name)) for name, pattern in patterns.items()]
    return F.coalesce(*rules, F.lit(default))


def smoothed_shares(cells: DataFrame, marginals: Sequence[str], power: float, keep: float = KEEP) -> DataFrame:
    """Add ``_target_<marginal>``: shares of the sample in proportion to tokens^power, so
    that a power below 1 lifts what is rare and lowers what is common.

    The sample holds ``keep`` of all tokens. A value that has fewer than its share of
    that is taken whole, and the others share what is left.
    """
    plain = cells
    for name in marginals:
        sums = plain.groupBy(F.col(name).alias("_value")).agg(F.sum("tokens").alias("_all"), F.pow(F.sum("tokens"), F.lit(power)).alias("_lifted"))
        scale, aim = 0.0, 1.0
        while True:
            whole = F.col("_lifted") * F.lit(scale) >= F.col("_all")
            now = sums.agg(F.sum("_all").alias("all"), F.sum(F.when(whole, F.col("_all"))).alias("taken"), F.sum(F.when(~whole, F.col("_lifted"))).alias("open")).first()
            aim = keep * (now["all"] or 0) or 1.0
            wider = (aim - (now["taken"] or 0)) / now["open"] if now["open"] else 0.0
            if wider <= scale * (1 + 1e-9):
                break
            scale = wider
        shares = sums.select("_value", (F.least("_all", F.col("_lifted") * F.lit(scale)) / F.lit(aim)).alias(f"_target_{name}"))
        cells = cells.join(shares, F.col(name).eqNullSafe(F.col("_value"))).drop("_value")
    return cells


def rake(
    cells: DataFrame, marginals: Sequence[str], keep: float = KEEP, tolerance: float = 1e-3, sweeps: int = 4, most: int = 40
) -> DataFrame:
    """Add ``raked``: how many of its ``tokens`` each cell gives to a sample of ``keep`` of all.

    Cells are scaled until every marginal is within ``tolerance`` of its target share.
    None gives more than it has; the other cells of its marginals make up for it. Each
    job makes ``sweeps`` passes over the marginals; at most ``most`` passes are made, as
    targets that contradict each other never settle.
    """
    aim = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    now = cells.withColumn("_weight", F.col("tokens").cast("double"))
    given = F.least(F.col("tokens").cast("double"), F.col("_weight"))

    for _ in range(0, most, sweeps):
        for _ in range(sweeps):
            for name in marginals:
                cell = Window.partitionBy(name)
                spent = F.when(F.col("_weight") >= F.col("tokens"), F.col("tokens")).otherwise(0).cast("double")
                now = now.withColumns({"_given": F.sum(given).over(cell), "_spent": F.sum(spent).over(cell), "_aim": F.col(f"_target_{name}") * F.lit(aim)})
                # Only cells with tokens left can make a marginal grow.
                grow = (F.col("_aim") > F.col("_given")) & (F.col("_given") > F.col("_spent"))
                factor = F.when(grow, F.try_divide(F.col("_aim") - F.col("_spent"), F.col("_given") - F.col("_spent"))).otherwise(F.try_divide("_aim", "_given"))
                now = now.withColumn("_weight", F.col("_weight") * F.coalesce(factor, F.lit(1.0)))
        now = stored(now.drop("_given", "_spent", "_aim"))
        gaps = now.select(*[
            F.abs(F.try_divide(F.sum(given).over(Window.partitionBy(name)), F.col(f"_target_{name}") * F.lit(aim)) - 1).alias(name) for name in marginals
        ])
        worst = gaps.agg(F.max(F.greatest(*marginals)) if len(marginals) > 1 else F.max(marginals[0])).first()[0]
        if worst is None or worst <= tolerance:
            break
    return now.withColumn("raked", given).drop("_weight")


def mix_to_targets(
    df: DataFrame, key: str, text: str, marginals: Mapping[str, Column], power: float = 0.85, keep: float = KEEP, seed: int = 17
) -> DataFrame:
    """Give every document its calibrated chance and draw.

    ``marginals`` names the columns to balance and says how to compute each from a
    row. Targets are the corpus's own shares smoothed by ``power``, and about ``keep`` of
    all tokens are drawn, however small the smallest cell is. Returns the
    struct ``row`` (the input row with all its columns, whatever their names), the
    marginals, ``tokens`` (words of the whole text), ``probability`` and ``kept``.

    The draw hashes key, text and ``seed``, so a rerun draws the same rows. NULL is a
    value like others in a marginal. Documents without words have no weight to
    calibrate: their cell's chance applies, and 0 where a cell has no words at all.
    """
    if not 0 < keep <= 1:
        raise ValueError("a sample keeps more than none and at most all of the tokens")
    names = list(marginals)
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    ticket = F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text), F.lit(seed)), 11) / F.lit(float(1 << 53))
    rows = df.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in marginals.items()], words.alias("tokens"), ticket.alias("_ticket"))

    cells = stored(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    raked = rake(smoothed_shares(cells, names, power, keep), names, keep)
    ratio = F.when(F.col("tokens") > 0, F.col("raked") / F.col("tokens")).otherwise(0.0)
    chances = raked.select(*[F.col(n).alias(f"_{n}") for n in names], ratio.alias("probability"))
    if fits(chances, 100_000):
        chances = F.broadcast(chances)
    same = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names])
    return rows.join(chances, same).select("row", *names, "tokens", "probability", (F.col("_ticket") < F.col("probability")).alias("kept"))
