"""A training mixture: every source's share of the text is brought to a target by Poisson replication.

A source that holds the share ``h`` of all text and shall hold ``w`` is repeated ``w / h`` times on average.  Each
document draws its number of copies from the Poisson distribution with that mean, by inverting it at a uniform number
hashed from the document's id, its text and the seed; so a rerun, or a lost task, draws the same numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.components import stored
from larder.runtime import bounded_broadcast, ship_package

FLATTEN = 0.5


def poisson_table(mean: float) -> list[float]:
    """The distribution function of Poisson(``mean``) at 0, 1, 2, ... until it is 1 to double precision."""
    k = np.arange(int(mean + 12 * mean**0.5 + 30))
    logs = k * np.log(mean) - mean - np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return np.minimum(np.cumsum(np.exp(logs)), 1.0).tolist()


def source_rates(docs: DataFrame, targets: dict[str, float] | None = None, *, source_col: str = "source",
                 text_col: str = "text", flatten: float = FLATTEN) -> DataFrame:
    """Per source: its share of all characters, its target share, and its mean number of repetitions.

    ``targets`` gives weights by source, made to sum to one; sources without a weight get none of the mixture.
    Without ``targets``, weights are the present shares to the power ``flatten``, which lifts small sources.  A null
    source is a source of its own, and a source without any text keeps its rows once on average.
    """
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.sum(F.length(text_col)).alias("chars"))
    sizes = sizes.withColumn("chars", F.coalesce("chars", F.lit(0)).cast("double"))
    if targets is None:
        weight: Column = F.pow("chars", F.lit(flatten))
    else:
        known = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair]) if targets else F.create_map(F.lit(""), F.lit(0.0))
        weight = F.coalesce(known[F.coalesce("source", F.lit(""))].cast("double"), F.lit(0.0))
    weighed = stored(sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0)))
    chars, weights = weighed.agg(F.sum("chars"), F.sum("weight")).first()
    share, target = F.try_divide("chars", F.lit(chars)), F.try_divide("weight", F.lit(weights))
    return weighed.select(
        "source", F.coalesce(share, F.lit(0.0)).alias("share"), F.coalesce(target, F.lit(0.0)).alias("target"),
        F.when(F.col("chars") > 0, F.coalesce(target / share, F.lit(0.0))).otherwise(1.0).alias("repetitions"))


def mix_sources(docs: DataFrame, targets: dict[str, float] | None = None, *, source_col: str = "source",
                id_col: str = "doc_id", text_col: str = "text", copy_col: str = "copy", seed: int = 0) -> DataFrame:
    """The mixture in a global random order: the columns of ``docs`` and each copy's number from 1 in ``copy_col``.

    Rows equal in id and text draw the same number.  A column named ``copy_col`` is replaced.
    """
    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"source": batch["source"], "below": [poisson_table(m) if m > 0 else [1.0] for m in batch["repetitions"]]})

    ship_package(docs.sparkSession)
    rates = source_rates(docs, targets, source_col=source_col, text_col=text_col)
    below = bounded_broadcast(rates.select("source", "repetitions").mapInPandas(tables, "source string, below array<double>"))
    rows = docs.drop(copy_col)
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(source_col).cast("string").alias("of"),
                         F.xxhash64(F.lit(seed), id_col, text_col).alias("key"))
    uniform = F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))
    drawn = packed.join(below, F.col("of").eqNullSafe(F.col("source"))).withColumn("times", F.size(F.filter("below", lambda p: p <= uniform)))
    copies = drawn.where("times > 0").select("row", "key", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("n"))
    placed = copies.select("row", "n", F.xxhash64("key", "n").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*", F.col("n").alias(copy_col))
