"""Bounded-memory summaries: heavy hitters in one pass.

Heavy hitters use a Misra-Gries summary per partition (at most ``k`` counters,
updated batch by batch), merged by summing counters.  For every item the
summed counter ``c`` satisfies ``f - E <= c <= f`` where ``E`` is the total
decrement over all partitions and ``E <= N / (k + 1)``; ``c + E`` is therefore
an upper estimate within ``N / (k + 1)`` of the true count, and any item
missing from all summaries has ``f <= E``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle

from nblens.sources.store import stored

# Functions here run in Python workers; ship them by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "item string, counter long, decrement long, seen long"


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        decrement = 0
        seen = 0
        for batch in batches:
            values = batch["item"]
            seen += len(values)
            for item, count in values.value_counts(sort=False).items():
                counters[item] = counters.get(item, 0) + int(count)
            if len(counters) > k:
                # Subtract the (k+1)-th largest counter from all and drop the non-positive ones.
                cut = sorted(counters.values(), reverse=True)[k]
                decrement += cut
                counters = {key: c - cut for key, c in counters.items() if c > cut}
        rows = [(key, c, 0, 0) for key, c in counters.items()]
        rows.append((None, 0, decrement, seen))
        yield pd.DataFrame(rows, columns=["item", "counter", "decrement", "seen"])
    return summarize


def heavy_hitters(items: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Items whose upper count estimate reaches ``share`` of all items.

    ``items`` has one string column ``item``.  Returns ``item, approx_count``
    where ``f <= approx_count <= f + N / (k + 1)``.  Memory per task is ``k``
    counters whatever the input size; the merge sees ``k`` rows per partition.
    """
    summaries = items.select(F.col(items.columns[0]).alias("item")).mapInPandas(_misra_gries(k), SUMMARY_SCHEMA)
    merged = stored(summaries.groupBy("item").agg(
        F.sum("counter").alias("counter"), F.sum("decrement").alias("decrement"), F.sum("seen").alias("seen")), "heavy-hitters")
    # Two scalars: the total decrement E and the number of items N.
    totals = merged.where(F.col("item").isNull()).select("decrement", "seen").first()
    total_decrement, n = (int(totals[0] or 0), int(totals[1] or 0)) if totals else (0, 0)
    estimates = merged.where(F.col("item").isNotNull()).select(
        "item", (F.col("counter") + F.lit(total_decrement)).alias("approx_count"))
    return estimates.where(F.col("approx_count") >= F.lit(share * n))
