"""Documents dealt to shards of near equal size, equal texts staying together.

Longest processing time first: groups sorted by size go, one after the other,
to the shard with the least load. Groups too small to matter one by one are
bundled by hash first, so the list that is scheduled stays short at any size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.llm.common import column, stored, text_key

#: Groups over 1/BUNDLES of a shard are scheduled alone, smaller ones in that many bundles a shard.
BUNDLES = 1000
#: Rows numbered together within a shard.
NUMBERED_ROWS = 50_000


def least_loaded(sizes: Iterable[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(unit, shard) for each (unit, size): the largest first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((unit, shard))
    return placed


def assign_shards(documents: DataFrame, shards: int, size: Column, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within each shard).

    ``size`` is what the shards should hold equally much of, at least 1 a row.
    Rows with equal texts share a shard; missing texts count as empty ones. The
    result has the columns in ``keep`` (default: all), then the new ones, which
    replace columns of the same name.
    """
    kept = [c for c in (documents.columns if keep is None else keep) if c not in ("shard", "slot")]
    rows = stored(
        documents.select(
            *[column(c) for c in kept],
            *[k.alias(f"__{i}") for i, k in enumerate(text_key(column(text)))],
            size.cast("long").alias("__size"),
            F.monotonically_increasing_id().alias("__row"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("__0", "__1").agg(F.sum("__size").alias("__size"))
    count, total = rows.agg(F.count("*"), F.sum("__size")).first()
    units = shards * BUNDLES
    bundle = F.pmod(F.xxhash64("__0", "__1"), F.lit(units))
    large = F.col("__size") * units > F.lit(total or 0)

    # Fewer than `units` groups can be large, and there are at most `units` bundles.
    alone = groups.where(large).collect()
    bundled = groups.where(~large).groupBy(bundle.alias("unit")).agg(F.sum("__size").alias("size")).collect()
    sizes = [(r.unit, r.size) for r in bundled] + [(units + i, r["__size"]) for i, r in enumerate(alone)]
    placed = dict(least_loaded(sizes, shards))
    spark = documents.sparkSession
    of_group = spark.createDataFrame([(r["__0"], r["__1"], placed[units + i]) for i, r in enumerate(alone)], "__0 long, __1 long, __alone int")
    of_bundle = spark.createDataFrame([(r.unit, placed[r.unit]) for r in bundled], "__unit long, __bundled int")

    # Slots: rows are numbered within parts of a shard, each part after those before it.
    parts = -(-(count or 1) // NUMBERED_ROWS)
    dealt = (
        rows.join(F.broadcast(of_group), ["__0", "__1"], "left")
        .withColumn("__unit", bundle)
        .join(F.broadcast(of_bundle), "__unit", "left")
        .withColumn("shard", F.coalesce("__alone", "__bundled"))
        .withColumn("__part", F.pmod(F.xxhash64("__row"), F.lit(parts)))
    )
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("shard", "__part").count().select(
        "shard", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first")
    )
    number = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("__row"))
    return dealt.withColumn("__number", number).join(first, ["shard", "__part"]).select(
        *[column(c) for c in kept], "shard", (F.col("__first") + F.col("__number") - 1).alias("slot")
    )
