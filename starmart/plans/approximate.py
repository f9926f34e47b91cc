"""Bounded-memory approximate answers over the arrivals.

Each uses a mergeable sketch that Spark keeps per group and combines map-side:
HyperLogLog++ for distinct counts, the Greenwald-Khanna summary behind
``percentile_approx`` for ranks.  State per group is fixed by the accuracy
setting, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.arrivals import stays

# Relative standard deviation asked of HyperLogLog++; the 5% bound is five deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: a rank error of at most 1/ACCURACY of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_admissions(arrivals: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null admission numbers per port (0 when a port has none)."""
    return arrivals.groupBy("i94port").agg(
        F.approx_count_distinct("admnum", rsd=rsd).alias("admissions")
    )


def approx_stay_percentiles(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact stay counts with approximate median and 90th percentile per visa group.

    Each percentile is an observed stay whose rank is within ``1/accuracy`` of the
    group size of the exact nearest-rank position.
    """
    q = F.percentile_approx("stay", [0.5, 0.9], accuracy)
    return stays(fact).groupBy("visa").agg(F.count(F.lit(1)).alias("stays"), q.alias("q")).select(
        "visa",
        "stays",
        F.col("q")[0].cast("int").alias("median_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
    )


def busiest_ports(arrivals: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ports holding at least ``min_share`` of all arrival rows (repeats included).

    Counting is a hash aggregate with map-side combining: each task keeps one
    counter per port it has seen and Spark spills if that ever outgrows memory,
    so memory is bounded by the number of distinct ports, not rows.  The counts
    are exact, which is within any error bound; the total comes from a scalar
    subquery instead of a join.
    """
    counts = arrivals.where(F.col("i94port").isNotNull()).groupBy("i94port").agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = arrivals.where(F.col("i94port").isNotNull()).select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows") >= F.lit(min_share) * total)
