"""Order statistics that stay distributed.

``kth_smallest`` finds exact k-th values of a column without sorting it. An
approximate quantile sketch (merged across partitions) proposes values close to
the wanted rank, and one aggregation counts the rows below and up to each. Either
one of them holds the rank, or the search goes on between two of them, in a few
thousandths of the rows.

``top_k_per_group`` keeps the first k rows of every group. A group with a
large share of all rows (a hot centre) is first cut down inside hash
sub-groups, so no single task ranks the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 20000


def _between(v: Column, low, high) -> Column:
    """Whether ``v`` lies strictly between two values; None leaves a side open."""
    above = F.lit(True) if low is None else v > F.lit(low)
    return above if high is None else above & (v < F.lit(high))


def kth_smallest(df: DataFrame, col: str, ks: list[int], nulls_first: bool = False) -> list:
    """Exact k-th smallest values (1-based) of ``col`` for each k in ``ks``.

    With ``nulls_first`` nulls rank before every value (a rank that falls on a
    null gives None); otherwise nulls are ignored. A rank beyond the row count
    gives None.
    """
    v = F.col(col)
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count(v).alias("nn")).first()
    n, nn = stats["n"], stats["nn"]
    nulls = n - nn if nulls_first else 0
    wanted = []
    for k in ks:
        kk = k - nulls
        wanted.append(kk if 1 <= kk <= nn else None)
    live = sorted({k for k in wanted if k is not None})
    if not live:
        return [None] * len(ks)
    values = df.select(col).filter(v.isNotNull())
    found = {}
    # Per rank: the values it lies between, and how many rows lie up to the first and below the second.
    open_ranks = {k: (None, None, 0, nn) for k in live}
    while open_ranks:
        sketches = []
        for k, (low, high, before, until) in open_ranks.items():
            share, step = (k - before) / (until - before), 2 / SKETCH_ACCURACY
            near = [max(share - step, 0.0), share, min(share + step, 1.0)]
            sketches.append(F.percentile_approx(F.when(_between(v, low, high), v), near, SKETCH_ACCURACY))
        proposed = [sorted(set(p)) for p in values.agg(*sketches).first()]
        counts = iter(values.agg(*[n for p in proposed for x in p
                                   for n in (F.count_if(v < F.lit(x)), F.count_if(v <= F.lit(x)))]).first())
        for (k, (low, high, before, until)), candidates in zip(list(open_ranks.items()), proposed):
            for x, below, up_to in [(x, next(counts), next(counts)) for x in candidates]:
                if below < k <= up_to:
                    found[k] = x
                elif up_to < k:
                    low, before = x, up_to
                elif below < until:
                    high, until = x, below
            open_ranks[k] = (low, high, before, until)
        open_ranks = {k: bracket for k, bracket in open_ranks.items() if k not in found}
    return [found[k] if k is not None else None for k in wanted]


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    spread: int = 16, spread_by: str | None = None) -> DataFrame:
    """First ``k`` rows of each group by ``order`` with a ``rank`` column 1..k.

    Rows are first ranked inside (group, hash bucket) sub-groups and cut to k,
    so a hot group is ranked by ``spread`` tasks in parallel; the survivors
    (at most ``k * spread`` per group) are ranked again per group.
    """
    key_cols = [F.col(c) for c in keys]
    if spread > 1 and spread_by is not None:
        bucket = F.pmod(F.xxhash64(spread_by), F.lit(spread))
        w1 = Window.partitionBy(*key_cols, bucket).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1")
    w = Window.partitionBy(*key_cols).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
