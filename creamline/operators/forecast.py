"""Litres to expect at each centre in the days ahead, for tankers and cash."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creamline.functions.numeric import SCALE, scaled

#: Weeks of history behind a forecast; a day in the latest counts this many times as much as one in the first.
WEEKS = 8

#: A centre without deliveries for longer than this has closed.
OPEN_DAYS = 28

#: Shares of a centre's past days below the lower end of the range, the expected litres and the upper end.
LEVELS = [0.1, 0.5, 0.9]


def first_day_used(as_of: dt.date) -> dt.date:
    return as_of - dt.timedelta(days=7 * WEEKS - 1)


def centre_litres(rows: DataFrame) -> DataFrame:
    """Litres of each centre and day with deliveries, in 10^-SCALE litres."""
    return (rows.filter("hpc_plant_key is not null").groupBy("hpc_plant_key", "proc_date")
            .agg(F.coalesce(F.sum(scaled("qty_ltr")), F.lit(0)).alias("litres")))


def volume_forecast(litres: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """``expected_ltr`` with the range ``low_ltr`` to ``high_ltr`` for every open centre and each of the next ``days``.

    ``litres`` (see :func:`centre_litres`) holds the days from :func:`first_day_used` to
    ``as_of``. The forecast is the median of the centre's days, which a single odd day
    doesn't move, and the range holds four in five of them; later weeks weigh more. Days
    without deliveries count as 0 from the centre's first day on. It is the same for all
    days ahead: volumes differ far more between days than between weekdays.
    """
    open_since = litres.groupBy("hpc_plant_key").agg(F.min("proc_date").alias("first"), F.max("proc_date").alias("last")).filter(
        F.col("last") > F.lit(as_of - dt.timedelta(days=OPEN_DAYS)))
    calendar = open_since.select("hpc_plant_key", F.explode(F.sequence("first", F.lit(as_of))).alias("proc_date"))
    weight = F.lit(WEEKS) - F.floor(F.date_diff(F.lit(as_of), "proc_date") / 7)
    past = calendar.join(litres, ["hpc_plant_key", "proc_date"], "left").select(
        "hpc_plant_key", F.greatest(F.coalesce("litres", F.lit(0)), F.lit(0)).alias("litres"), weight.alias("weight"))
    levels = past.groupBy("hpc_plant_key").agg(F.percentile("litres", LEVELS, F.col("weight")).alias("level"))
    ahead = F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=days)))
    low, expected, high = (F.col("level")[i] / 10 ** SCALE for i in range(3))
    return levels.select("hpc_plant_key", F.explode(ahead).alias("proc_date"), expected.alias("expected_ltr"),
                         low.alias("low_ltr"), high.alias("high_ltr"))
