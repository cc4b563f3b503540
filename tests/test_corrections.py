"""Money and volumes of closed months on rows made for the test."""

import datetime as dt

from pyspark.sql import functions as F

from creamline.operators.corrections import payout_corrections
from creamline.operators.outsized import usual_volumes, with_usual_volume
from helpers import deliveries


def corrected(spark, rows):
    return [tuple(r)[1:] for r in payout_corrections(deliveries(spark, rows)).collect()]


def test_restated_money_moves_between_farmers_centres_and_months(spark):
    may, june, july = (dt.date(2025, m, 10) for m in (5, 6, 7))
    at = lambda m, d, h=9: dt.datetime(2025, m, d, h)
    rows = [
        dict(txn_id=1, mcs_date=may, entered_at=at(5, 10), vendor="A", net_price=100.0),
        dict(txn_id=1, mcs_date=may, entered_at=at(6, 2), vendor="B", net_price=90.0),     # another farmer
        dict(txn_id=2, mcs_date=may, entered_at=at(5, 11), vendor="C", net_price=50.0),
        dict(txn_id=2, mcs_date=june, entered_at=at(6, 12), vendor="C", net_price=50.0),   # another month, in time for it
        dict(txn_id=3, mcs_date=june, entered_at=dt.datetime(2025, 7, 1), vendor="D", net_price=7.0),  # just too late
        dict(txn_id=4, mcs_date=june, entered_at=at(6, 30, 23), vendor="E", net_price=7.0),
        dict(txn_id=4, mcs_date=june, entered_at=at(7, 5), vendor="E", net_price=7.0),     # an exact repeat
        dict(txn_id=5, mcs_date=june, entered_at=at(7, 5), vendor=None, net_price=None),   # nothing to pay
        dict(txn_id=6, mcs_date=june, entered_at=at(6, 10), vendor=None, net_price=3.0),
        dict(txn_id=6, mcs_date=july, entered_at=at(7, 10), vendor=None, net_price=3.0),   # in July's close again
    ]
    key = "1101_101"
    assert sorted(corrected(spark, rows), key=str) == sorted([
        (5, "A", key, 100.0, 0.0, -100.0, 0), (5, "B", key, 0.0, 90.0, 90.0, 0), (5, "C", key, 50.0, 0.0, -50.0, 0),
        (6, "D", key, 0.0, 7.0, 7.0, 1), (6, None, key, 3.0, 0.0, -3.0, 1)], key=str)


def test_usual_volume_is_the_exact_median(spark):
    """Odd and even numbers of values, repeated values, a hot farmer, and the limit itself."""
    volumes = {"A": [1.0, 2.0, 4.0], "B": [1.5, 2.0, 2.5, 30.0], "C": [5.0] * 50 + [50.0, 50.1], "D": [None, 3.0], "E": [0.0, 0.0, 0.1]}
    rows = spark.createDataFrame([(f, v) for f, some in volumes.items() for v in some] + [(None, 9e5)],
                                 "farmer_code string, qty_ltr double")
    got = {r.farmer_code: r.middle / 20000 for r in usual_volumes(rows).collect()}
    assert got == {"A": 2.0, "B": 2.25, "C": 5.0, "D": 3.0, "E": 0.0}
    judged = with_usual_volume(rows)
    assert judged.count() == rows.count()
    assert sorted(tuple(r) for r in judged.filter("outsized").select("farmer_code", "qty_ltr", "median_ltr").collect()) == [
        ("B", 30.0, 2.25), ("C", 50.1, 5.0), ("E", 0.1, 0.0)]
    assert judged.filter(F.col("outsized").isNull()).count() == 0
