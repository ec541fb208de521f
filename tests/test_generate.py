"""Generated events cover the whole value space of their types."""

from pyspark.sql import functions as F

from wayfarer.plans import publish


def test_generated_values_cover_their_types(spark):
    events = publish.generate_events(spark, 20_000, seed=3, anchor_ms=1_772_755_200_123)
    d = F.col("origDestinationDistance")
    row = events.agg(
        F.min("userId").alias("min_int"), F.max("userId").alias("max_int"),
        F.count_if(F.isnan(d)).alias("nan"),
        F.count_if((F.abs(d) > 0) & (F.abs(d) < 1.1754944e-38)).alias("subnormal"),
        F.count_if(F.col("isBooking")).alias("bookings"),
        F.count_if(F.col("srchCo") < F.col("srchCi")).alias("checkout_first"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    assert row["min_int"] < -2_000_000_000 and row["max_int"] > 2_000_000_000
    # Bits are uniform: NaN and subnormals come about once in 256 draws
    # (infinities only twice in 2**32, so they are not expected here).
    assert row["nan"] > 0 and row["subnormal"] > 0
    assert 0 < row["bookings"] < row["rows"]
    assert row["checkout_first"] > 0 and row["rows"] == 20_000
    assert events.select("id").distinct().count() == 20_000
