"""Ranks and free names on inputs too large for one sample of their range boundaries."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from sheaf.functions.numbers import quotient, utc_date
from sheaf.operators.ordering import rank_in_group
from sheaf.plans.naming import assign_free_names


def test_ranks_equal_a_plain_window_with_extra_columns(spark):
    rows = spark.range(300_000).select(
        (F.col("id") % 3).alias("k"), F.xxhash64("id").alias("o"), F.repeat(F.lit("x"), 20).alias("extra"), "id"
    )
    ranked = rank_in_group(rows, ["k"], ["o"], "r")
    plain = Window.partitionBy("k").orderBy("o")
    wrong = ranked.withColumn("expected", F.row_number().over(plain)).where("r != expected")
    assert ranked.count() == 300_000
    assert wrong.isEmpty()


def test_free_names_keep_every_claim_and_stay_unique(spark):
    claims = spark.range(300_000).select(
        F.lit("d").alias("scope"), F.concat(F.lit("p"), F.col("id").cast("string")).alias("path"),
        F.concat(F.lit("n"), (F.col("id") % 1000).cast("string"), F.lit(".jpg")).alias("name"),
    )
    named = assign_free_names(claims)
    assert named.count() == 300_000
    assert named.select(F.lower("final_name")).distinct().count() == 300_000


def test_quotients_round_once(spark):
    row = spark.range(1).select(
        quotient(F.lit(1), 128, 6, half_even=True).cast("string"),
        quotient(F.lit(524), 1 << 20, 3).cast("string"),
        quotient(F.lit(-3), 2, 0).cast("string"),
    ).first()
    assert tuple(row) == ("0.007812", "0.000", "-2")


def test_utc_date_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        day = spark.sql("select timestamp'2025-03-01 01:30:00Z' t").select(utc_date(F.col("t")).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == "2025-03-01"
