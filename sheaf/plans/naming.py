"""Collision-free target names: each name goes to its first claimant, later ones get '_<m>' suffixes.

Within a scope (a destination folder), names compare lower-cased.  A claimed name that is
not already taken goes to its first claimant (by lower(path), then path); every other
claimant of that name, in the same order, gets ``stem + '_' + m + ext`` with the smallest
m >= 1 whose name is neither taken, nor claimed by anyone, nor already given.

Instead of a sequential loop this is two set-based passes: the k-th loser of a name is
matched to the k-th free suffix of that name.  Free suffixes are the candidates
1..(losers + blocked) minus the blocked ones, where blocked suffixes are parsed from the
taken and claimed names.  Ranks within a name use range partitioning, so one very common
name is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.functions import paths as P
from sheaf.operators.ordering import dense_position, rank_in_group
from sheaf.session import written

SUFFIXED = r"^(.*)_([1-9][0-9]{0,17})$"


def _split_suffix(lname: F.Column) -> tuple[F.Column, F.Column]:
    """(base name, m) of a lower-cased name of the form stem_m + ext; NULLs otherwise."""
    ext = P.dot_ext(lname)
    body = F.substring(lname, F.lit(1), F.length(lname) - F.length(ext))
    base_stem = F.regexp_extract(body, SUFFIXED, 1)
    m = F.regexp_extract(body, SUFFIXED, 2)
    ok = body.rlike(SUFFIXED)
    return F.when(ok, F.concat(base_stem, ext)), F.when(ok, m.cast("long"))


def assign_free_names(claims: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Final names for ``claims`` (``scope, path, name``) given ``taken`` (``scope, name``).

    Returns ``scope, path, final_name``; final names are unique per scope ignoring case.
    """
    spark = claims.sparkSession
    c = claims.select("scope", "path", "name").dropDuplicates(["scope", "path"]).withColumns(
        {"_lname": F.lower("name"), "_lpath": F.lower("path")}
    )
    if taken is None:
        taken = spark.createDataFrame([], "scope string, name string")
    t = taken.select("scope", F.lower("name").alias("_lname")).distinct()
    ranked = rank_in_group(c, ["scope", "_lname"], ["_lpath", "path"], "_k")
    flagged = ranked.join(t.withColumn("_taken", F.lit(True)), ["scope", "_lname"], "left").withColumn(
        "_taken", F.coalesce("_taken", F.lit(False))
    )
    flagged = written(flagged, "ranked-claims")  # every step below reads it
    winners = flagged.filter((F.col("_k") == 1) & ~F.col("_taken")).select(
        "scope", "path", F.col("name").alias("final_name")
    )
    losers = flagged.filter((F.col("_k") > 1) | F.col("_taken")).withColumn(
        "_j", F.when(F.col("_taken"), F.col("_k")).otherwise(F.col("_k") - 1)
    )
    n_losers = losers.groupBy("scope", "_lname").agg(F.count(F.lit(1)).alias("_n"))
    used = t.unionByName(flagged.select("scope", "_lname")).distinct()
    base, m = _split_suffix(F.col("_lname"))
    blocked = used.select("scope", base.alias("_base"), m.alias("_m")).filter(F.col("_m").isNotNull()).distinct()
    blocked = blocked.join(n_losers.select("scope", F.col("_lname").alias("_base")), ["scope", "_base"], "left_semi")
    n_blocked = blocked.groupBy("scope", "_base").agg(F.count(F.lit(1)).alias("_b"))
    bounds = n_losers.join(
        n_blocked.withColumnRenamed("_base", "_lname"), ["scope", "_lname"], "left"
    ).withColumn("_top", F.col("_n") + F.coalesce("_b", F.lit(0)))
    candidates = bounds.select("scope", "_lname", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_top").cast("long"))).alias("_m"))
    free = candidates.join(
        blocked.withColumnRenamed("_base", "_lname"), ["scope", "_lname", "_m"], "left_anti"
    )
    free = dense_position(free, ["scope", "_lname"], ["_m"], "_j")
    given = losers.join(free, ["scope", "_lname", "_j"]).select(
        "scope",
        "path",
        F.concat(P.stem(F.col("name")), F.lit("_"), F.col("_m").cast("string"), P.dot_ext(F.col("name"))).alias(
            "final_name"
        ),
    )
    return winners.unionByName(given)
