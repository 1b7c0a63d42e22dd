"""Applying a plan of file actions to an inventory, so that the next step of a job sees its result.

A plan has one row per path with its ``action`` and ``target``.  All its rows take effect at once:
names may be swapped, and a moved folder takes along everything below it.  Where a plan names
both a folder and something inside it, the row of the deeper one decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.functions import paths as P
from sheaf.plans.naming import assign_free_names
from sheaf.session import written

WORKING_COLUMNS = ["file_id", "path", "dir", "name", "ext", "is_dir", "size", "head"]
KEEPS_SOURCE = ["extract"]  # actions that leave the file where it is


def listed_once(files: DataFrame) -> DataFrame:
    """One row per path, the one with the smallest id, with ``listed_path`` as a lasting name for it."""
    first = files.where("path is not null").groupBy("path").agg(
        F.min_by(F.struct(*WORKING_COLUMNS), "file_id").alias("f")
    )
    return first.select("f.*", F.col("path").alias("listed_path"))


def with_free_targets(plan: DataFrame, files: DataFrame) -> DataFrame:
    """``plan`` with a suffix on each target that another row or a staying entry has; void moves go.

    Names compare without case within a folder.  Rows without a target stay as they are.  Only names
    that are in dispute are dealt anew.
    """
    target = F.col("target")
    claims = plan.where("target is not null").select(
        F.lower(P.parent_of(target)).alias("scope"), "path", P.last_segment(target).alias("name"), F.lower(target).alias("key")
    )
    leaving = plan.where(~F.col("action").isin(KEEPS_SOURCE)).select("path")
    staying = files.join(leaving, "path", "left_anti").select(
        F.lower("dir").alias("scope"), "name", F.lower("path").alias("key")
    )
    shared = claims.groupBy("key").count().where("count > 1").select("key")
    disputed = written(
        claims.join(shared.union(staying.select("key")).distinct(), "key", "left_semi").drop("key"), "disputed"
    )
    moved = plan.where("target is null or target <> path")
    if disputed.isEmpty():
        return moved
    sure = claims.join(disputed.select("path"), "path", "left_anti")
    taken = staying.unionByName(sure.select(staying.columns)).drop("key")
    taken = taken.join(disputed.select("scope").distinct(), "scope", "left_semi")
    named = assign_free_names(disputed, taken).select("path", "final_name")
    free = F.when(F.col("final_name").isNull(), target).otherwise(F.concat(P.parent_of(target), F.lit("/"), "final_name"))
    renamed = plan.join(named, "path", "left").withColumn("target", free)
    return renamed.select(plan.columns).where("target is null or target <> path")


def apply_plan(files: DataFrame, plan: DataFrame, root: str) -> DataFrame:
    """``files`` (as from ``listed_once``) after ``plan``; new folders below ``root`` get a row without id."""
    acted = plan.where(~F.col("action").isin(KEEPS_SOURCE)).select(F.col("path").alias("_from"), F.col("target").alias("_to"))
    above = F.array_distinct(F.concat(P.ancestors(F.col("dir")), F.array("dir")))
    carried = (
        files.select("dir").distinct().select("dir", F.explode(above).alias("_from"))
        .join(acted, "_from")
        .groupBy("dir")
        .agg(F.max(F.struct(F.length("_from").alias("n"), F.col("_to").alias("to"))).alias("_up"))
    )
    own = acted.select(F.col("_from").alias("path"), F.col("_to"), F.lit(True).alias("_own"))
    path = (
        F.when(F.col("_own"), F.col("_to"))
        .when(F.col("_up").isNotNull(), F.concat("_up.to", F.substr("path", F.col("_up.n") + 1)))
        .otherwise(F.col("path"))
    )
    name = P.last_segment(F.col("path"))
    placed = files.join(own, "path", "left").join(carried, "dir", "left").withColumn("path", path).where("path is not null")
    after = placed.withColumns({
        "dir": P.parent_of(F.col("path")),
        "name": name,
        "ext": F.when(F.col("is_dir"), F.lit("")).otherwise(F.substr(P.dot_ext(name), F.lit(2))),
    }).select(files.columns)
    made = (
        plan.where("target is not null")
        .select(F.explode(P.ancestors(F.col("target"))).alias("path"))
        .where(P.is_below(F.col("path"), root))
        .distinct()
        .join(after.where("is_dir").select("path"), "path", "left_anti")
        .select(
            "path", P.parent_of(F.col("path")).alias("dir"), P.last_segment(F.col("path")).alias("name"),
            F.lit("").alias("ext"), F.lit(True).alias("is_dir"),
        )
    )
    return after.unionByName(made, allowMissingColumns=True)
