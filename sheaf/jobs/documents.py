"""Document queries over ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheaf.operators import documents as D
from sheaf.tables import read_table


def digit_grouping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with the digit runs of lines seven onwards grouped in threes with spaces."""
    return D.digit_grouping(read_table(spark, base_dir, "pages").select("page_id", "html"))


def report_rewrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page rewritten as a size report: new head, table header and footer, widened rows."""
    return D.report_rewrite(read_table(spark, base_dir, "pages").select("page_id", "html"))
