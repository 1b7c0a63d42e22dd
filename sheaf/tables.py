"""Explicit schemas of the input tables and a reader that applies them.

Reading with a declared schema (never inference) keeps types stable across files and lets
Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTLINE_WIDTH = 14  # cells per outline row: a node in column k, its description in k+1

OUTLINE_CELLS = T.StructType(
    [T.StructField("sheet_id", T.LongType()), T.StructField("row_num", T.LongType())]
    + [T.StructField(f"column_{k}", T.StringType()) for k in range(OUTLINE_WIDTH)]
)

FILE_ENTRIES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("root", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("dir", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ext", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("size", T.LongType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("mime_type", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("revision_names", T.ArrayType(T.StringType())),
        T.StructField("head", T.BinaryType()),
    ]
)

RATIONAL = T.StructType([T.StructField("num", T.LongType()), T.StructField("den", T.LongType())])

IMAGE_TAGS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("ifd", T.StringType()),
        T.StructField("tag_id", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("ints", T.ArrayType(T.LongType())),
        T.StructField("rationals", T.ArrayType(RATIONAL)),
        T.StructField("raw", T.BinaryType()),
    ]
)

COLOR_SAMPLES = T.StructType(
    [T.StructField(c, T.StringType() if c == "path" else T.IntegerType()) for c in ("path", "x", "y", "r", "g", "b")]
)

TAG_CODES = T.StructType(
    [
        T.StructField("ifd", T.StringType()),
        T.StructField("tag_id", T.IntegerType()),
        T.StructField("domain", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

ENCODE_LOG = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("exit_code", T.IntegerType()),
        T.StructField("output_size", T.LongType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

DATA_SOURCE = T.StructType(
    [T.StructField("source_type", T.StringType()), T.StructField("connection_details", T.StringType())]
)

BI_DATASETS = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("workspace_id", T.StringType()),
        T.StructField("workspace_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_refreshable", T.BooleanType()),
        T.StructField("configured_by", T.StringType()),
        T.StructField("sources", T.ArrayType(DATA_SOURCE)),
    ]
)

REFRESH_RUNS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("workspace_id", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("refresh_type", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("service_exception_json", T.StringType()),
    ]
)

GATEWAY_SOURCES = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("gateway_id", T.StringType()),
        T.StructField("gateway_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("connection_details", T.StringType()),
    ]
)

SOURCE_USERS = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in ("gateway_id", "source_id", "identifier", "principal_type", "access_right")
    ]
)

GRANT_LOG = T.StructType(
    [
        T.StructField("gateway_id", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("identifier", T.StringType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("grant_error", T.StringType()),
        T.StructField("verify_error", T.StringType()),
    ]
)

LOGON_ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("last_set", T.TimestampType()),
        T.StructField("expires", T.TimestampType()),
    ]
)

PAGES = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()), T.StructField("html", T.StringType())]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "outline_cells": OUTLINE_CELLS,
    "file_entries": FILE_ENTRIES,
    "image_tags": IMAGE_TAGS,
    "color_samples": COLOR_SAMPLES,
    "tag_codes": TAG_CODES,
    "encode_log": ENCODE_LOG,
    "bi_datasets": BI_DATASETS,
    "refresh_runs": REFRESH_RUNS,
    "gateway_sources": GATEWAY_SOURCES,
    "source_users": SOURCE_USERS,
    "grant_log": GRANT_LOG,
    "logon_accounts": LOGON_ACCOUNTS,
    "pages": PAGES,
    "documents": DOCUMENTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
