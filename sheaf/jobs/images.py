"""Image catalogue queries over ``file_entries``, ``image_tags``, ``tag_codes`` and ``color_samples``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators import copies as C
from sheaf.operators import images as I
from sheaf.operators.inventory import CATALOGUE_TYPES
from sheaf.sources.sinks import append_csv_log, append_table, output_root, read_csv_log
from sheaf.tables import read_table

DEFAULT_RUN_ID = "000000"


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "file_entries")


def _dims(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.image_dimensions(_files(spark, base_dir))


def file_format_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real image type of each file from its leading bytes."""
    return I.detect_formats(_files(spark, base_dir))


def image_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Width and height of each recognised image from its header bytes."""
    return _dims(spark, base_dir)


def image_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pixel depth, palette, alpha and 16-bit flags of each recognised image, with the catalogue's remarks."""
    return I.image_properties(_files(spark, base_dir))


def duplicate_image_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue images that share size and content hash, one row per copy."""
    return I.duplicate_content(_files(spark, base_dir), CATALOGUE_TYPES)


def orientation_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landscape or portrait class and aspect ratio of every sized image."""
    return I.classify_orientation(_dims(spark, base_dir))


def portrait_rename_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pixel-size label, rotation and '.portrait' rename target per photo."""
    files = _files(spark, base_dir)
    return I.tag_portraits(I.image_dimensions(files), files, read_table(spark, base_dir, "image_tags"))


def image_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low-quality and contact-sheet photos with their class-folder move targets."""
    files = _files(spark, base_dir)
    return I.triage_images(I.image_dimensions(files), files)


def color_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean hue, saturation and lightness per image from its colour samples."""
    return I.color_profile(read_table(spark, base_dir, "color_samples"))


def color_sort_rename(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Per folder, lightest-first colour rename targets."""
    return I.rank_by_color(_files(spark, base_dir), color_profiles(spark, base_dir), run_id)


def catalog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short listing of images with a size label, type, pixel size and total."""
    files = _files(spark, base_dir)
    return I.catalog_summary(I.image_dimensions(files), files)


def decode_tag_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code-list labels of coded tag values."""
    return I.decode_enums(read_table(spark, base_dir, "image_tags"), read_table(spark, base_dir, "tag_codes"))


def render_tag_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display text of every tag value."""
    return I.render_tags(read_table(spark, base_dir, "image_tags"))


def build_catalog(files: DataFrame, tags: DataFrame, codes: DataFrame) -> DataFrame:
    """One wide row per catalogue image: file fields, hash, type, size, orientation, tags and labels.

    Tags stay long until the last step and are folded into two maps keyed '<ifd>:<tag_id>',
    so the row width does not depend on how many tag kinds exist.
    """
    images = I.files_only(files).filter(F.lower("ext").isin(CATALOGUE_TYPES)).dropDuplicates(["path"])
    dims = I.image_dimensions(images)
    orient = I.classify_orientation(dims).select("file_id", "type", "orientation", "aspect")
    hashes = I.hash_contents(images).select("file_id", "sha256")
    key = F.concat_ws(":", F.col("ifd"), F.col("tag_id").cast("string"))
    rendered = (
        I.render_tags(tags)
        .groupBy("path", key.alias("k"))
        .agg(F.array_join(F.sort_array(F.collect_set("value")), "; ").alias("v"))
        .groupBy("path")
        .agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("tags"))
    )
    labels = (
        I.decode_enums(tags, codes)
        .groupBy("path", key.alias("k"))
        .agg(F.array_join(F.sort_array(F.collect_set(F.coalesce("label", "code"))), "; ").alias("v"))
        .groupBy("path")
        .agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("labels"))
    )
    return (
        images.select("file_id", "root", "path", "dir", "name", "ext", "size", "created", "modified", "mime_type")
        .join(hashes, "file_id", "left")
        .join(dims.select("file_id", "format", "width", "height"), "file_id", "left")
        .join(orient, "file_id", "left")
        .join(rendered, "path", "left")
        .join(labels, "path", "left")
    )


def image_metadata_catalog(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Build the wide catalogue of catalogue-type images and append it to the catalogue log table."""
    catalog = build_catalog(
        _files(spark, base_dir), read_table(spark, base_dir, "image_tags"), read_table(spark, base_dir, "tag_codes")
    )
    append_table(catalog, log_path or f"{output_root(spark)}/image_metadata_catalog")
    return catalog


SCALAR_FIELDS = ["root", "dir", "name", "ext", "size", "created", "modified", "mime_type", "sha256", "format",
                 "width", "height", "type", "orientation", "aspect"]


def populated_fields(catalog: DataFrame) -> DataFrame:
    """``file_id, path, field, value`` for every non-blank field of every catalogued image."""
    scalars = catalog.select(
        "file_id",
        "path",
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in SCALAR_FIELDS])).alias("f"),
    ).select("file_id", "path", "f.field", "f.value")
    tag_vals = catalog.select("file_id", "path", F.explode("tags").alias("field", "value")).withColumn(
        "field", F.concat(F.lit("tag:"), F.col("field"))
    )
    label_vals = catalog.select("file_id", "path", F.explode("labels").alias("field", "value")).withColumn(
        "field", F.concat(F.lit("label:"), F.col("field"))
    )
    every = scalars.unionByName(tag_vals).unionByName(label_vals)
    return every.filter(F.col("value").isNotNull() & (F.trim("value") != F.lit("")))


def populated_image_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the non-blank fields of each catalogued image, in long form."""
    catalog = build_catalog(
        _files(spark, base_dir), read_table(spark, base_dir, "image_tags"), read_table(spark, base_dir, "tag_codes")
    )
    return populated_fields(catalog)


CSV_LOG_COLUMNS = ["name", "size_label", "format", "width", "height"]


def metadata_csv_append(spark: SparkSession, base_dir: str, log_path: str | None = None, runs: int = 2) -> DataFrame:
    """Append the catalogue summary to a ';'-separated log ``runs`` times and read the log back.

    Without ``log_path`` the log goes to a new folder under the output root, so every call
    starts from an empty log.
    """
    import uuid

    path = log_path or f"{output_root(spark)}/metadata_csv_log/{uuid.uuid4().hex}"
    rows = catalog_summary(spark, base_dir)
    for _ in range(runs):
        append_csv_log(rows, path, CSV_LOG_COLUMNS, ["name", "file_id"])
    schema = "name string, size_label string, format string, width int, height int"
    from pyspark.sql.types import _parse_datatype_string

    return read_csv_log(spark, path, _parse_datatype_string(schema))


def lookalike_images(spark: SparkSession, base_dir: str, max_difference: float = 16) -> DataFrame:
    """All pairs of images that look alike though their files differ."""
    return C.lookalike_images(read_table(spark, base_dir, "color_samples"), max_difference)
