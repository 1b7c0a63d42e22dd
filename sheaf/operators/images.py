"""Image catalogues over a file inventory, extracted tags and decoded colour samples.

Types and pixel sizes come from the header bytes with built-in expressions; tag values
are rendered with built-ins; colour statistics are plain aggregates.  Per-folder orderings
use the range-partitioned ``rank_in_group`` so a folder with many images is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions import binary as B
from sheaf.functions import paths as P
from sheaf.functions import numbers as N
from sheaf.functions import text as X
from sheaf.operators.ordering import rank_in_group
from sheaf.session import broadcast_if_small

PHOTO_TYPES = ["jpg", "jpeg", "png"]
COLOR_TYPES = ["jpg", "jpeg", "png", "bmp"]
# Component codes of the EXIF ComponentsConfiguration tag, for byte values 0 to 6.
COMPONENT_LETTERS = ["-", "Y", "Cb", "Cr", "R", "G", "B"]
# EXIF ColorSpace values with a name.
COLOR_SPACE_NAMES = {1: "sRGB", 65535: "Uncalibrated"}
UTF16_TEXT_TAGS = (40091, 40092, 40093, 40094, 40095)  # IFD0 text tags stored as UTF-16LE


def files_only(files: DataFrame) -> DataFrame:
    return files.filter(~F.col("is_dir"))


def detect_formats(files: DataFrame) -> DataFrame:
    """``file_id, path, format`` for every non-folder row."""
    return files_only(files).select("file_id", "path", B.detect_format(F.col("head")).alias("format"))


def image_dimensions(files: DataFrame) -> DataFrame:
    """``file_id, path, format, width, height`` for files with a recognised signature."""
    typed = files_only(files).withColumn("format", B.detect_format(F.col("head"))).filter(F.col("format").isNotNull())
    size = B.header_size(F.col("head"), F.col("format"))
    return typed.select("file_id", "path", "format", size["width"].alias("width"), size["height"].alias("height"))


# What the catalogue says about each pixel flag, in the order of its remarks.
PIXEL_REMARKS = {
    "is_indexed": "Pixel data contains palette indexes",
    "is_alpha": "Pixel data has alpha information",
    "is_extended": "Pixel data has extended color information (16 bit/channel)",
}


def image_properties(files: DataFrame) -> DataFrame:
    """``file_id, path, format, pixel_depth``, pixel flags and ``remarks`` for files with a recognised signature."""
    fmt = F.col("format")
    typed = files_only(files).withColumn("format", B.detect_format(F.col("head"))).filter(fmt.isNotNull())
    measured = typed.withColumn("pixel_depth", B.pixel_depth(F.col("head"), fmt))
    flagged = measured.withColumns(B.pixel_flags(F.col("head"), fmt, F.col("pixel_depth")))
    remarks = F.concat_ws(", ", *[F.when(F.col(flag), F.lit(text)) for flag, text in PIXEL_REMARKS.items()])
    return flagged.select(
        "file_id", "path", "format", "pixel_depth", *PIXEL_REMARKS,
        F.when(F.col("pixel_depth").isNotNull(), remarks).alias("remarks"),
    )


def aspect_ratio(width: Column, height: Column, places: int = 4) -> Column:
    """width / height rounded half-even, NULL for a zero height."""
    exact = F.try_divide(width.cast("decimal(20,0)"), height.cast("decimal(20,0)"))
    return F.bround(exact, places).cast("double")


def classify_orientation(dims: DataFrame, min_side: int = 320) -> DataFrame:
    """Landscape/Horizontal or Portrait/Vertical for images with a side of at least ``min_side``."""
    w, h = F.col("width"), F.col("height")
    land = (w >= min_side) & (w > h)
    port = (h >= min_side) & (h > w)
    sized = dims.filter(w.isNotNull() & h.isNotNull())
    return sized.select(
        "file_id",
        "path",
        "width",
        "height",
        F.when(land, F.lit("Landscape")).when(port, F.lit("Portrait")).alias("type"),
        F.when(land, F.lit("Horizontal")).when(port, F.lit("Vertical")).alias("orientation"),
        aspect_ratio(w, h).alias("aspect"),
    )


def _photos(dims: DataFrame, files: DataFrame, types: list[str]) -> DataFrame:
    meta = files.select("file_id", "dir", "name", "ext")
    return (
        dims.filter(F.col("width").isNotNull() & F.col("height").isNotNull())
        .join(meta, "file_id")
        .filter(F.lower("ext").isin(types))
    )


def tag_portraits(dims: DataFrame, files: DataFrame, tags: DataFrame) -> DataFrame:
    """Pixel-size label, rotation flag and a '.portrait' rename target for taller-than-wide photos."""
    photos = _photos(dims, files, PHOTO_TYPES)
    rotated = (
        tags.filter((F.col("ifd") == F.lit("IFD0")) & (F.col("tag_id") == 274) & (F.try_element_at("ints", F.lit(1)) == 6))
        .select("path")
        .distinct()
        .withColumn("rotated", F.lit(True))
    )
    taller = F.col("height") > F.col("width")
    return photos.join(rotated, "path", "left").select(
        "file_id",
        "path",
        F.concat_ws("x", F.col("width").cast("string"), F.col("height").cast("string")).alias("size_label"),
        F.coalesce("rotated", F.lit(False)).alias("rotated"),
        taller.alias("taller"),
        F.when(taller, F.concat(F.col("dir"), F.lit("/"), P.stem(F.col("name")), F.lit(".portrait."), F.col("ext"))).alias(
            "target"
        ),
    )


def triage_images(
    dims: DataFrame,
    files: DataFrame,
    min_side: int = 900,
    ratio: int = 2,
    low_quality_words: tuple[str, ...] = ("cover",),
    contact_sheet_words: tuple[str, ...] = ("contactsheet", "cs"),
) -> DataFrame:
    """Class LQ (both sides below ``min_side`` or a low-quality word) else CS (tall or a sheet word).

    Words match anywhere in the lower-cased name, so 'pics.jpg' counts as a contact sheet.
    """
    photos = _photos(dims, files, PHOTO_TYPES)
    name = F.lower("name")
    lq = (F.col("width") < min_side) & (F.col("height") < min_side)
    for w in low_quality_words:
        lq = lq | name.contains(w)
    cs = F.col("height") >= F.col("width") * ratio
    for w in contact_sheet_words:
        cs = cs | name.contains(w)
    klass = F.when(lq, F.lit("LQ")).when(cs, F.lit("CS"))
    folder = P.last_segment(F.col("dir"))
    parent = P.parent_of(F.col("dir"))
    return (
        photos.withColumn("class", klass)
        .filter(F.col("class").isNotNull())
        .select(
            "file_id",
            "path",
            "class",
            F.concat_ws("/", parent, F.col("class"), folder, F.col("name")).alias("target"),
        )
    )


def color_profile(samples: DataFrame) -> DataFrame:
    """Mean hue (0-360, plain mean), saturation and lightness (0-100) per image, rounded to 3 places."""
    s = samples.select("path", "x", "y", "r", "g", "b").distinct()
    r, g, b = (F.col(c) / F.lit(255.0) for c in ("r", "g", "b"))
    mx, mn = F.greatest(r, g, b), F.least(r, g, b)
    d = mx - mn
    light = (mx + mn) / 2
    sat = F.when(d == 0, F.lit(0.0)).otherwise(d / (F.lit(1.0) - F.abs(light * 2 - 1)))
    hue = (
        F.when(d == 0, F.lit(0.0))
        .when(mx == r, F.lit(60.0) * F.pmod((g - b) / d, F.lit(6.0)))
        .when(mx == g, F.lit(60.0) * ((b - r) / d + 2))
        .otherwise(F.lit(60.0) * ((r - g) / d + 4))
    )
    return (
        s.select("path", hue.alias("H"), sat.alias("S"), light.alias("L"))
        .groupBy("path")
        .agg(
            F.bround(F.avg("H"), 3).alias("h"),
            F.bround(F.avg("S") * 100, 3).alias("s"),
            F.bround(F.avg("L") * 100, 3).alias("l"),
            F.count(F.lit(1)).alias("n_samples"),
        )
    )


def rank_by_color(files: DataFrame, profiles: DataFrame, run_id: str) -> DataFrame:
    """Per folder, lightest first then by hue: ``H<h>_S<s>_L<l>_<run_id>_<nnnn>.<ext>`` rename targets."""
    images = (
        files_only(files)
        .filter(F.lower("ext").isin(COLOR_TYPES))
        .select("path", "dir", "ext")
        .dropDuplicates(["path"])
        .join(profiles.select("path", "h", "s", "l"), "path")
        .withColumn("_neg_l", -F.col("l"))
    )
    ranked = rank_in_group(images, ["dir"], ["_neg_l", "h", "path"], "n")
    name = F.concat(
        F.lit("H"), X.plain_decimal(F.col("h"), 3),
        F.lit("_S"), X.plain_decimal(F.col("s"), 3),
        F.lit("_L"), X.plain_decimal(F.col("l"), 3),
        F.lit(f"_{run_id}_"), X.pad_number(F.col("n"), F.lit(4)),
        F.lit("."), F.col("ext"),
    )
    return ranked.select(
        "path", "dir", F.col("n").cast("int"), "h", "s", "l", F.concat(F.col("dir"), F.lit("/"), name).alias("target")
    )


def size_label(size: Column) -> Column:
    """'-' for NULL or 0; whole KB below 1 MiB; else MB, GB or TB to one place (base 1024)."""
    def scaled(power: int, places: int) -> Column:
        return X.plain_decimal(N.quotient(size, 1024**power, places, half_even=True), places)

    return (
        F.when(size.isNull() | (size == 0), F.lit("-"))
        .when(size < F.lit(1 << 20), F.concat(scaled(1, 0), F.lit(" KB")))
        .when(size < F.lit(1 << 30), F.concat(scaled(2, 1), F.lit(" MB")))
        .when(size < F.lit(1 << 40), F.concat(scaled(3, 1), F.lit(" GB")))
        .otherwise(F.concat(scaled(4, 1), F.lit(" TB")))
    )


def catalog_summary(dims: DataFrame, files: DataFrame) -> DataFrame:
    """Name, size label, type and pixel size per image, with the total count on every row."""
    rows = dims.join(files.select("file_id", "name", "size"), "file_id").select(
        "file_id", "name", size_label(F.col("size")).alias("size_label"), "format", "width", "height"
    )
    total = rows.agg(F.count(F.lit(1)).cast("long").alias("total"))
    return rows.crossJoin(F.broadcast(total))


def decode_enums(tags: DataFrame, codes: DataFrame) -> DataFrame:
    """Code-list label of each coded tag value, matched on (ifd, tag_id) and the first integer."""
    domains = broadcast_if_small(codes.select("ifd", "tag_id", "domain").distinct())
    labels = broadcast_if_small(codes.select("ifd", "tag_id", "code", "label").dropDuplicates(["ifd", "tag_id", "code"]))
    coded = (
        tags.filter(F.size("ints") > 0)
        .select("path", "ifd", "tag_id", F.col("ints")[0].cast("string").alias("code"))
        .distinct()
        .join(domains, ["ifd", "tag_id"])
    )
    return coded.join(labels, ["ifd", "tag_id", "code"], "left").select("path", "ifd", "tag_id", "domain", "code", "label")


def _strip_nul(s: Column) -> Column:
    return F.regexp_replace(s, "\u0000+$", "")


def render_tags(tags: DataFrame) -> DataFrame:
    """``path, ifd, tag_id, value``: every distinct tag row rendered as display text."""
    ifd, tag = F.col("ifd"), F.col("tag_id")
    rats = F.col("rationals")
    any_zero = F.exists(rats, lambda q: q["den"] == 0)
    nums = F.transform(
        rats, lambda q: X.plain_decimal(N.quotient(q["num"], F.nullif(q["den"], F.lit(0)), 6, half_even=True), 6)
    )
    gps_time = (ifd == F.lit("GPS")) & (tag == 7)
    joined = F.when(gps_time, F.array_join(nums, ":")).otherwise(F.array_join(nums, " "))
    rational_text = F.when(~any_zero, joined)
    raw_bytes = F.transform(
        F.sequence(F.lit(0), F.length("raw") - 1), lambda i: F.conv(F.substring(F.hex("raw"), i * 2 + 1, 2), 16, 10).cast("int")
    )
    raw_bytes = F.when(F.length("raw") > 0, raw_bytes).otherwise(F.array().cast("array<int>"))
    letters = F.array(*[F.lit(x) for x in COMPONENT_LETTERS])
    components = F.array_join(F.transform(raw_bytes, lambda b: F.coalesce(F.try_element_at(letters, b + 1), F.lit(""))), "")
    raw_text = (
        F.when((ifd == F.lit("EXIF")) & (tag == 37121), components)
        .when((ifd == F.lit("GPS")) & (tag == 0), F.array_join(F.transform(raw_bytes, lambda b: b.cast("string")), "."))
        .when((ifd == F.lit("IFD0")) & tag.isin(*UTF16_TEXT_TAGS), _strip_nul(F.decode("raw", "UTF-16LE")))
        .otherwise(_strip_nul(F.regexp_replace(F.decode("raw", "ISO-8859-1"), r"[\x80-\xFF]", "\uFFFD")))
    )
    first = F.try_element_at(F.col("ints"), F.lit(1))
    space = None
    for code, label in COLOR_SPACE_NAMES.items():
        cond = (ifd == F.lit("EXIF")) & (tag == 40961) & (F.size("ints") == 1) & (first == code)
        space = F.when(cond, F.lit(label)) if space is None else space.when(cond, F.lit(label))
    ints_text = space.otherwise(F.array_join(F.transform("ints", lambda v: v.cast("string")), " "))
    value = (
        F.when(F.col("rationals").isNotNull(), rational_text)
        .when(F.col("raw").isNotNull(), raw_text)
        .when(F.col("ints").isNotNull(), ints_text)
        .otherwise(_strip_nul(F.col("text")))
    )
    return tags.distinct().select("path", "ifd", "tag_id", value.alias("value"))


def hash_contents(files: DataFrame, content: str = "head") -> DataFrame:
    """``file_id, path, size, sha256``: SHA-256 of the bytes when they are the whole file, else NULL."""
    whole = F.col(content).isNotNull() & (F.length(content) == F.coalesce(F.col("size"), F.lit(-1)))
    return files_only(files).select(
        "file_id", "path", "size", F.when(whole, B.sha256_hex(F.col(content))).alias("sha256"),
        whole.alias("complete"),
    )


def duplicate_content(files: DataFrame, types: list[str], content: str = "head") -> DataFrame:
    """Image files with identical content (size and SHA-256 of all bytes), one row per file.

    Files whose whole content is not at hand take no part: equal beginnings do not make copies.
    ``keep`` marks the first path of a group.
    """
    imgs = files_only(files).filter(F.lower("ext").isin(types)).dropDuplicates(["path"])
    keyed = imgs.select(
        "file_id",
        "path",
        "size",
        F.concat_ws(":", F.col("size").cast("string"), B.sha256_hex(F.col(content))).alias("content_key"),
        (F.length(content) == F.col("size")).alias("confirmed"),
    ).filter("confirmed and size > 0")
    groups = keyed.groupBy("content_key").agg(F.count(F.lit(1)).alias("n_copies"), F.min("path").alias("_first"))
    return (
        keyed.join(groups.filter(F.col("n_copies") > 1), "content_key")
        .withColumn("keep", F.col("path") == F.col("_first"))
        .drop("_first")
    )
