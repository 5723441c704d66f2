"""Menu photos: screening uploads by file extension and serving stored images.

Images are never decoded; only the extension of the file name is checked,
as the back office does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from miseplace.functions.rules import PLACEHOLDER_PNG
from miseplace.operators.change import Change
from miseplace.operators.menu import photo_allowed, photo_extension
from miseplace.sources.tables import Tables, of_kind


def ingest_item_photos(t: Tables) -> Change:
    """Screen uploaded photos of menu requests by extension; accepted ones carry bytes and MIME type."""
    uploads = of_kind(t.admin_requests, "item_insert", "item_update").filter(F.col("photo_filename").isNotNull())
    checked = uploads.select(
        "seq",
        "item_id",
        "photo_filename",
        photo_extension("photo_filename").alias("extension"),
        photo_allowed("photo_filename").alias("accepted"),
        F.length("photo").cast("int").alias("photo_bytes"),
        "photo",
        "photo_mimetype",
    )
    result = checked.select("seq", "item_id", "extension", "accepted", "photo_bytes")
    accepted = checked.filter("accepted").select("seq", "item_id", "photo", "photo_mimetype")
    rejects = checked.filter(~F.col("accepted")).select(
        "seq", "item_id", "photo_filename", F.lit("bad_extension").alias("reason")
    )
    return Change(result=result, rejects=rejects, extras={"photos": accepted})


def read_photo_files(spark: SparkSession, folder: str, manifest: DataFrame) -> Change:
    """Attach image files in ``folder`` to items listed in ``manifest`` (item_id, path, mimetype).

    Files are read with the binaryFile source; a manifest row whose file name
    fails the extension rule, or whose file is missing, is rejected.
    """
    files = spark.read.format("binaryFile").load(folder).select(
        F.col("path").alias("_full"), F.col("content").alias("photo")
    )
    files = files.withColumn("path", F.substring_index("_full", "/", -1))
    name = F.substring_index(F.col("path"), "/", -1)
    listed = manifest.withColumn("path", name).withColumn("_ok", photo_allowed(name))
    joined = listed.join(files, "path", "left")
    reason = F.when(~F.col("_ok"), "bad_extension").when(F.col("photo").isNull(), "missing_file")
    checked = joined.withColumn("reason", reason)
    photos = checked.filter(F.col("reason").isNull()).select(
        "item_id", "photo", F.col("mimetype").alias("photo_mimetype")
    )
    return Change(
        result=checked.select("item_id", "path", F.col("reason").isNull().alias("accepted"), "reason"),
        rejects=checked.filter(F.col("reason").isNotNull()).select("item_id", "path", "reason"),
        extras={"photos": photos},
    )


def export_item_photos(t: Tables) -> DataFrame:
    """Every item's image: the stored photo, or a 1x1 transparent PNG when none is stored."""
    stored = F.col("photo").isNotNull() & (F.length("photo") > 0)
    return t.menu_items.select(
        "item_id",
        F.when(stored, F.col("photo")).otherwise(F.lit(PLACEHOLDER_PNG)).alias("photo"),
        F.when(stored, F.col("photo_mimetype")).otherwise(F.lit("image/png")).alias("mimetype"),
        (~stored).alias("placeholder"),
    )
