"""Image type and pixel size of files as they appear in the inventory stream.

The per-row work is the same header decoding as the batch job, applied to each micro-batch;
``file_id`` de-duplication guards against an entry arriving twice.  The Parquet file sink
records committed batches in its log, so a restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sheaf.operators.images import image_dimensions


def start_image_catalog(entries: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start the catalogue stream from streaming ``entries`` into Parquet at ``sink``, draining what is available."""
    dims = image_dimensions(entries).dropDuplicates(["file_id"])
    return (
        dims.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .queryName("image_catalog")
        .start()
    )
