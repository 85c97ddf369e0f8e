"""The delivery listing built from the file system.

Delivery checks need every file in the delivery folders, including the ones
Spark's file readers skip on purpose: zero-byte files, hidden in-flight
copies (``.name``) and markers (``_SUCCESS_...``). The listing is therefore
taken with Hadoop's FileSystem on the Spark driver, as Spark itself lists the
files of any read, and holds only metadata: path, name, size and landing time.
Paths have the same form as the ``_metadata.file_path`` of rows read from
those files, so listing and events join on them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("file_name", StringType(), False),
        StructField("size_bytes", LongType(), False),
        StructField("modified_at", TimestampType(), False),
    ]
)


def list_delivery_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` (recursively) as a listing table."""
    sc = spark.sparkContext
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(path):
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            p = status.getPath()
            landed = datetime.fromtimestamp(status.getModificationTime() / 1000.0, timezone.utc)
            rows.append((p.toString(), p.getName(), int(status.getLen()), landed))
    return spark.createDataFrame(rows, LISTING_SCHEMA)
