"""Publishing outputs: partitioned datasets and single CSV files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import uuid

from pyspark.sql import DataFrame, SparkSession

# CSV written the way spreadsheet users expect: double-quote quoting with
# doubled quotes inside, empty text as "" (distinct from a missing value),
# and no trimming of surrounding spaces.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _header_line(columns) -> str:
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="\n").writerow(columns)
    return buf.getvalue()


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one CSV file with a header row at ``path``.

    The rows are written in parallel as part files into a staging folder
    next to the target; the parts are then streamed into the single file
    through the Hadoop file system (no row passes through Spark's driver
    memory), and the staging folder this call created is removed.
    """
    spark: SparkSession = df.sparkSession
    staging = f"{path}.parts-{uuid.uuid4().hex}"
    df.write.mode("error").options(**CSV_OPTIONS).option("header", "false").csv(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    parts = sorted(
        (s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
         if s.getPath().getName().startswith("part-")),
        key=lambda p: p.getName())
    out = fs.create(target, True)
    try:
        out.write(bytearray(_header_line(df.columns).encode("utf-8")))
        for part in parts:
            stream = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return path


def enriched_requests_path(output_dir: str, report_date: dt.date) -> str:
    return f"{output_dir.rstrip('/')}/enriched_requests_{report_date:%Y%m%d}.csv"
