"""Raw history logs and tech dumps read straight from text files.

The result has the shape of the line tables (``file``, ``line_no``, ``line``
and, for logs, ``received_at``), so every parsing job applies unchanged. Text
is read as UTF-8 and the reader strips only line terminators.

Spark's text source has no row number and does not promise that partitions
follow file order. Within one split rows do keep file order, and splits of a
file are ordered by their start offset, so the position of a line is the
number of lines in earlier splits of its file plus its index within its own
split: a per-split count, a running sum over the few splits of each file,
and a join; no file is ever gathered into one task.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as storage
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_tree(texts: DataFrame, root: str) -> DataFrame:
    """Write each row (path, content) as a file of its own below root, byte for byte; returns (path, n_bytes).

    The files are written when the result is first used, by the tasks that hold the rows. A repeated task
    writes the same files again. root is a local path or an address that pyarrow knows
    (hdfs://, s3://, gs://). A path must stay below root, and none of its names may begin with _ or .,
    since Spark's readers pass over such files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = storage.FileSystem.from_uri(root)
        for batch in batches:
            sizes = []
            for path, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if posixpath.normpath(path) != path or path.startswith("/") or any(name[:1] in "_." for name in path.split("/")):
                    raise ValueError(f"not a path that can be stored and read again: {path!r}")
                target.create_dir(posixpath.dirname(f"{base}/{path}"))
                with target.open_output_stream(f"{base}/{path}", compression=None) as out:
                    out.write(content or b"")
                sizes.append(len(content or b""))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["path", "n_bytes"])

    return texts.select("path", F.col("content").cast("binary")).mapInArrow(write, "path string, n_bytes bigint")


def _below(spark: SparkSession, root: str, uri: Column) -> Column:
    """The part of an encoded file address after root."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    whole = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    # A plus sign in an address is itself, but url_decode reads it as a blank.
    decoded = F.url_decode(F.replace(F.parse_url(uri, F.lit("PATH")), F.lit("+"), F.lit("%2B")))
    return F.substring(decoded, len(whole.toUri().getPath()) + 2, 1 << 30)


def existing_files(files: DataFrame, root: str) -> DataFrame:
    """Those rows (file) that name a file below root, be it empty; Spark's readers don't show empty ones."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, base = storage.FileSystem.from_uri(root)
        for batch in batches:
            found = source.get_file_info([f"{base}/{f}" for f in batch.column(0).to_pylist()])
            yield batch.filter(pa.array([i.type == storage.FileType.File for i in found], pa.bool_()))

    return files.select("file").mapInArrow(look, "file string")


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every file below root, as read_lines gives them, with file the path below root."""
    return read_lines(spark, root).withColumn("file", _below(spark, root, F.col("file")))


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file, line_no, line, received_at) with line_no the 1-based position in the file.

    A line ends at \\n, \\r\\n, \\r or the end of the file. Folders are read with all they hold.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    firsts = raw.groupBy("file", "_split").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select("file", "_split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return raw.join(offsets, ["file", "_split"]).select(
        "file",
        (F.col("_off") + F.col("_seq") - F.col("_first") + 1).alias("line_no"),
        "line",
        "received_at",
    )


def scan_history_log(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A history log file (or files) as log lines."""
    return read_lines(spark, paths)


def scan_tech_tree(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A tech dump file (or files) as tech lines."""
    return read_lines(spark, paths).select("file", "line_no", "line")
