"""Plain-text and delimited file sources, and landing-zone line tables.

Paths are handed to Spark untouched, so any Hadoop URI works (``hdfs://``,
``s3a://``, ``file://`` ...).  Folders, globs and single files are all
accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files at ``path``: ``value STRING``.

    Lines are split at ``\\n``, ``\\r\\n`` or ``\\r``; the line break is
    removed and nothing else changes.  Files whose names start with ``.`` or
    ``_`` are skipped, as by every Spark file source.
    """
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, sep: str = ",", infer: bool = True) -> DataFrame:
    """Headerless delimited files with column types inferred from the data.

    Columns are named ``_c0, _c1, ...``.  Inference costs an extra pass over
    the data, so use it for inspection, not in production jobs.
    """
    return spark.read.csv(path, sep=sep, header=False, inferSchema=infer)


def is_visible(path: Column | str) -> Column:
    """False for files a Spark file source skips: names starting with '.' or '_'."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(p, r"([^/]*)$", 1)
    return ~(name.startswith(".") | name.startswith("_"))


def landing_lines(
    lines: DataFrame,
    folder: str,
    path: str = "file_path",
    line_no: str = "line_no",
) -> DataFrame:
    """The lines a file reader would see in ``folder`` of a landing zone.

    ``lines`` is a table of file lines with their relative path and line
    number, as kept by an ingestion index.  Keeps the files directly under
    ``folder``, skips hidden and in-flight files (names starting with '.' or
    '_'), and keeps one copy of a line that was delivered more than once
    under the same path.
    """
    prefix = folder.rstrip("/") + "/"
    in_folder = F.col(path).startswith(prefix) & ~F.substring(F.col(path), len(prefix) + 1, 1 << 30).contains("/")
    return lines.where(in_folder & is_visible(path)).dropDuplicates([path, line_no])
