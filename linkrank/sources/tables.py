"""The project's Parquet tables, read by name from a folder.

``dump_pages``  page elements of full dumps and daily increments
``page_xml``    raw ``<page>`` elements with their dump file and byte offset
``edge_lines``  raw lines of edge files with file name and line number
``rank_lines``  raw lines of rank files with their arrival times
``rank_runs``   page ranks of past ranking runs
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def edge_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the edge files: ``value`` plus ``file_name`` and ``line_no``."""
    return read_table(spark, folder, "edge_lines")


def dump_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_pages")


def page_xml(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_xml")


def rank_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_lines")


def rank_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_runs")
