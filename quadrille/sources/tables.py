"""Batch and streaming readers for input tables and raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrille.sources.files import FileSystem
from quadrille.sources.schemas import SCHEMAS

# Identify text files by full path, since input batches reuse names such as part-00000.
FILE_NAME_EXPR = "_metadata.file_path AS file_name"
LINE_COLUMNS = (FILE_NAME_EXPR, "value AS line")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``data_dir/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob as ``(file_name, line)`` rows."""
    return spark.read.text(path).selectExpr(*LINE_COLUMNS)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_name`` of every file that :func:`read_text` would read, without reading its contents."""
    return spark.read.format("binaryFile").load(path).selectExpr(FILE_NAME_EXPR)


def is_saved_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory of Parquet files rather than text."""
    return bool(FileSystem(spark, path).names(f"{path}/*.parquet"))


def read_lines(
    spark: SparkSession, data_dir: str, name: str, text_path: str | None
) -> DataFrame:
    """Read raw lines from the text files at ``text_path`` if given, otherwise from the named table."""
    return (
        read_text(spark, text_path) if text_path else read_table(spark, data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's files as they arrive. This is the streaming equivalent of :func:`read_table`."""
    path = f"{data_dir}/{name}.parquet"
    if FileSystem(spark, path).is_file(path):
        # The file stream source accepts a single file only as a glob. Globbing a directory loses partition columns.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def stream_text(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream text files as they arrive in a directory. This is the streaming equivalent of :func:`read_text`."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(path)
        .selectExpr(*LINE_COLUMNS)
    )
