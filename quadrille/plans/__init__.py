"""Batch jobs, organized into one package per domain.

A job is a function ``(spark, data_dir, *, options) -> DataFrame``. It reads its inputs from
``data_dir`` and writes any output tables under its ``output_dir`` option.
"""
