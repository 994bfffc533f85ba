"""Whole jobs and per-query entry points.

Every entry point takes ``(spark, tables_dir)``: the folder holding the
parquet tables (``icu_stays``, ``layouts``, ``stay_scores``, ...). Results are
DataFrames; jobs also write their tables under the shared checkpoint folder.
"""
