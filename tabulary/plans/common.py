"""Shared loading helpers for the entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulary.operators.roles import Roles, resolve_layout
from tabulary.sources.tables import read_table

STAYS = "icu_stays"
PENDING = "pending_stays"
PAGES = "web_pages"
STAY_SCORES = "stay_scores"
RUN_SPLITS = "run_splits"
LOS_SCORES = "los_scores"
LAYOUTS = "layouts"

STAYS_LAYOUT = "stays_active"
PAGES_CLASSIFICATION = "pages_classification"
PAGES_REGRESSION = "pages_regression"
DISPOSITION = "discharge_disposition"


def stays_with_roles(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Roles]:
    raw = read_table(spark, tables_dir, STAYS)
    return raw, resolve_layout(read_table(spark, tables_dir, LAYOUTS), STAYS_LAYOUT, raw)


def pages_with_roles(spark: SparkSession, tables_dir: str, layout: str) -> tuple[DataFrame, Roles]:
    raw = read_table(spark, tables_dir, PAGES)
    return raw, resolve_layout(read_table(spark, tables_dir, LAYOUTS), layout, raw)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """A table written by a job, read from storage (lineage cut)."""
    return spark.read.parquet(path)
