"""Command line: run one whole job on a delimited export.

    python -m tabulary --export /data/icu_stays.csv --layouts /data/layouts.parquet \\
        --layout stays_active --model logistic_regression --out /data/runs/lr-2031-06

Prints the report row; the dictionaries, scored test rows, report and fitted
model are written under ``--out``.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from tabulary.operators.models import CLASSIFIERS
from tabulary.plans.jobs import REGRESSION, run_export_job

REPORTS = ("weighted", "binary_auc", "binary", "multiclass", "regression")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabulary", description=__doc__.splitlines()[0])
    parser.add_argument("--export", required=True, help="delimited export (file or folder) with a header line")
    parser.add_argument("--sep", default=",", help="field separator (default ',')")
    parser.add_argument("--multiline", action="store_true", help="quoted fields may hold line breaks")
    parser.add_argument("--layouts", required=True, help="parquet table of column roles by position")
    parser.add_argument("--layout", required=True, help="layout name within the layouts table")
    parser.add_argument("--model", required=True, choices=CLASSIFIERS + (REGRESSION,))
    parser.add_argument("--out", required=True, help="folder for the job's tables and model")
    parser.add_argument("--report", choices=REPORTS, help="metric columns (default by model)")
    parser.add_argument("--nonnegative", action="store_true", help="clamp numerics at zero")
    parser.add_argument("--recode-label", action="store_true", help="recode a text label by frequency")
    parser.add_argument("--no-header", action="store_true", help="the export has no header line; names come from the layout")
    parser.add_argument("--unknown", default="?", help="text that stands for an unknown value (default '?')")
    parser.add_argument("--train-weight", type=float, default=0.9, help="share of rows to train on (default 0.9)")
    parser.add_argument("--seed", type=int, default=42, help="seed of the split (default 42)")
    parser.add_argument("--keep-incomplete", action="store_true", help="fail on incomplete rows instead of dropping them")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    report = args.report or ("regression" if args.model == REGRESSION else "multiclass" if args.recode_label else "weighted")
    spark = SparkSession.builder.appName(f"tabulary-{args.model}").getOrCreate()
    result = run_export_job(
        spark,
        args.export,
        spark.read.parquet(args.layouts),
        args.layout,
        args.model,
        args.out,
        sep=args.sep,
        multiline=args.multiline,
        report=report,
        nonnegative=args.nonnegative or args.model == "naive_bayes",
        recode_label=args.recode_label,
        binary_labels=not args.recode_label,
        header=not args.no_header,
        unknown=args.unknown,
        train_weight=args.train_weight,
        seed=args.seed,
        drop_incomplete=not args.keep_incomplete,
    )
    result.report.show(truncate=False, vertical=True)


if __name__ == "__main__":
    main()
