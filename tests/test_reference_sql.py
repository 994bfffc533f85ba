"""Entry points against their reference SQL, run by DuckDB over the same tables."""

import datetime
import glob
import math
import os

import duckdb
import pytest

from tabulary.plans import learning, runs, scores, stays, validation

CASES = [
    (stays.row_count, stays.ROW_COUNT_SQL),
    (stays.replace_sentinel, stays.REPLACE_SENTINEL_SQL),
    (stays.cast_numeric, stays.CAST_NUMERIC_SQL),
    (stays.clamp_negative, stays.CLAMP_NEGATIVE_SQL),
    (stays.project_roles, stays.PROJECT_ROLES_SQL),
    (stays.project_roles_nonnegative, stays.PROJECT_ROLES_NONNEGATIVE_SQL),
    (stays.drop_incomplete, stays.DROP_INCOMPLETE_SQL),
    (stays.train_test_split, stays.TRAIN_TEST_SPLIT_SQL),
    (stays.preparation_counts, stays.PREPARATION_COUNTS_SQL),
    (stays.label_balance, stays.LABEL_BALANCE_SQL),
    (stays.feature_slot_names, stays.FEATURE_SLOT_NAMES_SQL),
    (stays.numeric_quality_report, stays.NUMERIC_QUALITY_REPORT_SQL),
    (stays.mlp_layer_sizes, stays.MLP_LAYER_SIZES_SQL),
    (stays.quarantine_incomplete_rows, stays.QUARANTINE_INCOMPLETE_ROWS_SQL),
    (stays.resolve_column_roles, stays.RESOLVE_COLUMN_ROLES_SQL),
    (stays.category_dictionary, stays.CATEGORY_DICTIONARY_SQL),
    (stays.category_cardinality, stays.CATEGORY_CARDINALITY_SQL),
    (stays.feature_width, stays.FEATURE_WIDTH_SQL),
    (stays.recode_label, stays.RECODE_LABEL_SQL),
    (stays.label_dictionary, stays.LABEL_DICTIONARY_SQL),
    (stays.stay_key_duplicates, stays.STAY_KEY_DUPLICATES_SQL),
    (stays.unseen_pending_categories, stays.UNSEEN_PENDING_CATEGORIES_SQL),
    (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    (scores.accuracy, scores.ACCURACY_SQL),
    (scores.weighted_precision, scores.WEIGHTED_PRECISION_SQL),
    (scores.weighted_recall, scores.WEIGHTED_RECALL_SQL),
    (scores.weighted_f1, scores.WEIGHTED_F1_SQL),
    (scores.binary_counts, scores.BINARY_COUNTS_SQL),
    (scores.binary_metrics, scores.BINARY_METRICS_SQL),
    (scores.roc_auc, scores.ROC_AUC_SQL),
    (scores.run_classification_report, scores.RUN_CLASSIFICATION_REPORT_SQL),
    (scores.rmse, scores.RMSE_SQL),
    (scores.r_squared, scores.R_SQUARED_SQL),
    (scores.run_regression_report, scores.RUN_REGRESSION_REPORT_SQL),
    (scores.los_residuals_by_site, scores.LOS_RESIDUALS_BY_SITE_SQL),
    (scores.run_calibration, scores.RUN_CALIBRATION_SQL),
    (runs.run_best_threshold, runs.RUN_BEST_THRESHOLD_SQL),
    (runs.run_subgroup_report, runs.RUN_SUBGROUP_REPORT_SQL),
    (runs.reconcile_run_labels, runs.RECONCILE_RUN_LABELS_SQL),
    (runs.paired_run_comparison, runs.PAIRED_RUN_COMPARISON_SQL),
    (runs.run_auc_intervals, runs.RUN_AUC_INTERVALS_SQL),
    (runs.run_holdout_comparison, runs.RUN_HOLDOUT_COMPARISON_SQL),
    (stays.stay_correction_log, stays.STAY_CORRECTION_LOG_SQL),
    (validation.split_subject_overlap, validation.SPLIT_SUBJECT_OVERLAP_SQL),
    (validation.stays_feature_drift, validation.STAYS_FEATURE_DRIFT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        # Both engines run in UTC; DuckDB attaches the zone, Spark does not.
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(small, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small, duck, query, sql):
    got = query(spark, small)
    res = duck.execute(sql)
    assert got.columns == [d[0] for d in res.description]
    assert _rows(got.collect()) == _rows(res.fetchall())


def test_latest_versions_match_reference_sql(spark, small, duck):
    got = stays.merge_stay_corrections(spark, small).select("stay_id", "loaded_at", "weight_kg")
    ref = duck.execute(
        f"SELECT stay_id, epoch_us(loaded_at) AS t, weight_kg FROM ({stays.MERGE_STAY_CORRECTIONS_SQL})"
    ).fetchall()
    mine = [(r.stay_id, int(r.loaded_at.timestamp() * 1_000_000), r.weight_kg) for r in got.collect()]
    assert sorted(mine, key=repr) == sorted(ref, key=repr)


def test_naive_bayes_matches_closed_form_sql(spark, small, duck):
    ref = {}
    for r in duck.execute(learning.NAIVE_BAYES_SQL).fetchall():
        ref.setdefault(r[0], []).append(r[1:])
    got = {}
    for r in learning.naive_bayes(spark, small).collect():
        got.setdefault(r.stay_id, []).append((r.label, r.raw_0, r.raw_1, r.prediction))
    assert got.keys() == ref.keys()
    for key, rows in got.items():
        for mine, theirs in zip(sorted(rows), sorted(ref[key])):
            assert mine[0] == theirs[0] and mine[3] == theirs[3]
            assert mine[1] == pytest.approx(theirs[1], rel=1e-9) and mine[2] == pytest.approx(theirs[2], rel=1e-9)
