"""Entry points over the ICU stay export (``icu_stays``, ``pending_stays``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Roles
come from the ``stays_active`` layout of the ``layouts`` table.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.operators import cleaning, encoding, preparation, quality, versions
from tabulary.operators.encoding import (
    DEFAULT_CARDINALITY_LIMIT,
    Dictionaries,
    count_categories,
    fit_dictionaries,
    index_name,
    indexer_stages,
    list_categories,
    value_counts,
    vectors_as_arrays,
)
from tabulary.operators.models import mlp_layers
from tabulary.operators.preparation import fit_preparation
from tabulary.operators.roles import resolved_rows
from tabulary.operators.split import random_side, side_column
from tabulary.plans.common import (
    DISPOSITION,
    LAYOUTS,
    PAGES,
    PAGES_CLASSIFICATION,
    PAGES_REGRESSION,
    PENDING,
    STAYS,
    STAYS_LAYOUT,
    read_back,
    stays_with_roles,
)
from tabulary.sources.tables import read_table
from tabulary.workspace import run_dir


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw stay rows before any cleaning, repeats and corrections included."""
    return read_table(spark, tables_dir, STAYS).agg(F.count(F.lit(1)).alias("n_rows"))


def resolve_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Used positions of every layout resolved to column names and validated."""
    layouts = read_table(spark, tables_dir, LAYOUTS)
    stays = read_table(spark, tables_dir, STAYS)
    pages = read_table(spark, tables_dir, PAGES)
    rows = resolved_rows(layouts, STAYS_LAYOUT, stays)
    rows += resolved_rows(layouts, PAGES_CLASSIFICATION, pages)
    rows += resolved_rows(layouts, PAGES_REGRESSION, pages)
    return spark.createDataFrame(rows, "layout string, position int, column_name string, role string")


def replace_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric and label text with the exact sentinel '?' replaced by '0'."""
    raw, roles = stays_with_roles(spark, tables_dir)
    return cleaning.replace_sentinels(raw, roles)


def cast_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric and label columns parsed strictly as doubles."""
    raw, roles = stays_with_roles(spark, tables_dir)
    return cleaning.cast_numeric(raw, roles)


def clamp_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As cast_numeric, numerics clamped at zero; the label is not clamped."""
    raw, roles = stays_with_roles(spark, tables_dir)
    return cleaning.cast_numeric(raw, roles, nonnegative=True)


def project_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, categoricals, parsed numerics and parsed label, no row removed."""
    raw, roles = stays_with_roles(spark, tables_dir)
    return cleaning.project_roles(raw, roles)


def project_roles_nonnegative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As project_roles with numerics clamped at zero."""
    raw, roles = stays_with_roles(spark, tables_dir)
    return cleaning.project_roles(raw, roles, nonnegative=True)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected rows with no null or NaN in any projected column."""
    raw, roles = stays_with_roles(spark, tables_dir)
    return cleaning.project_roles(cleaning.drop_incomplete_raw(raw, roles), roles)


def quarantine_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows preparation drops, set aside with the first offending column.

    The quarantined raw rows (every column, as exported) are written to their
    own table; the result lists key, load time and the reason columns.
    """
    raw, roles = stays_with_roles(spark, tables_dir)
    path = f"{run_dir(spark, 'quarantine')}/quarantined_rows"
    cleaning.quarantine_raw(raw, roles).write.parquet(path)
    return read_back(spark, path).select(roles.key, "loaded_at", "first_bad_column", "n_bad_columns")


def numeric_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric and label column: nulls, sentinels, malformed, NaN, negatives, valid."""
    raw, roles = stays_with_roles(spark, tables_dir)
    cols = roles.numeric + [roles.label]
    return quality.numeric_quality(raw, cols, [roles.positions[c] for c in cols])


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw label values with their parsed class, raw and prepared counts."""
    raw, roles = stays_with_roles(spark, tables_dir)
    with_raw = raw.withColumn("_raw_label", F.col(f"`{roles.label}`"))
    projected = cleaning.project_roles(with_raw, roles, keep=["_raw_label"])
    complete = cleaning.complete_condition(projected, roles.projected)
    return quality.label_balance(projected, "_raw_label", roles.label, complete)


def preparation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts through preparation and split, with positives per side."""
    raw, roles = stays_with_roles(spark, tables_dir)
    projected = cleaning.project_roles(raw, roles)
    complete = cleaning.complete_condition(projected, roles.projected)
    side = side_column(F.col(f"`{roles.key}`"))
    negative = F.lit(False)
    for c in roles.numeric:
        negative = negative | (F.col(f"`{c}`") < 0)
    label = F.col(f"`{roles.label}`")
    agg = projected.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(complete).alias("n_prepared"),
        F.count_if(complete & negative).alias("n_negative_rows"),
        F.count_if(complete & (side == "train")).alias("n_train"),
        F.count_if(complete & (side == "test")).alias("n_test"),
        F.count_if(complete & (side == "train") & (label == 1.0)).alias("n_train_pos"),
        F.count_if(complete & (side == "test") & (label == 1.0)).alias("n_test_pos"),
    )
    return agg.select(
        F.col("n_raw").cast("long"),
        F.col("n_prepared").cast("long"),
        (F.col("n_raw") - F.col("n_prepared")).cast("long").alias("n_dropped"),
        *[F.col(c).cast("long") for c in ("n_negative_rows", "n_train", "n_test", "n_train_pos", "n_test_pos")],
    )


def _dictionaries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Dictionaries, list[str]]:
    raw, roles = stays_with_roles(spark, tables_dir)
    positions = [roles.positions[c] for c in roles.categorical]
    return raw, fit_dictionaries(raw, roles.categorical, positions), roles.categorical


def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every categorical column's dictionary, written as a table and returned."""
    raw, roles = stays_with_roles(spark, tables_dir)
    path = f"{run_dir(spark, 'dictionaries')}/category_dictionary"
    list_categories(raw, roles.categorical, [roles.positions[c] for c in roles.categorical]).write.parquet(path)
    return read_back(spark, path)


def category_cardinality(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_CARDINALITY_LIMIT) -> DataFrame:
    """Distinct count, commonest value and nulls per categorical column."""
    raw, roles = stays_with_roles(spark, tables_dir)
    return encoding.cardinality(value_counts(raw, roles.categorical), limit).select(
        "column_name", "n_distinct", "top_value", F.col("top_count").cast("long"), "n_null", "over_limit"
    )


def approx_category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every stay column."""
    return quality.approx_cardinality(read_table(spark, tables_dir, STAYS))


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency index of each categorical value, for rows with no null category."""
    raw, dicts, cats = _dictionaries(spark, tables_dir)
    df = raw.where(cleaning.complete_condition(raw, cats))
    for stage in indexer_stages(dicts):
        df = stage.transform(df)
    key = stays_with_roles(spark, tables_dir)[1].key
    return df.select(F.col(key), *[F.col(index_name(c)) for c in cats])


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One indicator array per categorical column, one slot per dictionary value."""
    raw, roles = stays_with_roles(spark, tables_dir)
    prep = fit_preparation(raw, roles)
    df = raw.where(cleaning.complete_condition(raw, roles.categorical))
    for stage in prep.indexers + [prep.encoder]:
        df = stage.transform(df)
    return vectors_as_arrays(df.select(roles.key, *prep.vector_columns), prep.vector_columns)


def _label_dictionary(raw: DataFrame) -> Dictionaries:
    return fit_dictionaries(raw, [DISPOSITION], [raw.columns.index(DISPOSITION)])


def recode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discharge disposition replaced by its frequency index (commonest is 0)."""
    raw = read_table(spark, tables_dir, STAYS)
    dicts = _label_dictionary(raw)
    model = StringIndexerModel.from_labels(
        dicts.labels[0], inputCol=DISPOSITION, outputCol="label_index", handleInvalid="error"
    )
    return model.transform(raw.where(F.col(DISPOSITION).isNotNull())).select(raw.columns[0], "label_index")


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recoded disposition classes with their index and raw count."""
    raw = read_table(spark, tables_dir, STAYS)
    return list_categories(raw, [DISPOSITION], [raw.columns.index(DISPOSITION)]).select(
        F.col("category_index").alias("label_index"), "value", "n"
    )


def prepare_table(spark: SparkSession, tables_dir: str, drop: bool = True, nonnegative: bool = False) -> DataFrame:
    """Prepared stays: category arrays, parsed numerics and label; with ``nonnegative`` numerics below zero become 0.

    Each array column's dictionary stands in its schema metadata, under ``values``.
    """
    raw, roles = stays_with_roles(spark, tables_dir)
    return preparation.prepare_table(raw, roles, nonnegative, drop)[0]


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """stay_id, features array (category vectors then numerics), label."""
    raw, roles = stays_with_roles(spark, tables_dir)
    prep = fit_preparation(raw, roles)
    out = prep.assemble(prep.transform(raw))
    return vectors_as_arrays(out, ["features"]).withColumnRenamed(roles.label, "label")


def feature_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical slots, numeric slots and total feature width."""
    raw, roles = stays_with_roles(spark, tables_dir)
    cat, num = sum(count_categories(raw, roles.categorical).values()), len(roles.numeric)
    return spark.createDataFrame([(cat, num, cat + num)], "categorical_slots int, numeric_slots int, width int")


def feature_slot_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source column and category value of every feature slot: categories by column, then numerics."""
    raw, roles = stays_with_roles(spark, tables_dir)
    sizes = count_categories(raw, roles.categorical)
    firsts = [sum(sizes[c] for c in roles.categorical[:k]) for k in range(len(roles.categorical))]
    # The place of a column is that of its first slot, so slots are place + index.
    values = list_categories(raw, roles.categorical, firsts).select(
        (F.col("column_position") + F.col("category_index")).alias("slot"), F.col("column_name").alias("source_column"), "value"
    )
    total = sum(sizes.values())
    numeric = [(total + k, c, None) for k, c in enumerate(roles.numeric)]
    return values.union(spark.createDataFrame(numeric, "slot int, source_column string, value string"))


def mlp_layer_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layer sizes [w, (w + K) // 2, K] from feature width and label classes."""
    raw, roles = stays_with_roles(spark, tables_dir)
    width = sum(count_categories(raw, roles.categorical).values()) + len(roles.numeric)
    projected = cleaning.project_roles(raw, roles)
    complete = projected.where(cleaning.complete_condition(projected, roles.projected))
    classes = complete.agg(F.count_distinct(F.col(f"`{roles.label}`")).alias("k")).first()["k"]
    return spark.createDataFrame(list(enumerate(mlp_layers(width, int(classes)))), "layer int, size int")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of each prepared stay by the seeded hash of its key."""
    raw, roles = stays_with_roles(spark, tables_dir)
    prepared = cleaning.drop_incomplete_raw(raw, roles)
    return prepared.select(F.col(roles.key), side_column(F.col(roles.key)).alias("side"))


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of a seeded random 0.9 / 0.1 split of the prepared stays."""
    raw, roles = stays_with_roles(spark, tables_dir)
    prepared = cleaning.drop_incomplete_raw(raw, roles)
    return prepared.groupBy(random_side(42).alias("side")).agg(F.count(F.lit(1)).alias("n"))


def stay_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay ids on more than one row, with version count and identity check."""
    raw = read_table(spark, tables_dir, STAYS)
    return quality.key_duplicates(raw, "stay_id", "loaded_at")


def merge_stay_corrections(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Merge the export into ``current``, the state table of an earlier run; written and returned.

    Per stay the most recently loaded version stays, so merging the same export again changes nothing.
    """
    raw = read_table(spark, tables_dir, STAYS)
    path = f"{run_dir(spark, 'stays_current')}/current"
    versions.merge_versions(current, raw, "stay_id", "loaded_at").write.parquet(path)
    return read_back(spark, path)


def stay_correction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each later version of a stay changed in its text columns."""
    raw = read_table(spark, tables_dir, STAYS)
    return versions.version_changes(raw, "stay_id", "loaded_at", [name for name, kind in raw.dtypes if kind == "string"])


def unseen_pending_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical values of pending stays that no known stay has."""
    raw, roles = stays_with_roles(spark, tables_dir)
    known = value_counts(raw, roles.categorical).select("column_name", "value")
    counts = value_counts(read_table(spark, tables_dir, PENDING), roles.categorical).where(F.col("value").isNotNull())
    return counts.join(known, ["column_name", "value"], "left_anti").select("column_name", "value", F.col("n").cast("long"))


# Reference SQL (DuckDB dialect) stating what the queries above return, over
# the tables registered as views under their own names.

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM icu_stays"

RESOLVE_COLUMN_ROLES_SQL = """
SELECT layout, CAST(position AS INTEGER) AS position, column_name, role
FROM (SELECT DISTINCT layout, position, column_name, role FROM layouts)
WHERE role <> 'unused'
"""

# The categorical columns of the stays layout, in position order.
_STAY_CATEGORIES = """gender, admission_type, admission_location, insurance, language, marital_status,
  first_careunit, admit_weekday, vent_day1, vasopressor_day1, dialysis_day1, sedation_day1,
  diagnosis_group, admit_shift, site_code, code_status, admit_period"""

_STAY_VALUE_COUNTS = f"""
SELECT column_name, value, count(*) AS n
FROM (UNPIVOT (SELECT {_STAY_CATEGORIES} FROM icu_stays) ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value
"""

CATEGORY_DICTIONARY_SQL = f"""
WITH c AS ({_STAY_VALUE_COUNTS}),
pos AS (SELECT DISTINCT column_name, position FROM layouts WHERE layout = 'stays_active')
SELECT CAST(pos.position AS INTEGER) AS column_position, c.column_name,
       CAST(row_number() OVER (PARTITION BY c.column_name ORDER BY c.n DESC, c.value) - 1 AS INTEGER)
         AS category_index,
       c.value, CAST(c.n AS BIGINT) AS n
FROM c JOIN pos ON c.column_name = pos.column_name
"""

FEATURE_WIDTH_SQL = f"""
SELECT CAST(count(*) AS INTEGER) AS categorical_slots, 34 AS numeric_slots,
       CAST(count(*) + 34 AS INTEGER) AS width
FROM ({_STAY_VALUE_COUNTS})
"""

CATEGORY_CARDINALITY_SQL = f"""
WITH c AS ({_STAY_VALUE_COUNTS}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS r FROM c)
SELECT column_name, CAST(count(*) AS BIGINT) AS n_distinct,
       max(value) FILTER (WHERE r = 1) AS top_value,
       CAST(max(n) FILTER (WHERE r = 1) AS BIGINT) AS top_count,
       CAST((SELECT count(*) FROM icu_stays) - sum(n) AS BIGINT) AS n_null,
       count(*) > 1000 AS over_limit
FROM ranked
GROUP BY column_name
"""

RECODE_LABEL_SQL = """
WITH d AS (
  SELECT discharge_disposition AS v,
         row_number() OVER (ORDER BY count(*) DESC, discharge_disposition) - 1 AS i
  FROM icu_stays WHERE discharge_disposition IS NOT NULL GROUP BY discharge_disposition
)
SELECT s.stay_id, CAST(d.i AS DOUBLE) AS label_index
FROM icu_stays s JOIN d ON s.discharge_disposition = d.v
"""

LABEL_DICTIONARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, discharge_disposition) - 1 AS INTEGER) AS label_index,
       discharge_disposition AS value, CAST(count(*) AS BIGINT) AS n
FROM icu_stays WHERE discharge_disposition IS NOT NULL GROUP BY discharge_disposition
"""

STAY_KEY_DUPLICATES_SQL = """
SELECT stay_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT loaded_at) AS BIGINT) AS n_versions,
       count(DISTINCT t) = 1 AS all_identical
FROM icu_stays t GROUP BY stay_id HAVING count(*) > 1
"""

MERGE_STAY_CORRECTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY stay_id ORDER BY loaded_at DESC) AS rn FROM icu_stays
) WHERE rn = 1
"""

STAY_CORRECTION_LOG_SQL = """
WITH cells AS (
  FROM (SELECT DISTINCT * FROM icu_stays)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (stay_id, subject_id, intime, loaded_at))))
)
SELECT stay_id, loaded_at, column_name, old_value, value AS new_value
FROM (SELECT *, lag(value) OVER versions AS old_value, row_number() OVER versions AS place FROM cells
      WINDOW versions AS (PARTITION BY stay_id, column_name ORDER BY loaded_at))
WHERE place > 1 AND old_value IS DISTINCT FROM value
"""

UNSEEN_PENDING_CATEGORIES_SQL = f"""
WITH known AS ({_STAY_VALUE_COUNTS}),
p AS (
  SELECT column_name, value, count(*) AS n
  FROM (UNPIVOT (SELECT {_STAY_CATEGORIES} FROM pending_stays) ON COLUMNS(*) INTO NAME column_name VALUE value)
  GROUP BY column_name, value
)
SELECT p.column_name, p.value, CAST(p.n AS BIGINT) AS n
FROM p ANTI JOIN known ON p.column_name = known.column_name AND p.value = known.value
"""

# The numeric columns of the stays layout in position order, then the label.
_STAY_NUMERICS = """['age', 'prior_admissions', 'height_cm', 'weight_kg', 'heart_rate_min', 'heart_rate_max',
  'heart_rate_mean', 'sbp_min', 'sbp_max', 'sbp_mean', 'dbp_min', 'dbp_max', 'dbp_mean', 'mbp_min', 'mbp_max',
  'mbp_mean', 'resp_rate_min', 'resp_rate_max', 'resp_rate_mean', 'temp_c_min', 'temp_c_max', 'temp_c_mean',
  'spo2_min', 'spo2_max', 'spo2_mean', 'glucose_min', 'glucose_max', 'glucose_mean', 'gcs_min',
  'creatinine_max', 'bun_max', 'wbc_max', 'lactate_max', 'urine_output_ml']"""
_STAY_LABEL = "'hospital_expire_flag'"
_STAY_PARSED = _STAY_NUMERICS[:-1] + ", " + _STAY_LABEL + "]"

# Strict numeric text: sign, decimal with optional fraction and exponent, or
# NaN / Infinity in any case, white space around it.
_NUMBER = r"^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity)))\s*$"


def _parse_sql(columns: str) -> str:
    return (
        f"TRY_CAST(regexp_extract(regexp_replace(COLUMNS({columns}), '^\\?$', '0'), '{_NUMBER}', 1) AS DOUBLE)"
    )


REPLACE_SENTINEL_SQL = f"""
SELECT stay_id, regexp_replace(COLUMNS({_STAY_PARSED}), '^\\?$', '0') FROM icu_stays
"""

CAST_NUMERIC_SQL = f"SELECT stay_id, {_parse_sql(_STAY_PARSED)} FROM icu_stays"

CLAMP_NEGATIVE_SQL = f"""
SELECT stay_id,
       CASE WHEN COLUMNS({_STAY_NUMERICS}) < 0 THEN 0.0::DOUBLE ELSE COLUMNS({_STAY_NUMERICS}) END,
       hospital_expire_flag
FROM ({CAST_NUMERIC_SQL})
"""

PROJECT_ROLES_SQL = f"""
SELECT stay_id, {_STAY_CATEGORIES}, {_parse_sql(_STAY_PARSED)} FROM icu_stays
"""

PROJECT_ROLES_NONNEGATIVE_SQL = f"""
SELECT stay_id, {_STAY_CATEGORIES},
       CASE WHEN COLUMNS({_STAY_NUMERICS}) < 0 THEN 0.0::DOUBLE ELSE COLUMNS({_STAY_NUMERICS}) END,
       hospital_expire_flag
FROM ({PROJECT_ROLES_SQL})
"""

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM ({PROJECT_ROLES_SQL})
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(COLUMNS({_STAY_PARSED}))
"""

_SIDE_SQL = """CASE WHEN CAST('0x' || substr(md5('42:' || CAST(stay_id AS VARCHAR)), 1, 8) AS BIGINT) < 3865470566
            THEN 'train' ELSE 'test' END"""

TRAIN_TEST_SPLIT_SQL = f"SELECT stay_id, {_SIDE_SQL} AS side FROM ({DROP_INCOMPLETE_SQL})"

PREPARATION_COUNTS_SQL = f"""
WITH p AS (SELECT *, {_SIDE_SQL} AS side FROM ({DROP_INCOMPLETE_SQL})),
nonneg AS (SELECT count(*) AS n FROM p WHERE COLUMNS({_STAY_NUMERICS}) >= 0)
SELECT CAST((SELECT count(*) FROM icu_stays) AS BIGINT) AS n_raw,
       CAST(count(*) AS BIGINT) AS n_prepared,
       CAST((SELECT count(*) FROM icu_stays) - count(*) AS BIGINT) AS n_dropped,
       CAST(count(*) - (SELECT n FROM nonneg) AS BIGINT) AS n_negative_rows,
       CAST(count(*) FILTER (WHERE side = 'train') AS BIGINT) AS n_train,
       CAST(count(*) FILTER (WHERE side = 'test') AS BIGINT) AS n_test,
       CAST(count(*) FILTER (WHERE side = 'train' AND hospital_expire_flag = 1) AS BIGINT) AS n_train_pos,
       CAST(count(*) FILTER (WHERE side = 'test' AND hospital_expire_flag = 1) AS BIGINT) AS n_test_pos
FROM p
"""

LABEL_BALANCE_SQL = f"""
WITH base AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM icu_stays),
proj AS (SELECT rid, stay_id, {_STAY_CATEGORIES}, {_parse_sql(_STAY_PARSED)} FROM base),
kept AS (SELECT rid FROM proj WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(COLUMNS({_STAY_PARSED})))
SELECT b.hospital_expire_flag AS raw_value, any_value(p.hospital_expire_flag) AS parsed,
       CAST(count(*) AS BIGINT) AS n_raw, CAST(count(k.rid) AS BIGINT) AS n_prepared
FROM base b JOIN proj p ON b.rid = p.rid LEFT JOIN kept k ON b.rid = k.rid
GROUP BY b.hospital_expire_flag
"""

STAY_CATEGORY_COLUMNS = _STAY_CATEGORIES
STAY_NUMERIC_COLUMNS = _STAY_NUMERICS
STAY_PARSED_COLUMNS = _STAY_PARSED
STAY_SIDE = _SIDE_SQL
STAY_NUMBER_PATTERN = _NUMBER

FEATURE_SLOT_NAMES_SQL = f"""
WITH d AS ({CATEGORY_DICTIONARY_SQL}),
cats AS (SELECT column_name AS source_column, value, column_position AS p, category_index AS i FROM d),
nums AS (
  SELECT DISTINCT column_name AS source_column, NULL::VARCHAR AS value, position + 1000 AS p, 0 AS i
  FROM layouts WHERE layout = 'stays_active' AND role = 'numeric'
)
SELECT CAST(row_number() OVER (ORDER BY p, i) - 1 AS INTEGER) AS slot, source_column, value
FROM (SELECT * FROM cats UNION ALL SELECT * FROM nums)
"""


def _per_column_count(condition: str, name: str) -> str:
    """One row per numeric or label column: how many raw cells meet ``condition`` (on ``@X@``)."""
    cond = condition.replace("@X@", f"COLUMNS({_STAY_PARSED})")
    return (
        f"(UNPIVOT (SELECT CAST(sum(CASE WHEN {cond} THEN 1 ELSE 0 END) AS BIGINT) FROM icu_stays) "
        f"ON COLUMNS(*) INTO NAME column_name VALUE {name})"
    )


_VALUE = f"TRY_CAST(regexp_extract(@X@, '{_NUMBER}', 1) AS DOUBLE)"

NUMERIC_QUALITY_REPORT_SQL = f"""
WITH pos AS (SELECT DISTINCT column_name, position FROM layouts WHERE layout = 'stays_active')
SELECT CAST(pos.position AS INTEGER) AS position, a.column_name,
       CAST((SELECT count(*) FROM icu_stays) AS BIGINT) AS n_rows,
       a.n_null, b.n_sentinel, c.n_malformed, d.n_nan, e.n_negative, f.n_valid
FROM {_per_column_count("@X@ IS NULL", "n_null")} a
JOIN {_per_column_count("@X@ = '?'", "n_sentinel")} b USING (column_name)
JOIN {_per_column_count(f"@X@ IS NOT NULL AND @X@ <> '?' AND {_VALUE} IS NULL", "n_malformed")} c USING (column_name)
JOIN {_per_column_count(f"@X@ <> '?' AND isnan({_VALUE})", "n_nan")} d USING (column_name)
JOIN {_per_column_count(f"@X@ <> '?' AND {_VALUE} < 0", "n_negative")} e USING (column_name)
JOIN {_per_column_count(f"@X@ <> '?' AND NOT isnan({_VALUE})", "n_valid")} f USING (column_name)
JOIN pos USING (column_name)
"""

MLP_LAYER_SIZES_SQL = f"""
WITH w AS ({FEATURE_WIDTH_SQL}),
k AS (SELECT count(DISTINCT hospital_expire_flag) AS k FROM ({DROP_INCOMPLETE_SQL}))
SELECT 0 AS layer, CAST(w.width AS INTEGER) AS size FROM w
UNION ALL SELECT 1, CAST((w.width + k.k) // 2 AS INTEGER) FROM w, k
UNION ALL SELECT 2, CAST(k.k AS INTEGER) FROM k
"""

QUARANTINE_INCOMPLETE_ROWS_SQL = f"""
WITH base AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM icu_stays),
pos AS (
  SELECT DISTINCT column_name, CASE WHEN role = 'label' THEN 1000 ELSE position END AS position
  FROM layouts WHERE layout = 'stays_active'
),
cats AS (SELECT rid, CAST(stay_id AS VARCHAR) AS stay_id, {_STAY_CATEGORIES} FROM base),
nums AS (SELECT rid, {_parse_sql(_STAY_PARSED)} FROM base),
cat_bad AS (
  SELECT rid, column_name FROM cats UNPIVOT INCLUDE NULLS (v FOR column_name IN (stay_id, {_STAY_CATEGORIES}))
  WHERE v IS NULL
),
num_bad AS (
  SELECT rid, column_name FROM nums UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_STAY_PARSED[1:-1].replace("'", "")}))
  WHERE v IS NULL OR isnan(v)
),
agg AS (
  SELECT rid, arg_min(column_name, position) AS first_bad_column, CAST(count(*) AS INTEGER) AS n_bad_columns
  FROM (SELECT * FROM cat_bad UNION ALL SELECT * FROM num_bad) JOIN pos USING (column_name)
  GROUP BY rid
)
SELECT b.stay_id, b.loaded_at, a.first_bad_column, a.n_bad_columns FROM agg a JOIN base b USING (rid)
"""
