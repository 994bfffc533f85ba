"""Cleaning: sentinel replacement, numeric parsing, clamping, projection and
dropping of incomplete rows.

Every step is a column expression, so a whole preparation compiles to one
projection and one filter inside whole-stage code generation, with no Python
worker in the plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tabulary.functions.parsing import (
    DEFAULT_FILL,
    DEFAULT_SENTINEL,
    clamp_negative,
    is_bad,
    parse_numeric,
    replace_sentinel,
    usable_text,
)
from tabulary.operators.roles import Roles


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _parsed(df: DataFrame, name: str, sentinel: str | None, fill: str, clamp: bool = False, checked: bool = False) -> Column:
    value = parse_numeric(_c(name), sentinel, fill, df.schema[name].dataType, checked)
    if clamp:
        value = clamp_negative(value)
    return value.alias(name)


def replace_sentinels(
    df: DataFrame, roles: Roles, sentinel: str = DEFAULT_SENTINEL, fill: str = DEFAULT_FILL
) -> DataFrame:
    """Key, then numerics and label as text with the sentinel replaced by ``fill``.

    The comparison is exact: no trimming or case folding.
    """
    cols = roles.numeric + ([roles.label] if roles.label else [])
    return df.select(
        _c(roles.key), *[replace_sentinel(_c(c).cast("string"), sentinel, fill).alias(c) for c in cols]
    )


def cast_numeric(
    df: DataFrame,
    roles: Roles,
    sentinel: str = DEFAULT_SENTINEL,
    fill: str = DEFAULT_FILL,
    nonnegative: bool = False,
) -> DataFrame:
    """Key, then numerics and label parsed as doubles under their own names.

    With ``nonnegative`` the numerics (not the label) are clamped at zero.
    """
    out = [_c(roles.key)] + [_parsed(df, c, sentinel, fill, nonnegative) for c in roles.numeric]
    if roles.label:
        out.append(_parsed(df, roles.label, sentinel, fill))
    return df.select(*out)


def project_roles(
    df: DataFrame,
    roles: Roles,
    nonnegative: bool = False,
    sentinel: str = DEFAULT_SENTINEL,
    fill: str = DEFAULT_FILL,
    keep: list[str] | None = None,
) -> DataFrame:
    """Key, categoricals (text unchanged), parsed numerics and parsed label.

    No row is removed. ``keep`` names extra pass-through columns appended at
    the end (for example a load timestamp needed downstream).
    """
    out = [_c(roles.key)] + [_c(c) for c in roles.categorical]
    out += [_parsed(df, c, sentinel, fill, nonnegative) for c in roles.numeric]
    if roles.label and roles.label in df.columns:
        out.append(_parsed(df, roles.label, sentinel, fill))
    out += [_c(c) for c in (keep or [])]
    return df.select(*out)


def bad_flags(df: DataFrame, columns: list[str]) -> list[Column]:
    """One boolean per column: null, or NaN for floating columns."""
    return [is_bad(_c(c), df.schema[c].dataType) for c in columns]


def complete_condition(df: DataFrame, columns: list[str]) -> Column:
    """True where none of ``columns`` is null or NaN (infinity is kept).

    Written as a conjunction of one check per column: Catalyst splits it into
    separate constraints, whereas one negated disjunction over many parsed
    columns makes constraint inference grow exponentially.
    """
    checks = [~is_bad(_c(c), df.schema[c].dataType) for c in columns]
    if not checks:
        return F.lit(True)
    return reduce(lambda a, b: a & b, checks)


def raw_complete_condition(
    df: DataFrame, roles: Roles, sentinel: str = DEFAULT_SENTINEL, parse_label: bool = True
) -> Column:
    """True where preparation keeps the raw row, judged on the raw text.

    Equivalent to :func:`complete_condition` over the projected columns, but
    it needs one pattern match per numeric cell and no parsing, and it sits
    below the parsing projection, so the filter never repeats the parse.
    """
    present = [roles.key] + roles.categorical
    numeric = list(roles.numeric)
    if roles.label and roles.label in df.columns:
        (numeric if parse_label else present).append(roles.label)
    checks = [_c(c).isNotNull() for c in present]
    checks += [usable_text(_c(c), sentinel, df.schema[c].dataType) for c in numeric]
    return reduce(lambda a, b: a & b, checks)


def drop_incomplete_raw(raw: DataFrame, roles: Roles, sentinel: str = DEFAULT_SENTINEL) -> DataFrame:
    """Raw rows that preparation keeps (no null or NaN after parsing)."""
    return raw.where(raw_complete_condition(raw, roles, sentinel))


def drop_incomplete(projected: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null or NaN in ``columns`` (default: every column)."""
    return projected.where(complete_condition(projected, columns or projected.columns))


def quarantine_raw(raw: DataFrame, roles: Roles, sentinel: str = DEFAULT_SENTINEL, fill: str = DEFAULT_FILL) -> DataFrame:
    """Raw rows that preparation drops, unchanged, plus ``first_bad_column`` and ``n_bad_columns``.

    Cells are checked after parsing, in position order with the label last
    (:attr:`Roles.check_order`); the raw text is what gets kept, so the rows
    can be inspected or repaired and fed back. They are found on the raw text,
    so only they are parsed.
    """
    complete = F.coalesce(raw_complete_condition(raw, roles, sentinel), F.lit(False))
    raw = raw.where(~complete)
    order = roles.check_order
    parsed = {f"_q{i}": _parsed(raw, c, sentinel, fill) if c in roles.numeric or c == roles.label else _c(c)
              for i, c in enumerate(order)}
    checked = raw.withColumns(parsed)
    flags = [is_bad(F.col(n), checked.schema[n].dataType) for n in parsed]
    first = F.coalesce(*[F.when(f, F.lit(c)) for f, c in zip(flags, order)], F.lit(None).cast("string"))
    count = reduce(lambda a, b: a + b, [f.cast("int") for f in flags])
    return checked.select(*[_c(c) for c in raw.columns], first.alias("first_bad_column"), count.alias("n_bad_columns"))


class RoleCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that parses numerics and label in place.

    Pass-through columns are kept, so a fitted pipeline can score raw rows
    that carry extra columns (load times, ids). The label is parsed only when
    present, so unlabelled rows can be scored by the same model. With
    ``dropIncomplete`` rows holding a null or NaN in a role column are
    removed (the label counts only when present).
    """

    keyCol = Param(Params._dummy(), "keyCol", "key column", TypeConverters.toString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical columns", TypeConverters.toListString)
    numericCols = Param(Params._dummy(), "numericCols", "numeric columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column ('' for none)", TypeConverters.toString)
    sentinel = Param(Params._dummy(), "sentinel", "unknown-value text", TypeConverters.toString)
    fill = Param(Params._dummy(), "fill", "text that replaces the sentinel", TypeConverters.toString)
    clampNegative = Param(Params._dummy(), "clampNegative", "clamp numerics at zero", TypeConverters.toBoolean)
    dropIncomplete = Param(Params._dummy(), "dropIncomplete", "drop rows with null or NaN", TypeConverters.toBoolean)
    parseLabel = Param(Params._dummy(), "parseLabel", "parse the label as a number", TypeConverters.toBoolean)

    @keyword_only
    def __init__(
        self,
        keyCol: str = "",
        categoricalCols: list[str] | None = None,
        numericCols: list[str] | None = None,
        labelCol: str = "",
        sentinel: str = DEFAULT_SENTINEL,
        fill: str = DEFAULT_FILL,
        clampNegative: bool = False,
        dropIncomplete: bool = False,
        parseLabel: bool = True,
    ) -> None:
        super().__init__()
        self._setDefault(
            keyCol="", categoricalCols=[], numericCols=[], labelCol="", sentinel=DEFAULT_SENTINEL,
            fill=DEFAULT_FILL, clampNegative=False, dropIncomplete=False, parseLabel=True,
        )
        self._set(**self._input_kwargs)

    @classmethod
    def for_roles(
        cls, roles: Roles, nonnegative: bool = False, drop: bool = False, parse_label: bool = True, **kw
    ) -> "RoleCleaner":
        return cls(
            keyCol=roles.key, categoricalCols=roles.categorical, numericCols=roles.numeric,
            labelCol=roles.label or "", clampNegative=nonnegative, dropIncomplete=drop,
            parseLabel=parse_label, **kw,
        )

    def role_columns(self, schema: StructType) -> list[str]:
        label = self.getOrDefault(self.labelCol)
        cols = [self.getOrDefault(self.keyCol)] + self.getOrDefault(self.categoricalCols)
        cols += self.getOrDefault(self.numericCols)
        if label and label in schema.names:
            cols.append(label)
        return cols

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sentinel = self.getOrDefault(self.sentinel)
        fill = self.getOrDefault(self.fill)
        clamp = self.getOrDefault(self.clampNegative)
        label = self.getOrDefault(self.labelCol)
        drop = self.getOrDefault(self.dropIncomplete)
        if drop:
            roles = Roles(
                key=self.getOrDefault(self.keyCol),
                label=label or None,
                numeric=self.getOrDefault(self.numericCols),
                categorical=self.getOrDefault(self.categoricalCols),
            )
            dataset = dataset.where(
                raw_complete_condition(dataset, roles, sentinel, self.getOrDefault(self.parseLabel))
            )
        # The rows left have usable text in every parsed cell, so it is not matched a second time.
        parsed = {c: _parsed(dataset, c, sentinel, fill, clamp, drop) for c in self.getOrDefault(self.numericCols)}
        if label and label in dataset.columns and self.getOrDefault(self.parseLabel):
            parsed[label] = _parsed(dataset, label, sentinel, fill, checked=drop)
        return dataset.withColumns(parsed)

    def transformSchema(self, schema: StructType) -> StructType:
        fields = []
        parsed = set(self.getOrDefault(self.numericCols))
        if self.getOrDefault(self.parseLabel):
            parsed.add(self.getOrDefault(self.labelCol))
        for f in schema.fields:
            fields.append(f if f.name not in parsed else type(f)(f.name, DoubleType(), True))
        return StructType(fields)
