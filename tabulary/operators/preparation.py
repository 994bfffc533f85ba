"""Preparation: roles -> dictionaries -> cleaning -> encoding -> assembly.

Dictionaries are fitted on all raw rows (before dropping and splitting), so
dropped and test rows count towards the order and width; the rest is a chain of fitted pipeline stages, so
preparation and model form one ``PipelineModel`` that can score raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoderModel, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.functions.parsing import DEFAULT_SENTINEL
from tabulary.operators.cleaning import RoleCleaner
from tabulary.operators.encoding import (
    DEFAULT_CARDINALITY_LIMIT,
    Dictionaries,
    encoder_stage,
    fit_dictionaries,
    index_name,
    indexer_stages,
    vector_name,
    vectors_as_arrays,
)
from tabulary.operators.models import FEATURES, assembler
from tabulary.operators.roles import Roles


@dataclass
class Preparation:
    """A fitted preparation: roles, dictionaries and the fitted stages."""

    roles: Roles
    dictionaries: Dictionaries
    cleaner: RoleCleaner
    indexers: list[StringIndexerModel]
    encoder: OneHotEncoderModel | None
    label_dictionary: Dictionaries | None = None
    label_indexer: StringIndexerModel | None = None

    @property
    def label_column(self) -> str | None:
        """Name of the numeric label after preparation."""
        if self.label_indexer is not None:
            return index_name(self.roles.label)
        return self.roles.label

    @property
    def vector_columns(self) -> list[str]:
        return [vector_name(c) for c in self.roles.categorical]

    @property
    def feature_inputs(self) -> list[str]:
        """Assembler inputs: category vectors, then numerics."""
        return self.vector_columns + self.roles.numeric

    def width(self) -> int:
        return self.dictionaries.width() + len(self.roles.numeric)

    def stages(self) -> list:
        out = [self.cleaner] + list(self.indexers)
        if self.encoder is not None:
            out.append(self.encoder)
        if self.label_indexer is not None:
            out.append(self.label_indexer)
        return out

    def model(self, with_assembler: bool = False) -> PipelineModel:
        stages = self.stages()
        if with_assembler:
            stages.append(assembler(self.feature_inputs))
        return PipelineModel(stages=stages)

    def cleaner_for(self, drop: bool) -> RoleCleaner:
        return self.cleaner.copy({self.cleaner.dropIncomplete: drop})

    def transform(self, raw: DataFrame, drop: bool = True, keep: list[str] | None = None) -> DataFrame:
        """Prepared rows: key, category vectors, numerics, label, ``keep`` columns.

        With ``drop`` rows holding a null or NaN in any role column are removed
        before encoding. Without it they stay, and a null category has a null vector.
        """
        df = self.cleaner_for(drop).transform(raw)
        missing = {}
        if not drop:
            missing = {c: "_".join(["missing", str(i), *df.columns]) for i, c in enumerate(self.roles.categorical)}
            df = df.withColumns({flag: F.col(f"`{c}`").isNull() for c, flag in missing.items()}).fillna(
                {c: values[0] for c, values in zip(self.dictionaries.columns, self.dictionaries.labels) if values}
            )
        for stage in self.stages()[1:]:
            df = stage.transform(df)
        df = df.withColumns({vector_name(c): F.when(~F.col(f"`{flag}`"), F.col(f"`{vector_name(c)}`")) for c, flag in missing.items()})
        cols = [self.roles.key] + self.vector_columns + self.roles.numeric
        if self.label_column and self.label_column in df.columns:
            cols.append(self.label_column)
        cols += list(keep or [])
        return df.select([F.col(f"`{c}`") for c in cols])

    def assemble(self, prepared: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """key, features (vector), label and ``keep`` columns."""
        df = assembler(self.feature_inputs).transform(prepared)
        cols = [self.roles.key, FEATURES] + ([self.label_column] if self.label_column in df.columns else [])
        return df.select([F.col(f"`{c}`") for c in cols + list(keep or [])])


def fit_preparation(
    raw: DataFrame,
    roles: Roles,
    nonnegative: bool = False,
    recode_label: bool = False,
    limit: int = DEFAULT_CARDINALITY_LIMIT,
    dictionaries: Dictionaries | None = None,
    sentinel: str = DEFAULT_SENTINEL,
) -> Preparation:
    """Fit dictionaries on all rows of ``raw`` and build the preparation stages.

    With ``recode_label`` the label is text and is replaced by its frequency
    index (the commonest class becomes 0).
    """
    positions = [roles.positions.get(c, i) for i, c in enumerate(roles.categorical)]
    label_dict = None
    label_indexer = None
    if dictionaries is None:
        columns = list(roles.categorical)
        if recode_label:
            columns.append(roles.label)
            positions.append(roles.positions.get(roles.label, -1))
        fitted = fit_dictionaries(raw, columns, positions, limit)
        if recode_label:
            label_dict = Dictionaries(
                [roles.label], [positions[-1]], [fitted.labels[-1]], [fitted.counts[-1]], fitted.n_rows
            )
            fitted = Dictionaries(
                fitted.columns[:-1], fitted.positions[:-1], fitted.labels[:-1], fitted.counts[:-1], fitted.n_rows
            )
        dictionaries = fitted
    elif recode_label:
        label_dict = fit_dictionaries(raw, [roles.label], [roles.positions.get(roles.label, -1)], limit)
    if label_dict is not None:
        label_indexer = indexer_stages(label_dict)[0]
    cleaner = RoleCleaner.for_roles(roles, nonnegative=nonnegative, parse_label=not recode_label, sentinel=sentinel)
    indexers = indexer_stages(dictionaries)
    encoder = None
    if roles.categorical:
        sample = cleaner.transform(raw.limit(0))
        for stage in indexers:
            sample = stage.transform(sample)
        encoder = encoder_stage(sample, dictionaries)
    return Preparation(roles, dictionaries, cleaner, indexers, encoder, label_dict, label_indexer)


def prepare_table(
    raw: DataFrame,
    roles: Roles,
    nonnegative: bool = False,
    drop: bool = True,
    limit: int = DEFAULT_CARDINALITY_LIMIT,
) -> tuple[DataFrame, Dictionaries]:
    """Prepared rows with category vectors as ARRAY<DOUBLE>, and the dictionaries.

    Columns: key, ``Vector_<c>`` per categorical column in position order,
    the numerics as doubles, the label as a double. Each array column's schema
    metadata names its slots under ``values``. With ``drop`` off, rows with
    nulls stay and a null category has a null array.
    """
    prep = fit_preparation(raw, roles, nonnegative=nonnegative, limit=limit)
    arrays = vectors_as_arrays(prep.transform(raw, drop=drop), prep.vector_columns)
    slots = dict(zip(prep.vector_columns, prep.dictionaries.labels))
    named = [F.col(f"`{c}`").alias(c, metadata={"values": slots[c]}) if c in slots else F.col(f"`{c}`") for c in arrays.columns]
    return arrays.select(named), prep.dictionaries
