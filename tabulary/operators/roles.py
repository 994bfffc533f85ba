"""Column roles by position.

A layout assigns each zero-based column position of a table one role: key,
label, numeric, categorical or unused. Roles are resolved to column names
once, against the table's schema, and validated before any data is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLE_KEY = "key"
ROLE_LABEL = "label"
ROLE_NUMERIC = "numeric"
ROLE_CATEGORICAL = "categorical"
ROLE_UNUSED = "unused"
_ROLES = (ROLE_KEY, ROLE_LABEL, ROLE_NUMERIC, ROLE_CATEGORICAL, ROLE_UNUSED)


class LayoutError(ValueError):
    """A layout that cannot be applied to its table."""


@dataclass(frozen=True)
class Roles:
    """Resolved column roles, each list in position order."""

    key: str
    label: str | None
    numeric: list[str]
    categorical: list[str]
    positions: dict[str, int] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        """Feature source columns: categoricals, then numerics."""
        return self.categorical + self.numeric

    @property
    def projected(self) -> list[str]:
        """Key, categoricals, numerics and label, the projected columns."""
        return [self.key] + self.categorical + self.numeric + ([self.label] if self.label else [])

    @property
    def check_order(self) -> list[str]:
        """Projected columns by position, with the label last (for naming the first gap)."""
        others = sorted((c for c in self.projected if c != self.label), key=lambda c: self.positions.get(c, 0))
        return others + ([self.label] if self.label else [])

    def with_label(self, label: str, position: int | None = None) -> "Roles":
        """Same roles with another label column (removed from the features)."""
        positions = dict(self.positions)
        if position is not None:
            positions[label] = position
        return Roles(
            key=self.key,
            label=label,
            numeric=[c for c in self.numeric if c != label],
            categorical=[c for c in self.categorical if c != label],
            positions=positions,
        )


def roles_from_positions(
    columns: list[str],
    key: int,
    label: int | None,
    numeric: list[int],
    categorical: list[int],
) -> Roles:
    """Resolve zero-based positions against a list of column names and validate."""
    entries = [(key, ROLE_KEY)] + ([(label, ROLE_LABEL)] if label is not None else [])
    entries += [(p, ROLE_NUMERIC) for p in numeric] + [(p, ROLE_CATEGORICAL) for p in categorical]
    return _resolve(columns, entries, require_label=label is not None)


def layout_entries(layouts: DataFrame, layout: str) -> list[tuple[int, str, str]]:
    """(position, column_name, role) rows of one layout, in position order.

    A layout has one row per table column, so the collected list is bounded
    by the table's width.
    """
    rows = (
        layouts.where(F.col("layout") == layout)
        .select("position", "column_name", "role")
        .distinct()
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise LayoutError(f"layout {layout!r} is not defined")
    return [(int(r["position"]), r["column_name"], r["role"]) for r in rows]


def names_by_position(layouts: DataFrame, layout: str, width: int) -> list[str]:
    """Column names of a table without a header; positions that the layout lacks are numbered."""
    known = {position: name for position, name, _ in layout_entries(layouts, layout)}
    return [known.get(k, f"_c{k}") for k in range(width)]


def resolve_layout(layouts: DataFrame, layout: str, table: DataFrame) -> Roles:
    """Roles of ``layout`` resolved against ``table``'s schema and validated.

    Checks: exactly one key and one label, no position twice, known roles,
    every position inside the table's width, and the layout's column name
    equal to the schema's name at that position.
    """
    entries = layout_entries(layouts, layout)
    columns = table.columns
    for position, name, role in entries:
        if role not in _ROLES:
            raise LayoutError(f"layout {layout!r}: unknown role {role!r} at position {position}")
        if 0 <= position < len(columns) and columns[position] != name:
            raise LayoutError(
                f"layout {layout!r}: position {position} is {columns[position]!r} in the table, "
                f"not {name!r}"
            )
    used = [(p, r) for p, _, r in entries if r != ROLE_UNUSED]
    return _resolve(columns, used, require_label=True, layout=layout)


def resolved_rows(layouts: DataFrame, layout: str, table: DataFrame) -> list[tuple[str, int, str, str]]:
    """(layout, position, column_name, role) for every used position, validated."""
    roles = resolve_layout(layouts, layout, table)
    out = [(layout, roles.positions[roles.key], roles.key, ROLE_KEY)]
    out += [(layout, roles.positions[c], c, ROLE_CATEGORICAL) for c in roles.categorical]
    out += [(layout, roles.positions[c], c, ROLE_NUMERIC) for c in roles.numeric]
    if roles.label:
        out.append((layout, roles.positions[roles.label], roles.label, ROLE_LABEL))
    return sorted(out, key=lambda r: r[1])


def _resolve(columns: list[str], entries: list[tuple[int, str]], require_label: bool, layout: str = "") -> Roles:
    where = f"layout {layout!r}: " if layout else ""
    seen: set[int] = set()
    for position, _ in entries:
        if position in seen:
            raise LayoutError(f"{where}position {position} has more than one role")
        if not 0 <= position < len(columns):
            raise LayoutError(f"{where}position {position} is outside the table's {len(columns)} columns")
        seen.add(position)
    keys = [p for p, r in entries if r == ROLE_KEY]
    labels = [p for p, r in entries if r == ROLE_LABEL]
    if len(keys) != 1:
        raise LayoutError(f"{where}expected exactly one key, found {len(keys)}")
    if require_label and len(labels) != 1:
        raise LayoutError(f"{where}expected exactly one label, found {len(labels)}")
    ordered = sorted(entries)
    return Roles(
        key=columns[keys[0]],
        label=columns[labels[0]] if labels else None,
        numeric=[columns[p] for p, r in ordered if r == ROLE_NUMERIC],
        categorical=[columns[p] for p, r in ordered if r == ROLE_CATEGORICAL],
        positions={columns[p]: p for p, _ in entries},
    )
