"""Column roles of the expense schema.

One frozen ``ExpenseSpec`` holds everything the jobs need to know about the
columns: their target Spark types, which ones are categorical, the order of
the feature vector, the label and the columns to drop.  The spec can be read
from a ``column_spec`` table (one row per column) so that a deployment can
change roles without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Allowed values of each categorical field after trimming and lower-casing.
CATEGORY_VALUES = {
    "sex": ("female", "male"),
    "smoker": ("no", "yes"),
}


@dataclass(frozen=True)
class ExpenseSpec:
    """Roles and types of the expense columns.

    ``csv_columns`` is the expected training header order; ``feature_slots``
    is the order of the assembled feature vector, which differs from it.
    """

    csv_columns: tuple[str, ...] = (
        "age", "sex", "bmi", "children", "smoker", "region", "expenses")
    types: dict = field(default_factory=lambda: {
        "age": "INT", "sex": "STRING", "bmi": "DOUBLE", "children": "INT",
        "smoker": "STRING", "region": "STRING", "expenses": "DOUBLE"})
    roles: dict = field(default_factory=lambda: {
        "age": "feature", "sex": "categorical", "bmi": "feature",
        "children": "feature", "smoker": "categorical", "region": "unwanted",
        "expenses": "label"})
    feature_slots: tuple[str, ...] = ("age", "sex", "smoker", "children", "bmi")
    categories: dict = field(default_factory=lambda: dict(CATEGORY_VALUES))

    @property
    def label(self) -> str:
        return next(c for c in self.csv_columns if self.roles[c] == "label")

    @property
    def unwanted(self) -> tuple[str, ...]:
        return tuple(c for c in self.csv_columns if self.roles[c] == "unwanted")

    @property
    def categorical(self) -> tuple[str, ...]:
        return tuple(c for c in self.csv_columns if self.roles[c] == "categorical")

    @property
    def checked_fields(self) -> tuple[str, ...]:
        """Features and label in header order: the fields a line must pass."""
        return tuple(c for c in self.csv_columns if self.roles[c] != "unwanted")

    @property
    def feature_fields(self) -> tuple[str, ...]:
        """Feature fields in header order (the scoring record)."""
        return tuple(c for c in self.checked_fields if self.roles[c] != "label")

    @property
    def stream_fields(self) -> tuple[str, ...]:
        """Positional fields of a message payload: features, then unwanted."""
        return self.feature_fields + self.unwanted

    def training_headers(self) -> tuple[str, ...]:
        """Accepted training headers: all columns, or without the unwanted ones."""
        full = ",".join(self.csv_columns)
        short = ",".join(c for c in self.csv_columns if c not in self.unwanted)
        return (full, short)

    def scoring_headers(self) -> tuple[str, ...]:
        """Accepted scoring headers: the features, optionally then unwanted ones."""
        base = ",".join(self.feature_fields)
        return (base, ",".join(self.feature_fields + self.unwanted))

    def encoded_name(self, column: str) -> str:
        return f"{column}_encoded"

    def index_name(self, column: str) -> str:
        return f"{column}_index"

    def assembler_inputs(self) -> list[str]:
        return [self.encoded_name(c) if c in self.categorical else c
                for c in self.feature_slots]


EXPENSE_SPEC = ExpenseSpec()


def spec_from_table(column_spec: DataFrame) -> ExpenseSpec:
    """Build the spec from a ``column_spec`` table.

    The table is configuration of fixed size (one row per column), so it is
    collected to the driver.
    """
    rows = column_spec.select(
        "column_name", "spark_type", "role", "feature_slot", "csv_position"
    ).collect()
    if not rows:
        return EXPENSE_SPEC
    ordered = sorted(rows, key=lambda r: r["csv_position"])
    slots = sorted((r for r in rows if r["feature_slot"] is not None),
                   key=lambda r: r["feature_slot"])
    return ExpenseSpec(
        csv_columns=tuple(r["column_name"] for r in ordered),
        types={r["column_name"]: r["spark_type"] for r in rows},
        roles={r["column_name"]: r["role"] for r in rows},
        feature_slots=tuple(r["column_name"] for r in slots),
        categories={c: v for c, v in CATEGORY_VALUES.items()
                    if any(r["column_name"] == c for r in rows)},
    )
