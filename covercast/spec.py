"""The specification of a labelled table, shared by all operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

LABEL = "label"
TRUE_LABEL = "true_label"

# Strings treated as missing. Longer whitespace strings are treated as regular values.
BLANKS = ("", " ")


@dataclass(frozen=True)
class TableSpec:
    """Defines a table's target column, feature columns and null fill values.

    Attributes:
        target: The column that holds the raw label.
        positive: The ``target`` value of the positive class (label 1).
        features: The model's input columns, in feature vector order.
        fills: The null fill value for each column retained by cleaning. Must include all features.
        blanks: The ``target`` values that, like null, mark a row as unlabelled.
    """

    target: str
    positive: str | int | bool
    features: tuple[str, ...]
    fills: Mapping[str, str | int | float]
    blanks: tuple[str, ...] = BLANKS

    def __post_init__(self) -> None:
        if not self.features or len(set(self.features)) < len(self.features):
            raise ValueError(
                "features must name at least one column, and each column once"
            )
        if self.target in self.fills:
            raise ValueError(
                f"the target {self.target!r} cannot be filled or used as a feature"
            )
        features_without_fill = [
            name for name in self.features if name not in self.fills
        ]
        if features_without_fill:
            raise ValueError(f"features without a fill value: {features_without_fill}")

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns retained by cleaning, excluding the label."""
        return tuple(self.fills)

    @property
    def text_columns(self) -> tuple[str, ...]:
        """The string columns retained by cleaning."""
        return tuple(
            name
            for name, fill_value in self.fills.items()
            if isinstance(fill_value, str)
        )

    @property
    def feature_fills(self) -> dict[str, str | int | float]:
        """The fill values for the feature columns, the only ones needed for scoring."""
        return {name: self.fills[name] for name in self.features}

    @classmethod
    def from_dict(cls, fields: Mapping) -> TableSpec:
        """Build a spec from parsed JSON, converting lists to tuples."""
        return cls(
            target=fields["target"],
            positive=fields["positive"],
            features=tuple(fields["features"]),
            fills=dict(fields["fills"]),
            blanks=tuple(fields.get("blanks", BLANKS)),
        )
