"""Encode engineered features as the model's feature vector: scaled numeric values followed by one-hot categories.

Vectors are stored compactly as ``scaled`` (the numeric values) and ``active_slots`` (the nonzero one-hot
indices), so their size does not depend on the size of the vocabulary.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import isfinite

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txguard.models.scaler import ScaleParams, Scaler, estimate_scales, fit_scales
from txguard.models.vocabulary import (
    MIN_FREQUENCY,
    Vocabulary,
    clean_slot_name,
    fit_vocabulary_table,
    write_vocabulary_table,
)
from txguard.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, document_key
from txguard.session import run_concurrently
from txguard.storage.files import Location

VECTOR_COLUMNS = ("scaled", "active_slots")


@dataclass(frozen=True)
class Preprocessor:
    """Fitted scaling and one-hot encoding."""

    scaler: Scaler
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        folder: Location,
        numeric_features: Sequence[str] = NUMERIC_FEATURES,
        min_frequency: int = MIN_FREQUENCY,
        exact: bool = True,
    ) -> "Preprocessor":
        """Fit on a materialized feature table, save the parameters as JSON to a new folder, and reload them."""

        def fit_scaler() -> Scaler:
            scaler = Scaler.from_table(
                (fit_scales if exact else estimate_scales)(features, numeric_features)
            )
            (folder / "scaler.json").create_json(scaler.to_json())
            return Scaler.from_json((folder / "scaler.json").read_json())

        def fit_vocabulary() -> Vocabulary:
            write_vocabulary_table(
                fit_vocabulary_table(features, min_frequency), folder / "categories"
            )
            return Vocabulary.load(folder / "categories")

        return cls(*run_concurrently(features.sparkSession, fit_scaler, fit_vocabulary))

    @classmethod
    def load(cls, folder: Location) -> "Preprocessor":
        """Load a preprocessor from a folder written by :meth:`fit` or :meth:`save`."""
        return cls(
            Scaler.from_json((folder / "scaler.json").read_json()),
            Vocabulary.load(folder / "categories"),
        )

    @classmethod
    def from_record(cls, spark: SparkSession, record: Mapping) -> "Preprocessor":
        """Import externally fitted parameters from one JSON object; features may be named by their document keys.

        The object has the parallel lists ``num_cols``, ``medians``, ``center`` and ``scale``, and the list
        ``cat_cols``. For each categorical column, by name or by position, ``cat_categories`` lists its
        categories and ``infrequent`` lists the infrequent subset.
        """
        cat_cols = record["cat_cols"]
        column_by_key = {
            key: name
            for name in CATEGORICAL_FEATURES
            for key in (name, document_key(name))
        }
        categories, infrequent = (
            (
                lists
                if isinstance(lists, Mapping)
                else dict(zip(cat_cols, lists, strict=True))
            )
            for lists in (record["cat_categories"], record["infrequent"])
        )
        infrequent = {
            (key, value) for key, values in infrequent.items() for value in values or ()
        }
        entries = (
            {
                "feature_no": index,
                "feature": column_by_key[key],
                "category": value,
                "infrequent": (key, value) in infrequent,
            }
            for index, key in enumerate(cat_cols)
            for value in categories[key]
        )
        numeric_params = zip(
            record["num_cols"],
            record["medians"],
            record["center"],
            record["scale"],
            strict=True,
        )
        scales = tuple(
            ScaleParams(feature, *map(float, parameters))
            for feature, *parameters in numeric_params
        )
        for feature, *parameters in scales:
            if (
                feature not in NUMERIC_FEATURES
                or not all(map(isfinite, parameters))
                or parameters[-1] <= 0
            ):
                raise ValueError(
                    f"{feature!r} is no numeric feature with finite parameters and a positive scale"
                )
        return cls(Scaler(scales), Vocabulary.from_entries(spark, entries)[0])

    def save(self, folder: Location) -> None:
        """Write the parameters and slot names to a new folder, as JSON."""
        (folder / "scaler.json").create_json(self.scaler.to_json())
        write_vocabulary_table(self.vocabulary.table, folder / "categories")

    @property
    def n_numeric(self) -> int:
        return len(self.scaler.scales)

    @property
    def width(self) -> int:
        """The number of slots in the full vector."""
        return self.n_numeric + self.vocabulary.width

    def encode(self, features: DataFrame) -> DataFrame:
        """Add ``scaled`` and ``active_slots`` to rows of engineered features."""
        with_slots_df = self.vocabulary.with_active_slots(features, self.n_numeric)
        return with_slots_df.selectExpr("*", f"{self.scaler.scaled} AS scaled")

    @property
    def one_hot(self) -> str:
        """A SQL expression that expands an encoded row's categorical slots into a dense one-hot array."""
        array_exprs = ["CAST(array() AS array<double>)"]
        for index, slots in enumerate(self.vocabulary.features):
            position = f"active_slots[{index}] - {self.n_numeric + self.vocabulary.offsets[slots.feature] - 1}"
            one_hot_expr = (
                f"array_insert(array_repeat(0D, {slots.width - 1}), {position}, 1D)"
            )
            array_exprs.append(
                f"if(active_slots[{index}] < 0, array_repeat(0D, {slots.width}), {one_hot_expr})"
            )
        return f"concat({', '.join(array_exprs)})"

    @property
    def full_vector(self) -> str:
        """A SQL expression for an encoded row's dense feature vector."""
        return f"concat(scaled, {self.one_hot})"

    def slots(self) -> DataFrame:
        """Return the slot indices and names; see :func:`build_slot_table`."""
        return build_slot_table(self.scaler.slot_names, self.vocabulary)


def build_slot_table(
    numeric_slot_names: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Return one row per vector slot with ``vector_no``, ``raw_name`` and the published ``feature_name``."""
    numeric_slots_df = vocabulary.table.sparkSession.createDataFrame(
        pa.table(
            {
                "vector_no": range(len(numeric_slot_names)),
                "raw_name": numeric_slot_names,
            }
        ),
        "vector_no int, raw_name string",
    )
    slots_df = numeric_slots_df.coalesce(1).union(
        vocabulary.slots(len(numeric_slot_names))
    )
    return slots_df.selectExpr("*", f"{clean_slot_name('raw_name')} AS feature_name")
