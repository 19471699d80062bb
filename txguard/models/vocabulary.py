"""One-hot encoding of categorical features, with one shared slot per feature for infrequent categories.

A high-cardinality feature such as the device can have as many values as there are customers, so the
vocabulary is a table. Low-cardinality features are looked up in map literals; the others use a join.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txguard.functions.scalars import category, columns, literal
from txguard.models.scaler import feature_name
from txguard.operators.running import RunningAggregate, with_running_aggregates_by_range
from txguard.schemas import CATEGORICAL_FEATURES, to_ddl
from txguard.storage.files import Location

MIN_FREQUENCY = 10

_MAX_INLINE_CATEGORIES = 200
_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 48

_FIELDS = {
    "feature": "string",
    "category": "string",
    "feature_no": "int",
    "n_rows": "bigint",
    "infrequent": "boolean",
    "slot_no": "int",
}
_SCHEMA = to_ddl(_FIELDS)
_RAW_SLOT_NAME = "concat('cat__', feature, '_', if(infrequent, 'infrequent', category))"

# Published slot names have these characters replaced or, for the apostrophe, removed.
_NAME_REPLACEMENTS = {"[": "_", "]": "_", " ": "_", "'": ""}


def clean_slot_name(raw_name: str) -> str:
    """Build a SQL expression that sanitises a raw slot name into its published form."""
    source_chars = "".join(_NAME_REPLACEMENTS)
    replacement_chars = "".join(_NAME_REPLACEMENTS.values())
    return (
        f"translate({raw_name}, {literal(source_chars)}, {literal(replacement_chars)})"
    )


def cleaned(raw_name: str) -> str:
    """Sanitise a raw slot name into its published form."""
    return raw_name.translate(str.maketrans(_NAME_REPLACEMENTS))


def unpivot_categories(payments: DataFrame, *keep: str) -> DataFrame:
    """Unpivot to one row per payment and categorical feature, selecting ``keep``, ``feature_no`` and ``category``."""
    category_exprs = ", ".join(map(category, CATEGORICAL_FEATURES))
    return payments.selectExpr(
        *keep, f"posexplode(array({category_exprs})) AS (feature_no, category)"
    )


def fit_vocabulary_table(
    payments: DataFrame, min_frequency: int = MIN_FREQUENCY
) -> DataFrame:
    """Fit a vocabulary table: frequent categories get slots in code point order, the rest share the next slot."""
    counts_df = unpivot_categories(payments).groupBy("feature_no", "category").count()
    df = counts_df.selectExpr(
        "*",
        f"count < {min_frequency} AS infrequent",
        f"int(count >= {min_frequency}) AS slots",
    )
    slot_count = RunningAggregate("slots_taken", "sum", "slots")
    return with_running_aggregates_by_range(
        df, ["feature_no"], ["infrequent", "category"], [slot_count]
    ).selectExpr(
        f"{feature_name(CATEGORICAL_FEATURES)} AS feature",
        "category",
        "feature_no",
        "count AS n_rows",
        "infrequent",
        "int(coalesce(slots_taken, 0)) AS slot_no",
    )


class FeatureSlots(NamedTuple):
    """A feature's slot count, estimated vocabulary size and, if small enough to inline, category-to-slot mapping."""

    feature: str
    width: int
    size_in_bytes: int
    inline: Mapping[str, int] | None


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary table and its per-feature summaries, in slot order."""

    table: DataFrame
    features: tuple[FeatureSlots, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the materialised output of :func:`fit_vocabulary_table`."""
        agg_exprs = {
            "width": "max(slot_no) + 1",
            "entries": "count(*)",
            "size": f"sum(octet_length(category) + {_BYTES_PER_ENTRY})",
        }
        stats = sorted(
            df.groupBy("feature_no", "feature").agg(*columns(agg_exprs)).collect()
        )
        inline_maps = {
            row.feature: {} for row in stats if row.entries <= _MAX_INLINE_CATEGORIES
        }
        for row in df.filter(df.feature.isin(*inline_maps)).collect():
            inline_maps[row.feature][row.category] = row.slot_no
        features = (
            FeatureSlots(row.feature, row.width, row.size, inline_maps.get(row.feature))
            for row in stats
        )
        return cls(df, tuple(features))

    @classmethod
    def from_entries(
        cls, spark: SparkSession, entries: Iterable[dict]
    ) -> tuple["Vocabulary", list[str]]:
        """Build a vocabulary on the driver and return it with the published slot names.

        ``entries`` is a small collection of dicts with ``feature_no``, ``feature``, ``category`` and ``infrequent``.
        """
        sorted_entries = sorted(
            entries, key=itemgetter("feature_no", "infrequent", "category")
        )
        rows, features, raw_names = [], [], []
        for feature, group in groupby(sorted_entries, key=itemgetter("feature")):
            feature_entries = list(group)
            frequent = [
                entry["category"]
                for entry in feature_entries
                if not entry["infrequent"]
            ]
            labels = (
                frequent
                if len(frequent) == len(feature_entries)
                else [*frequent, "infrequent"]
            )
            slot_map = {
                entry["category"]: min(index, len(frequent))
                for index, entry in enumerate(feature_entries)
            }
            size_in_bytes = sum(
                len(value.encode()) + _BYTES_PER_ENTRY for value in slot_map
            )
            inline_map = slot_map if len(slot_map) <= _MAX_INLINE_CATEGORIES else None

            features.append(
                FeatureSlots(feature, len(labels), size_in_bytes, inline_map)
            )
            raw_names += [f"cat__{feature}_{label}" for label in labels]
            rows += [
                {**entry, "slot_no": slot_map[entry["category"]]}
                for entry in feature_entries
            ]

        df = spark.createDataFrame(
            pa.table({name: [row.get(name) for row in rows] for name in _FIELDS}),
            _SCHEMA,
        )
        return cls(df.coalesce(1), tuple(features)), list(map(cleaned, raw_names))

    @classmethod
    def load(cls, folder: Location) -> "Vocabulary":
        return cls.from_table(read_vocabulary_table(folder))

    @cached_property
    def offsets(self) -> dict[str, int]:
        """The offset of each feature's first slot, relative to the first categorical slot."""
        starts = accumulate((slots.width for slots in self.features), initial=0)
        return {slots.feature: start for slots, start in zip(self.features, starts)}

    @property
    def width(self) -> int:
        """The number of categorical slots."""
        return sum(slots.width for slots in self.features)

    def with_active_slots(self, df: DataFrame, first_slot: int) -> DataFrame:
        """Add ``active_slots``: the slot index of each feature's cleaned category, or -1 if out of vocabulary."""
        joined_df, slot_exprs = df, []
        for feature, _, size_in_bytes, inline_map in self.features:
            if inline_map is not None:
                entries = ", ".join(
                    f"{literal(value)}, {slot_no}"
                    for value, slot_no in inline_map.items()
                )
                slot = f"try_element_at(map({entries}), {feature})"
            else:
                slot = f"_slot_of_{feature}"
                lookup_df = self.table.filter(f"feature = '{feature}'")
                if size_in_bytes <= _MAX_BROADCAST_BYTES:
                    lookup_df = lookup_df.hint("broadcast")
                joined_df = joined_df.join(
                    lookup_df.selectExpr(
                        f"category AS {feature}", f"slot_no AS {slot}"
                    ),
                    feature,
                    "left",
                )
            slot_exprs.append(
                f"coalesce({first_slot + self.offsets[feature]} + {slot}, -1)"
            )
        encoded_df = joined_df.selectExpr(
            "*", f"CAST(array({', '.join(slot_exprs)}) AS array<int>) AS active_slots"
        )
        return encoded_df.drop(
            *(
                f"_slot_of_{slots.feature}"
                for slots in self.features
                if slots.inline is None
            )
        )

    def slots(self, first_slot: int) -> DataFrame:
        """Return one row per slot, with columns ``vector_no`` and ``raw_name``."""
        decode_args = "".join(
            f"'{feature}', {first_slot + offset}, "
            for feature, offset in self.offsets.items()
        )
        vector_no = f"int(decode(feature, {decode_args}NULL, 0) + slot_no)"
        return self.table.selectExpr(
            f"{vector_no} AS vector_no", f"{_RAW_SLOT_NAME} AS raw_name"
        ).distinct()


def write_vocabulary_table(df: DataFrame, folder: Location) -> None:
    """Write a vocabulary to a new directory as JSON records, each with its published slot name."""
    df.selectExpr(
        *_FIELDS, f"{clean_slot_name(_RAW_SLOT_NAME)} AS slot_name"
    ).write.json(folder.path)


def read_vocabulary_table(folder: Location) -> DataFrame:
    """Read a vocabulary table written by :func:`write_vocabulary_table`."""
    return (
        folder.spark.read.schema(_SCHEMA).option("mode", "FAILFAST").json(folder.path)
    )
