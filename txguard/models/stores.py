"""Model version storage: a directory written by training, or three imported tables."""

import os
import re
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from txguard.functions.scalars import literal
from txguard.models.bands import Bands
from txguard.models.forest import MAX_NODES, Forest
from txguard.models.isolation import AnomalyModel, IsolationForest
from txguard.models.preprocessing import Preprocessor
from txguard.models.scaler import Scaler
from txguard.models.serving import ServingModel
from txguard.models.surrogate import SurrogateForest
from txguard.models.vocabulary import Vocabulary
from txguard.session import run_concurrently
from txguard.sources.catalog import read_table
from txguard.storage.files import Location
from txguard.storage.scratch import collect_bounded
from txguard.storage.tables import VersionedDocument

# Serving thresholds for the imported versions, which are not stored in their tables. v2 predates the bands.
IMPORTED_BANDS = {
    "v2": Bands(medium=0.683755287095426),
    "v3": Bands(medium=0.6184259705500809, high=0.7309104134367547),
}

_MAX_IMPORTED_CATEGORIES = 1_000_000
_VERSION_NAME = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)

AnyForest = TypeVar("AnyForest", bound=Forest)


class ModelNotFoundError(LookupError):
    """Raised when a model version or one of its artifacts does not exist."""


class ModelStore:
    """A file-based model store with one subdirectory per version.

    Each run of a stage, such as ``training``, writes to a new directory, and the version's manifest is
    then updated to point to it. A failed run therefore has no effect, and a rerun affects no other version.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.folder = Location(spark, path)

    def begin(self, version: str, stage: str) -> Location:
        """Return a new output directory for a run of the stage."""
        return self._version_folder(version).fresh(stage)

    def complete(self, version: str, stage: str, output_dir: Location) -> None:
        """Commit a stage's outputs to the manifest. Retraining also invalidates the previous forest's surrogate."""
        manifest = self._manifest(version)
        retained_stages = {} if stage == "training" else manifest.read() or {}
        manifest.write({**retained_stages, stage: output_dir.name})

    def outputs(self, version: str, stage: str) -> Location:
        """Return the output directory of the stage's latest completed run."""
        dir_name = (self._manifest(version).read() or {}).get(stage)
        if dir_name is None:
            raise ModelNotFoundError(
                f"{self.folder} has no completed {stage} of model version {version!r}"
            )
        return self._version_folder(version) / dir_name

    def anomaly_model(self, version: str) -> AnomalyModel:
        """Load the version's isolation forest and preprocessor."""
        return AnomalyModel.load(version, self.outputs(version, "training"))

    def serving_model(self, version: str) -> ServingModel:
        """Load the version's surrogate, preprocessor and thresholds."""
        return ServingModel.load(self.outputs(version, "distillation"))

    def save_record(self, version: str, metadata: dict) -> None:
        """Save a scoring run's metadata under the model version."""
        output_dir = self.begin(version, "record")
        (output_dir / "metadata.json").create_json(metadata)
        self.complete(version, "record", output_dir)

    def record(self, version: str) -> dict:
        """Load the version's last recorded score range, thresholds and counts, falling back to training metadata."""
        stage = (
            "record"
            if "record" in (self._manifest(version).read() or {})
            else "training"
        )
        return (self.outputs(version, stage) / "metadata.json").read_json()

    def _manifest(self, version: str) -> VersionedDocument:
        return VersionedDocument(self.spark, self._version_folder(version) / "manifest")

    def _version_folder(self, version: str) -> Location:
        if not _VERSION_NAME.fullmatch(version):
            raise ValueError(f"{version!r} is not a usable name for a model version")
        return self.folder / version


class ModelTables:
    """Loads externally trained models from the ``scaler_params``, ``category_params`` and ``model_trees`` tables."""

    def __init__(self, spark: SparkSession, data_dir: str | os.PathLike):
        self.spark = spark
        self.data_dir = os.fspath(data_dir)

    def scaler(self, version: str) -> Scaler:
        scaler = Scaler.from_table(self._rows("scaler_params", version))
        if not scaler.scales:
            raise ModelNotFoundError(
                f"{self.data_dir} has no parameters of model version {version!r}"
            )
        return scaler

    def categories(self, version: str) -> DataFrame:
        """Return the version's categories, including infrequent ones."""
        return self._rows("category_params", version)

    def preprocessor(self, version: str) -> Preprocessor:
        scaler, (vocabulary, _) = run_concurrently(
            self.spark, lambda: self.scaler(version), lambda: self._vocabulary(version)
        )
        return Preprocessor(scaler, vocabulary)

    def anomaly_model(self, version: str) -> AnomalyModel:
        """Load the version's isolation forest and preprocessor."""
        return AnomalyModel(
            version, *self._with_forest(version, "isolation", IsolationForest)
        )

    def serving_model(self, version: str, bands: Bands | None = None) -> ServingModel:
        """Load the version's surrogate and preprocessor. ``bands`` defaults to its ``IMPORTED_BANDS`` entry."""
        preprocessor, surrogate = self._with_forest(
            version, "surrogate", SurrogateForest
        )
        if bands is None and version not in IMPORTED_BANDS:
            raise ModelNotFoundError(
                f"the thresholds of model version {version!r} are not known; pass them as bands"
            )
        return ServingModel(
            version, preprocessor, surrogate, bands or IMPORTED_BANDS[version]
        )

    def _rows(self, table_name: str, version: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table_name).filter(
            f"model_version = {literal(version)}"
        )

    def _vocabulary(self, version: str) -> tuple[Vocabulary, list[str]]:
        entries = collect_bounded(
            self.categories(version), _MAX_IMPORTED_CATEGORIES, "imported categories"
        )
        return Vocabulary.from_entries(self.spark, entries.to_pylist())

    def _nodes(self, version: str, kind: str) -> pa.Table:
        nodes = flatten_trees(
            self._rows("model_trees", version).filter(f"model_kind = '{kind}'")
        )
        if not nodes.num_rows:
            raise ModelNotFoundError(
                f"{self.data_dir} has no {kind} trees of model version {version!r}"
            )
        return nodes

    def _with_forest(
        self, version: str, kind: str, forest_type: type[AnyForest]
    ) -> tuple[Preprocessor, AnyForest]:
        scaler, (vocabulary, category_slots), nodes = run_concurrently(
            self.spark,
            lambda: self.scaler(version),
            lambda: self._vocabulary(version),
            lambda: self._nodes(version, kind),
        )
        slots = pc.index_in(
            nodes["feature_name"], pa.array(scaler.slot_names + category_slots)
        )
        if slots.null_count != nodes["feature_name"].null_count:
            raise ValueError(
                f"the {kind} trees of model version {version!r} test slots that its parameters lack"
            )
        return Preprocessor(scaler, vocabulary), forest_type(
            self.spark, nodes.append_column("vector_no", slots)
        )


def flatten_trees(trees_df: DataFrame) -> pa.Table:
    """Explode each tree's ``nodes`` into one row per node, adding ``tree_no``, a zero-based index of ``tree_id``."""
    df = trees_df.selectExpr("tree_id", "posexplode(nodes) AS (node_no, node)").select(
        "tree_id", "node_no", "node.*"
    )
    nodes = collect_bounded(df, MAX_NODES, "tree nodes")
    return nodes.append_column(
        "tree_no", pc.index_in(nodes["tree_id"], nodes["tree_id"].unique().sort())
    )


def open_models(
    spark: SparkSession, path: str | os.PathLike
) -> ModelStore | ModelTables:
    """Open the model versions at ``path``, detecting the storage format."""
    is_imported = (Location(spark, path) / "model_trees.parquet").exists()
    return ModelTables(spark, path) if is_imported else ModelStore(spark, path)
