"""Import an externally trained model version from its two JSON files and its surrogate trees."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txguard.models.bands import Bands
from txguard.models.preprocessing import Preprocessor
from txguard.models.serving import ServingModel
from txguard.models.stores import flatten_trees
from txguard.models.surrogate import SurrogateForest
from txguard.models.vocabulary import cleaned
from txguard.schemas import CATEGORICAL_FEATURES, document_key
from txguard.storage.files import Location


class InvalidModelError(ValueError):
    """Raised when a model's files are incomplete or inconsistent."""


def import_model(
    parameter_file: Location, metadata_file: Location, trees_df: DataFrame
) -> ServingModel:
    """Check the three artifacts for consistency and combine them into a model, preserving all values and categories.

    The parameters use the format of :meth:`Preprocessor.from_record`, with the ordered slot names in
    ``feature_names_out``. The metadata has ``model_id``, ``threshold`` and, for a model with bands,
    ``threshold_high``. ``trees_df`` has a ``tree_id`` and ``nodes`` per tree, like the ``model_trees`` table.
    """
    try:
        parameters, metadata = map(_read_json, (parameter_file, metadata_file))
        preprocessor = Preprocessor.from_record(trees_df.sparkSession, parameters)
        feature_names = list(
            map(_normalize_feature_name, parameters["feature_names_out"])
        )
        model_id = metadata["model_id"]
        bands = _parse_bands(metadata)
    except KeyError as missing:
        raise InvalidModelError(f"the model's files lack {missing}") from missing
    except (TypeError, ValueError) as error:
        raise InvalidModelError(f"the model's files cannot be used: {error}") from error
    if not (model_id and isinstance(model_id, str)):
        raise InvalidModelError("the model has no id")
    if (
        feature_names
        != preprocessor.slots()
        .toArrow()
        .sort_by("vector_no")["feature_name"]
        .to_pylist()
    ):
        raise InvalidModelError(
            "feature_names_out is not the list of slots that the parameters describe"
        )

    nodes = flatten_trees(trees_df)
    _validate_nodes(nodes)
    split_features = pa.array(
        [
            name and _normalize_feature_name(name)
            for name in nodes["feature_name"].to_pylist()
        ],
        pa.string(),
    )
    if unknown_features := set(split_features.drop_null().to_pylist()) - set(
        feature_names
    ):
        raise InvalidModelError(
            f"the trees test unknown slots, such as {min(unknown_features)!r}"
        )
    indexed_nodes = nodes.append_column(
        "vector_no", pc.index_in(split_features, pa.array(feature_names, pa.string()))
    )
    return ServingModel(
        model_id,
        preprocessor,
        SurrogateForest(trees_df.sparkSession, indexed_nodes),
        bands,
    )


def _read_json(file: Location) -> dict:
    if not file.exists():
        raise ValueError(f"{file} does not exist")
    return file.read_json()


def _parse_bands(metadata: dict) -> Bands:
    medium = float(metadata["threshold"])
    high = metadata.get("threshold_high")
    if not 0 <= medium <= (medium if high is None else high) <= 1:
        raise ValueError("the thresholds must lie in order between 0 and 1")
    return Bands(medium, None if high is None else float(high))


def _normalize_feature_name(name: str) -> str:
    """Normalize an exported name, which may use a document key or scikit-learn's suffix for infrequent categories."""
    for feature in CATEGORICAL_FEATURES:
        if name.startswith(prefix := f"cat__{document_key(feature)}_"):
            name = f"cat__{feature}_{name.removeprefix(prefix)}"
    return cleaned(re.sub(r"(?<=_infrequent)_sklearn\Z", "", name))


def _validate_nodes(nodes: pa.Table) -> None:
    """Check that every node has a value, and every split has a threshold and two children later in the same tree."""
    rows = nodes.to_pylist()
    if not rows:
        raise InvalidModelError("the model has no trees")
    node_keys = {(node["tree_no"], node["node_no"]) for node in rows}
    for node in rows:
        children = (
            () if node["feature_name"] is None else (node["left_no"], node["right_no"])
        )
        has_valid_children = all(
            (node["tree_no"], child) in node_keys and child > node["node_no"]
            for child in children
        )
        if (
            node["mean_value"] is None
            or not has_valid_children
            or (children and node["split_value"] is None)
        ):
            raise InvalidModelError(
                f"node {node['node_no']} of tree {node['tree_id']} is incomplete"
            )
