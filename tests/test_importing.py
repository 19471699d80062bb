"""Test importing externally trained models, using a small synthetic model."""

import json

import pytest

from tests.support import create_df, requests
from txguard.cli import main
from txguard.models.importing import InvalidModelError, import_model
from txguard.plans.deployment import Deployment
from txguard.storage.files import Location
from txguard.storage.tables import VersionedTable

PARAMETERS = {
    "num_cols": ["amount"],
    "medians": [5],
    "center": [10],
    "scale": [2],
    "cat_cols": ["deviceId"],
    "cat_categories": [["A B", "rare"]],
    "infrequent": [["rare"]],
    "feature_names_out": [
        "num__amount",
        "cat__deviceId_A B",
        "cat__deviceId_infrequent_sklearn",
    ],
}
METADATA = {"model_id": "theirs 7", "threshold": 0.4, "threshold_high": 0.9}
NODES = [
    {
        "feature_name": "num__amount",
        "split_value": 1.0,
        "left_no": 1,
        "right_no": 2,
        "mean_value": 0.3,
    },
    {"mean_value": 0.1},
    {
        "feature_name": "cat__deviceId_A_B",
        "split_value": 0.5,
        "left_no": 3,
        "right_no": 4,
        "mean_value": 0.6,
    },
    {"mean_value": 0.9},
    {"mean_value": 0.4},
]


def write_files(
    spark, folder, parameters=PARAMETERS, metadata=METADATA, nodes=NODES
) -> dict[str, str]:
    files = {
        "parameters": folder / "parameters.json",
        "metadata": folder / "metadata.json",
        "trees": folder / "trees",
    }
    create_df(spark, [{"tree_id": 1, "nodes": nodes}], "model_trees").write.parquet(
        str(files["trees"])
    )
    files["parameters"].write_text(json.dumps(parameters))
    files["metadata"].write_text(json.dumps(metadata))
    return {name: str(path) for name, path in files.items()}


def test_import_deploys_model_with_its_thresholds_and_overwrites_only_same_id(
    spark, tmp_path, serving_model
):
    def run_import(name: str, **overrides) -> int:
        files = {
            **write_files(spark, tmp_path / name, **overrides),
            "deployment": deployment.folder.path,
        }
        return main(
            ["import-model", *(f"--{option}={path}" for option, path in files.items())]
        )

    def get_predictions() -> list:
        documents = [
            {"amount": 12},
            {"amount": 13, "deviceId": "A B"},
            {"amount": 13, "deviceId": "rare"},
        ]
        scored_df = deployment.score(requests(spark, [documents])).rows
        return [
            row[1:]
            for row in sorted(
                scored_df.select(
                    "doc_no", "outlier_score", "band", "model_id"
                ).collect()
            )
        ]

    deployment = Deployment(spark, tmp_path / "live")
    deployment.lookup.replace(create_df(spark, [], "stored_snapshot"))
    deployment.publish_model(serving_model)
    assert run_import("first") == 0 and run_import("broken", nodes=NODES[:4]) == 1
    assert get_predictions() == [
        (0.1, "LOW", "theirs 7"),
        (0.4, "MEDIUM", "theirs 7"),
        (0.9, "HIGH", "theirs 7"),
    ]

    assert run_import("again", metadata={**METADATA, "threshold_high": 0.95}) == 0
    assert get_predictions()[-1][1] == "MEDIUM" and deployment.published().keys() == {
        "v3",
        "theirs 7",
    }

    requests(spark, [[{"amount": 13}]]).write.parquet(str(tmp_path / "requests"))
    input_args = (
        f"--requests={tmp_path}/requests",
        f"--snapshot={deployment.lookup.folder}",
    )
    assert (
        main(
            [
                "score",
                *input_args,
                f"--models={deployment.folder}",
                "--version=theirs 7",
                f"--output={tmp_path}",
            ]
        )
        == 0
    )
    assert VersionedTable(spark, tmp_path / "rows").read().select(
        "outlier_score", "band"
    ).collect() == [(0.9, "MEDIUM")]


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"metadata": {"model_id": "m"}}, "lack 'threshold'"),
        ({"metadata": {**METADATA, "threshold": 0.95}}, "in order"),
        ({"parameters": {**PARAMETERS, "scale": []}}, "cannot be used"),
        ({"parameters": {**PARAMETERS, "scale": [0]}}, "positive scale"),
        (
            {"parameters": {**PARAMETERS, "feature_names_out": ["num__amount"]}},
            "not the list of slots",
        ),
        (
            {"nodes": [{**NODES[0], "feature_name": "num__fee"}, *NODES[1:]]},
            "unknown slots, such as 'num__fee'",
        ),
        ({"nodes": [{**NODES[0], "left_no": 0}, *NODES[1:]]}, "node 0 of tree 1"),
        ({"nodes": []}, "no trees"),
    ],
)
def test_rejects_invalid_model_files(spark, tmp_path, changes, message):
    parameters_path, metadata_path, trees_path = write_files(
        spark, tmp_path, **changes
    ).values()
    with pytest.raises(InvalidModelError, match=message):
        import_model(
            Location(spark, parameters_path),
            Location(spark, metadata_path),
            spark.read.parquet(trees_path),
        )
