"""Shared base for isolation and regression forests: the node table and leaf value averaging across trees."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from txguard.kernels.trees import Tree, Vectors, mean_leaf_value
from txguard.models.preprocessing import VECTOR_COLUMNS, Preprocessor
from txguard.schemas import to_ddl
from txguard.storage.files import Location
from txguard.storage.scratch import collect_bounded

# Forests are broadcast to every executor, so their size is capped. 200 trees of depth 8 have at most 102,200 nodes.
MAX_NODES = 2_000_000

NODE_FIELDS = {
    "tree_no": "int",
    "node_no": "int",
    "vector_no": "int",
    "feature_name": "string",
    "split_value": "double",
    "left_no": "int",
    "right_no": "int",
    "n_rows": "bigint",
    "mean_value": "double",
}
_NODE_SCHEMA = to_ddl(NODE_FIELDS)


class Forest(ABC):
    """Trees stored as a node table. A row goes to ``left_no`` if its slot ``vector_no`` is at most ``split_value``."""

    def __init__(self, spark: SparkSession, nodes: pa.Table):
        self.spark = spark
        self.nodes = nodes.select(list(NODE_FIELDS)).sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )

    @classmethod
    def from_table(cls, nodes: DataFrame) -> Self:
        """Build a forest from one row per node; raise if there are too many nodes to broadcast."""
        return cls(
            nodes.sparkSession,
            collect_bounded(nodes.selectExpr(*NODE_FIELDS), MAX_NODES, "tree nodes"),
        )

    @classmethod
    def load(cls, folder: Location) -> Self:
        return cls.from_table(
            folder.spark.read.schema(_NODE_SCHEMA).parquet(folder.path)
        )

    def save(self, folder: Location) -> None:
        """Write the node table to a new folder."""
        self.spark.createDataFrame(self.nodes, _NODE_SCHEMA).write.parquet(folder.path)

    @abstractmethod
    def node_values(self, tree: dict[str, list]) -> list[float]:
        """Return each node's output value, which is averaged across trees for rows that end in that node."""

    @cached_property
    def shared_trees(self) -> Broadcast:
        """The fields of each :class:`Tree` as plain lists, broadcast once to each executor."""
        trees = [
            (
                tree["vector_no"],
                tree["split_value"],
                tree["left_no"],
                tree["right_no"],
                self.node_values(tree),
            )
            for tree in self._tree_columns()
        ]
        return self.spark.sparkContext.broadcast(trees)

    def mean_leaf_value(self) -> Column:
        """Return a column with each encoded row's leaf value averaged across all trees."""
        broadcast_trees = self.shared_trees

        def evaluate(scaled: pa.Array, active_slots: pa.Array) -> pa.Array:
            trees = [Tree(*tree) for tree in broadcast_trees.value]
            return pa.array(
                mean_leaf_value(trees, Vectors.from_arrow(scaled, active_slots))
            )

        return F.arrow_udf(evaluate, DoubleType())(*VECTOR_COLUMNS)

    def _tree_columns(self) -> Iterable[dict[str, list]]:
        node_columns = self.nodes.drop_columns(
            ["tree_no", "node_no", "feature_name"]
        ).to_pydict()
        root_indices = np.flatnonzero(self.nodes["node_no"].to_numpy() == 0).tolist()
        for start, end in pairwise([*root_indices, self.nodes.num_rows]):
            yield {name: values[start:end] for name, values in node_columns.items()}


def with_feature_names(nodes: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Add the published name of each node's split feature. Names can collide, so scoring uses the slot index."""
    return nodes.join(preprocessor.slots().drop("raw_name"), "vector_no", "left")
