"""A small regression forest that approximates an isolation forest's normalised score for serving."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from txguard.kernels.trees import Tree, Vectors, slot_contributions
from txguard.models.forest import Forest
from txguard.models.preprocessing import VECTOR_COLUMNS

_CONTRIBUTION_DECIMALS = 9


class SurrogateForest(Forest):
    """Scores a row by the mean training score of the leaves it reaches."""

    def node_values(self, tree: dict[str, list]) -> list[float]:
        return tree["mean_value"]

    def prediction(self) -> Column:
        """Return the predicted score for each encoded row."""
        return self.mean_leaf_value()

    def top_contributions(self, limit: int) -> Column:
        """Return each encoded row's largest positive slot contributions, as ``feature_name`` and ``contribution``.

        Each split on the decision path attributes the change in node mean to the slot it splits on, so all
        contributions plus the mean root value sum to the score. Ties are broken by name, in ascending order.
        """
        broadcast_trees = self.shared_trees
        splits = (
            self.nodes.select(["feature_name", "vector_no"]).drop_null().to_pydict()
        )
        split_slots = sorted(set(zip(splits["feature_name"], splits["vector_no"])))
        names = pa.array([name for name, _ in split_slots], pa.string())
        slots = [slot for _, slot in split_slots]

        def explain(scaled: pa.Array, active_slots: pa.Array) -> pa.Array:
            trees = [Tree(*tree) for tree in broadcast_trees.value]
            vectors = Vectors.from_arrow(scaled, active_slots)
            contributions = slot_contributions(trees, vectors, slots).round(
                _CONTRIBUTION_DECIMALS
            )
            top_indices = np.argsort(-contributions, axis=1, kind="stable")[:, :limit]
            top_values = np.take_along_axis(contributions, top_indices, axis=1)
            mask = top_values > 0
            entries = pa.record_batch(
                {
                    "feature_name": names.take(top_indices[mask]),
                    "contribution": top_values[mask],
                }
            )
            offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, entries.to_struct_array())

        return F.arrow_udf(
            explain, "array<struct<feature_name: string, contribution: double>>"
        )(*VECTOR_COLUMNS)
