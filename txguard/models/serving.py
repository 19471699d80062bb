"""The deployable model: preprocessor, surrogate and thresholds, which must be released together."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from txguard.functions.scalars import literal
from txguard.models.bands import Bands
from txguard.models.preprocessing import Preprocessor
from txguard.models.surrogate import SurrogateForest
from txguard.session import run_concurrently
from txguard.storage.files import Location

OUTCOME_COLUMNS = ("outlier_score", "is_anomaly", "band", "model_id")


@dataclass(frozen=True)
class ServingModel:
    """All components needed to score and classify a document."""

    model_id: str
    preprocessor: Preprocessor
    surrogate: SurrogateForest
    bands: Bands

    @classmethod
    def load(cls, folder: Location) -> "ServingModel":
        """Load a model from a folder written by :meth:`save`."""
        metadata = (folder / "model.json").read_json()
        preprocessor, surrogate = run_concurrently(
            folder.spark,
            lambda: Preprocessor.load(folder / "preprocessing"),
            lambda: SurrogateForest.load(folder / "surrogate"),
        )
        return cls(
            metadata["model_id"], preprocessor, surrogate, Bands.from_record(metadata)
        )

    def save(self, folder: Location) -> None:
        """Write the model to a new folder; ``model.json`` is written last as the completion marker."""
        run_concurrently(
            folder.spark,
            lambda: self.preprocessor.save(folder / "preprocessing"),
            lambda: self.surrogate.save(folder / "surrogate"),
            lambda: self.preprocessor.slots()
            .orderBy("vector_no")
            .write.json((folder / "feature_names").path),
        )
        (folder / "model.json").create_json(self.description())

    def description(self) -> dict:
        """Return the model's id and thresholds."""
        return {"model_id": self.model_id, **self.bands.as_record()}

    def decide(self, encoded_df: DataFrame) -> DataFrame:
        """Add the outcome columns to rows encoded with this model's preprocessor."""
        scored_df = self.bands.assign(
            encoded_df.withColumn("outlier_score", self.surrogate.prediction())
        )
        return scored_df.selectExpr("*", f"{literal(self.model_id)} AS model_id")
