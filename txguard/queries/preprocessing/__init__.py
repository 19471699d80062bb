"""Queries that fit and apply preprocessing, and validate stored parameters against current data."""

from pyspark.sql import DataFrame, SparkSession

from txguard.models import scaler, vocabulary
from txguard.models.preprocessing import VECTOR_COLUMNS, Preprocessor, build_slot_table
from txguard.models.stores import ModelTables
from txguard.plans import monitoring
from txguard.plans.features import (
    engineer_features,
    select_model_inputs,
    numeric_features_with_values,
)
from txguard.schemas import NUMERIC_FEATURES
from txguard.sources.catalog import read_table
from txguard.storage.scratch import (
    materialize,
    materialize_summary,
    create_scratch_folder,
)


def fit_numeric_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, center and scale of each numeric feature, and save them as JSON."""
    features = materialize(
        _load_features(spark, data_dir).selectExpr(*NUMERIC_FEATURES), "features"
    )
    scaler_params = materialize_summary(scaler.fit_scales(features), "scales")
    (create_scratch_folder(spark, "preprocessing") / "scaler.json").create_json(
        scaler.Scaler.from_table(scaler_params).to_json()
    )
    return scaler_params.drop("lower_quartile", "upper_quartile")


def fit_numeric_scaler_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scaler parameters in a single pass using sketches."""
    return scaler.estimate_scales(_load_features(spark, data_dir))


def fit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return each categorical feature's vocabulary; values seen fewer than ten times share a slot."""
    folder = create_scratch_folder(spark, "categories")
    vocabulary.write_vocabulary_table(
        vocabulary.fit_vocabulary_table(read_table(spark, data_dir, "transfers")),
        folder,
    )
    return vocabulary.read_vocabulary_table(folder)


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanitized slot names of a newly fitted feature vector, in vector order."""
    numeric_features = numeric_features_with_values(
        read_table(spark, data_dir, "transfers")
    )
    category_vocabulary = vocabulary.Vocabulary.from_table(
        fit_categories(spark, data_dir)
    )
    return build_slot_table(
        scaler.numeric_slot_names(numeric_features), category_vocabulary
    )


def fit_transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the preprocessor, then return the encoded training matrix."""
    features = materialize(
        select_model_inputs(_load_features(spark, data_dir)), "features"
    )
    return (
        Preprocessor.fit(features, create_scratch_folder(spark, "preprocessing"))
        .encode(features)
        .selectExpr("row_id", *VECTOR_COLUMNS)
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Encode each payment as a full feature vector using a stored model version's preprocessor."""
    preprocessor = ModelTables(spark, data_dir).preprocessor(version)
    encoded = preprocessor.encode(_load_features(spark, data_dir))
    return encoded.selectExpr("row_id", f"{preprocessor.full_vector} AS features")


def unseen_categories(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Return the out-of-vocabulary category values, which a stored model version encodes as zeros."""
    known_categories = ModelTables(spark, data_dir).categories(version)
    return monitoring.find_unseen_categories(
        read_table(spark, data_dir, "transfers"), known_categories
    )


def feature_drift(spark: SparkSession, data_dir: str, version: str = "v3") -> DataFrame:
    """Measure each numeric feature's daily drift relative to a stored model version's scaler."""
    features = engineer_features(
        read_table(spark, data_dir, "transfers"), ["indexed_at"]
    )
    return monitoring.measure_daily_drift(
        features, ModelTables(spark, data_dir).scaler(version)
    )


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineer_features(read_table(spark, data_dir, "transfers"))
