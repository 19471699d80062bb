"""Pipeline from raw documents to packed training sequences: quality filter, exact and near dedup, PII redaction, packing.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All but
the last preserve their input columns, regardless of column names. Null and empty texts are treated as equal,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.llm.exact_dedup import drop_exact_duplicates
from txguard.llm.frames import read_corpus
from txguard.llm.near_dedup import drop_near_duplicates
from txguard.llm.packing import pack_chunks
from txguard.llm.personal_data import fit_detector, generate_synthetic_examples, redact
from txguard.llm.production import (
    SEQUENCE_TOKENS,
    train_quality_classifier,
    build_training_chunks,
)
from txguard.storage.scratch import create_scratch_folder, scratch_scope, write_and_read


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents in ``sf_dir`` and drop the rows it rejects."""
    return train_quality_classifier(spark, sf_dir).keep_good(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id. Fully duplicated rows are kept once."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with no words or a null id are retained."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped; null text stays null."""
    redacted = redact(docs, fit_detector(generate_synthetic_examples(docs)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence and its token ``ids``."""
    packed = pack_chunks(build_training_chunks(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, writing each output to Parquet and then deleting the previous one."""
    docs = read_corpus(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        stage_folder = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = write_and_read(stage(spark, docs, sf_dir), stage_folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = stage_folder
    return docs
