"""Production settings and helpers shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession

from txguard.llm.frames import select_id_and_text, read_corpus
from txguard.llm.id_joins import join_by_doc_id
from txguard.llm.packing import split_into_chunks
from txguard.llm.quality import QualityClassifier, fit_quality_classifier
from txguard.llm.tokenization import DocumentTokenizer, get_tokenizer_path
from txguard.storage.scratch import materialize

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
STORED_END_ID, PACKED_END_ID = 1, 2
SEQUENCE_TOKENS = 4096

HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 5 = 0"
"""Selects the 20% of documents whose labels are held out for evaluation."""


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a classifier on the documents and ``quality`` labels in ``data_dir``, excluding the holdout set."""
    labels = (
        read_corpus(spark, data_dir, "labels")
        .filter(f"NOT {HOLDOUT_CONDITION}")
        .selectExpr("doc_id", "quality AS label")
    )
    texts = select_id_and_text(read_corpus(spark, data_dir))
    return fit_quality_classifier(join_by_doc_id(texts, materialize(labels, "labels")))


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a training sequence, each with its token ``ids`` and their checksum."""
    tokenizer = DocumentTokenizer(
        docs.sparkSession, get_tokenizer_path(WORD_TOKENIZER), PACKED_END_ID
    )
    chunks = split_into_chunks(docs, tokenizer, SEQUENCE_TOKENS)
    return chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )
