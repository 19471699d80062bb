"""Named queries that run each corpus operator with production settings on a folder of input tables.

Every query takes ``(spark, data_dir)`` and processes a whole table. If an operator's output is as large as
the corpus, the query returns checksums instead. If a result can be expressed in SQL, a DuckDB reference query
with the same name is stored in this directory.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from txguard.llm.byte_bpe import ByteBpe, read_ranks
from txguard.llm.embedding_dedup import near_duplicate_vectors
from txguard.llm.exact_dedup import find_exact_duplicates
from txguard.llm.frames import read_corpus
from txguard.llm.language import fit_text_model, identify_languages
from txguard.llm.near_dedup import near_duplicates
from txguard.llm.packing import pack_chunks
from txguard.llm.personal_data import (
    find_personal_data,
    fit_detector,
    generate_synthetic_examples,
)
from txguard.llm.personal_data.spans import BASE_KINDS
from txguard.llm.production import (
    BYTE_RANKS,
    HOLDOUT_CONDITION,
    SEQUENCE_TOKENS,
    STORED_END_ID,
    WORD_TOKENIZER,
    train_quality_classifier,
    build_training_chunks,
)
from txguard.llm.pseudo_likelihood import fit_masked_model
from txguard.llm.quality import KEEP_THRESHOLD
from txguard.llm.token_files import TokenFiles
from txguard.llm.tokenization import DocumentTokenizer, get_tokenizer_path
from txguard.storage.scratch import create_scratch_folder

__all__ = [
    "byte_bpe_round_trip",
    "embedding_duplicate_groups",
    "exact_duplicate_groups",
    "near_duplicate_groups",
    "packed_pieces",
    "page_languages",
    "personal_data_spans",
    "pseudo_likelihood_scores",
    "quality_scores",
    "stored_token_ids",
]


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token shards, then read back each document's offset, length and checksum."""
    tokenizer = DocumentTokenizer(
        spark, get_tokenizer_path(WORD_TOKENIZER), STORED_END_ID
    )
    token_files = TokenFiles(spark, create_scratch_folder(spark, "tokens")).write(
        read_corpus(spark, data_dir), tokenizer
    )
    return token_files.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the size of its exact-duplicate group."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model fitted on the whole corpus."""
    docs = read_corpus(spark, data_dir)
    return fit_masked_model(docs).score(docs)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model fitted on the documents."""
    return identify_languages(
        read_corpus(spark, data_dir, "pages"),
        fit_text_model(read_corpus(spark, data_dir)),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_chunks(
        build_training_chunks(read_corpus(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and holdout flag."""
    docs = read_corpus(spark, data_dir)
    scored = docs.select(
        "doc_id", train_quality_classifier(spark, data_dir).score(docs).alias("score")
    )
    prediction_expr = f"int(score >= {KEEP_THRESHOLD}d) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", prediction_expr
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicates(read_corpus(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and a list of all its spans."""
    docs = read_corpus(spark, data_dir)
    detections = find_personal_data(
        docs, fit_detector(generate_synthetic_examples(docs))
    )
    serialize_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return detections.selectExpr(
        "*", "filter(spans, span -> span.base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    tokenizer = ByteBpe(spark, read_ranks(get_tokenizer_path(BYTE_RANKS)))
    return tokenizer.encode(read_corpus(spark, data_dir), with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of embeddings connected by a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB reference SQL, which expects views named after the input tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
