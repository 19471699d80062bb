"""Small test corpora and shared helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.support import create_df
from txguard.llm.production import WORD_TOKENIZER
from txguard.llm.tokenization import get_tokenizer_path

DocumentRow = tuple[int | None, str | None]

_SYLLABLES = "ba ko mi ru sen tal vo wen da lis".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "digest",
        "salt",
        "keep_id",
        "group_size",
        "kept",
        "n",
        "count",
        "row",
        "node",
        "bucket",
        "weight",
        "tile",
    ),
    *(
        "component_id",
        "score",
        "label",
        "spans",
        "ids",
        "start",
        "length",
        "offset",
        "number",
        "tie",
        "word",
        "host",
    ),
)


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


EDGE_CASE_ROWS: list[DocumentRow] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (None, generate_text(30, 1)),
    (None, None),
    (5, generate_text(40, 2)),
    (5, generate_text(40, 2)),
    (-(2**63), "Ünï ÇÖDÉ 星草😀 é   x  \n\n y\x00z <|endoftext|> it's 12"),
    (2**63 - 1, generate_text(30_000, 3)),
    (8, "a" * 20_000),
]


def create_corpus_df(spark: SparkSession, rows: Iterable[DocumentRow]) -> DataFrame:
    return create_df(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
        "doc_id bigint, text string",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "string(NULL) AS `a.b`",
    )


def sort_nulls_first(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@cache
def _word_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None, eos_id: int) -> list[int]:
    return [*_word_tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
