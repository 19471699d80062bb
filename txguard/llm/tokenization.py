"""Wrap tokenizers from the ``tokenizers`` library for use in Spark tasks."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from txguard.llm.frames import BroadcastModel
from txguard.llm.kernels.arrays import flatten_lists
from txguard.llm.kernels.encoders import LibraryEncoder, WordwiseEncoder


def get_tokenizer_path(file_name: str) -> Path:
    """Return the path of a vocabulary file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], file_name)


class DocumentTokenizer:
    """Encodes whole texts with a tokenizer loaded from a JSON file and appends ``end_id`` to each.

    Only the driver needs the file. Special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike, end_id: int):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        probe_encoder = LibraryEncoder(tokenizer_json)
        encoder = LibraryEncoder(tokenizer_json)
        self.end_id = end_id
        self.highest_id = max(end_id, *probe_encoder.tokenizer.get_vocab().values())
        self._encoder = BroadcastModel(
            spark, WordwiseEncoder(encoder) if probe_encoder.is_wordwise() else encoder
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian unsigned 32-bit integers, and each text's offset."""
        ids, offsets = flatten_lists(self._encoder.value(texts))
        return np.insert(ids, offsets[1:], self.end_id).astype(
            "<u4"
        ), offsets + np.arange(len(offsets))
