"""Encode texts to SentencePiece ids and decode them, without a shuffle."""

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillwise.llm.batches import map_texts
from tillwise.llm.merges import MergeTable

DEFAULT_MODEL = "piece_bpe_32k.model"


class Tokenizer:
    """A SentencePiece BPE model, loaded once and serialised with the tasks that use it.

    Texts are tokenised by :class:`MergeTable`. With ``verify``, the ids of every text are also compared with
    the sentencepiece library's output, and a mismatch fails the job. This guards against models that are
    not pure BPE, such as unigram models or ones with user-defined symbols.
    """

    def __init__(self, model_path: str | None = None, verify: bool = True) -> None:
        """Load the model from ``model_path``, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        model_path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        self._model = SentencePieceProcessor(model_file=model_path)
        self._merges = MergeTable(self._model)
        self._verify = verify

    def encode(
        self, texts: list[str], add_start: bool = False, add_end: bool = True
    ) -> list[np.ndarray]:
        encoded = self._merges.encode([self._model.normalize(text) for text in texts])
        if self._verify:
            expected = self._model.encode(texts, out_type="numpy", num_threads=1)
            if not all(map(np.array_equal, encoded, expected)):
                raise ValueError(
                    "the sentencepiece library splits a text otherwise; is this a BPE model?"
                )
        bos = np.array([self._model.bos_id()] * add_start, np.int32)
        eos = np.array([self._model.eos_id()] * add_end, np.int32)
        return [np.concatenate([bos, ids, eos]) for ids in encoded]

    def decode(self, encoded: Sequence[np.ndarray]) -> list[str]:
        return self._model.decode(list(encoded), num_threads=1) if len(encoded) else []


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    add_start: bool = False,
    add_end: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` for each row of ``docs`` (``doc_id``, ``text``).

    ``with_decoded`` also decodes the ids into a ``decoded`` column in the same pass. A null or empty text
    produces only the requested BOS and EOS ids, and long texts are not truncated. Rows with a null or
    duplicate ``doc_id`` are encoded normally. Empty input returns an empty result.
    """

    def encode_batch(texts: pa.Array) -> dict[str, list]:
        ids = tokenizer.encode(texts.to_pylist(), add_start, add_end)
        return {"ids": ids, "decoded": tokenizer.decode(ids) if with_decoded else []}

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return map_texts(docs.select("doc_id", "text"), encode_batch, schema)


def decode_ids(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the ``doc_id`` and decoded ``text`` for each row of ``encoded`` (``doc_id``, ``ids``).

    BOS, EOS and null token ids are skipped. A null or empty array decodes to the empty string.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array(
                tokenizer.decode(ids.to_numpy(zero_copy_only=False)), pa.string()
            )

    ids = F.array_compact(F.coalesce("ids", F.array()).cast("array<int>"))
    return encoded.select("doc_id", decode(ids).alias("text"))
