"""SentencePiece encoding and decoding of documents, without a shuffle.

The SentencePiece model handles text normalisation and decoding. Tokenization uses a
``PrefixTable``, and each Python worker caches the result for each distinct word.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cellweave.llm.batches import ColumnBatch, map_chunks
from cellweave.llm.columns import sanitize_text
from cellweave.llm.hashing import text_bytes
from cellweave.llm.prefix_table import PrefixTable
from cellweave.llm.vocabulary import (
    WordEncodingCache,
    broadcast_vocabulary,
    id_column,
    id_type,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\u2581"


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into ``(doc_id, n_tokens, ids)``, including the BOS and EOS ids.

    The ids are an array, or binary if ``packed``. If ``decoded`` is set, a ``decoded`` column holds
    the round-tripped text. Null or empty text yields only BOS and EOS. Time and memory are linear
    in the text length. Raises ``ValueError`` unless the model is a BPE model with byte fallback
    and no pieces that cross word boundaries.
    """
    model = broadcast_vocabulary(docs.sparkSession, model_path, DEFAULT_MODEL)
    _get_codec(model.value).require_supported()

    def encode_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        codec = _get_codec(model.value)
        ids, offsets = codec.encode(chunk["text"].to_pylist())
        columns = {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": id_column(ids, offsets, packed),
        }
        if decoded:
            columns["decoded"] = [
                codec.decode(ids[a:b].tolist()) for a, b in pairwise(offsets)
            ]
        return columns

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    schema = f"doc_id bigint, n_tokens bigint, ids {id_type(packed)}"
    return map_chunks(
        texts, encode_chunk, f"{schema}, decoded string" if decoded else schema
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into ``(doc_id, text)``. Null arrays count as empty; null ids are skipped."""
    model = broadcast_vocabulary(encoded.sparkSession, model_path, DEFAULT_MODEL)

    def decode_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        codec = _get_codec(model.value)
        texts = [codec.decode(ids or []) for ids in chunk["ids"].to_pylist()]
        return {"doc_id": chunk["doc_id"], "text": texts}

    compacted = encoded.select("doc_id", F.array_compact("ids").alias("ids"))
    return map_chunks(compacted, decode_chunk, "doc_id bigint, text string")


class PieceCodec:
    """SentencePiece encoder and decoder. Uses a plain space for ``SPACE_MARK`` internally."""

    def __init__(self, content: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=content)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(model.vocab_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._ids = ids
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._table = PrefixTable(
            {piece: -model.get_score(ids[piece]) for piece in ids}
        )
        self._memo = WordEncodingCache(
            lambda words: [self._encode_word(word) for word in words]
        )

    def require_supported(self) -> None:
        """Raise if the model is unsupported or a probe encodes differently than in SentencePiece."""
        probe = "".join(list(self._ids)[:2000])
        expected = self._model.encode(probe, add_bos=True, add_eos=True)
        if (
            self._model.unk_id() in self._byte_ids
            or any(" " in piece.lstrip(" ") for piece in self._ids)
            or self.encode([probe])[0].tolist() != expected
        ):
            raise ValueError(
                "need a BPE model with byte fallback whose pieces stay within words"
            )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with BOS and EOS around each text, and per-text offsets."""
        normalized = [
            self._model.normalize(text).replace(SPACE_MARK, " ") for text in texts
        ]
        data, bounds = text_bytes(pa.array(normalized, pa.large_string()))
        is_space = data == ord(" ")
        ids, offsets = self._memo.encode(data, bounds, is_space[1:] & ~is_space[:-1])
        special_ids = np.tile([self._model.bos_id(), self._model.eos_id()], len(texts))
        all_ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], special_ids)
        return all_ids, offsets + 2 * np.arange(len(offsets))

    def decode(self, ids: list[int]) -> str:
        """Decode token ids into text."""
        return self._model.decode(ids)

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for token in self._table.split(word):
            if token in self._ids:
                ids.append(self._ids[token])
            else:
                ids.extend(self._byte_ids[byte] for byte in token.encode())
        return ids


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> PieceCodec:
    """Return the per-process codec, so that its word cache is reused across tasks."""
    return PieceCodec(content)
