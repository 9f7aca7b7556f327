"""Byte-pair encoding and decoding of documents with the vocabulary of a ``tokenizers`` file."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from starloom.llm import arrays
from starloom.llm.hash_table import MISSING, HashTable
from starloom.llm.pretokens import (
    BYTE_SYMBOLS,
    PreTokenizer,
    from_symbols,
    read_tokenizer_definition,
)
from starloom.llm.tasks import Arrays, annotate

# Storage dtype for token ids. Read them with ``numpy.frombuffer(token_ids, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")
# Scanning for the lowest merge rank takes quadratic time, so longer words use a heap.
SHORT_WORD_BYTES = 64


def encode_documents(
    docs: DataFrame, tokenizer_path: str, *, decode: bool = False
) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and, optionally, the round-tripped ``decoded`` text.

    Token ids match the ``tokenizers`` library without added special tokens, truncation or padding,
    and are packed as little-endian 32-bit integers. Null or empty text yields no tokens. Document
    ids are ignored, so rows with null ids and duplicate rows are encoded too. Requires no shuffle.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        read_tokenizer_definition(spark, tokenizer_path)
    )

    def encode_texts(texts: pa.Array) -> Arrays:
        codec = _get_worker_codec(definition.value)
        ids, offsets = codec.encode(texts)
        columns = [
            np.diff(offsets),
            arrays.binary_array(ids, offsets * ID_TYPE.itemsize),
        ]
        return [*columns, codec.decode(ids, offsets)] if decode else columns

    schema = "n_tokens bigint, token_ids binary" + (
        ", decoded string" if decode else ""
    )
    return annotate(docs, encode_texts, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    Null ids decode to an empty string. Out-of-vocabulary ids are skipped, as in ``tokenizers``.
    """
    spark = encoded.sparkSession
    definition = spark.sparkContext.broadcast(
        read_tokenizer_definition(spark, tokenizer_path)
    )

    def decode_ids(packed: pa.Array) -> Arrays:
        data, offsets = arrays.byte_view(packed)
        codec = _get_worker_codec(definition.value)
        return [codec.decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)]

    return annotate(
        encoded, decode_ids, "decoded string", [coalesce("token_ids", lit(b""))]
    )


class Codec:
    """BPE encoder and decoder for batches of texts. Encodes each distinct word once per batch."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        self._pretokenizer = PreTokenizer(definition)
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._byte_ids = np.array(
            [vocabulary[symbol] for symbol in BYTE_SYMBOLS], ID_TYPE
        )
        self._last_byte_ids = np.array(
            [vocabulary[symbol + suffix] for symbol in BYTE_SYMBOLS]
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], ID_TYPE
        )
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._rank_table = HashTable(
            np.array([list(self._rank_of)], np.uint64),
            np.array(list(self._rank_of.values())),
        )

        added = self._pretokenizer.added
        self._added_words = pa.array(list(added), pa.large_string())
        self._added_ids = np.array(list(added.values()), ID_TYPE)
        decoder = (config["decoder"] or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"Unsupported decoder: {decoder}")
        self._decodes_bytes = decoder is not None
        to_bytes = from_symbols if self._decodes_bytes else str.encode
        bytes_by_id = {
            idx: to_bytes(token)
            for token, idx in vocabulary.items()
            if token not in added
        }
        bytes_by_id |= {idx: token.encode() for token, idx in added.items()}
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )
        self._is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        words, codes, offsets = self._pretokenizer.split_all(texts)
        starts, lengths = np.zeros((2, len(words)), np.int64)
        id_chunks, num_ids = [np.empty(0, ID_TYPE)], 0
        for indices, ids in self._encode_words(words):
            starts[indices] = num_ids + ids.shape[1] * np.arange(len(indices))
            lengths[indices] = ids.shape[1]
            id_chunks.append(ids.ravel())
            num_ids += ids.size
        ids = np.concatenate(id_chunks)[
            arrays.concat_ranges(starts[codes], lengths[codes])
        ]
        return ids, arrays.lengths_to_offsets(lengths[codes])[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids to text. If no decoder is configured, join the tokens with spaces."""
        in_vocab = self._is_known.take(ids, mode="clip")
        if not in_vocab.all():
            ids = ids[in_vocab]
            offsets = arrays.lengths_to_offsets(in_vocab)[offsets]
        tokens = arrays.list_array(self._spellings.take(ids), offsets)
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = arrays.values_of(pc.binary_join(tokens, b""))
        return pa.array([raw.decode(errors="replace") for raw in joined], pa.string())

    def _encode_words(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of words with equal token counts: word indices and a row of ids per word."""
        data, offsets = arrays.byte_view(words)
        byte_ids = self._byte_ids[data]
        last_pos = offsets[1:] - 1
        byte_ids[last_pos] = self._last_byte_ids[data[last_pos]]
        added_idx = pc.index_in(words, self._added_words).fill_null(-1).to_numpy()
        yield np.flatnonzero(added_idx >= 0), self._added_ids[
            added_idx[added_idx >= 0], None
        ]
        lengths = np.where(added_idx >= 0, 0, np.diff(offsets))
        for idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            ids = self._merge_long_word(
                byte_ids[offsets[idx] : offsets[idx + 1]].tolist()
            )
            yield np.array([idx]), np.array([ids], ID_TYPE)
        yield from self._merge_short_words(byte_ids, offsets[:-1], lengths)

    def _merge_short_words(
        self, byte_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges using contiguous rank arrays, vectorized over words of equal width.

        Each row of ``tokens`` holds one word, and the matching row of ``ranks`` holds the merge
        rank of each token with its successor. Each iteration merges the lowest-ranked pair in every
        row and updates the two adjacent ranks. The words are then one token shorter, and are
        batched with the words that started at that width.
        """
        byte_ranks = np.append(
            self._ranks(byte_ids[:-1], byte_ids[1:]), np.int32(MISSING)
        )
        max_width = min(lengths.max(initial=0), SHORT_WORD_BYTES)
        indices = np.empty(0, np.int64)
        tokens, ranks = np.empty((0, max_width), ID_TYPE), np.empty(
            (0, max_width), np.int32
        )
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            byte_pos = starts[new_indices, None] + np.arange(width)
            indices = np.concatenate([indices, new_indices])
            tokens = np.concatenate([tokens, byte_ids[byte_pos]])
            ranks = np.concatenate([ranks, byte_ranks[byte_pos]])
            ranks[:, -1] = MISSING

            best_pair = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(indices)), best_pair]
            can_merge = min_ranks != MISSING
            yield indices[~can_merge], tokens[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(width) != best_pair[:, None])
            indices, tokens, ranks = (
                indices[can_merge],
                tokens[keep_mask],
                ranks[keep_mask],
            )
            merge_pos = np.arange(len(indices)) * (width - 1) + best_pair[can_merge]
            tokens[merge_pos] = self._merged_ids[min_ranks[can_merge]]
            # At word boundaries these updates hit the last column, which the next iteration resets.
            ranks[merge_pos] = self._ranks(
                tokens[merge_pos], tokens.take(merge_pos + 1, mode="clip")
            )
            ranks[merge_pos - 1] = self._ranks(tokens[merge_pos - 1], tokens[merge_pos])
            tokens, ranks = (
                flat.reshape(len(indices), width - 1) for flat in (tokens, ranks)
            )

    def _merge_long_word(self, tokens: list[int | None]) -> list[int]:
        """Apply BPE merges in the same order as for short words, using a heap and a linked list."""
        tokens.append(None)
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))

        def get_pair_rank(pos: int) -> int:
            if tokens[pos] is None or tokens[next_pos[pos]] is None:
                return MISSING
            return self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]], MISSING)

        heap = [(get_pair_rank(pos), pos) for pos in range(len(tokens))]
        heapq.heapify(heap)
        while heap[0][0] != MISSING:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self._merged_ids[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(neighbour), neighbour))
        return [token for token in tokens if token is not None]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._rank_table.get(
            (left.astype(np.uint64) << np.uint64(32) | right)[None]
        )


@lru_cache(maxsize=2)
def _get_worker_codec(definition: str) -> Codec:
    return Codec(definition)
