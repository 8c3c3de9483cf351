"""Speculative byte-level BPE encoding, and the matching decoder.

A token sequence is the BPE encoding of its bytes if and only if BPE leaves every adjacent pair
unchanged (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each word is therefore
tokenized by greedy longest match, all adjacent pairs are verified at once, and only words with
an invalid pair fall back to merging in rank order. No shuffle is required.
"""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import (
    ArrayFunction,
    to_list_array,
    in_slices,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tallyhouse.llm.bpe_vocabulary import Vocabulary
from tallyhouse.llm.expressions import text_or_empty

# Vectorized merging is quadratic in word length, so longer words use the heap-based merge.
_MAX_VECTORIZED_WORD_LENGTH = 128


class Encoder:
    """Encodes arrays of texts with a given vocabulary. Each task creates its own instance."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lengths = pc.binary_length(vocabulary.pieces).to_numpy()
        self._trie = pd.Index(vocabulary.trie_steps)
        self._lefts, self._rights, merged = vocabulary.merges.T
        self._pairs = pd.Index(self._lefts * len(self._lengths) + self._rights)
        self._rank_of_pair = {
            pair: rank for rank, pair in enumerate(self._pairs.tolist())
        }
        self._merged = merged.tolist()
        self._rank_of_token = np.full(len(self._lengths), -1)
        self._rank_of_token[merged] = np.arange(len(merged))
        self._reachable = self._reachable_tokens()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = self._vocabulary.split(texts)
        tokens = self._encode_words(words.distinct).take(words.codes)
        return to_list_array(list_offsets(tokens)[words.offsets], tokens.flatten())

    def propose(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words by greedy longest match. Returns the tokens and their offsets."""
        data, offsets = flatten_bytes(words)
        word_end = np.repeat(offsets[1:], np.diff(offsets))

        longest_match = np.empty(len(data), np.int32)
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        depth = 0
        while len(start):
            node = self._trie.get_indexer(node * 256 + data[start + depth]) + 1
            token = self._vocabulary.trie_tokens[node]
            longest_match[start[token >= 0]] = token[token >= 0]
            depth += 1
            active = (node > 0) & (start + depth < word_end[start])
            start, node = start[active], node[active]

        is_token_start = np.zeros(len(data), bool)
        start = offsets[:-1]
        while len(start):
            is_token_start[start] = True
            next_start = start + self._lengths[longest_match[start]]
            start = next_start[next_start < word_end[start]]
        return (
            longest_match[is_token_start],
            lengths_to_offsets(is_token_start)[offsets],
        )

    def verify(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose proposed tokens match their BPE encoding."""
        word_idx = offsets_to_row_indices(offsets)
        valid = self._reachable[tokens]
        left_idx = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        valid[left_idx] &= self._compatible(
            tokens[left_idx], tokens[left_idx + 1], len(self._merged)
        )
        return np.bincount(word_idx[~valid], minlength=len(offsets) - 1) == 0

    def merge_in_rounds(self, words: pa.Array) -> pa.ListArray:
        """Encode words with exact BPE. Each round merges every word's leftmost lowest-rank pair."""
        data, offsets = flatten_bytes(words)
        tokens = np.array(self._vocabulary.byte_ids)[data]
        word_idx = offsets_to_row_indices(offsets)
        byte_idx = np.arange(len(data))
        result = np.full(len(data), -1, np.int32)
        while count := len(tokens):
            ranks = self._pairs.get_indexer(
                tokens * len(self._lengths) + np.roll(tokens, -1)
            )
            starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            ranks[ranks < 0] = ranks[starts - 1] = len(self._merged)
            best = np.minimum.reduceat(ranks * count + np.arange(count), starts)
            rank, pos = np.divmod(best, count)

            can_merge = rank < len(self._merged)
            active = np.repeat(can_merge, np.diff(starts, append=count))
            result[byte_idx[~active]] = tokens[~active]
            tokens[pos[can_merge]] = self._vocabulary.merges[rank[can_merge], 2]
            active[pos[can_merge] + 1] = False
            tokens = tokens[active]
            word_idx = word_idx[active]
            byte_idx = byte_idx[active]
        return to_list_array(
            lengths_to_offsets(result >= 0)[offsets], result[result >= 0]
        )

    def merge_by_heap(self, word: bytes) -> list[int]:
        """Encode a single word of any length with exact BPE, using a heap of candidate merges."""
        vocab_size = len(self._lengths)
        pair_ranks = self._rank_of_pair
        byte_ids = self._vocabulary.byte_ids
        sentinel = -vocab_size * vocab_size
        tokens = [*(byte_ids[byte] for byte in word), sentinel]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        ranks = (
            pair_ranks.get(left * vocab_size + right)
            for left, right in zip(tokens, tokens[1:])
        )
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if pair_ranks.get(tokens[pos] * vocab_size + tokens[right]) != rank:
                continue
            tokens[pos], tokens[right] = self._merged[rank], sentinel
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    rank := pair_ranks.get(tokens[left] * vocab_size + tokens[right])
                ) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token != sentinel]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        added_tokens = self._vocabulary.added
        tokens, offsets = self.propose(words)
        failed = ~self.verify(tokens, offsets)
        use_scalar = failed & (
            pc.binary_length(words).to_numpy() > _MAX_VECTORIZED_WORD_LENGTH
        )
        use_scalar |= np.asarray(
            pc.is_in(words, pa.array(list(added_tokens), pa.binary()))
        )
        use_vectorized = failed & ~use_scalar

        scalar_rows = words.filter(use_scalar).to_pylist()
        scalar_rows = [
            [added_tokens[word]] if word in added_tokens else self.merge_by_heap(word)
            for word in scalar_rows
        ]
        reencoded = [
            self.merge_in_rounds(words.filter(use_vectorized)),
            pa.array(scalar_rows, pa.list_(pa.int32())),
        ]
        reencoded_idx = np.concatenate(
            [np.flatnonzero(use_vectorized), np.flatnonzero(use_scalar)]
        )
        take_idx = np.arange(len(words))
        take_idx[reencoded_idx] = len(words) + np.arange(len(reencoded_idx))
        return pa.concat_arrays([to_list_array(offsets, tokens), *reencoded]).take(
            take_idx
        )

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge below ``rank_limit`` crosses.

        The merges that built the two tokens are undone in reverse order. At each step, the tokens
        at the boundary must not have a merge that takes priority over the one just undone.
        """
        compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            boundary_rank = self._pairs.get_indexer(
                left.astype(np.int64) * len(self._lengths) + right
            )
            crossed = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            compatible[pair_idx[crossed]] = False

            left_rank = self._rank_of_token[left]
            right_rank = self._rank_of_token[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._rights[left_rank], left)
            right = np.where(undo_left, right, self._lefts[right_rank])
            active = ~crossed & (undo_left | (right_rank >= 0))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return compatible

    def _reachable_tokens(self) -> np.ndarray:
        """Return a mask of the tokens whose bytes BPE encodes as that single token."""
        reachable = np.ones(len(self._lengths), bool)
        merge_applies = self._compatible(
            self._lefts, self._rights, np.arange(len(self._merged))
        )
        while not np.array_equal(reachable[self._merged], merge_applies):
            reachable[self._merged] = merge_applies
            merge_applies = (
                merge_applies & reachable[self._lefts] & reachable[self._rights]
            )
        return reachable


def _decode(pieces: pa.Array, token_lists: pa.ListArray) -> pa.Array:
    tokens = token_lists.flatten().fill_null(-1).to_numpy()
    in_vocab = (tokens >= 0) & (tokens < len(pieces))
    parts = to_list_array(
        lengths_to_offsets(in_vocab)[list_offsets(token_lists)],
        pieces.take(tokens[in_vocab]),
    )
    texts = pc.binary_join(parts, b"").to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add each text's untruncated token ids as ``output``, replacing that column if it exists.

    Null or empty text produces no tokens. Special tokens in the text are recognized, but none are
    inserted. Rows are encoded independently: duplicates are kept and empty input gives empty output.
    """
    tokens = in_slices(partial(Encoder, vocabulary), text_or_empty(text), "array<int>")
    return docs.withColumn(output, tokens)


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    tokens: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids into ``output``, replacing that column if it exists.

    Special tokens are included in the text. Null and unknown ids are skipped, a null list decodes
    to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_fn = partial(_decode, vocabulary.pieces)
    return docs.withColumn(output, in_slices(lambda: decode_fn, col(tokens), "string"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in one pass, equivalent to ``encode`` then ``decode``."""

    def build_round_trip_fn() -> ArrayFunction:
        encoder = Encoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            tokens = encoder(texts)
            fields = [tokens, _decode(vocabulary.pieces, tokens)]
            return pa.StructArray.from_arrays(fields, ["ids", "text"])

        return encode_and_decode

    result = in_slices(
        build_round_trip_fn,
        text_or_empty(text),
        "struct<ids: array<int>, text: string>",
    )
    return docs.withColumns({"token_ids": result.ids, "decoded": result.text})
