"""Load a byte-level BPE tokenizer file into flat lookup tables and pre-tokenize texts."""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallyhouse.llm.batches import (
    DictionaryEncodedWords,
    flatten_bytes,
    flatten_code_points,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Suffixes split off as separate words, matching the byte-level pre-tokenizer regex.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Higher code points are unassigned, tags or for private use.
_SCRIPT_CODE_POINT_LIMIT = 0x40000


@cache
def _classify_code_points() -> np.ndarray:
    """Classify every code point using the tokenizers library's Unicode version, not Python's."""
    characters = "".join(
        map(chr, [*range(0xD800), *range(0xE000, _SCRIPT_CODE_POINT_LIMIT)])
    )
    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run, _ in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            characters
        ):
            kinds[ord(run[0]) : ord(run[-1]) + 1] = kind
    return kinds


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; others use U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        config.get("normalizer")
        or (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _check_merge_order(merges: list[tuple[int, int, int]], byte_ids: list[int]) -> None:
    known_ids = set(byte_ids)
    for left, right, merged in merges:
        if merged in known_ids or not {left, right} <= known_ids:
            raise ValueError("each merge must make a new token from earlier ones")
        known_ids.add(merged)


def _trie(tokens: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie rooted at node 0. Returns edge keys (``256 * parent + byte``) and node tokens."""
    nodes = {b"": 0}
    for piece in tokens:
        for length in range(1, len(piece) + 1):
            nodes.setdefault(piece[:length], len(nodes))
    edges = [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
    return np.array(edges), np.array(
        [tokens.get(prefix, -1) for prefix in nodes], np.int32
    )


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables sent to tasks. Their size depends only on the file: a few MB."""

    pieces: pa.Array
    byte_ids: list[int]
    merges: np.ndarray
    added: dict[bytes, int]
    trie_steps: np.ndarray
    trie_tokens: np.ndarray
    character_kinds: np.ndarray

    def split(self, texts: pa.Array) -> DictionaryEncodedWords:
        """Pre-tokenize texts into words, as bytes. Tokens never cross a word boundary.

        A word is an added token; a contraction; a run of letters, digits or other non-whitespace
        characters with an optional leading space; or the remainder of a whitespace run.
        """
        data, byte_offsets = flatten_bytes(texts)
        code_points, offsets = flatten_code_points(texts)
        char_to_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)).astype(
            np.int32
        )
        added_spans = np.searchsorted(
            char_to_byte, self._added_spans(data, byte_offsets)
        )

        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets] = is_boundary[added_spans] = True
        is_start = self._word_starts(code_points, is_boundary)
        for start, end in added_spans:
            is_start[start + 1 : end] = False

        word_offsets = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(char_to_byte[word_offsets]), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return DictionaryEncodedWords.coded(
            words, np.searchsorted(word_offsets, offsets)
        )

    def _added_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        longest_first = sorted(self.added, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        return [
            m.span()
            for bounds in pairwise(offsets)
            for m in pattern.finditer(data, *bounds)
        ]

    def _word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts and the end of input. ``is_boundary`` forces a split."""
        kinds = self.character_kinds[code_points]
        is_start = is_boundary.copy()
        is_start[1:-1] |= kinds[1:] != kinds[:-1]

        last_spaces = np.flatnonzero(
            (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        is_start[last_spaces] = True
        is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(contraction[1:], 1):
                matches = matches[~is_boundary[matches + step]]
                matches = matches[code_points[matches + step] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + len(contraction)] = True
        return is_start


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. The file only needs to be accessible on the driver."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    ids = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    byte_ids = [ids[character] for character in sorted(alphabet, key=alphabet.get)]
    _check_merge_order(merges, byte_ids)

    id_to_bytes = {
        token: bytes(map(alphabet.get, name))
        for name, token in ids.items()
        if alphabet.keys() >= set(name)
    }
    bpe_tokens = {
        id_to_bytes[token]: token for token in [*byte_ids, *(m[2] for m in merges)]
    }
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes |= {token: piece for piece, token in added_tokens.items()}
    pieces = pa.array(
        [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )
    merge_table = np.array(merges, np.int64).reshape(-1, 3)
    return Vocabulary(
        pieces,
        byte_ids,
        merge_table,
        added_tokens,
        *_trie(bpe_tokens),
        _classify_code_points(),
    )
