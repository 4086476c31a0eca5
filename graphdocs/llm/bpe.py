"""Byte-level BPE using dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding of its own bytes.
Of all tokens that are suffixes of a given prefix, exactly one is therefore compatible with the preceding token.
Storing that token per prefix allows encoding without replaying merges. Stored tokens never depend on later bytes,
so common prefixes are computed once, appends are exact, and edits only require local re-encoding.

Token ids are packed as little-endian uint32, the format that training data loaders memory-map.
"""

import base64
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit

from graphdocs.llm.arrays import (
    to_list_array,
    dictionary_encode_slices,
    counts_to_offsets,
)
from graphdocs.llm.columns import text_or_empty
from graphdocs.llm.texts import map_texts, text_blocks

# Pre-tokenizes text into independently encoded pieces: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Splitting before a space that is adjacent to non-whitespace does not change the pre-tokenization.
_WORD_BOUNDARY = r"(?<=\S) "

# Fast path: most words match this pattern and are a single piece, so they need no further splitting.
_PLAIN_WORD = r"^ ?\p{L}+$"

ID_BYTES = 4

# Larger blocks benefit more from deduplicating words and prefixes.
BLOCK_BYTES = 4 << 20

# Each vectorized step advances all active pieces by one byte, which only pays off with at least this many pieces.
MIN_PIECES_IN_STEP = 64


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id, with the merge pair that produces each token."""

    tokens: list[bytes]
    ids: dict[bytes, int]
    parts: list[tuple[int, int] | None]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens_by_rank) != list(range(len(lines))):
            raise ValueError("Ranks must run from 0 without gaps or repeats")
        return cls.of([tokens_by_rank[rank] for rank in range(len(lines))])

    @classmethod
    def of(cls, tokens: list[bytes]) -> "Vocabulary":
        """Build a vocabulary from tokens in rank order, reconstructing the merges. Ranks are used as ids."""
        byte_ids = {
            token: token_id for token_id, token in enumerate(tokens) if len(token) == 1
        }
        vocabulary = cls(tokens, byte_ids, [None] * len(tokens))
        if len(vocabulary.ids) != 256:
            raise ValueError("Every byte must be a token")
        for token_id, token in enumerate(tokens):
            if len(token) != 1:
                vocabulary.parts[token_id] = vocabulary._last_merge(token)
                vocabulary.ids[token] = token_id
        return vocabulary

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        for split in range(1, len(token)):
            left = self.ids.get(token[:split])
            right = self.ids.get(token[split:])
            if left is not None and right is not None and self.may_follow(left, right):
                return left, right
        raise ValueError(f"Merging earlier tokens never leads to {token!r}")

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent in a valid BPE encoding.

        Undoes their merges in reverse order. The pair is compatible unless, at some step, a merge across the
        token boundary would have taken priority. Ties in rank go to the leftmost merge.
        """
        tokens = self.tokens
        ids = self.ids
        parts = self.parts
        rank_limit = len(tokens)
        while ids.get(tokens[left] + tokens[right], rank_limit) >= rank_limit:
            if parts[left] and (left > right or not parts[right]):
                rank_limit, left = left, parts[left][1]
            elif parts[right]:
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False


class _TokenAutomaton:
    """Aho-Corasick automaton with one state per token prefix. State 0 is the empty prefix.

    To enumerate the tokens matched in a state, start at its ``longest`` match and follow the ``shorter`` links.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        def find_longest_suffix(data: bytes, lookup: dict[bytes, int]) -> int:
            while data and data not in lookup:
                data = data[1:]
            return lookup.get(data, -1)

        prefixes = sorted(
            {
                token[:end]
                for token in vocabulary.tokens
                for end in range(len(token) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._arrivals = pd.Index(
            [-1, *(states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:])]
        )
        self._fallback = np.array(
            [find_longest_suffix(prefix[1:], states) for prefix in prefixes]
        )
        self.longest = np.array(
            [find_longest_suffix(prefix, vocabulary.ids) for prefix in prefixes]
        )
        self.shorter = np.array(
            [
                find_longest_suffix(token[1:], vocabulary.ids)
                for token in vocabulary.tokens
            ]
        )

    def advance(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Advance each state by one input byte, following failure links on a mismatch."""
        next_states = self._arrivals.get_indexer(states << 8 | data)
        if len(unmatched := np.flatnonzero(next_states < 0)):
            next_states[unmatched] = self.advance(
                self._fallback[states[unmatched]], data[unmatched]
            )
        return next_states


class Encoder:
    """Encodes texts to packed token ids. Nothing is cached between calls, so memory scales with batch size."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens, ids = vocabulary.tokens, vocabulary.ids
        self._vocabulary = vocabulary
        self._finder = _TokenAutomaton(vocabulary)
        self._lengths = np.array([len(token) for token in tokens])
        self._longest_ending_in = {
            token[-2:]: len(token) for token in sorted(tokens, key=len)
        }
        self._heads, self._tails = np.array(
            [parts or (-1, -1) for parts in vocabulary.parts]
        ).T.copy()
        merges = {
            ids[token[:split]] * len(tokens) + ids[token[split:]]: token_id
            for token_id, token in enumerate(tokens)
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        }
        self._pairs = pd.Index(list(merges))
        # Unknown pairs resolve to index -1, which holds a sentinel rank greater than all others.
        self._ranks = np.array([*merges.values(), len(tokens)])

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text]))[0].as_py()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts, splitting on word boundaries and deduplicating words before pre-tokenization."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_visible = np.pad((data > ord(" ")) & (data < 0x7F), 1)
        is_start = np.append(
            (data == ord(" ")) & (is_visible[:-2] | is_visible[2:]), True
        )
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words, word_indices = dictionary_encode_slices(data, word_offsets)
        encoded = self._encode_words(words).take(word_indices)
        return pc.binary_join(
            to_list_array(
                encoded, np.diff(np.searchsorted(word_offsets, text_offsets))
            ),
            b"",
        )

    def reencode(self, packed_ids: bytes, new_text: str) -> bytes:
        """Encode ``new_text`` given the previous text's ids, re-encoding only the words around the change."""
        tokens = [
            self._vocabulary.tokens[token_id]
            for token_id in np.frombuffer(packed_ids, "<u4").tolist()
        ]
        old_text = b"".join(tokens).decode()
        prefix_len = len(os.path.commonprefix([old_text, new_text]))
        suffix_len = len(
            os.path.commonprefix(
                [old_text[prefix_len:][::-1], new_text[prefix_len:][::-1]]
            )
        )
        before = regex.search(
            _WORD_BOUNDARY, new_text, regex.REVERSE, endpos=prefix_len
        )
        after = regex.search(
            _WORD_BOUNDARY, new_text, pos=len(new_text) - suffix_len + 1
        )
        start = before.start() if before else 0
        stop = after.start() if after else len(new_text)

        token_offsets = counts_to_offsets([len(token) for token in tokens])
        replaced_range = [
            len(new_text[:start].encode()),
            token_offsets[-1] - len(new_text[stop:].encode()),
        ]
        prefix_end, suffix_start = (
            np.searchsorted(token_offsets, replaced_range) * ID_BYTES
        )
        return (
            packed_ids[:prefix_end]
            + self.encode(new_text[start:stop])
            + packed_ids[suffix_start:]
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        word_array = pa.array(words, pa.binary()).cast(pa.string())
        data, word_offsets = _get_bytes_and_offsets(word_array)
        piece_offsets = _find_piece_offsets(word_array, word_offsets)
        last_ids = self._last_tokens(data, piece_offsets)
        token_ends = self._token_ends(last_ids, piece_offsets)
        offsets = np.searchsorted(token_ends, word_offsets).astype(np.int32) * ID_BYTES
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(last_ids[token_ends].astype("<u4")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _last_tokens(self, data: np.ndarray, piece_offsets: np.ndarray) -> np.ndarray:
        """For each byte of the concatenated pieces, return the last token id of the prefix ending there.

        Shared prefixes are computed once. The few longest pieces are completed in a scalar loop.
        """
        last_ids = np.empty(len(data), np.int64)
        cursors = piece_offsets[:-1]
        ends = piece_offsets[1:]
        length = 0
        prefix_ids = np.zeros(len(cursors), np.int64)
        states = np.zeros(1, np.int64)
        while len(cursors) >= MIN_PIECES_IN_STEP:
            length += 1
            prefix_ids, extensions = pd.factorize(prefix_ids << 8 | data[cursors])
            states = self._finder.advance(states[extensions >> 8], extensions & 0xFF)
            positions = np.empty(len(extensions), np.int64)
            positions[prefix_ids] = cursors
            last_ids[cursors] = self._fitting(
                last_ids, positions, length, self._finder.longest[states]
            )[prefix_ids]
            active = np.flatnonzero(cursors + 1 < ends)
            cursors = cursors[active] + 1
            ends = ends[active]
            prefix_ids = prefix_ids[active]
        for start, end in zip(cursors - length, ends, strict=True):
            last_ids[start:end] = self._append(
                data[start:end].tobytes(), last_ids[start : start + length].tolist()
            )
        return last_ids

    def _fitting(
        self,
        last_ids: np.ndarray,
        positions: np.ndarray,
        length: int,
        tokens: np.ndarray,
    ) -> np.ndarray:
        """For each prefix of ``length`` bytes, try shorter matches until one is compatible with the preceding token."""
        pending = np.flatnonzero(self._lengths[tokens] < length)
        while len(pending):
            candidates = tokens[pending]
            pending = pending[
                ~self._may_follow(
                    last_ids[positions[pending] - self._lengths[candidates]], candidates
                )
            ]
            tokens[pending] = self._finder.shorter[tokens[pending]]
        return tokens

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of ``Vocabulary.may_follow``."""
        n_tokens = len(self._lengths)
        pair_indices, pairs = pd.factorize(left * n_tokens + right)
        left, right = np.divmod(pairs, n_tokens)
        is_valid = np.empty(len(pairs), bool)
        pending = np.arange(len(pairs))
        rank_limit = n_tokens
        while len(pending):
            is_valid[pending] = no_merge = (
                self._ranks[self._pairs.get_indexer(left * n_tokens + right)]
                >= rank_limit
            )
            tail, head = self._tails[left], self._heads[right]
            undo_left = (tail >= 0) & ((left > right) | (head < 0))
            active = np.flatnonzero(no_merge & (undo_left | (head >= 0)))
            pending = pending[active]
            rank_limit = np.where(undo_left, left, right + 1)[active]
            left = np.where(undo_left, tail, left)[active]
            right = np.where(undo_left, right, head)[active]
        return is_valid[pair_indices]

    def _append(self, piece: bytes, last_ids: list[int]) -> list[int]:
        """Extend ``last_ids`` with the last token of each remaining prefix of ``piece``, in linear time."""
        ids = self._vocabulary.ids
        may_follow = lru_cache(1 << 16)(self._vocabulary.may_follow)
        for end in range(len(last_ids) + 1, len(piece) + 1):
            for start in range(
                max(0, end - self._longest_ending_in.get(piece[end - 2 : end], 1)), end
            ):
                token_id = ids.get(piece[start:end])
                if token_id is not None and (
                    not start or may_follow(last_ids[start - 1], token_id)
                ):
                    last_ids.append(token_id)
                    break
        return last_ids

    def _token_ends(
        self, last_ids: np.ndarray, piece_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the position of each token's last byte by backtracking from the end of each piece."""
        is_end = np.zeros(len(last_ids), bool)
        starts = piece_offsets[:-1]
        cursors = piece_offsets[1:] - 1
        while len(cursors):
            is_end[cursors] = True
            cursors = cursors - self._lengths[last_ids[cursors]]
            in_bounds = cursors >= starts
            starts = starts[in_bounds]
            cursors = cursors[in_bounds]
        return np.flatnonzero(is_end)


def encode_texts(
    docs: DataFrame, vocab: Vocabulary, round_trip: bool = False, text_col: str = "text"
) -> DataFrame:
    """Tokenize each full text, adding packed ``token_ids`` and ``n_tokens`` columns.

    Special token strings are encoded as ordinary text. Null and empty texts produce no tokens.
    ``round_trip`` also adds the output of ``decode_tokens``, avoiding a second Python worker per task.
    """
    encoder = Encoder(vocab)
    tokens = pa.array(vocab.tokens, pa.binary())

    def encode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode_all(texts)
        decoded = (
            _decode(tokens, ids) if round_trip else pa.nulls(len(ids), pa.binary())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    encoded = map_texts(
        encode, "token_ids binary, decoded binary", text_col, BLOCK_BYTES
    )
    return docs.withColumns(
        _id_columns(encoded["token_ids"])
        | ({"decoded": encoded["decoded"]} if round_trip else {})
    )


def reencode_texts(
    docs: DataFrame, vocab: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Incrementally update ``token_ids`` and ``n_tokens`` after appends or edits to the text.

    Produces the same result as ``encode_texts``, but reuses the ids outside the changed span. Null ids are
    treated as a previously empty text.
    """
    encoder = Encoder(vocab)

    @arrow_udf("binary")
    def reencode(ids: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(encoder.reencode, ids.to_pylist(), texts.to_pylist())), pa.binary()
        )

    return docs.withColumns(
        _id_columns(reencode(coalesce("token_ids", lit(b"")), text_or_empty(text_col)))
    )


def decode_tokens(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Nulls yield empty bytes; unknown ids raise an error."""
    tokens = pa.array(vocab.tokens, pa.binary())

    @arrow_udf("binary")
    def decode(packed_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_decode(tokens, block) for block in text_blocks(packed_ids)]
        )

    return docs.withColumn("decoded", decode(coalesce("token_ids", lit(b""))))


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets, including the final end offset."""
    encoded = values.cast(pa.large_binary())
    _, offset_buffer, data = encoded.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[encoded.offset :][
        : len(encoded) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _find_piece_offsets(words: pa.Array, word_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each piece in the concatenated words, followed by the final end offset."""
    is_start = np.zeros(word_offsets[-1] + 1, bool)
    is_start[word_offsets] = True
    is_mixed = ~pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    sizes = [
        len(piece.encode())
        for word in words.filter(is_mixed).to_pylist()
        for piece in pretokenize(word)
    ]
    mixed_positions = np.flatnonzero(np.repeat(is_mixed, np.diff(word_offsets)))
    is_start[mixed_positions[counts_to_offsets(sizes)[:-1]]] = True
    return np.flatnonzero(is_start)


def _decode(tokens: pa.Array, packed_ids: pa.Array) -> pa.Array:
    data, offsets = _get_bytes_and_offsets(packed_ids)
    return pc.binary_join(
        to_list_array(tokens.take(data.view("<u4")), np.diff(offsets) // ID_BYTES), b""
    )


def _id_columns(packed_ids: Column) -> dict[str, Column]:
    return {
        "token_ids": packed_ids,
        "n_tokens": (F.length(packed_ids) / ID_BYTES).cast("bigint"),
    }
