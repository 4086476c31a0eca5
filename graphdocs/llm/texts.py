"""Vectorized UDF helpers for text columns, and tokenization that avoids creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from graphdocs.llm.arrays import (
    split_by_size,
    dictionary_encode_slices,
    counts_to_offsets,
)
from graphdocs.llm.columns import text_or_empty

# Intermediate arrays are several times larger than the input text. This block size keeps them in the CPU cache.
BLOCK_BYTES = 1 << 20

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slice the array into blocks of about ``block_bytes`` without splitting any individual text."""
    return split_by_size(texts, pc.binary_length(texts).to_numpy(), block_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    schema: str,
    text: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of whole texts. It never receives nulls and must return one value per text.

    Only the text column is sent to Python. Task memory scales with the longest text, not the partition size.
    """

    @arrow_udf(schema)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in text_blocks(texts, block_bytes)]
        )

    return map_texts_udf(text_or_empty(text))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``data`` stores each word followed by one space, and word ``i`` begins at offset ``starts[i]``. Text ``t``
    spans the word indices from ``first[t]`` (inclusive) to ``first[t + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct words, each with its trailing space, and the vocabulary index of every word."""
        return dictionary_encode_slices(self.data, self.starts)


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase A-Z and tokenize the texts on runs of ``separators``, which must include the space character."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(
        b" ".join([*encoded, b""]).translate(translation_table), np.uint8
    )
    in_word = data != _SPACE
    after_word = np.zeros_like(in_word)
    np.greater(in_word[:-1], in_word[1:], out=after_word[1:])
    text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    counts = np.add.reduceat(after_word, text_starts, dtype=np.int32)
    data = data[in_word | after_word]
    return TokenizedTexts(
        data,
        np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1]),
        counts_to_offsets(counts),
    )
