"""Dictionary-encode the words in a batch of texts, so each distinct word is processed only once."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagferry.llm.batches import lengths_to_offsets, lengths_to_parent_indices


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens for a batch of texts.

    Attributes:
        vocabulary: the distinct words.
        ids: the vocabulary index of each token, in order.
        bounds: the start offset of each text in `ids`, followed by the end offset of the last.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = b"") -> "Words":
        """Tokenize on ASCII whitespace and any additional ASCII `separators`."""
        tokens = pc.ascii_split_whitespace(
            _mask_characters(texts, separators) if separators else texts
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return lengths_to_parent_indices(self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one integer per vocabulary entry, over the tokens of each text."""
        return np.diff(lengths_to_offsets(values[self.ids])[self.bounds])


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's length in code points."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string())), ""
    )
    code_points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), "<u4")
    return code_points, pc.utf8_length(texts).to_numpy()


def _mask_characters(texts: pa.Array, characters: bytes) -> pa.Array:
    # Copy so the buffers hold only these texts; a slice shares the buffers of its entire column.
    validity, offsets, data = pa.concat_arrays([texts]).buffers()
    masked = data.to_pybytes().translate(
        bytes.maketrans(characters, b" " * len(characters))
    )
    return pa.Array.from_buffers(
        texts.type, len(texts), [validity, offsets, pa.py_buffer(masked)]
    )
