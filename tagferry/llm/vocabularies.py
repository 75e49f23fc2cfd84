"""Public tokenizer vocabularies: SentencePiece models and byte-level BPE rank files.

A vocabulary is read on the driver and serialized with the tasks, so executors do not need a local
copy of the file.
"""

import base64
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
import sentencepiece
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20

# Pre-tokenization pattern that the public rank files expect before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The BPE encoder fails on very long runs of one character class, so text is split into chunks at
# pre-token boundaries. A chunk exceeds this length only if it contains such a run.
STRETCH_CHARS = 20_000

# Long runs are encoded in windows of this size, as encoding time can be quadratic in input length.
WINDOW_BYTES = 1000

_PIECE_END = r"(?:(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|\Z)"


@dataclass(frozen=True)
class Vocabulary(ABC):
    """The contents of a vocabulary file, parsed once per process."""

    name: str
    content: bytes

    @abstractmethod
    def encode(self, text: str) -> list[int]:
        """Encode text of any length. Special token strings are treated as ordinary text."""

    @abstractmethod
    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode each word as if it were preceded by a space."""

    @abstractmethod
    def byte_tokens(self) -> np.ndarray:
        """Return a boolean mask of tokens that represent raw bytes rather than whole characters."""

    @abstractmethod
    def end_of_text(self) -> int:
        """Return the id of the token that marks the end of a document."""


def read_vocabulary(path: str) -> Vocabulary:
    """Read a `.model` or `.tiktoken` file. Relative paths resolve against `$TOKENIZER_DIR`."""
    file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    vocab_cls = {
        ".model": _SentencePieceVocabulary,
        ".tiktoken": _TiktokenVocabulary,
    }.get(file.suffix)
    if vocab_cls is None:
        raise ValueError(
            f"{file} is neither a SentencePiece .model nor a .tiktoken rank file."
        )
    if not file.is_file():
        raise FileNotFoundError(
            f"{file} is missing; give its full path or set {TOKENIZER_DIR_ENV_VAR}."
        )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to be sent to every task.")
    return vocab_cls(file.stem, file.read_bytes())


class _SentencePieceVocabulary(Vocabulary):
    def encode(self, text: str) -> list[int]:
        return _load_sentencepiece(self.content)[0].encode(text)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return (
            _load_sentencepiece(self.content)[0].encode(words, num_threads=1)
            if words
            else []
        )

    def byte_tokens(self) -> np.ndarray:
        return _load_sentencepiece(self.content)[1]

    def end_of_text(self) -> int:
        return _load_sentencepiece(self.content)[0].eos_id()


class _TiktokenVocabulary(Vocabulary):
    def encode(self, text: str) -> list[int]:
        encoding = _load_tiktoken(self.content)[0]
        if len(text) <= STRETCH_CHARS:
            return encoding.encode_ordinary(text)
        tokens: list[int] = []
        for chunk in regex.findall(
            rf"(?s)(?:.{{1,{STRETCH_CHARS}}}|.+?){_PIECE_END}", text
        ):
            if len(chunk) <= STRETCH_CHARS:
                tokens += encoding.encode_ordinary(chunk)
            else:
                for pretoken in regex.findall(SPLIT_PATTERN, chunk):
                    tokens += _encode_in_windows(encoding, pretoken.encode())
        return tokens

    def encode_words(self, words: list[str]) -> list[list[int]]:
        encode_short = _load_tiktoken(self.content)[0].encode_ordinary
        return [
            (encode_short if len(word) < 1000 else self.encode)(" " + word)
            for word in words
        ]

    def byte_tokens(self) -> np.ndarray:
        return _load_tiktoken(self.content)[1]

    def end_of_text(self) -> int:
        return _load_tiktoken(self.content)[0].n_vocab


def _encode_in_windows(encoding: tiktoken.Encoding, run: bytes) -> list[int]:
    """Encode one pre-token in windows, with the same result as encoding it all at once.

    A token sequence is the BPE encoding of its bytes if the same holds for every adjacent pair.
    Each window is therefore encoded together with the preceding tokens, doubling the overlap until
    its first token is unchanged. That keeps the pair at the boundary with the prefix valid.
    """
    tokens: list[int] = []
    for start in range(0, len(run), WINDOW_BYTES):
        window = run[start : start + WINDOW_BYTES]
        overlap = 4
        while True:
            prefix_len = max(len(tokens) - overlap, 0)
            tail = encoding._encode_single_piece(
                encoding.decode_bytes(tokens[prefix_len:]) + window
            )
            if prefix_len == 0 or tail[0] == tokens[prefix_len]:
                break
            overlap *= 2
        tokens[prefix_len:] = tail
    return tokens


@lru_cache(maxsize=4)
def _load_sentencepiece(
    content: bytes,
) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return model, np.array(
        [model.is_byte(token) for token in range(model.vocab_size())]
    )


@lru_cache(maxsize=4)
def _load_tiktoken(content: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    entries = map(bytes.split, content.splitlines())
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in filter(None, entries)
    }
    model = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_partial = np.zeros(model.n_vocab, bool)
    for token, rank in ranks.items():
        is_partial[rank] = token.decode(errors="ignore").encode() != token
    return model, is_partial
