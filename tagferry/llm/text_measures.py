"""Metrics for a batch of texts: repetition counts, dominant script and tokenizer fertility."""

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tagferry.llm.batches import lengths_to_offsets, concat_ranges
from tagferry.llm.vocabularies import Vocabulary
from tagferry.llm.words import Words, to_python_list, to_code_points

# Supported scripts and their character patterns. Letters of any unlisted script are `Other`.
SCRIPTS = {
    "None": r"\P{L}",
    "Other": r"\p{L}",
    "Latin": r"\p{Latin}",
    "Greek": r"\p{Greek}",
    "Cyrillic": r"\p{Cyrillic}",
    "Hebrew": r"\p{Hebrew}",
    "Arabic": r"\p{Arabic}",
    "Devanagari": r"\p{Devanagari}",
    "Thai": r"\p{Thai}",
    "Hangul": r"\p{Hangul}",
    "Han": r"[\p{Han}\p{Hiragana}\p{Katakana}]",
}

# Prose of any length has at least roughly the entropy of this many equally likely tokens.
_VARIED_TOKENS = 128

_SYMBOLS = "[#*$%&|<>]"


def repetition_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Count each text's words, word characters, symbols, duplicate lines and repeated words."""
    contents = to_python_list(texts.cast(pa.large_binary()))
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, _SYMBOLS).to_numpy()
        ),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(content) for content in contents]
        ),
        "n_repeat_words": _count_repeated_trigram_words(words),
    }


def detect_dominant_scripts(words: Words) -> np.ndarray:
    """Return each text's dominant script, weighted by word length; "None" if it has no letters."""
    code_points, lengths = to_code_points(words.vocabulary)
    script_ids = np.maximum.reduceat(
        _script_table()[code_points], lengths_to_offsets(lengths)[:-1]
    )
    group_keys = words.owners * len(SCRIPTS) + script_ids[words.ids]
    weights = np.where(script_ids > 0, lengths, 0)
    char_counts = np.bincount(
        group_keys, weights[words.ids], len(words.counts) * len(SCRIPTS)
    )
    return np.array(list(SCRIPTS), object)[
        char_counts.reshape(-1, len(SCRIPTS)).argmax(axis=1)
    ]


def compute_token_fertility(
    words: Words, word_chars: np.ndarray, tokenizer: Vocabulary
) -> dict[str, np.ndarray]:
    """Compute tokenizer fertility metrics for each text. Each distinct word is tokenized once."""
    encoded = tokenizer.encode_words(to_python_list(words.vocabulary))
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    word_tokens = np.fromiter(chain.from_iterable(encoded), np.int64, lengths.sum())
    tokens = word_tokens[
        concat_ranges(lengths_to_offsets(lengths)[words.ids], lengths[words.ids])
    ]

    is_byte_token = tokenizer.byte_tokens()
    n_texts = len(words.counts)
    group_keys = (
        np.repeat(words.owners * len(is_byte_token), lengths[words.ids]) + tokens
    )
    group_keys, counts = np.unique(group_keys, return_counts=True)
    text_indices, tokens = np.divmod(group_keys, len(is_byte_token))
    n_tokens = words.total(lengths)
    probs = counts / n_tokens[text_indices]
    entropy = np.bincount(text_indices, -probs * np.log2(probs), n_texts).astype(float)
    return {
        "n_tokens": n_tokens,
        "chars_per_token": word_chars / np.maximum(n_tokens, 1),
        "byte_share": np.bincount(
            text_indices, probs * is_byte_token[tokens], n_texts
        ).astype(float),
        "token_entropy": entropy,
        "token_variety": np.minimum(
            entropy / np.log2(np.clip(n_tokens, 2, _VARIED_TOKENS)), 1
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    ids = words.ids.astype(np.int64)
    n_distinct = len(words.vocabulary)
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    bigrams = pa.array(ids[starts] * n_distinct + ids[starts + 1]).dictionary_encode()
    trigrams = (
        bigrams.indices.to_numpy().astype(np.int64) * n_distinct + ids[starts + 2]
    )
    # A stable sort keeps identical trigrams from the same text adjacent.
    order = np.argsort(trigrams, kind="stable")
    starts = starts[order]
    repeats = np.flatnonzero(
        (np.diff(trigrams[order]) == 0) & (np.diff(words.owners[starts]) == 0)
    )
    is_repeated = np.zeros(len(ids), bool)
    is_repeated[
        np.concatenate([starts[repeats], starts[repeats + 1]])[:, None] + range(3)
    ] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))


@lru_cache(maxsize=1)
def _script_table() -> np.ndarray:
    """Build a lookup table from each code point to the index of its script in `SCRIPTS`."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), np.uint8)
    for script_id, pattern in enumerate(SCRIPTS.values()):
        for match in regex.finditer(f"{pattern}+", all_chars):
            table[match.start() : match.end()] = script_id
    return table
