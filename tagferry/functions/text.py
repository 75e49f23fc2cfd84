"""Column expressions for cleaning and normalizing descriptions and names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    substring_index,
    translate,
    when,
)

# Regex for an HTML tag, and Unicode character classes for word and whitespace characters.
HTML_TAG = r"<[^>]+>"
WORD_CHARACTERS = r"\p{L}\p{N}_"
SPACE_CHARACTERS = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"


def strip_html(text: Column | str) -> Column:
    """Remove HTML tags in a single pass, without trimming or decoding. Return '' for null.

    The suffix after the last ">" cannot contain a tag, so the regex skips it. Otherwise every "<"
    in the suffix would trigger a scan to the end of the string, which takes quadratic time.
    """
    suffix = substring_index(text, ">", -1)
    prefix = left(text, length(text) - length(suffix))
    stripped = concat(regexp_replace(prefix, HTML_TAG, ""), suffix)
    return coalesce(when(contains(text, lit("<")), stripped), text, lit(""))


def normalize_tag_name(text: Column | str) -> Column:
    """Keep only word characters and whitespace, then replace each whitespace run with '_'."""
    cleaned = regexp_replace(text, f"[^{WORD_CHARACTERS}{SPACE_CHARACTERS}]+", "")
    return regexp_replace(cleaned, f"[{SPACE_CHARACTERS}]+", "_")


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    whitespace = f"[{SPACE_CHARACTERS}]"
    return regexp_replace(
        text, rf"\A{whitespace}+|(?<!{whitespace}){whitespace}+\z", ""
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, matching the target's case folding of identifiers."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split text or an identifier into alphabetic tokens, so `HomePhone2` matches `home_phone`."""
    spaced = regexp_replace(text, r"(?<=\p{Ll})(?=\p{Lu})", " ")
    return regexp_extract_all(ascii_lower(spaced), lit(r"\p{L}+"), 0)


def count_character(text: Column | str, character: str) -> Column:
    """Count the occurrences of a single character in the text."""
    return length(text) - length(replace(text, lit(character)))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))
