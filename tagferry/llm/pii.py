"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a Luhn or mod-97 check confirms
them, and context words raise or lower their scores. Each text is scanned in full, independently and
in linear time, so no shuffle is required.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tagferry.functions.names import unique_column_name
from tagferry.llm import validators
from tagferry.llm.batches import annotate
from tagferry.llm.words import to_python_list

MIN_SCORE = 0.5
CONTEXT_WEIGHT = 0.3
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 16

# Context words that suggest a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit digest hash invoice isbn order serial sha sku tracking version".split()
)

_WORD = regex.compile(r"(?<!\p{L})\p{L}+")


class Span(NamedTuple):
    """A text span with offsets in code points. `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: regex for leftmost, non-overlapping candidates. Rejected matches are not retried.
        trigger: a cheap RE2 prefilter that must match every text containing a candidate; other
            texts are skipped.
        confirm: validates the matched text.
        score: base score of a validated match, before context adjustment.
        supporting_words: space-separated, lowercase context words that raise the score.
    """

    kind: str
    pattern: str
    trigger: str
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str

    def find(self, text: str) -> Iterator[Span]:
        """Yield the validated matches in a text with their context-adjusted scores."""
        supporting = frozenset(self.supporting_words.split())
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                context = _context_words(text, *match.span())
                context_signal = bool(context & supporting) - bool(
                    context & NEGATIVE_CONTEXT_WORDS
                )
                score = min(max(self.score + CONTEXT_WEIGHT * context_signal, 0.0), 1.0)
                yield Span(self.kind, *match.span(), round(score, 2))


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = (
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)
_IP_ADDRESS_WORDS = "address adresse client dirección host ip server"

# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}

# Matching a country's exact length avoids consuming a number that follows the IBAN. Other
# countries fall back to any typical length.
_IBAN_FORMS = [
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
] + ["[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?<![ ][A-Z]{2,4})"]

# These recognizers meet the default score threshold in any context. The lookbehinds do not affect
# the matches; they avoid retrying at every character of a long run of letters or digits.
CORE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        trigger="@",
        confirm=bool,
        score=0.9,
        supporting_words="contact correo courriel email kontakt mail",
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        confirm=validators.is_ipv4,
        score=0.8,
        supporting_words=_IP_ADDRESS_WORDS,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9]++)++",
        trigger=r"([0-9][ -]?){16}",
        confirm=validators.is_card,
        score=0.85,
        supporting_words=_CARD_WORDS,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        confirm=validators.is_phone,
        score=0.8,
        supporting_words=_PHONE_WORDS,
    ),
)

# Recognizers with a base score below the default threshold require a supporting context word.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        kind="iban",
        pattern=rf"\b(?=[A-Z][A-Z][0-9])(?:{'|'.join(_IBAN_FORMS)})\b",
        trigger="[A-Z]{2}[0-9]{2}",
        confirm=validators.is_iban,
        score=0.9,
        supporting_words="account bank compte cuenta iban konto",
    ),
    Recognizer(
        kind="french_nir",
        pattern=r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        trigger="([0-9] ?){15}",
        confirm=validators.is_french_nir,
        score=0.6,
        supporting_words="insee nir sociale sécu sécurité",
    ),
    # Card numbers with fewer than 16 digits, or adjacent to another number.
    Recognizer(
        kind="other_card",
        pattern=r"\b[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})\b",
        trigger=r"([0-9][ -]?){13}",
        confirm=partial(validators.is_card, min_digits=13),
        score=0.5,
        supporting_words=_CARD_WORDS,
    ),
    Recognizer(
        kind="spanish_dni",
        pattern=r"\b[0-9]{8}-?[A-Z]\b",
        trigger="[0-9]{8}-?[A-Z]",
        confirm=validators.is_spanish_dni,
        score=0.5,
        supporting_words="dni documento identidad nif",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger="[0-9]-[0-9]{2}-[0-9]",
        confirm=validators.is_ssn,
        score=0.5,
        supporting_words="security social ssn",
    ),
    Recognizer(
        kind="national_phone",
        pattern=r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,5}\b",
        trigger="[0-9]{3}[ .-]?[0-9]{3}",
        confirm=validators.is_phone,
        score=0.3,
        supporting_words=_PHONE_WORDS,
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        trigger=":[0-9A-Fa-f]{0,4}:",
        confirm=validators.is_ipv6,
        score=0.6,
        supporting_words=_IP_ADDRESS_WORDS,
    ),
    Recognizer(
        kind="secret",
        pattern=r"""(?<=[=:] {0,2}["']?|[Bb]earer )[A-Za-z0-9][A-Za-z0-9_+/-]{15,}+={0,2}""",
        trigger=r"""([=:]|earer) *["']?[A-Za-z0-9_+/-]{16}""",
        confirm=validators.looks_random,
        score=0.3,
        supporting_words="apikey auth authorization bearer key passwd password secret token",
    ),
)

RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `pii` column with the spans detected in `text`, ordered by recognizer, then start.

    Spans may overlap. Core spans are always reported, while other kinds are dropped if fully
    covered by earlier spans. Null and empty texts have no spans. All rows are preserved, including
    duplicates, empty input produces empty output, and an existing `pii` column is overwritten.
    """

    def detect_batch(texts: pa.Array) -> dict:
        return {"pii": _spans_by_text(texts, recognizers, min_score)}

    schema = (
        "pii array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    )
    return annotate(documents, "text", detect_batch, schema)


def redact_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans that `find_pii` detects in `text` with placeholders such as `<EMAIL>`.

    Overlapping spans are merged and use the placeholder of the earliest span, or the longest on a
    tie. All rows and other columns are preserved, and texts without spans, including nulls, are
    unchanged. Empty input produces empty output.
    """
    temp_col = unique_column_name(documents, "redacted")

    def redact_batch(texts: pa.Array) -> dict:
        text_spans = zip(
            texts, _spans_by_text(texts, recognizers, min_score), strict=True
        )
        return {
            temp_col: [
                _redact(text.as_py(), spans) if spans else None
                for text, spans in text_spans
            ]
        }

    annotated = annotate(documents, "text", redact_batch, f"{temp_col} string")
    return annotated.withColumn("text", coalesce(temp_col, "text")).drop(temp_col)


def _spans_by_text(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    core_kinds = {recognizer.kind for recognizer in CORE_RECOGNIZERS}
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.trigger)
        )
        for row_idx, text in zip(
            candidate_rows.to_pylist(),
            to_python_list(texts.take(candidate_rows)),
            strict=True,
        ):
            matches = [
                span for span in recognizer.find(text) if span.score >= min_score
            ]
            if matches and recognizer.kind not in core_kinds:
                matches = _drop_covered_spans(matches, spans[row_idx], len(text))
            spans[row_idx] += matches
    return spans


def _drop_covered_spans(
    spans: list[Span], existing_spans: list[Span], n_chars: int
) -> list[Span]:
    covered = bytearray(n_chars)
    for span in existing_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return [span for span in spans if not all(covered[span.start : span.end])]


def _context_words(text: str, start: int, end: int) -> set[str]:
    words_before = _WORD.findall(text, max(start - CONTEXT_BEFORE, 0), start)
    return {
        word.lower()
        for word in words_before + _WORD.findall(text, end, end + CONTEXT_AFTER)
    }


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
