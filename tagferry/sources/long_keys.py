"""Parse JSON with keys that exceed the non-configurable length limit of Spark's parser.

If parsing fails, it is retried with each long key replaced by its hash, and the original keys are
then restored. Documents that parse on the first attempt are not reprocessed. Expressions are passed
as SQL strings because building one this large with the Column API takes longer than a small load.
"""

from collections.abc import Callable

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tagferry.sources.schemas import TEXT

# The parser allows 50,000 UTF-16 code units, and a character takes up to two.
SAFE_KEY_LENGTH = 25_000

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_LONG_STRING = rf'"(?:[^"\\]|\\.){{{SAFE_KEY_LENGTH}}}+{_REST_OF_STRING}'
_LONG_KEY = rf"{_LONG_STRING}(?=\s*+:)"

# Matches a long key, the text up to the next long key, or an unterminated string.
_SEGMENT = rf'(?s){_LONG_KEY}|(?:[^"]++|(?!{_LONG_KEY})"{_REST_OF_STRING})++|.++'

JsonParser = Callable[[str], str]


def sql_let(name: str, value: str, body: str) -> str:
    """Build a SQL let expression that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_with_long_keys(
    text: str, schema: StructType, parse: JsonParser, unquote: JsonParser
) -> str:
    """Build a SQL expression that applies `parse` to `text`, allowing keys of any length.

    Args:
        parse: builds SQL that parses JSON with the schema, returning null on failure.
        unquote: builds SQL that decodes one JSON string, returning null if it is malformed.
    """
    key = rf"if(spelling RLIKE r'(?s)\A{_LONG_STRING}\z', {unquote('spelling')}, NULL)"
    segment = "named_struct('spelling', spelling, 'key', key, 'digest', sha2(key, 256))"
    raw_segments = f"regexp_extract_all({text}, r'{_SEGMENT}', 0)"
    segments = f"transform({raw_segments}, spelling -> {sql_let('key', key, segment)})"

    hashed_segments = (
        """transform(pieces, p -> coalesce('"' || p.digest || '"', p.spelling))"""
    )
    hashed_document = sql_let(
        "shortened", f"array_join({hashed_segments}, '')", parse("shortened")
    )
    restored_document = sql_let(
        "digested", hashed_document, _restore_long_keys("digested", schema)
    )
    long_keys = "filter(pieces, p -> p.key IS NOT NULL)"
    fallback = sql_let(
        "long_keys", long_keys, f"if(size(long_keys) > 0, {restored_document}, NULL)"
    )

    is_long = f"octet_length({text}) > {SAFE_KEY_LENGTH}"
    return f"coalesce({parse(text)}, if({is_long}, {sql_let('pieces', segments, fallback)}, NULL))"


def _restore_long_keys(value: str, data_type: DataType) -> str:
    """Build SQL that restores `long_keys` in every map within `value`. Structs drop unknown keys."""
    if not _has_map(data_type):
        return value
    if isinstance(data_type, MapType):
        return _restore_map(value, data_type.valueType)
    if isinstance(data_type, ArrayType):
        return f"transform({value}, item -> {_restore_long_keys('item', data_type.elementType)})"
    fields = (
        f"'{f.name}', {_restore_long_keys(f'{value}.{f.name}', f.dataType)}"
        for f in data_type
    )
    return f"if({value} IS NULL, NULL, named_struct({', '.join(fields)}))"


def _restore_map(map_expr: str, value_type: DataType) -> str:
    """Build SQL that restores a map's long keys, keeping the first value for duplicate keys."""
    key = (
        "coalesce(get(filter(long_keys, k -> k.digest = entry.key), 0).key, entry.key)"
    )
    if value_type == TEXT:
        # A nested object read as a string may also contain long keys.
        restored_text = """replace(text, '"' || k.digest || '"', k.spelling)"""
        value = f"aggregate(long_keys, entry.value, (text, k) -> {restored_text})"
    else:
        value = _restore_long_keys("entry.value", value_type)
    pairs = f"transform(map_entries({map_expr}), entry -> struct({key} AS key, {value} AS value))"
    deduplicated_pairs = "filter(pairs, (pair, place) -> array_position(pairs.key, pair.key) = place + 1)"
    return f"map_from_entries({sql_let('pairs', pairs, deduplicated_pairs)})"


def _has_map(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_has_map(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _has_map(data_type.elementType)
    return isinstance(data_type, MapType)
