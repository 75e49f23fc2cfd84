"""Staging and strict parsing of raw JSON."""

from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tagferry.sources.long_keys import sql_let, parse_with_long_keys
from tagferry.sources.schemas import TEXT, build_struct

# By default Spark treats JSON as malformed if it has a string of over 20 million characters, a very
# long number, or more than 1,000 levels of nesting.
UNLIMITED_SIZE_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

# Spark re-serializes an array or object to read it as a string. Serialization is limited to 1,000
# levels of nesting, and that limit is not configurable.
MAX_TEXT_DEPTH = 900

# Matches a JSON string, a bracket or brace, or the text between them.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^"\[\]{}]++'

# For reads that must fail rather than lose data.
LOSSLESS_OPTIONS = {**UNLIMITED_SIZE_OPTIONS, "mode": "FAILFAST"}

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_STRICT_OPTIONS = {
    **UNLIMITED_SIZE_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def stage_as_json(
    df: DataFrame, path: str, rows_per_file: int = 0, folders_by: str | None = None
) -> DataFrame:
    """Write a DataFrame as JSON Lines and read it back with the same schema.

    The files are an audit trail of what a load received. By default each task writes one file, or
    one per value of the partition column `folders_by`.
    """
    writer = df.write.options(maxRecordsPerFile=rows_per_file, **_TIMESTAMP_OPTIONS)
    writer.save(path, "json", partitionBy=folders_by)
    reader = df.sparkSession.read.options(**LOSSLESS_OPTIONS, **_TIMESTAMP_OPTIONS)
    return reader.schema(df.schema).json(path)


def load_documents(
    reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Load JSON Lines files with a batch or streaming reader, allowing keys of any length.

    Only lines that Spark's reader marks as corrupt are reparsed. If a line is still malformed, the
    job fails with the file path and the start of the line.
    """
    permissive_reader = reader.options(
        **UNLIMITED_SIZE_OPTIONS,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="_refused",
    )
    df = permissive_reader.load(path, "json", build_struct(schema, _refused=TEXT))
    error_message = (
        "concat('Malformed line in ', _metadata.file_path, ': ', left(_refused, 200))"
    )

    def build_reparse_expr(field: StructField) -> str:
        field_schema = StructType([field])
        name = field.name
        document = parse_with_long_keys(
            "_refused",
            field_schema,
            partial(_parse_single_object, schema=field_schema),
            _unquote,
        )
        # Partition columns come from the directory names and are not in the line.
        value = f"coalesce(coalesce({document}, raise_error({error_message})).{name}, {name})"
        return f"if(_refused IS NULL, {name}, {value}) AS {name}"

    return df.selectExpr(*map(build_reparse_expr, schema))


def parse_bodies(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line's `body` into a `document` column, which is null for corrupt lines.

    A valid line is exactly one well-formed JSON object, with any nesting depth and with keys and
    values of any length.
    """
    document = parse_with_long_keys(
        "body", schema, partial(_parse_single_object, schema=schema), _unquote
    )
    # Use a generator to parse each line once; a projection would be re-evaluated in every
    # downstream filter.
    return lines.selectExpr("*", f"inline(array(struct({document} AS document)))")


def parse_untyped_bodies(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the `document` of each valid line, using a schema that reads any value as a string.

    `line_id` must be unique. In the rare line with a value nested too deeply to be read as a
    string, arrays and objects at `MAX_TEXT_DEPTH` are read as empty.
    """
    long_lines = lines.filter(octet_length("body") > 2 * MAX_TEXT_DEPTH)
    failed_lines = (
        parse_bodies(long_lines, schema).filter("document IS NULL").drop("document")
    )
    deeply_nested_lines = parse_bodies(failed_lines, build_struct(_unread=TEXT)).filter(
        "document IS NOT NULL"
    )
    candidate_lines = lines.select("line_id", "body").union(
        _truncate_nesting(deeply_nested_lines, MAX_TEXT_DEPTH)
    )
    return (
        parse_bodies(candidate_lines, schema)
        .filter("document IS NOT NULL")
        .select("document")
    )


def _parse_single_object(text: str, schema: StructType) -> str:
    """Build a SQL expression that parses exactly one JSON object and rejects trailing content.

    Spark stops after the first value and would accept an object with trailing content, e.g. from
    interleaved writes. To detect this, the text is wrapped in an array that ends with a sentinel,
    which is parsed as the second element only if nothing else follows the object.
    """
    sentinel = f"string(xxhash64({text}))"
    wrapped_json = (
        f"""concat('{{"items":[', {text}, ',{{"_seal":"', {sentinel}, '"}}]}}')"""
    )
    envelope_schema = build_struct(
        items=ArrayType(build_struct(schema, _seal=TEXT)), unreadable=TEXT
    )
    is_valid = f"parsed.unreadable IS NULL AND get(parsed.items, 1)._seal = {sentinel}"
    fields = ", ".join(
        f"'{name}', get(parsed.items, 0).{name}" for name in schema.names
    )
    document = f"if({is_valid} AND get(parsed.items, 0) IS NOT NULL, named_struct({fields}), NULL)"
    return sql_let(
        "parsed", _from_json(wrapped_json, envelope_schema, _STRICT_OPTIONS), document
    )


def _unquote(string: str) -> str:
    json_array = f"concat('[', {string}, ']')"
    return f"get({_from_json(json_array, ArrayType(TEXT), UNLIMITED_SIZE_OPTIONS)}, 0)"


def _from_json(text: str, data_type: DataType, options: dict[str, str]) -> str:
    option_args = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({text}, '{data_type.simpleString()}', map({option_args}))"


def _truncate_nesting(lines: DataFrame, max_depth: int) -> DataFrame:
    """Remove content nested deeper than `max_depth` levels from each well-formed JSON `body`."""
    token_array = regexp_extract_all("body", lit(_TOKEN_PATTERN), 0)
    tokens = lines.select("line_id", posexplode(token_array).alias("place", "token"))
    is_opening, is_closing = (
        col("token").isin(*brackets).cast("int") for brackets in ("[{", "]}")
    )
    running_depth = F.sum(is_opening - is_closing).over(
        Window.partitionBy("line_id").orderBy("place")
    )
    shallow_tokens = tokens.withColumn("depth", running_depth - is_opening).filter(
        col("depth") <= max_depth
    )
    body = expr("listagg(token) WITHIN GROUP (ORDER BY place) AS body")
    return shallow_tokens.groupBy("line_id").agg(body)
