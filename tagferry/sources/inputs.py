"""Input table locations, formats and readers."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from os import PathLike

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tagferry.model import DEFAULT_TYPES, SourceTypes
from tagferry.runtime.files import exists
from tagferry.sources.json_files import LOSSLESS_OPTIONS, load_documents
from tagferry.sources.outputs import OutputVersion, iter_finished_versions
from tagferry.sources.schemas import DOCUMENT_TABLES, TABLE_SCHEMAS


@dataclass(frozen=True)
class Inputs:
    """The input tables of a job.

    Attributes:
        folder: base directory containing each table as a file or directory `<table>.<format>`.
        file_format: any Spark format that supports nested data, such as parquet, json or orc.
        paths: path overrides, keyed by table name.
        formats: format overrides, keyed by table name.
        frames: DataFrames to use instead of files, keyed by table name. Not supported for streaming.
        types: the type names used by the source catalog.
    """

    folder: str | None = None
    file_format: str = "parquet"
    paths: Mapping[str, str] = field(default_factory=dict)
    formats: Mapping[str, str] = field(default_factory=dict)
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    types: SourceTypes = DEFAULT_TYPES

    def __post_init__(self) -> None:
        if unknown_tables := sorted(
            {*self.paths, *self.formats, *self.frames} - TABLE_SCHEMAS.keys()
        ):
            raise ValueError(
                f"Unknown tables {unknown_tables}; choose from {', '.join(TABLE_SCHEMAS)}."
            )

    @classmethod
    def of(cls, source: "Source") -> "Inputs":
        """Coerce a source to `Inputs`, treating a path as a directory of Parquet tables."""
        return source if isinstance(source, cls) else cls(str(source))

    def updated_by(self, version: OutputVersion) -> "Inputs":
        """Return a copy in which the tables written by an earlier run override these inputs.

        Use this to chain runs: an executed migration provides `target_tags` and
        `target_comments`, and a load provides `search_hits` or `entity_dumps`.
        """
        written_tables = [name for name in version.names() if name in TABLE_SCHEMAS]
        return replace(
            self,
            paths={
                **self.paths,
                **{name: version.path(name) for name in written_tables},
            },
            formats={**self.formats, **dict.fromkeys(written_tables, "parquet")},
            frames={
                name: df
                for name, df in self.frames.items()
                if name not in written_tables
            },
        )

    def after(self, spark: SparkSession, output_dir: str) -> "Inputs":
        """Apply `updated_by` for each finished run in `output_dir`, oldest first."""
        oldest_first = reversed(list(iter_finished_versions(spark, output_dir)))
        return reduce(Inputs.updated_by, oldest_first, self)

    def format_of(self, table: str) -> str:
        """Return the file format of a table."""
        return self.formats.get(table, self.file_format)

    def path(self, table: str) -> str:
        """Return the path of a table."""
        if table in self.frames or not (self.folder or table in self.paths):
            raise ValueError(f"This job reads {table} from files, but none are given.")
        return self.paths.get(table) or f"{self.folder}/{table}.{self.format_of(table)}"

    def has(self, spark: SparkSession, table: str) -> bool:
        """Return whether an optional table is explicitly configured or exists in `folder`."""
        if table in self.frames or table in self.paths:
            return True
        return bool(self.folder) and exists(spark, self.path(table))

    def read(
        self, spark: SparkSession, table: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table with its predefined schema, or with a pruned schema if given.

        A malformed row fails the job. Use `export_lines` for raw exports that may contain such rows.
        """
        if table in self.frames:
            return self.frames[table].to(schema or TABLE_SCHEMAS[table])
        return self.load(spark.read, table, schema or TABLE_SCHEMAS[table])

    def load(
        self, reader: DataFrameReader | DataStreamReader, table: str, schema: StructType
    ) -> DataFrame:
        """Load a table's files with a batch or streaming reader, which may be preconfigured."""
        path = self.path(table)
        file_format = self.format_of(table)
        if file_format == "json" and table in DOCUMENT_TABLES:
            return load_documents(reader, path, schema)
        return reader.options(**LOSSLESS_OPTIONS).load(path, file_format, schema)


Source = Inputs | str | PathLike
