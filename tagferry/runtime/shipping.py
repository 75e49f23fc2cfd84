"""Distribute this package to executors so that their Python workers can import it."""

import io
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tagferry.runtime.files import write_bytes
from tagferry.runtime.scratch import new_scratch_path

_PACKAGE = "tagferry"
_DISTRIBUTED_APP_IDS: set[str] = set()
_LOCK = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Distribute the package's sources to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _LOCK:
        if sc.applicationId in _DISTRIBUTED_APP_IDS:
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for archive_path, content in _iter_source_files(files(_PACKAGE), _PACKAGE):
                archive.writestr(archive_path, content)
        zip_path = f"{new_scratch_path(spark, 'library')}/{_PACKAGE}-sources.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _DISTRIBUTED_APP_IDS.add(sc.applicationId)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
