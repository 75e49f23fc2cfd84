"""Migrate tags and comments between data catalogs with Spark."""

from tagferry.jobs import JOBS
from tagferry.model import EXECUTE_MODE, SourceTypes
from tagferry.plans.migration import Migration, RejectedInput, migrate
from tagferry.runtime.session import create_session
from tagferry.sources.inputs import Inputs
from tagferry.sources.outputs import latest_version

__all__ = [
    "EXECUTE_MODE",
    "JOBS",
    "Inputs",
    "Migration",
    "RejectedInput",
    "SourceTypes",
    "create_session",
    "latest_version",
    "migrate",
]
