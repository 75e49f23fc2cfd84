"""Registry of all jobs, keyed by name."""

from tagferry.plans import (
    audits,
    definitions,
    discovery,
    governance,
    history,
    ingest,
    inventory,
    migration,
    requests,
    statements,
    sync,
    texts,
)
from tagferry.registry import discover_jobs
from tagferry.streaming import crawl
from tagferry.streaming import migration as continuous_migration

JOBS = discover_jobs(
    migration,
    requests,
    statements,
    sync,
    definitions,
    ingest,
    inventory,
    texts,
    audits,
    governance,
    history,
    discovery,
    continuous_migration,
    crawl,
)
