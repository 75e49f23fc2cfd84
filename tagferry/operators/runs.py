"""Process many migration requests in one batch.

A hit's output does not depend on which run includes it, so each hit is planned once and the result
is fanned out to the runs by joining on `hit_seq`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode, row_number, when

from tagferry.functions import paths
from tagferry.functions.addresses import level_for_type
from tagferry.functions.text import count_character
from tagferry.model import DEFAULT_TYPES, EXECUTE_MODE, PLAN_ORDER, SourceTypes
from tagferry.operators.joins import lookup_join, salted_join
from tagferry.operators.windows import prepare_ordered_groups

RUN_ORDER = ("run_id", *PLAN_ORDER)
IS_EXECUTE_MODE = f"run_mode <=> '{EXECUTE_MODE}'"

# Keep this salting threshold low: every run that includes a hit gets a copy of all its statements.
RUNS_PER_PIECE = 500

_IS_ALLOWED_TYPE = """
    CASE
        WHEN supported_types IS NULL THEN contains(supported_text, entityType)
        ELSE array_contains(supported_types, entityType)
    END
"""


def match_hits_to_runs(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Join each request to the hits under its root path.

    A path is under a root exactly when the root equals its leading segments. Exploding each path
    into these prefixes replaces a cross join of paths and roots with an equi-join.
    """
    segments = hits.select(
        "*", posexplode(paths.split_path("qualifiedName")).alias("cut", "segment")
    )
    root = paths.leading_segments("qualifiedName", col("cut") + 1).alias("root")
    prefixes = segments.select(*hits.columns, root)
    return salted_join(
        prefixes, requests, "root", split_left_by="hit_seq", split_right_by="run_id"
    )


def extract_relative_paths(scoped_hits: DataFrame) -> DataFrame:
    """Return the root-relative path and its depth for each row from `match_hits_to_runs`."""
    relative_paths = scoped_hits.selectExpr(
        "run_id", "hit_seq", "substr(qualifiedName, length(root) + 1) AS remainder"
    )
    return relative_paths.withColumn("depth", count_character("remainder", "/"))


def route_for_runs(
    requests: DataFrame, hits: DataFrame, types: SourceTypes = DEFAULT_TYPES
) -> DataFrame:
    """Return each run's hits with a routing `outcome` based on that run's allowed types."""
    allowed_outcome = when(
        level_for_type("entityType", types).isNull(), "unsupported"
    ).otherwise("routed")
    outcome = (
        when(expr(_IS_ALLOWED_TYPE), allowed_outcome)
        .otherwise("dropped")
        .alias("outcome")
    )
    is_execute_mode = expr(IS_EXECUTE_MODE).alias("executes")
    scoped_hits = match_hits_to_runs(requests, hits)
    return scoped_hits.select(
        "run_id", is_execute_mode, "hit_seq", "entityType", outcome
    )


def get_routed_hit_seqs(run_hits: DataFrame) -> DataFrame:
    """Return the distinct `hit_seq` values routed by at least one run."""
    return run_hits.filter("outcome = 'routed'").select("hit_seq").distinct()


def fan_out_to_runs(run_hits: DataFrame, rows: DataFrame) -> DataFrame:
    """Replicate each hit's rows for every run that routes the hit, adding `run_id`."""
    routed = run_hits.filter("outcome = 'routed'").select("run_id", "hit_seq")
    joined = salted_join(
        routed, rows, "hit_seq", split_left_by="run_id", piece_rows=RUNS_PER_PIECE
    )
    return joined.select("run_id", *rows.columns)


def get_executed_writes(run_hits: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the writes of execute-mode runs, each with the latest `run_id` that applies it.

    Copies from earlier runs would always be overwritten, so they are not produced.
    """
    executed = run_hits.filter("executes AND outcome = 'routed'")
    return writes.join(
        executed.groupBy("hit_seq").agg(F.max("run_id").alias("run_id")), "hit_seq"
    )


def summarize_runs(
    requests: DataFrame, run_hits: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return one row per request with its hit and statement counts."""
    statement_counts = changes.groupBy("hit_seq").agg(count("*").alias("n_statements"))
    hits_with_counts = lookup_join(run_hits, statement_counts, ["hit_seq"])
    totals = hits_with_counts.groupBy("run_id").agg(
        expr("count(*) AS n_hits"),
        expr("count_if(outcome != 'dropped') AS n_allowed"),
        expr("count_if(outcome = 'unsupported') AS n_unsupported"),
        expr("sum(n_statements) FILTER (WHERE outcome = 'routed') AS n_statements"),
    )
    summaries = requests.selectExpr("run_id", f"{IS_EXECUTE_MODE} AS executes").join(
        totals, "run_id", "left"
    )
    return summaries.fillna(0).selectExpr(
        "*", "if(executes, n_statements, 0) AS n_executed"
    )


def validate_runs(
    requests: DataFrame, run_hits: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return each request's status: 'blocked' if any routed hit has a reject, otherwise 'passed'."""
    rejects_per_hit = rejects.groupBy("hit_seq").agg(
        count("*").alias("n_rejects"), F.min("reason").alias("reason")
    )
    invalid_hits = lookup_join(
        run_hits.filter("outcome = 'routed'"), rejects_per_hit, ["hit_seq"], "inner"
    )
    totals = invalid_hits.groupBy("run_id").agg(
        expr("sum(n_rejects) AS n_rejects"),
        expr("count(*) AS n_bad_hits"),
        expr("min(hit_seq) AS first_hit_seq"),
        expr("min_by(reason, hit_seq) AS first_reason"),
    )
    return requests.join(totals, "run_id", "left").selectExpr(
        "run_id",
        "if(n_rejects > 0, 'blocked', 'passed') AS status",
        "coalesce(n_rejects, 0) AS n_rejects",
        "coalesce(n_bad_hits, 0) AS n_bad_hits",
        "first_hit_seq",
        "first_reason",
    )


def count_released(run_statuses: DataFrame, run_statements: DataFrame) -> DataFrame:
    """Add `n_released`, the number of statements released for each run."""
    counts = run_statements.groupBy("run_id").agg(count("*").alias("n_released"))
    return run_statuses.join(counts, "run_id", "left").fillna(0, ["n_released"])


def filter_interrupted_runs(requests: DataFrame) -> DataFrame:
    """Return the execute-mode runs that did not complete."""
    return requests.filter(f"{IS_EXECUTE_MODE} AND statements_done IS NOT NULL")


def get_remaining_statements(
    requests: DataFrame, run_hits: DataFrame, statements: DataFrame
) -> DataFrame:
    """Number each run's statements from 1 and return those after its `statements_done`.

    The block of statements for one hit and phase (keyed by `passage`) is the same in every run.
    Offsets therefore come from a running total of block sizes, which avoids sorting or replicating
    statement text for blocks that a run has already completed.
    """
    block_sizes = statements.groupBy("hit_seq", "phase").agg(count("*").alias("size"))
    rows, run_groups = prepare_ordered_groups(
        fan_out_to_runs(run_hits, block_sizes), ["run_id"], ["phase", "hit_seq"]
    )
    end_offsets = run_groups.with_running_total(rows, "size", "last_no")
    progress = lookup_join(
        end_offsets, requests.select("run_id", "statements_done"), ["run_id"], "inner"
    )
    pending_blocks = progress.filter("last_no > statements_done").selectExpr(
        "run_id",
        "struct(hit_seq, phase) AS passage",
        "last_no - size AS offset",
        "statements_done",
    )

    block_window = Window.partitionBy("passage").orderBy(*PLAN_ORDER)
    numbered = statements.selectExpr(
        "*", "struct(hit_seq, phase) AS passage"
    ).withColumn("position", row_number().over(block_window))
    run_statements = salted_join(
        pending_blocks,
        numbered,
        "passage",
        split_left_by="run_id",
        piece_rows=RUNS_PER_PIECE,
    )
    return run_statements.filter("offset + position > statements_done").selectExpr(
        "run_id", "offset + position AS statement_no", "hit_seq", "statement"
    )
