"""Predict column classes from the classifications assigned by data stewards.

The model is a table of class counts for increasingly specific *contexts* of a column: all columns,
same type, same last one or two name words, same name words, and same exact name. Each context
updates the previous estimate in proportion to its evidence (hierarchical smoothing). A frequent
name is therefore predicted from its own counts, while `BillingEmail2` backs off to `email`.

Each description word is also a context. Only the word with the highest information gain is used.
It is weighted by that gain and applied just before the final, exact-name context. For example,
"passport" can determine the class of `field7`, while "the" has no effect. All estimates are
computed from integer counts in a fixed order, so results are deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    desc,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    map_entries,
    map_zip_with,
    reverse,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tagferry.functions.classifications import distinct_types
from tagferry.functions.text import words
from tagferry.operators.grouping import aggregate_by
from tagferry.operators.joins import lookup_join
from tagferry.runtime.scratch import materialize

NO_CLASS = "none"

# The model's input features. Columns with the same profile get the same prediction.
PROFILE_COLUMNS = ("column_name", "data_type", "length", "description_hash")

# Tables whose guid starts with one of these are held out for testing, with all their columns.
TEST_FOLD_PREFIXES = ("0", "1", "2")

# Pseudo-count: the prior from broader contexts is worth this many examples in the next context.
PRIOR_WEIGHT = 2.0

# A description word is worth this many examples per nat of information gain.
GAIN_WEIGHT = 4.0
_DESCRIPTION_DEPTH = 5

# Maximum number of class counts to broadcast. The most frequent contexts are selected first.
MAX_BROADCAST_COUNTS = 1_000_000


def get_labelled_columns(objects: DataFrame) -> DataFrame:
    """Return source columns with their `fold` and `actual` class (their first classification)."""
    is_test = substring("guid", 1, 1).isin(*TEST_FOLD_PREFIXES)
    columns = objects.filter("level = 'column'").withColumn(
        "description_words", sort_array(array_distinct(words("description")))
    )
    return columns.withColumn("description_hash", xxhash64("description_words")).select(
        "guid",
        "col_pos",
        *PROFILE_COLUMNS,
        "description_words",
        when(is_test, "test").otherwise("train").alias("fold"),
        coalesce(get(distinct_types("classifications"), 0), lit(NO_CLASS)).alias(
            "actual"
        ),
    )


def train(columns: DataFrame) -> DataFrame:
    """Compute each context's `total` examples, per-class `counts` and information `gain`.

    The gain is the KL divergence of the context's class distribution from the class priors, shrunk
    towards zero for contexts with few examples.
    """
    examples = columns.filter("fold = 'train'")
    class_counts = (
        _with_contexts(examples)
        .groupBy("context", "actual")
        .agg(F.count("*").alias("n"))
    )
    priors = examples.groupBy("actual").agg(
        (F.count("*") / examples.count()).alias("prior")
    )
    contexts = (
        lookup_join(class_counts, priors, ["actual"])
        .groupBy("context")
        .agg(
            F.sum("n").alias("total"),
            sort_array(collect_list(struct("actual", "n", "prior"))).alias("classes"),
        )
    )
    divergence = (
        "aggregate(classes, 0D, (sum, c) -> sum + c.n * ln(c.n / total / c.prior))"
    )
    return contexts.selectExpr(
        "context",
        "total",
        "map_from_arrays(classes.actual, classes.n) AS counts",
        f"greatest({divergence}, 0) / (total + {PRIOR_WEIGHT}) AS gain",
    )


def predict(columns: DataFrame, model: DataFrame) -> DataFrame:
    """Return each column's `predicted` class and `confidence`, scoring each distinct profile once.

    Common contexts have counts for nearly every class and match many profiles. They are broadcast
    joined just before scoring, so only the counts of rare contexts are shuffled.
    """
    common_contexts = _get_common_contexts(model)
    top_words = _select_informative_words(columns, model, common_contexts).hint("merge")
    profiles = lookup_join(
        columns.select(*PROFILE_COLUMNS).distinct(), top_words, ["description_hash"]
    )
    profiles = materialize(profiles, "profiles")
    contexts = {**_name_contexts(), _DESCRIPTION_DEPTH: col("telling_word")}
    stats = struct("total", "counts", "gain")

    context_array = array(
        *(_context_struct(depth, context) for depth, context in contexts.items())
    )
    exploded = _with_name_words(profiles).select(
        *profiles.columns, inline(context_array)
    )
    rare_evidence = _join_rare_contexts(
        exploded.filter("context IS NOT NULL"), model, common_contexts
    ).select(*profiles.columns, _evidence(col("depth"), stats).alias("evidence"))
    # A profile has one context per depth, so the collected lists stay small.
    enriched = aggregate_by(
        profiles.unionByName(rare_evidence, allowMissingColumns=True),
        profiles.columns,
        collect_list("evidence").alias("rare"),
    )
    enriched = _with_name_words(enriched)
    common_stats = common_contexts.select("context", stats)
    for depth, context in contexts.items():
        lookup = common_stats.toDF(f"context_{depth}", f"record_{depth}")
        enriched = enriched.join(
            broadcast(lookup), context == col(f"context_{depth}"), "left"
        )
    common_evidence = array(
        *(_evidence(lit(depth), col(f"record_{depth}")) for depth in contexts)
    )
    evidence = enriched.withColumn(
        "contexts", concat("rare", array_compact(common_evidence))
    )
    scored = evidence.select(
        *PROFILE_COLUMNS, _most_likely_class("contexts").alias("best")
    ).hint("merge")
    return lookup_join(columns, scored, PROFILE_COLUMNS).selectExpr(
        *("guid", "col_pos", "column_name", "fold", "actual"),
        f"coalesce(best.class, '{NO_CLASS}') AS predicted",
        "least(coalesce(best.share, 0D), 1D) AS confidence",
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and for a majority-class baseline per column name."""
    class_counts = (
        predictions.filter("fold = 'train'").groupBy("column_name", "actual").count()
    )
    baseline = class_counts.groupBy("column_name").agg(
        expr("min_by(actual, struct(-count, actual)) AS usual")
    )
    return lookup_join(
        predictions.filter("fold = 'test'"), baseline, ["column_name"]
    ).selectExpr(
        "count(*) AS n_test_columns",
        "avg(int(predicted = actual)) AS accuracy",
        f"avg(int(coalesce(usual, '{NO_CLASS}') = actual)) AS baseline_accuracy",
    )


def suggestions(predictions: DataFrame) -> DataFrame:
    """Return the unclassified columns for which the model predicts a class."""
    return predictions.filter(f"actual = '{NO_CLASS}' AND predicted != '{NO_CLASS}'")


def _get_common_contexts(model: DataFrame) -> DataFrame:
    """Return the most frequent contexts within the broadcast limit, with their `rank` by gain."""
    (n_classes,) = model.agg(F.max(size("counts"))).first()
    n_contexts = MAX_BROADCAST_COUNTS // (n_classes or 1)
    common_contexts = model.orderBy(desc("total"), "context").limit(n_contexts)
    rank = row_number().over(Window.orderBy("gain", "context"))
    return materialize(common_contexts.withColumn("rank", rank), "contexts")


def _join_rare_contexts(
    rows: DataFrame, model: DataFrame, common_contexts: DataFrame
) -> DataFrame:
    """Inner join rows to the model on `context`, excluding the common contexts."""
    rare_rows = rows.join(
        broadcast(common_contexts.select("context")), "context", "left_anti"
    )
    return lookup_join(rare_rows, model.hint("merge"), ["context"], "inner")


def _select_informative_words(
    columns: DataFrame, model: DataFrame, common_contexts: DataFrame
) -> DataFrame:
    """Return the highest-gain word context for each description that has a word in the model."""
    word_contexts = columns.select(
        "description_hash", explode("description_words").alias("word")
    ).select("description_hash", _context(_DESCRIPTION_DEPTH, "word").alias("context"))
    ranks = broadcast(common_contexts.select("context", "gain", "rank"))
    # Aggregate on the numeric rank: max over a struct would make Spark sort all the words.
    by_description = word_contexts.join(ranks, "context").groupBy("description_hash")
    top_common = by_description.agg(F.max("rank").alias("rank")).join(ranks, "rank")
    candidates = top_common.unionByName(
        _join_rare_contexts(word_contexts, model, common_contexts),
        allowMissingColumns=True,
    )
    best_context = F.max(struct("gain", "context"))["context"]
    return candidates.groupBy("description_hash").agg(
        best_context.alias("telling_word")
    )


def _evidence(depth: Column, stats: Column) -> Column:
    """Build a weighted evidence struct from a context's statistics, or null if it has none."""
    total = stats["total"].alias("total")
    counts = stats["counts"].alias("counts")
    word_weight = least(GAIN_WEIGHT * stats["gain"] / stats["total"], lit(1.0))
    weight = (
        when(depth == _DESCRIPTION_DEPTH, word_weight).otherwise(1.0).alias("weight")
    )
    return when(stats.isNotNull(), struct(depth.alias("depth"), total, counts, weight))


def _with_contexts(profiles: DataFrame) -> DataFrame:
    """Explode each profile into one row per `context` hash, where `depth` 0 is the broadest."""

    def build_word_context(word: Column) -> Column:
        return _context_struct(_DESCRIPTION_DEPTH, _context(_DESCRIPTION_DEPTH, word))

    contexts = concat(
        array(
            *(
                _context_struct(depth, context)
                for depth, context in _name_contexts().items()
            )
        ),
        transform("description_words", build_word_context),
    )
    tokenized = _with_name_words(profiles)
    return tokenized.select(*profiles.columns, inline(contexts)).drop(
        "description_words"
    )


def _with_name_words(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("words", reverse(words("column_name")))


def _name_contexts() -> dict[int, Column]:
    """Return the non-description contexts by depth. Requires `words` from `_with_name_words`."""
    reversed_words = col("words")
    features = {
        0: (),
        1: ("data_type", "length"),
        2: (F.slice(reversed_words, 1, 1),),
        3: (F.slice(reversed_words, 1, 2),),
        4: (reversed_words,),
        6: ("column_name",),
    }
    return {depth: _context(depth, *features[depth]) for depth in features}


def _context(depth: int, *features: Column | str) -> Column:
    return xxhash64(lit(depth), *features)


def _context_struct(depth: int, context: Column) -> Column:
    return struct(lit(depth).alias("depth"), context.alias("context"))


def _most_likely_class(contexts_column: str) -> Column:
    """Return the top `class` and its probability (`share`), applying contexts broadest first."""

    def update_priors(priors: Column, context: Column) -> Column:
        def compute_posterior(_: Column, prior: Column, count: Column) -> Column:
            weighted_count = context["weight"] * coalesce(count, lit(0))
            smoothed_count = weighted_count + PRIOR_WEIGHT * coalesce(prior, lit(0.0))
            return smoothed_count / (
                context["weight"] * context["total"] + PRIOR_WEIGHT
            )

        return map_zip_with(priors, context["counts"], compute_posterior)

    def to_candidate(entry: Column) -> Column:
        return struct(entry["value"].alias("share"), entry["key"].alias("class"))

    sorted_contexts = array_sort(contexts_column, lambda a, b: a["depth"] - b["depth"])
    posteriors = aggregate(
        sorted_contexts, create_map().cast("map<string, double>"), update_priors
    )
    return array_max(transform(map_entries(posteriors), to_candidate))
