"""Cluster tables into subject areas based on the words in their names and descriptions."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from tagferry.functions.classifications import is_classified
from tagferry.functions.collections import count_where
from tagferry.functions.text import strip_html, words
from tagferry.model import TABLE_NAME_COLUMNS
from tagferry.operators.joins import lookup_join

# Sentinel subject for tables with an empty vocabulary.
NO_SUBJECT = -1

# No words are filtered out. Hashing them into this many features keeps the model size fixed.
N_FEATURES = 1 << 16
MAX_ITERATIONS = 10
WORDS_PER_LABEL = 3


def build_table_vocabularies(tables: DataFrame) -> DataFrame:
    """Return each table's distinct `words` and the column counts that measure its sensitivity."""
    text = concat_ws(
        " ",
        "table_name",
        "columns.column_name",
        strip_html("raw_description"),
        transform("columns.raw_description", strip_html),
    )
    return tables.select(
        "guid",
        *TABLE_NAME_COLUMNS,
        array_distinct(words(text)).alias("words"),
        size("columns").alias("n_columns"),
        count_where("columns.classifications", is_classified).alias("n_classified"),
    )


def assign_subjects(
    vocabularies: DataFrame,
    n_subjects: int,
    max_iter: int = MAX_ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Assign each table a `subject` using k-means on L2-normalized TF-IDF vectors."""
    with_words = vocabularies.filter("size(words) > 0")
    without_words = vocabularies.filter("size(words) = 0").withColumn(
        "subject", lit(NO_SUBJECT)
    )
    if with_words.isEmpty():
        return without_words
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=N_FEATURES),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        # The block solver fails if there are fewer distinct tables than subjects.
        KMeans(
            k=n_subjects,
            maxIter=max_iter,
            seed=seed,
            solver="row",
            predictionCol="subject",
        ),
    ]
    assignments = Pipeline(stages=stages).fit(with_words).transform(with_words)
    return assignments.select(*without_words.columns).union(without_words)


def describe_subjects(assignments: DataFrame) -> DataFrame:
    """Return one row per subject with a `proposed_label` and a migration `wave`.

    Waves are ordered by ascending share of classified columns, so the lowest-risk subject is
    migrated first.
    """
    subject_stats = assignments.groupBy("subject").agg(
        count("*").alias("n_tables"),
        try_divide(F.sum("n_classified"), F.sum("n_columns")).alias("classified_share"),
    )
    # An unpartitioned window is safe here: there is only one row per subject.
    wave = row_number().over(Window.orderBy("classified_share", "subject"))
    return subject_stats.join(_propose_labels(assignments), "subject", "left").select(
        "subject", "proposed_label", wave.alias("wave"), "n_tables", "classified_share"
    )


def _propose_labels(assignments: DataFrame) -> DataFrame:
    """Build each subject's label from the top words that are frequent in it and rare elsewhere."""
    subject_words = assignments.select("subject", explode("words").alias("word"))
    subject_counts = subject_words.groupBy("subject", "word").agg(
        count("*").alias("inside")
    )
    overall_counts = subject_counts.groupBy("word").agg(
        F.sum("inside").alias("overall")
    )
    score = expr("inside / overall * inside")
    rank_window = Window.partitionBy("subject").orderBy(score.desc(), "word")
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return (
        lookup_join(subject_counts, overall_counts, ["word"])
        .withColumn("rank", row_number().over(rank_window))
        .filter(f"rank <= {WORDS_PER_LABEL}")
        .groupBy("subject")
        .agg(array_join(ranked_words, "_").alias("proposed_label"))
    )
