"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Stage output
is materialized as Parquet, so losing an executor recomputes at most the current stage.

All stages except the last preserve their input columns, including extra columns of any name. Every
stage processes texts of any length without truncation, treats a null ID like any other ID, and
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, nullif, struct

from tagferry.llm.decontamination import drop_contaminated
from tagferry.llm.documents import read_table
from tagferry.llm.language import UNDETERMINED, identify_languages, train_language_model
from tagferry.llm.near_duplicates import drop_near_duplicates
from tagferry.llm.packing import build_sequences, pack_documents
from tagferry.llm.pii import redact_pii
from tagferry.runtime.scratch import materialize
from tagferry.sources.outputs import latest_version, publish

# Minimum fraction of a document's letters in one language. Low enough for bilingual texts to pass.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no dominant language, and fill in missing language labels.

    The model is trained on the existing labels. If there are none, only documents without letters
    are dropped and `lang` stays null. Ties resolve to the language that sorts first. Duplicate
    rows are kept or dropped together.
    """
    texts_df = docs.select("text", struct("*").alias("document"))
    predictions_df = identify_languages(texts_df, train_language_model(docs))
    lang = coalesce("document.lang", nullif("lang_pred", lit(UNDETERMINED)))
    filtered_df = predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.select(
        col("document").withField("lang", lang).alias("kept")
    ).select("kept.*")


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (5-word shingles, similarity threshold 0.8).

    Texts without words never count as near-duplicates. Identical rows are deduplicated to one.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the `benchmark` table.

    Null and empty texts are kept. Rows with the same ID are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if the input has that column.

    No rows are dropped, and null and empty texts are unchanged.
    """
    redacted_df = redact_pii(docs).withColumn("n_chars", length("text").cast("long"))
    return redacted_df if "n_chars" in docs.columns else redacted_df.drop("n_chars")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to positions in training sequences. See `pack_documents` for edge cases."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", keep_uncontaminated),
    ("pii", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus's `documents` table and return the packing assignments.

    The cleaned `documents` and their `places` are published together as a new version of
    `output_dir`, from which `read_training_sequences` builds the token sequences. If `output_dir`
    is not set, they are written to a scratch directory and its path is logged.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, redact), (_, pack) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    with publish(spark, output_dir) as results:
        docs = results.write_table("documents", redact(spark, docs, sf_dir))
        return results.write_table("places", pack(spark, docs, sf_dir))


def read_training_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the training sequences from the latest completed run. See `build_sequences`."""
    results = latest_version(spark, output_dir)
    if results is None:
        raise FileNotFoundError(f"No run has finished in {output_dir}.")
    return build_sequences(results.read("documents"), results.read("places"))
