"""Build a training packing plan from raw documents: filter, deduplicate, replace PII and pack sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except
the last preserve their input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import queries
from spokeline.llm.language import filter_by_language
from spokeline.llm.minhash import drop_near_duplicates
from spokeline.llm.surrogates import replace_personal_data
from spokeline.llm.tasks import temp_column_name
from spokeline.llm.toxicity import drop_toxic
from spokeline.scratch import materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(
        docs, queries.fit_toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with no text or no letters.

    The model is trained on the input's `lang` column. Documents with a null `lang` are still classified.
    If there are no training labels, all documents are kept.
    """
    model = queries.fit_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def replace_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`, if present, for the modified texts."""
    entities_col = temp_column_name()
    pseudonymized_df = replace_personal_data(
        docs, queries.get_surrogate_secret(spark), entities_col=entities_col
    )
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        pseudonymized_df = pseudonymized_df.withColumn(
            "n_chars",
            F.when(F.size(entities_col) > 0, text_length).otherwise(F.col("n_chars")),
        )
    return pseudonymized_df.drop(entities_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a 2,048-token sequence. Null text is treated as empty."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("pii", replace_private_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet in the shared scratch directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
