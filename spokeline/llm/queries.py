"""Named queries over a corpus directory. Each applies one operator to a whole table.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `embeddings` (vec_id,
embedding) and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import language, packing, token_files, toxicity, warc
from spokeline.llm.embedding_dedup import group_similar_vectors
from spokeline.llm.graph_search import search
from spokeline.llm.minhash import near_duplicates
from spokeline.llm.neighbour_graph import build_graph
from spokeline.llm.piece_sampling import sample_segmentations
from spokeline.llm.surrogates import replace_personal_data
from spokeline.llm.tokens import vocabulary_path
from spokeline.scratch import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SECRET_CONFIG_KEY = "spark.spokeline.surrogateSecret"
# Keeps runs reproducible when no secret is set. It is public, so it does not protect against dictionary attacks.
DEFAULT_PUBLIC_SECRET = "spokeline"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from training for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def fit_language_model(documents: DataFrame) -> language.LanguageModel:
    return language.train_language_model(documents.filter(~is_held_out()))


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity_model(documents, labels.filter(~is_held_out()))


def get_surrogate_secret(spark: SparkSession) -> bytes:
    return spark.conf.get(SECRET_CONFIG_KEY, DEFAULT_PUBLIC_SECRET).encode()


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign document pieces to 2,048-token sequences, replacing each piece's token ids with a checksum."""
    pieces = packing.split_into_pieces(documents, vocabulary_path(BYTE_BPE_FILE))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, the runner-up and an ambiguity flag."""
    documents = table(spark, data_dir, "documents")
    predictions = language.identify_language(documents, fit_language_model(documents))
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", "score", "runner_up", "ambiguous"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and the positions of its toxic sentences."""
    documents = table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        documents, fit_toxicity_model(documents, table(spark, data_dir, "labels"))
    )
    return scored.select("doc_id", is_held_out(), "score", "predicted", "offending")


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the surrogate spans."""
    pseudonymized = replace_personal_data(
        table(spark, data_dir, "documents"), get_surrogate_secret(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, connected component and keep flag."""
    return group_similar_vectors(table(spark, data_dir, "embeddings"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and flag whether it decodes losslessly."""
    sampled = sample_segmentations(
        table(spark, data_dir, "documents"), vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    )
    return sampled.select(
        "doc_id", F.array_size("ids").alias("n_pieces"), "lossless", "ids"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with revisit records for duplicate payloads, then read back each page's metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.archive_pages(table(spark, data_dir, "pages"), archive_dir)
    pages = warc.read_pages(
        spark,
        archive_dir,
        payload_bytes=F.octet_length("payload").cast("long"),
        payload_digest=F.sha2("payload", 256),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th id, excluding itself, using a graph over all vectors."""
    embeddings = table(spark, data_dir, "embeddings")
    return search(
        build_graph(embeddings), embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence packing plan for all documents."""
    return build_packing_plan(table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files, then read back each document's offset, token count and checksum."""
    token_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        table(spark, data_dir, "documents"), token_dir, vocabulary_path(BYTE_BPE_FILE)
    )
    documents = token_files.read_token_files(spark, token_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and keep flag."""
    return near_duplicates(table(spark, data_dir, "documents"))
