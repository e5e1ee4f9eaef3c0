"""Small synthetic corpora and reference implementations of the operators."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from tokenizers import Tokenizer

from spokeline.llm.queries import BYTE_BPE_FILE
from spokeline.llm.tokens import vocabulary_path

# Synthetic edge cases for tokenizers and text splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\r ",
    "a",
    "a  ",
    "  b",
    "12 345!",
    "é  ü  x",
    "▁a ▁",
    "\x00",
    "🚲 自転車",
]
EDGE_CASE_TEXTS += [
    "it's  we'll\n\nNext \n'll",
    "<|endoftext|> <s>",
    "a" * 3000,
    "ﬁ İ ß�",
]
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = [
    "id",
    "row",
    "group",
    "component_id",
    "count",
    "score",
    "label",
    "draw",
    "kind",
    "a.b",
]


def create_arrow_df(spark, rows, schema):
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(2)


def documents(spark, texts):
    """Create a documents DataFrame from (doc_id, text) pairs, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_arrow_df(spark, rows, "doc_id LONG, text STRING")


def create_embeddings_df(spark, vectors):
    rows = [
        row if isinstance(row, tuple) else (vec_id, row)
        for vec_id, row in enumerate(vectors)
    ]
    return create_arrow_df(spark, rows, "vec_id LONG, embedding ARRAY<DOUBLE>")


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(INTERNAL_COLUMN_NAMES, F.lit("extra")))


def generate_text(
    rng, num_words, syllables=("ka", "lo", "mi", "ten", "sur", "va", "rin", "do")
):
    """Generate synthetic text with sentences of about eight words."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


@cache
def long_text(num_words=400_000):
    return generate_text(random.Random(0), num_words)


def reference_token_ids(text, vocabulary_file=BYTE_BPE_FILE):
    """Encode text directly with the tokenizers library and append the end-of-text token ID."""
    return _tokenizer(vocabulary_file).encode(
        text or "", add_special_tokens=False
    ).ids + [0]


def unpack_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_components(node_ids, edges):
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@cache
def _tokenizer(vocabulary_file):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_file))
    tokenizer.encode_special_tokens = True
    return tokenizer
