"""Run the corpus queries with a failure injected into the first attempt of Python tasks.

Each task fails after its UDF has run, so any output from the failed attempt must be discarded.
"""

import sys

from pyspark import TaskContext
from pyspark.sql import GroupedData
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from spokeline.llm import queries
from spokeline.session import build_session

ERROR = "made-up loss of a task"
QUERIES = [
    queries.document_languages,
    queries.document_toxicity,
    queries.documents_with_surrogates,
    queries.embedding_groups,
    queries.sampled_pieces,
    queries.archived_pages,
    queries.nearest_embeddings,
    queries.packed_documents,
    queries.stored_tokens,
    queries.document_groups,
    corpus_pipeline.run,
]


def fail_first_attempt():
    if TaskContext.get().attemptNumber() == 0:
        raise OSError(ERROR)


def inject_task_failures():
    original_map_in_arrow = DataFrame.mapInArrow
    original_apply_in_arrow = GroupedData.applyInArrow
    original_table = queries.table

    def failing_map_in_arrow(df, func, schema):
        def wrapper(batches):
            yield from func(batches)
            fail_first_attempt()

        return original_map_in_arrow(df, wrapper, schema)

    def failing_apply_in_arrow(grouped_data, func, schema):
        def wrapper(group):
            result = func(group)
            fail_first_attempt()
            return result

        return original_apply_in_arrow(grouped_data, wrapper, schema)

    def failing_table(*args):
        df = original_table(*args)
        return failing_map_in_arrow(df, iter, df.schema)

    DataFrame.mapInArrow, GroupedData.applyInArrow, queries.table = (
        failing_map_in_arrow,
        failing_apply_in_arrow,
        failing_table,
    )


def main(data_dir, output_dir):
    config = {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": f"{output_dir}/warehouse",
    }
    spark = build_session("failing-tasks", master="local[2,2]", config=config)
    inject_task_failures()
    for query in QUERIES:
        query(spark, data_dir).write.parquet(f"{output_dir}/{query.__name__}")
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
