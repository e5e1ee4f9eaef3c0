"""Run a corpus query on a folder of tables and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from spokeline.llm import queries
from spokeline.session import build_session

_QUERIES = (
    queries.document_languages,
    queries.document_toxicity,
    queries.documents_with_surrogates,
    queries.document_groups,
    queries.embedding_groups,
    queries.nearest_embeddings,
    queries.sampled_pieces,
    queries.packed_documents,
    queries.stored_tokens,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m spokeline.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
