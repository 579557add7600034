"""Run a corpus query on a data directory and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from tallyframe.llm import queries
from tallyframe.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.document_languages,
        queries.document_duplicate_groups,
        queries.document_packing,
        queries.document_pseudonyms,
        queries.document_toxicity,
        queries.document_repeated_passages,
        queries.embedding_neighbors,
        queries.page_verdicts,
        queries.document_quality,
        queries.document_token_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallyframe.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output_dir", help="a new folder for the result")
    arguments = parser.parse_args(argv)
    QUERIES[arguments.query](build_session(), arguments.data_dir).write.parquet(
        arguments.output_dir
    )


if __name__ == "__main__":
    main()
