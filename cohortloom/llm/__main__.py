"""Run a corpus query: ``python -m cohortloom.llm QUERY DATA_DIR [--save PATH]``."""

import argparse

from cohortloom.llm import queries
from cohortloom.session import build_session

QUERIES = (
    queries.document_languages,
    queries.language_model_scores,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.nearest_neighbours,
    queries.packed_pieces,
    queries.document_shards,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m cohortloom.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data_dir", help="a folder of <table>.parquet")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    result = args.query(build_session(), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
