"""Apply one corpus operator to a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barsmith.llm import queries
from barsmith.session import get_session

QUERIES = (
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.near_duplicate_classes,
    queries.deduplicated_texts,
    queries.secret_spans,
    queries.piece_round_trip,
    queries.document_token_counts,
    queries.packed_pieces,
    queries.balanced_shards,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="barsmith.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="folder with one <table>.parquet per table",
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="new folder for the result"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.name](spark or get_session(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
