"""Apply one corpus operator to a folder of Parquet tables, and store its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from covercast.llm import queries
from covercast.session import create_cli_session

QUERIES = (
    queries.license_scan,
    queries.simhash_groups,
    queries.pii_pseudonyms,
    queries.token_counts,
    queries.quality_rules,
    queries.line_dedup,
    queries.source_mix,
    queries.language_id,
    queries.nearest_neighbours,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m covercast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(create_cli_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
