"""Run a corpus operator with its default settings: python -m coplay.llm QUERY --data DIR [--out DIR]."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from coplay.llm import queries
from coplay.session import build_session
from coplay.sinks.tables import save

COMMANDS = (
    queries.compression_quality,
    queries.token_digests,
    queries.secret_spans,
    queries.license_labels,
    queries.source_mix,
    queries.predicted_languages,
    queries.importance_sample,
    queries.archived_pages,
    queries.simhash_groups,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "coplay.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder that holds each input table as <name>.parquet",
        )
        subparser.add_argument(
            "--out", help="folder to write to; without it the first rows are printed"
        )
    args = parser.parse_args(argv)
    result = args.query(build_session("coplay-llm"), args.data)
    if args.out is None:
        result.show(truncate=False)
    else:
        save(result, args.out)


if __name__ == "__main__":
    main()
