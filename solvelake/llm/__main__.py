"""Run one ready-made corpus query and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from solvelake.llm.queries import QUERIES
from solvelake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m solvelake.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries)
    parser.add_argument("data", help="folder of the corpus tables")
    parser.add_argument("out", help="folder to write to; it must not exist yet")
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    args = parser.parse_args(argv)
    queries[args.query](build_session(args.master), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
