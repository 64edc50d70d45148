"""Run a corpus operator on a corpus directory and write its report as a new Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from foilwake.llm.queries import QUERIES
from foilwake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m foilwake.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:25}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name",
        choices=list(queries_by_name),
        metavar="NAME",
        help="one of the queries below",
    )
    parser.add_argument("--corpus", required=True, metavar="FOLDER")
    parser.add_argument("--out", required=True, metavar="TABLE")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit or the defaults do not name one"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.name](build_session(args.master), args.corpus).write.parquet(
        args.out
    )


if __name__ == "__main__":
    main()
