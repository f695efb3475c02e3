"""Run a corpus query over a directory of tables and write the result or show its first rows."""

import argparse
from collections.abc import Sequence

from weektally.llm.queries import QUERIES
from weektally.session import build_session
from weektally.sinks.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"{name:20}{query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="weektally.llm",
        description=__doc__,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", metavar="NAME", choices=QUERIES, help="one of those listed below"
    )
    parser.add_argument(
        "tables", metavar="TABLES", help="folder that holds <table>.parquet"
    )
    parser.add_argument("--out-dir", help="store the result there as <NAME>.parquet")
    args = parser.parse_args(argv)
    result = QUERIES[args.name](build_session(), args.tables)
    if args.out_dir:
        write_table(result, args.out_dir, args.name)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
