"""Command line: ``python -m cabsight list`` or
``python -m cabsight run NAME FOLDER [--out PATH] [--rows N]``.

``run`` reads the tables stored in FOLDER, runs the named query and either
shows its first rows or writes the whole result as Parquet to a new PATH.
"""

from __future__ import annotations

import argparse

from cabsight.plans.catalog import catalog
from cabsight.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cabsight")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name")
    run.add_argument("folder", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet to this new path")
    run.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    queries = catalog()
    if args.command == "list":
        print("\n".join(sorted(queries)))
        return
    if args.name not in queries:
        parser.error(f"unknown query {args.name!r}; see `python -m cabsight list`")
    spark = build_session(master=args.master)
    result = queries[args.name](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
