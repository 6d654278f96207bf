"""Run a corpus query on a data folder and write its result: ``python -m claimgraph.llm NAME FOLDER OUTPUT``."""

import argparse

from claimgraph.definitions import discover_queries
from claimgraph.llm import queries
from claimgraph.session import build_session


def main(argv: list[str] | None = None) -> None:
    queries_by_name = discover_queries(queries)
    epilog = "queries:\n" + "\n".join(
        f"  {name:28}{query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "claimgraph.llm",
        description=__doc__,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="name")
    parser.add_argument("folder", help="folder of the corpus tables")
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
