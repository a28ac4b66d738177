"""Command line: run one named job over a tables folder.

    python -m tagtide JOB TABLES_DIR [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are shown; with it the result is written as
Parquet.  ``spark.checkpoint.dir`` should name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse

from tagtide.plans.catalog import JOBS
from tagtide.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagtide", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"tagtide-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
