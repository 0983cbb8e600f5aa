"""Command line: run a warehouse refresh or a single job.

    python -m encore refresh --logs DIR --songs DIR --root DIR [--variant exact|tolerant|session_key]
                             [--new-files] [--database NAME]
    python -m encore job NAME --data DIR [--out DIR]

``refresh`` stages the raw files, builds and checks the seven tables, publishes
each passing table under ``--root`` and exits non-zero when a check failed. With
``--new-files`` it opens only files that no earlier such run has read. ``--database``
names the tables in the session's catalogue.
``job`` runs one function of :mod:`encore.jobs` over a folder of input tables
and writes its result as Parquet to ``--out`` (or prints a sample).
"""

from __future__ import annotations

import argparse
import sys

from encore import jobs
from encore.operators.quality import QualityCheckError
from encore.plans.warehouse import VARIANTS, files_read, refresh_new_files, refresh_warehouse
from encore.session import build_session
from encore.sources.files import read_catalogue_files, read_log_files


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="encore")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild, check and publish the warehouse")
    refresh.add_argument("--logs", required=True, help="folder of daily JSON-lines log files")
    refresh.add_argument("--songs", required=True, help="root of the catalogue file tree")
    refresh.add_argument("--root", required=True, help="warehouse folder to publish into")
    refresh.add_argument("--variant", default="exact", choices=sorted(VARIANTS))
    refresh.add_argument("--new-files", action="store_true", help="read only files that arrived since the last run")
    refresh.add_argument("--database", help="catalogue database that gets the tables' lasting names")
    job = sub.add_parser("job", help="run one job over a folder of input tables")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out")
    args = parser.parse_args(argv)

    spark = build_session("encore")
    if args.command == "refresh":
        try:
            if args.new_files:
                lines = read_log_files(spark, args.logs, skip=files_read(spark, args.root, "log_intake"))
                songs = read_catalogue_files(spark, args.songs, skip=files_read(spark, args.root, "song_intake"))
                report = refresh_new_files(spark, lines, songs, args.root, args.variant, database=args.database)
            else:
                report = refresh_warehouse(spark, read_log_files(spark, args.logs),
                                           read_catalogue_files(spark, args.songs), args.root, args.variant,
                                           database=args.database)
            report.show(100, truncate=False)
            return 0
        except QualityCheckError as err:
            print(f"refresh failed: {err}", file=sys.stderr)
            for row in err.report:
                print(row, file=sys.stderr)
            return 1
    result = getattr(jobs, args.name)(spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
