"""Command line front end.

    python -m tablesmith.cli cook --manifest 'conf/manifest_*.txt' --root /landing \\
        --warehouse /lake [--filter-column LoadType --filter-value snapshot] [--snapshot snapshot_date=2024-06-30]
    python -m tablesmith.cli materialize --database mart --view vw_accounts --base /lake/mart \\
        [--partition-column reportingperiod] [--dest m_accounts]

Each command prints one status line per table and exits non-zero when a table
failed (``cook``) or the refresh raised (``materialize``).
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablesmith")
    sub = parser.add_subparsers(dest="command", required=True)
    cook = sub.add_parser("cook", help="cook the tables of the newest manifest")
    cook.add_argument("--manifest", required=True, help="glob of manifest files; the newest is used")
    cook.add_argument("--root", required=True, help="folder the manifest's relative locations start from")
    cook.add_argument("--warehouse", required=True, help="folder for cooked tables")
    cook.add_argument("--filter-column")
    cook.add_argument("--filter-value")
    cook.add_argument("--where", help="SQL predicate on manifest fields, for example \"load_type = 'full'\"")
    cook.add_argument("--snapshot", help="current snapshot as column=value")
    mat = sub.add_parser("materialize", help="refresh a materialized view table")
    mat.add_argument("--database", required=True)
    mat.add_argument("--view", required=True)
    mat.add_argument("--base", required=True, help="folder for the table's versions")
    mat.add_argument("--partition-column")
    mat.add_argument("--dest")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tablesmith-{args.command}").getOrCreate()
    if args.command == "cook":
        from tablesmith.plans.loader import cook_landing

        _, results = cook_landing(spark, args.manifest, args.root, args.warehouse, args.filter_column,
                                  args.filter_value, args.snapshot, row_filter=args.where)
        for r in results:
            print(f"{r.catalog_table}\t{r.load_type}\t{r.status}\t{r.rows_written}\t{r.message or ''}")
        return 1 if any(r.status == "failed" for r in results) else 0
    from tablesmith.plans.publish import materialize_view

    out = materialize_view(spark, args.database, args.view, args.base, args.partition_column, args.dest)
    print(f"{args.database}.{args.dest or 'm_' + args.view}\t{out.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
