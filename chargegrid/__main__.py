"""Command line: ``python -m chargegrid <command>``.

Commands:
  scrape  --pages PARQUET --out FOLDER       stored pages to the staging CSV
  refresh --rows ROWS --root FOLDER [--format parquet|csv] [--prefix ev]
                                             full warehouse refresh; prints the audit
                                             (csv: the folder that scrape wrote)
  views   --data FOLDER [--rows N]           build gold from a bronze table and show the views
"""

from __future__ import annotations

import argparse

from chargegrid.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chargegrid")
    sub = parser.add_subparsers(dest="command", required=True)
    scrape = sub.add_parser("scrape")
    scrape.add_argument("--pages", required=True)
    scrape.add_argument("--out", required=True)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("--rows", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    refresh.add_argument("--prefix", default="ev")
    views = sub.add_parser("views")
    views.add_argument("--data", required=True)
    views.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session()

    if args.command == "scrape":
        from chargegrid.plans.pages import scrape_to_staging_file

        errors = scrape_to_staging_file(spark.read.parquet(args.pages), args.out)
        errors.show(truncate=False)
    elif args.command == "refresh":
        from chargegrid.plans.warehouse import refresh as run_refresh
        from chargegrid.sources.staging import read_staging_csv

        rows = read_staging_csv(spark, args.rows) if args.format == "csv" else spark.read.parquet(args.rows)
        run_refresh(spark, rows, args.root, args.prefix).show(truncate=False)
    elif args.command == "views":
        from chargegrid.plans.gold import brand_summary, gold_for
        from chargegrid.plans.views import view_frames

        gold = gold_for(spark, args.data)
        for name, frame in view_frames(gold, brand_summary(gold)).items():
            print(name)
            frame.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
