"""Command line: run the end-to-end refresh or store one dataset.

    python -m recurring_analytics refresh RAW_DIR WAREHOUSE_DIR EXPORT_DIR [--as-of DATE]
    python -m recurring_analytics dataset NAME TABLES_DIR OUT_DIR [--as-of DATE] [--format parquet|csv]
    python -m recurring_analytics list

``dataset`` writes the named dataset (any job in ``plans.jobs``) to OUT_DIR,
replacing earlier output. Spark settings come from ``spark-submit`` or the
environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from recurring_analytics import DEFAULT_AS_OF


def _dataset_jobs():
    from recurring_analytics.plans import jobs

    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recurring_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load the raw export, run the risk job, forecast")
    refresh.add_argument("raw_dir")
    refresh.add_argument("warehouse_dir")
    refresh.add_argument("export_dir")
    refresh.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())
    dataset = sub.add_parser("dataset", help="compute one dataset and store it")
    dataset.add_argument("name")
    dataset.add_argument("tables_dir")
    dataset.add_argument("out_dir")
    dataset.add_argument("--as-of", default=None)
    dataset.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    sub.add_parser("list", help="list dataset names")
    args = parser.parse_args(argv)

    available = _dataset_jobs()
    if args.command == "list":
        print("\n".join(sorted(available)))
        return 0

    from recurring_analytics.session import build_session

    spark = build_session()
    if args.command == "refresh":
        from recurring_analytics.plans.refresh import run_refresh

        steps, items = run_refresh(spark, args.raw_dir, args.warehouse_dir, args.export_dir, args.as_of)
        rows, details = steps.collect(), items.collect()
        for r in rows:
            print(f"{r.step_order} {r.step}: {r.status} ({r.row_count})")
            for i in details:
                if i.step == r.step:
                    print(f"    {i.item or 'reason'}: {i.reason or i.value}")
        return 0 if all(r.status == "ok" for r in rows) else 1

    if args.name not in available:
        parser.error(f"unknown dataset {args.name!r}; see 'list'")
    fn = available[args.name]
    kwargs = {}
    if args.as_of is not None:
        params = inspect.signature(fn).parameters
        key = "as_of" if "as_of" in params else "cutoff" if "cutoff" in params else None
        if key is None:
            parser.error(f"{args.name} takes no as-of date")
        kwargs[key] = args.as_of
    df = fn(spark, args.tables_dir, **kwargs)
    if args.format == "csv":
        from recurring_analytics.sources.csv import write_csv

        write_csv(df, args.out_dir)
    else:
        df.write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
