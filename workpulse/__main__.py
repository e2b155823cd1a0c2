"""Run one job by name over a data folder.

    python -m workpulse top_locations /data/warehouse --show 20
    spark-submit -m workpulse report_job s3a://bucket/warehouse

With ``--out PATH`` the result is written as Parquet to a new path instead of shown.
Saved suites apply to any stored table or report by name:

    python -m workpulse apply_saved_suites /data/warehouse --pair events_input=usage_events
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from workpulse.plans import feed_checks, history, saved_suites, warehouse


def jobs() -> dict:
    found = {}
    for module in (warehouse, feed_checks, history, saved_suites):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ \
                    and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="workpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new path instead of printing")
    parser.add_argument("--n", type=int, help="locations to keep in the busiest-locations report")
    parser.add_argument("--save-suites", action="store_true", default=None,
                        help="save the stock suites before they are evaluated")
    parser.add_argument("--pair", dest="pairs", action="append", metavar="SUITE=DATASET",
                        type=lambda text: tuple(text.rsplit("=", 1)), help="saved suite and the table it applies to")
    args = parser.parse_args(argv)
    given = {k: v for k in ("n", "save_suites", "pairs") if (v := getattr(args, k)) is not None}
    unknown = given.keys() - inspect.signature(available[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"workpulse {args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
