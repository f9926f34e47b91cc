"""Command line: run the warehouse build, the quality gate or any job.

    python -m starmart build --source SRC --output WAREHOUSE
    python -m starmart gate --warehouse WAREHOUSE
    python -m starmart run arrivals_vs_foreign_born --source SRC --output OUT
    python -m starmart run arrivals_vs_foreign_born --source SRC --warehouse WAREHOUSE --output OUT

On a cluster, zip the package and submit this file:
``spark-submit --py-files starmart.zip starmart/__main__.py build ...``.
``run`` writes the job's result as Parquet to ``--output`` (replacing it); with
``--warehouse``, jobs that can answer from a stored warehouse do so.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starmart import jobs
from starmart.operators import quality
from starmart.plans import warehouse
from starmart.session import build_session


def _job_names() -> list[str]:
    hidden = {"source", "fact", "catalog_entries", "code_tables", "latest", "warehouse_root"}
    return sorted(
        name for name in dir(jobs)
        if not name.startswith("_") and name not in hidden and callable(getattr(jobs, name))
        and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build and write the ten warehouse tables")
    build.add_argument("--source", required=True)
    build.add_argument("--output", required=True)
    gate = sub.add_parser("gate", help="check a written warehouse; fail on any failed check")
    gate.add_argument("--warehouse", required=True)
    gate.add_argument("--report", help="where to keep the check report")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=_job_names())
    run.add_argument("--source", required=True)
    run.add_argument("--warehouse", help="stored warehouse to answer from")
    run.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    if args.command == "run" and args.warehouse:
        if "warehouse_folder" not in inspect.signature(getattr(jobs, args.job)).parameters:
            parser.error(f"{args.job} can't answer from a stored warehouse")

    spark = build_session(f"starmart-{args.command}")
    if args.command == "build":
        warehouse.build_warehouse(spark, args.source, args.output).show(truncate=False)
    elif args.command == "gate":
        try:
            quality.quality_gate(spark, args.warehouse, args.report).show(truncate=False)
        except quality.QualityGateError as err:
            print(err, file=sys.stderr)
            return 1
    else:
        stored = {"warehouse_folder": args.warehouse} if args.warehouse else {}
        getattr(jobs, args.job)(spark, args.source, **stored).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
