"""Run one census job from the command line (for example with spark-submit).

    spark-submit edustats/__main__.py full_return /data/census --year 2014 --out /data/returns/2014
    python -m edustats a2_students_by_sector /data/census --master "local[8]" --show

The job's result is written as Parquet (or CSV with ``--format csv``) to
``--out``, or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from edustats import jobs
from edustats.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_")
                  and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="edustats", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("census_dir")
    parser.add_argument("--year", type=int)
    parser.add_argument("--instant", help="restatement instant for census_as_of")
    parser.add_argument("--work-dir", help="output folder of jobs that write tables")
    parser.add_argument("--fanout", action="store_true",
                        help="reproduce student self-join multiplicities (sheet and stage jobs)")
    parser.add_argument("--out", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", action="store_true", help="print the result instead")
    parser.add_argument("--master", help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    options = (("year", args.year), ("instant", args.instant), ("out_dir", args.work_dir),
               ("fanout", True if args.fanout else None))
    for name, value in options:
        if value is not None and name in accepted:
            kwargs[name] = value
    spark = build_session(args.master)
    result = fn(spark, args.census_dir, **kwargs)
    if args.show or not args.out:
        result.show(100, truncate=False)
    else:
        writer = result.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv"
         else writer.parquet(args.out))


if __name__ == "__main__":
    main()
