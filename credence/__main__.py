"""Run one job from the command line and write its result as Parquet.

    python -m credence reliability.reliability_by_community \\
        --tables /data/tables --out /data/out/reliability_by_community

The job is named as ``<plans module>.<function>``; the function takes
``(spark, base_dir)``. ``--master`` picks the Spark master for local runs;
on a cluster, launch through spark-submit and leave it out.
"""

from __future__ import annotations

import argparse
import importlib

from credence.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, write its result."""
    parser = argparse.ArgumentParser(prog="python -m credence", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<plans module>.<function>, e.g. reliability.source_credibility")
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"credence.plans.{module_name}"), func_name)
    spark = build_session(args.master, f"credence {args.job}")
    job(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
