"""Run a job from the command line and write its result as Parquet.

    python -m tessera <job> <input folder> <output folder> [--master local[8]]

``<job>`` is ``<module>.<function>`` under ``tessera.plans`` or
``tessera.streaming`` (for example ``star.fact_order_items`` or
``jobs.stream_payment_totals``).
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import get_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    parser.add_argument("job", help="module.function, e.g. star.fact_order_items")
    parser.add_argument("root", help="folder holding the raw tables")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    module_name, func_name = args.job.rsplit(".", 1)
    package = "tessera.streaming" if module_name == "jobs" else "tessera.plans"
    job = getattr(importlib.import_module(f"{package}.{module_name}"), func_name)
    spark = get_session(args.master)
    # The output folder must not exist yet: nothing given on the command line is overwritten.
    job(spark, args.root).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
