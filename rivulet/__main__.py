"""Run one job from the command line.

    python -m rivulet topics.payload_quarantine /data/landed --out /data/quarantine
    python -m rivulet words.top_words /data/landed --show 20
    python -m rivulet --list

A job is ``<module>.<function>`` of ``rivulet.plans``; it reads the landed
tables under the given folder.  With ``--out`` the result is written as
Parquet (replacing the folder), otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import rivulet.plans
from rivulet.session import build_session


def job_names() -> list[str]:
    """Every public job function of the plans modules, as ``module.function``."""
    names = []
    for info in pkgutil.iter_modules(rivulet.plans.__path__):
        module = importlib.import_module(f"rivulet.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "base_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_tables and rest_optional:
                names.append(f"{info.name}.{name}")
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m rivulet", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="module.function of rivulet.plans")
    parser.add_argument("tables", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    module_name, _, function = args.job.partition(".")
    job = getattr(importlib.import_module(f"rivulet.plans.{module_name}"), function)
    spark = build_session(master=args.master)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
