"""Command-line runner for the jobs.

    python -m fareflow JOB DATA_DIR [--output PATH] [--format parquet|csv] [--show N]

Runs one job over the trip tables in ``DATA_DIR`` and either writes its result
(distributed, replacing earlier output at ``PATH``) or shows the first rows.
``python -m fareflow --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from fareflow.plans import dashboard, green, green_profile, green_questions, staged, yellow
from fareflow.streaming import trips as streams

JOB_MODULES = [green, green_questions, green_profile, staged, dashboard, yellow, streams]


def job_names() -> dict:
    """Every public function of the plan modules that takes ``(spark, data_dir)`` and returns a DataFrame."""
    import inspect
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_dataset = [p.name for p in params[:2]] == ["spark", "data_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_dataset and rest_optional and sig.return_annotation in ("DataFrame", "DataFrame | None"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fareflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = job_names()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")

    from fareflow.session import build_session
    from fareflow.sources import sinks

    spark = build_session(app_name=f"fareflow-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        if args.format == "csv":
            sinks.sink_csv(result, args.output)
        else:
            sinks.sink_parquet(result, args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
