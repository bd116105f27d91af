"""Command line: ``python -m ledgerline <job> <source> [name=value ...] [--out PATH] [--show N]``.

Runs one job of :mod:`ledgerline.jobs` on a new session.  The source is what the job reads: a folder
of tables, the API's address or a folder of JSON files.  Extra ``name=value``
arguments become keyword parameters (``folders`` takes a comma-separated
list, ``k`` and ``batch_days`` integers).  With ``--out`` the result is
written as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline import jobs
from ledgerline.session import build_session

INT_PARAMS = {"k", "batch_days"}
LIST_PARAMS = {"folders", "feeds"}


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def parse_params(pairs: list[str]) -> dict:
    params: dict = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name in INT_PARAMS:
            params[name] = int(value)
        elif name in LIST_PARAMS:
            params[name] = [v for v in value.split(",") if v]
        else:
            params[name] = value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source", help="folder of tables, API address or folder of JSON files")
    parser.add_argument("params", nargs="*", help="name=value keyword parameters")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"ledgerline-{args.job}")
    result = getattr(jobs, args.job)(spark, args.source, **parse_params(args.params))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
