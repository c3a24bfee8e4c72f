"""Command line: run the offline build or one query over a folder of marketplace tables.

    python -m selleratlas build --input DIR --output DIR [--master local[8]]
    python -m selleratlas query NAME --input DIR [--show 20] [--output DIR]
    python -m selleratlas list
"""

from __future__ import annotations

import argparse
import sys

from selleratlas.plans import jobs, monitoring
from selleratlas.streaming import jobs as streaming

# Query name -> job taking (spark, folder).
QUERY_MODULES = (jobs, monitoring, streaming)


def _job(name: str):
    for mod in QUERY_MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown query {name!r}; see `python -m selleratlas list`")


def _names() -> list[str]:
    out = []
    for mod in QUERY_MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "base_dir"):
                    out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="selleratlas")
    sub = p.add_subparsers(dest="cmd", required=True)
    b = sub.add_parser("build", help="build and publish all artifacts")
    b.add_argument("--input", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--master")
    q = sub.add_parser("query", help="run one query and print or write its result")
    q.add_argument("name")
    q.add_argument("--input", required=True)
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--output", help="write the result as Parquet to this new folder")
    q.add_argument("--master")
    sub.add_parser("list", help="list query names")
    args = p.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(_names()))
        return 0
    from selleratlas.session import build_session

    spark = build_session(master=args.master)
    if args.cmd == "build":
        from selleratlas.plans.build import run_build
        from selleratlas.sources.artifacts import ArtifactStore

        run = run_build(spark, args.input, ArtifactStore(spark, args.output))
        print(f"published run {run} under {args.output}")
        return 0
    df = _job(args.name)(spark, args.input)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
