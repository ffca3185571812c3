"""Command line: ``python -m linewise <job> --input PATH --output FOLDER [options]``.

Exits with status 1 and a message when any step fails.
"""

from __future__ import annotations

import argparse
import sys

from linewise.operators.access_log import LOG_FORMATS
from linewise.plans.jobs import INPUT_FORMATS, JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linewise", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="input table or folder")
    parser.add_argument("--output", required=True, help="output folder; must not exist")
    parser.add_argument("--input-format", choices=INPUT_FORMATS, default="parquet")
    parser.add_argument("--on-error", choices=("fail", "drop"), default=None)
    parser.add_argument("--rejects", default=None, help="folder for the quarantine table")
    parser.add_argument("--log-format", choices=LOG_FORMATS, default=None, help="access-log: format of the lines")
    parser.add_argument("--methods", nargs="+", default=None, help="access-log: methods to strip, as GET POST")
    parser.add_argument("--protocols", nargs="+", default=None, help="access-log: protocols to strip, as HTTP/1.1")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"linewise-{args.job}").getOrCreate()
    options = {"input_format": args.input_format}
    if args.on_error is not None:
        options["on_error"] = args.on_error
    if args.rejects is not None:
        options["rejects_path"] = args.rejects
    for name in ("log_format", "methods", "protocols"):
        if getattr(args, name) is not None:
            options[name] = getattr(args, name)
    try:
        JOBS[args.job](spark, args.input, args.output, **options)
    except Exception as exc:
        print(f"linewise {args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
