"""The command line: success, and failure reported through the exit status."""

from __future__ import annotations

import os
import subprocess
import sys

from lines_df import line_table
from test_parsers import CALL_EXAMPLE

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args):
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    return subprocess.run([sys.executable, "-m", "linewise", *args], capture_output=True, text=True, env=env,
                          timeout=600)


def test_cli_writes_report_then_refuses_existing_output(spark, scratch):
    source = f"{scratch}/calls"
    line_table(spark, CALL_EXAMPLE).write.parquet(source)
    out = f"{scratch}/report"
    first = run_cli("call-stats", "--input", source, "--output", out)
    assert first.returncode == 0, first.stderr[-2000:]
    parts = sorted(n for n in os.listdir(out) if n.startswith("part-"))
    text = "".join(open(os.path.join(out, n)).read() for n in parts)
    assert text.splitlines()[0] == "oHuCS oHuCS\t1 333.962"
    logs = f"{scratch}/logs"
    line = '10.0.0.1 - - [9/Mar/2017:00:33:14 +0800] "PUT /a/b/c/d HTTP/2.0" 200 5 "http://x.example/" "agent"'
    line_table(spark, [line]).write.parquet(logs)
    hits = run_cli("access-log", "--input", logs, "--output", f"{scratch}/hits", "--log-format", "combined",
                   "--methods", "GET", "PUT", "--protocols", "HTTP/2.0")
    assert hits.returncode == 0, hits.stderr[-2000:]
    names = [n for n in os.listdir(f"{scratch}/hits") if n.startswith("part-")]
    assert "".join(open(f"{scratch}/hits/{n}").read() for n in names) == "2017-03-09\tb\tc\td\t1\n"
    second = run_cli("call-stats", "--input", source, "--output", out)
    assert second.returncode == 1
    assert "call-stats failed" in second.stderr
