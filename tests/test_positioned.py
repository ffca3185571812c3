"""Lines with their positions, against a plain reading of the same files."""

from __future__ import annotations

import gzip
import os
import random
import re

import pytest

from linewise.operators import aggregates
from linewise.plans import jobs
from linewise.sources import read_positioned_lines

# Files made up for the test: every line end, marks, empty and broken lines, nothing at all.
FILES = {
    "plain.txt": "one\ntwo\n\nfour".encode(), "crlf.txt": b"a\r\nb\r\n\r\n", "cr.txt": b"a\rb\r\r\nc\r",
    "mark.txt": "﻿first\nsecond é\n".encode(), "open mark %20+.txt": "﻿first\r\nsecond".encode(),
    "only-mark.txt": "﻿".encode(), "two-marks.txt": "﻿﻿x\n﻿y\n".encode(),
    "empty.txt": b"", "blank.txt": b"\n", "bad.txt": b"\xff bad\nnext\n", "mark-blank.txt": "﻿\nb".encode(),
}


def _plain(data):
    """Offset, number and text of every line."""
    mark = 3 if data.startswith("﻿".encode()) else 0
    found, at = [], mark
    for part in re.findall(rb"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+\Z", data[mark:]):
        found.append((at if found else 0, len(found) + 1, re.sub(rb"[\r\n]+\Z", b"", part).decode(errors="replace")))
        at += len(part)
    return found


def _read(spark, folder):
    found = {}
    for row in read_positioned_lines(spark, folder).collect():
        found.setdefault(row.file_name, []).append((row.byte_offset, row.line_no, row.line))
    return {name: sorted(rows) for name, rows in found.items()}


def test_positions_equal_a_plain_reading(spark, scratch):
    for name, data in FILES.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(data)
        assert list(_read(spark, f"{scratch}/{name}").values()) == ([_plain(data)] if _plain(data) else []), name
    with gzip.open(f"{scratch}/packed.txt.gz", "wb") as file:
        file.write(FILES["plain.txt"])
    together = _read(spark, scratch)
    assert sorted(together.values()) == sorted(_plain(data) for data in [*FILES.values(), FILES["plain.txt"]] if _plain(data))


def test_positions_do_not_depend_on_how_a_file_is_divided(spark, scratch):
    rng = random.Random(8)
    data = "﻿".encode() + b"".join(
        ("é" * rng.randrange(60)).encode() + rng.choice([b"\n", b"\r\n", b"\r", b"\n\n"]) for _ in range(20_000))
    with open(f"{scratch}/large.txt", "wb") as file:
        file.write(data)
    for size in ("64m", "100k", "7001b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            assert list(_read(spark, scratch).values()) == [_plain(data)], size
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_jobs_say_where_a_bad_line_stands(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/calls.txt", "w", newline="") as file:
        file.write("a é 1.5\r\na b x\r\na b 2\n")
    with pytest.raises(Exception, match="bad call line"):
        jobs.run_call_vectors_job(spark, f"{scratch}/in", f"{scratch}/none", input_format="text", rejects_path=f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad").first()
    assert (bad.byte_offset, bad.line_no, bad.line) == (10, 2, "a b x") and bad.file_name.endswith("/calls.txt")


def test_nulls_are_no_values_in_counts_and_means(spark):
    rows = spark.createDataFrame([("a", 2.0), ("a", None), ("a", 4.0), ("b", None)], "k string, v double")
    expected = {"a": (2, 3.0), "b": (0, None)}
    assert {r.k: (r.n, r.mean) for r in aggregates.count_mean_by(rows, ["k"], "v").collect()} == expected
    merged = aggregates.merge_count_sum(aggregates.count_sum_by(rows, ["k"], "v"), ["k"])
    assert {r.k: (r.n, r.mean) for r in merged.collect()} == expected
