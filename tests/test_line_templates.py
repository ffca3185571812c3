"""Line templates against a plain count, and lines made up from known templates."""

from __future__ import annotations

import collections
import os
import random
import re

import pytest

from linewise.operators.lines import line_templates
from linewise.plans import lines
from linewise.sources.tables import read_table
from table_folders import data_root


def _plain(rows, share):
    split = [(name, re.findall(r"[^ \t\n\r\f]+", line.removeprefix("﻿"))) for name, line in rows]
    split = [(name, words) for name, words in split if words]
    at = collections.Counter((i, word) for _, words in split for i, word in enumerate(words))
    found = collections.defaultdict(list)
    for name, words in split:
        found[tuple(w if at[i, w] >= share * len(split) else "" for i, w in enumerate(words))].append(name)
    return {template: (len(names), len(set(names))) for template, names in found.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_templates_equal_a_plain_count(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = [(r.file_name, r.line) for r in read_table(spark, data_dir, "text_lines").collect()]
    found = lines.line_templates(spark, data_dir).collect()
    assert {tuple(r.template): (r.lines, r.files) for r in found} == _plain(rows, 0.01) and len(found) > 1


def test_known_templates_are_found_in_any_order(spark):
    rng = random.Random(3)
    known = [[f"t{i}", "took", "*", "ms"][:rng.randrange(2, 5)] + ["*"] * (i % 3) for i in range(20)]
    rows = [("f", " ".join(w if w != "*" else str(rng.random()) for w in template)) for template in known for _ in range(50)]
    for _ in range(2):
        rng.shuffle(rows)
        table = spark.createDataFrame(rows, "file_name string, line string").repartition(3)
        found = {tuple(r.template): r.lines for r in line_templates(table).collect()}
        assert found == {tuple("" if w == "*" else w for w in template): 50 for template in known}
    assert line_templates(table.where("false")).count() == 0
