"""Point-line parsing agrees with a plain-Python reading of the same rule on
many randomly assembled (made-up) lines, odd tokens included."""

import math
import random
import re

from clusterframe.sources.vectors import parse_point_lines

TOKENS = ["1", "-2.5", "+3.", ".5", "1e3", "1E-2", "007", "NaN", "inf", "-inf", "n/a", "1,5", "--", "", " ", "1e400", "0x10", "1.2.3", "١"]
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected(line, d):
    body = line.strip(" \t\n\x0b\f\r")
    fields = body.split("\t")
    if body == "" or len(fields) != d:
        return None
    if not all(DECIMAL.fullmatch(f) for f in fields):
        return None
    values = [float(f) for f in fields]
    if not all(math.isfinite(v) for v in values):
        return None
    return values


def test_random_lines(spark):
    rng = random.Random(5)
    lines = []
    for _ in range(400):
        n = rng.choice([2, 3, 3, 3, 4])
        parts = [rng.choice(TOKENS) if rng.random() < 0.3 else f"{rng.uniform(-50, 50):.4f}" for _ in range(n)]
        line = "\t".join(parts)
        if rng.random() < 0.2:
            line = rng.choice([" ", "\t", "\r", "  "]) + line + rng.choice(["", "\t", "\r", " "])
        lines.append(line)
    df = spark.createDataFrame(list(enumerate(lines)), "line_id BIGINT, line STRING")
    parsed = parse_point_lines(df, "\t", 3)
    got = {r["line_id"]: list(r["features"]) for r in parsed.valid.collect()}
    want = {i: v for i, line in enumerate(lines) if (v := expected(line, 3)) is not None}
    assert got == want
    assert parsed.quarantine.count() == len(lines) - len(want)
