"""Parsing numeric text lines into ``ARRAY<DOUBLE>`` vectors.

Three layouts are supported, matching the files the clustering jobs read:

* separated points (``parse_point_lines``): one vector per line, fields
  split on a single separator, a fixed number of fields;
* comma-separated records with header lines (``parse_csv_vectors``): empty
  fields are dropped, so the vector length can vary;
* two selected columns of a comma-separated file
  (``parse_coordinate_points``).

Each parser returns a ``Parsed`` pair: valid rows and quarantined rows with
``line_id, line, reason``. Valid plus quarantined rows equal the input.
Parsing is a narrow projection: it runs where the lines are read, inside
generated code, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clusterframe.functions.numbers import (
    finite_double_sql,
    is_decimal_sql,
    is_finite_sql,
    regex_quote,
    sql_string,
    strip_edges_sql,
)


@dataclass
class Parsed:
    """Valid rows and the quarantine of one parse."""

    valid: DataFrame
    quarantine: DataFrame


def _settle(df: DataFrame, keep: list[str], computed: dict[str, str]) -> DataFrame:
    """Evaluate ``computed`` columns once per row.

    The columns are produced by a generator over a one-element array. A
    filter on them cannot be pushed below the generator, so the optimizer
    never copies the expensive parsing expressions into the filter once per
    use; each row is split and checked exactly once.
    """
    fields = [f"'{c}', `{c}`" for c in keep] + [f"'{c}', {e}" for c, e in computed.items()]
    return df.selectExpr(f"inline(array(named_struct({', '.join(fields)})))")


def _split(parsed: DataFrame, keep: list[str]) -> Parsed:
    valid = parsed.where("reason IS NULL").select(*keep)
    quarantine = parsed.where("reason IS NOT NULL").select("line_id", "line", "reason")
    return Parsed(valid, quarantine)


def parse_point_lines(lines: DataFrame, sep: str = "\t", d: int = 8) -> Parsed:
    """Parse ``line_id, line`` rows into ``line_id, features`` of length ``d``.

    Leading and trailing white space (and so trailing separators) is removed,
    then the line is split on single separators. A line is valid when it has
    exactly ``d`` fields and each is a finite decimal number. Repeated lines
    stay separate rows.
    """
    texts_ok = " AND ".join(is_decimal_sql(f"get(fields, {i})") for i in range(d))
    values = ", ".join(f"try_cast(get(fields, {i}) AS DOUBLE)" for i in range(d))
    finite = " AND ".join(is_finite_sql(f"features[{i}]") for i in range(d))
    split = lines.selectExpr(
        "line_id",
        "line",
        f"{strip_edges_sql('line')} AS body",
    ).selectExpr(
        "line_id",
        "line",
        "body",
        f"split(body, {sql_string(regex_quote(sep))}, -1) AS fields",
    )
    typed = _settle(split, ["line_id", "line", "body", "fields"], {"features": f"array({values})"})
    parsed = _settle(
        typed,
        ["line_id", "line", "features"],
        {
            "reason": "CASE WHEN line IS NULL OR body = '' THEN 'blank' "
            f"WHEN size(fields) != {d} THEN 'field count' "
            f"WHEN NOT ({texts_ok}) THEN 'not a number' "
            f"WHEN NOT ({finite}) THEN 'not finite' END"
        },
    )
    return _split(parsed, ["line_id", "features"])


def parse_csv_vectors(lines: DataFrame, header_token: str | None = "Channel", d: int | None = None) -> tuple[Parsed, DataFrame]:
    """Parse comma-separated numbers into vectors, of length ``d`` only if it is given.

    Lines containing ``header_token`` (case-sensitive) are headers and are
    dropped wherever they appear. Other lines split on commas; every field is
    trimmed of white space and empty fields are dropped, so later values
    shift left. A line whose remaining fields are not all finite numbers, or
    that has none, is quarantined.

    Returns the parse (valid rows ``line_id, features, length`` plus any
    extra input columns) and the dropped header lines.
    """
    extra = [c for c in lines.columns if c not in ("line_id", "line")]
    if header_token:
        is_header = f"coalesce(contains(line, {sql_string(header_token)}), false)"
    else:
        is_header = "false"
    headers = lines.where(is_header)
    body = lines.where(f"NOT {is_header}")
    fields = _settle(
        body,
        [*extra, "line_id", "line"],
        {"fields": f"filter(transform(split(line, ',', -1), x -> {strip_edges_sql('x')}), x -> x != '')"},
    )
    typed = _settle(
        fields,
        [*extra, "line_id", "line", "fields"],
        {"features": f"transform(fields, x -> {finite_double_sql('x')})"},
    )
    parsed = _settle(
        typed,
        [*extra, "line_id", "line", "features"],
        {
            "length": "size(features)",
            "reason": "CASE WHEN line IS NULL OR size(fields) = 0 THEN 'blank' "
            f"WHEN exists(fields, x -> NOT {is_decimal_sql('x')}) THEN 'not a number' "
            "WHEN exists(features, x -> x IS NULL) THEN 'not finite' "
            + (f"WHEN size(features) != {d} THEN 'ragged' END" if d is not None else "END"),
        },
    )
    return _split(parsed, ["line_id", *extra, "features", "length"]), headers


def parse_coordinate_points(lines: DataFrame, columns: tuple[int, int] = (1, 2), sep: str = ",") -> Parsed:
    """Take two fields of each line (0-based, default 1 and 2) as a point.

    The line is split without quote handling; the selected fields are trimmed
    and must be finite numbers; other fields are ignored.
    """
    xs = [finite_double_sql(strip_edges_sql(f"get(fields, {i})")) for i in columns]
    split = lines.selectExpr(
        "line_id", "line", f"split(line, {sql_string(regex_quote(sep))}, -1) AS fields"
    )
    typed = _settle(split, ["line_id", "line", "fields"], {"features": f"array({', '.join(xs)})"})
    parsed = _settle(
        typed,
        ["line_id", "line", "features"],
        {
            "reason": "CASE WHEN line IS NULL THEN 'blank' "
            f"WHEN size(fields) <= {max(columns)} THEN 'field count' "
            "WHEN exists(features, x -> x IS NULL) THEN 'not a finite number' END"
        },
    )
    return _split(parsed, ["line_id", "features"])

