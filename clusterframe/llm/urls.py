"""Allow and block rules for URLs in a cascade of Bloom filters."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterframe.llm.stored import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path with its first slash, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_keys(host: Column, path: Column, most_labels: int, most_slashes: int) -> Column:
    """Every key a rule for this URL could have, longest first.

    A key is the host or a parent domain, followed by the path up to one of
    its slashes. Of keys of equal length the one with the longer host is first.
    No rule has more than ``most_labels`` parts in its host or ``most_slashes``
    slashes, so longer keys are left out: a URL has at most as many keys as
    the product of both, however long it is.
    """
    labels, steps = F.split(host, r"\."), F.split(path, "/", most_slashes + 1)
    first = F.greatest(F.lit(1), F.size(labels) - (most_labels - 1))
    domains = F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/")))
    pairs = F.flatten(F.transform(domains, lambda d: F.transform(folders, lambda f: F.struct((-F.length(d) - F.length(f)).alias("a"), (-F.length(d)).alias("b"), F.concat(d, f).alias("key")))))
    keys = F.transform(F.array_sort(pairs), lambda p: p["key"])
    return F.when((host != "") & path.startswith("/"), keys).otherwise(F.array().cast("array<string>"))


@dataclass(frozen=True)
class Level:
    """One filter: a bit array, and how many of its bits each key sets."""

    bits: bytes
    probes: int
    number: int

    def cells(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(i)), F.lit(8 * len(self.bits))) for i in range(self.probes)]

    def holds(self, key: Column) -> Column:
        answer = F.lit(True)
        for cell in self.cells(key):
            byte = F.conv(F.hex(F.substr(F.lit(self.bits), F.shiftright(cell, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            answer &= F.getbit(byte, cell.bitwiseAND(F.lit(7)).cast("int")) == 1
        return answer


def _level(keys: DataFrame, count: int, error: float, number: int) -> Level:
    """A filter of the size that ``count`` keys need for the given error rate."""
    size = max(8, math.ceil(count * 1.4427 * math.log2(1 / error) / 8))
    empty = Level(bytes(size), max(1, round(math.log2(1 / error))), number)
    cell = keys.select(F.explode(F.array(*empty.cells(F.col("key")))).alias("cell"))
    set_bits = cell.groupBy(F.shiftright("cell", 3).alias("byte")).agg(F.expr("bit_or(shiftleft(1, cast(cell & 7 as int)))").alias("mask"))
    bits = bytearray(size)
    for byte, mask in set_bits.collect():
        bits[byte] = mask
    return Level(bytes(bits), empty.probes, number)


@dataclass(frozen=True)
class Cascade:
    """Exact membership for all keys of a known universe.

    The first filter holds the listed keys. Each later one holds the keys of
    the universe that the filters before it get wrong, until none is left.
    """

    levels: tuple[Level, ...]

    def holds(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.holds(key), answer).otherwise(level.number % 2 == 1)
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame, max_levels: int = 40) -> Cascade:
    """Build filters that tell listed keys from all others in ``universe``.

    Both tables have distinct ``key``. The first filter's error rate is set so
    that it lets through fewer other keys than there are listed ones, which
    bounds every level, and what the Spark driver holds, by the list's length.
    """
    inside, outside = listed.select("key"), universe.select("key").join(listed, "key", "left_anti")
    count, others = inside.count(), universe.count()
    levels: list[Level] = []
    while count and len(levels) < max_levels:
        error = min(0.5, count / (math.sqrt(2) * max(others, 1))) if not levels else 0.5
        levels.append(_level(inside, count, error, len(levels)))
        wrong = stored(outside.where(levels[-1].holds(F.col("key"))), "cascade-errors")
        inside, outside, count = wrong, inside, wrong.count()
    if count:
        raise RuntimeError(f"{count} keys are still undecided after {max_levels} filters")
    return Cascade(tuple(levels))


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], unlisted: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row.

    A rule is a host followed by a path that ends in ``/``, such as
    ``example.com/en/``. It fits its host and all subdomains when the URL's
    path starts with its path. The longest fitting rule decides; a URL without
    one gets the verdict ``unlisted`` and a null rule. A null URL and one without ``://``
    have an empty host and path, which no rule fits. Columns of these names
    are replaced.

    The keys of all URLs that a rule could have are the universe of two filter cascades, one for the
    rules that allow and one for those that block, so looking a key up is
    exact and needs no join.
    """
    if bad := [r for r in [*allow, *block] if not r.endswith("/") or r.startswith("/")]:
        raise ValueError(f"a rule is a host and a path that ends in /: {bad}")
    if both := set(allow) & set(block):
        raise ValueError(f"rules that both allow and block: {sorted(both)}")
    spark = pages.sparkSession
    rules = [*allow, *block]
    longest = max((r.split("/")[0].count(".") + 1 for r in rules), default=1), max((r.count("/") for r in rules), default=1)
    keyed = rule_keys(url_host(F.col(url)), url_path(F.col(url)), *longest)
    universe = stored(pages.select(F.explode(keyed).alias("key")).distinct(), "url-keys")
    table = lambda keys: spark.range(1).select(F.explode(F.split(F.lit("\n".join(sorted(set(keys)))), "\n")).alias("key")).where("key != ''")
    allowed, blocked = (build_cascade(table(listed), universe.union(table(rules)).distinct()) for listed in (allow, block))
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    fits = F.filter(
        F.transform(rule_keys(F.col("host"), F.col("path"), *longest), lambda k: F.struct(k.alias("key"), F.when(allowed.holds(k), "allow").when(blocked.holds(k), "block").alias("verdict"))),
        lambda k: k["verdict"].isNotNull(),
    )
    first = parts.withColumn("_rule", F.get(fits, F.lit(0)))
    return first.withColumns({"rule": F.col("_rule")["key"], "verdict": F.coalesce(F.col("_rule")["verdict"], F.lit(unlisted))}).drop("_rule")
