"""Rule checks: count breaches per rule and column in one pass, and refuse a
write when any count is above zero."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ValidationError(RuntimeError):
    """A table's rules are broken; nothing was written."""


@dataclass(frozen=True)
class Rule:
    rule: str
    column_name: str
    breach: Column


@dataclass(frozen=True)
class UniqueRule:
    """Counts the rows of every key group with more than one row; with
    ``distinct`` it instead counts the groups whose rows differ."""

    rule: str
    column_name: str
    keys: tuple
    distinct_of: tuple = ()
    skip_nulls: bool = False


def _rule_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    aggs = [F.count_if(F.coalesce(r.breach, F.lit(False))).alias(f"_r{i}") for i, r in enumerate(rules)]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(r.rule).alias("rule"),
            F.lit(r.column_name).alias("column_name"),
            F.col(f"_r{i}").cast("long").alias("n_rows"),
        )
        for i, r in enumerate(rules)
    ]
    return row.select(F.inline(F.array(*entries)))


def _unique_rows(df: DataFrame, rule: UniqueRule) -> DataFrame:
    keys = list(rule.keys)
    if rule.skip_nulls:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    if rule.distinct_of:
        values = F.struct(*[F.col(c) for c in rule.distinct_of])
        groups = df.groupBy(*keys).agg((~F.min(values).eqNullSafe(F.max(values))).alias("_differ"))
        n = F.count_if("_differ")
    else:
        groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        n = F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0))
    return groups.agg(F.coalesce(n, F.lit(0)).cast("long").alias("n_rows")).select(
        F.lit(rule.rule).alias("rule"), F.lit(rule.column_name).alias("column_name"), "n_rows"
    )


def count_breaches(df: DataFrame, rules: list[Rule], unique: list[UniqueRule] = ()) -> DataFrame:
    """One row per rule and column with the number of breaching rows, zeros
    included.  Row rules share one aggregation; each key rule is a grouped
    count with map-side combining."""
    out = _rule_rows(df, rules) if rules else None
    for u in unique:
        part = _unique_rows(df, u)
        out = part if out is None else out.unionByName(part)
    return out


def failures(counts: DataFrame) -> list[tuple[str, str, int]]:
    """The breached rules; the counts frame has one row per rule, so only a
    handful of rows reach the driver."""
    return [
        (r["rule"], r["column_name"], r["n_rows"]) for r in counts.filter("n_rows > 0").collect()
    ]


def enforce(counts: DataFrame, table: str) -> None:
    refuse(failures(counts), table)


class Watch:
    """Counts the breaches of row rules while the rows are being written, so
    that they need not be read again."""

    def __init__(self, rules: list[Rule], table: str):
        self.rules, self.table = rules, table
        self._counts = Observation()

    def over(self, df: DataFrame) -> DataFrame:
        counts = [F.count_if(F.coalesce(r.breach, F.lit(False))).alias(f"_r{i}") for i, r in enumerate(self.rules)]
        return df.observe(self._counts, *counts)

    def enforce(self) -> None:
        """Raise if a rule broke in the rows written."""
        counts = self._counts.get
        found = [(r.rule, r.column_name, counts[f"_r{i}"]) for i, r in enumerate(self.rules)]
        refuse([f for f in found if f[2]], self.table)


def refuse(broken: list[tuple[str, str, int]], table: str) -> None:
    if broken:
        detail = ", ".join(f"{rule} on {col}: {n}" for rule, col, n in broken)
        raise ValidationError(f"{table}: rules broken ({detail}); nothing written")
