"""Data-quality rules: per-row validation with reasons, and table-level constraint audits."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failure_reasons(rules: dict[str, Column]) -> Column:
    """Sorted names of the rules whose condition is not true (a NULL condition fails).

    ``rules`` maps a field name to the condition that must hold for the row to be valid.
    """
    names = sorted(rules)
    return F.array_compact(F.array(*[F.when(~F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in names]))


def validate(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``reasons`` (sorted failing rule names) and ``is_valid`` (no reasons)."""
    return df.withColumn("reasons", failure_reasons(rules)).withColumn("is_valid", F.size("reasons") == 0)


def check_row_constraints(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows breaking each CHECK / NOT NULL rule, in one pass: (rule, violations).

    As in SQL, a check that evaluates to NULL passes.
    """
    counts = df.agg(*[F.count_if(~F.coalesce(c, F.lit(True))).alias(n) for n, c in rules.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, violations)").select(
        "rule", F.col("violations").cast("bigint")
    )


def key_violations(df: DataFrame, keys: list[str], primary: bool = True) -> DataFrame:
    """One-row count of rows whose key repeats or (for a primary key) has a NULL part."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(any_null).alias("has_null"))
    bad = (F.col("n") > 1) | F.col("has_null") if primary else (F.col("n") > 1) & ~F.col("has_null")
    return grouped.agg(F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"))


def foreign_key_violations(child: DataFrame, parent: DataFrame, child_keys: list[str],
                           parent_keys: list[str] | None = None) -> DataFrame:
    """One-row count of child rows with a non-null key that has no parent row.

    Child keys are counted first, so a key shared by a large share of the child rows (a
    hot flight, say) reaches the anti join as one row with its count.
    """
    parent_keys = parent_keys or child_keys
    renamed = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_keys, child_keys)]).distinct()
    non_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in child_keys])
    keys = child.where(non_null).groupBy(*child_keys).agg(F.count(F.lit(1)).alias("n"))
    orphans = keys.join(renamed, child_keys, "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))


def all_key_violations(tables: dict[str, DataFrame], primary: list[tuple], foreign: list[tuple]) -> DataFrame:
    """Rows breaking each primary and foreign key rule, by one grouping of all keys: (rule, violations).

    ``primary`` holds (rule, table, columns), ``foreign`` (rule, child, child columns, parent, parent columns). Every
    table is read once. Each of its rows gives one tagged key for every set of columns that a rule names; equal
    keys are counted per tag before they are shuffled, so a hot key arrives as one row of each task. A key's counts
    answer all rules on it: it repeats, it has a NULL part, or it has children but no parent. Keys are compared as text.
    """
    sets = dict.fromkeys([(t, tuple(c)) for _, t, c in primary] + [k for _, ct, cc, pt, pc in foreign for k in ((ct, tuple(cc)), (pt, tuple(pc)))])
    parent = {(ct, tuple(cc)): (pt, tuple(pc)) for _, ct, cc, pt, pc in foreign}

    def family(key: tuple) -> tuple:
        return family(parent[key]) if key in parent else key

    families = {f: i for i, f in enumerate(dict.fromkeys(map(family, sets)))}
    members: dict[int, list] = {i: [] for i in families.values()}
    for key in sets:
        members[families[family(key)]].append(key)
    place = {key: (i, keys.index(key)) for i, keys in members.items() for key in keys}

    def tagged(name: str) -> DataFrame:
        keys = [
            F.struct(F.lit(i).alias("family"), F.lit(tag).alias("tag"), F.array(*[F.col(c).cast("string") for c in columns]).alias("key"))
            for (table, columns), (i, tag) in place.items() if table == name
        ]
        return tables[name].select(F.explode(F.array(*keys)).alias("k")).select("k.*")

    rows = reduce(DataFrame.unionByName, map(tagged, dict.fromkeys(table for table, _ in sets)))
    tags = range(max(map(len, members.values())))
    counts = rows.groupBy("family", "key").agg(*[F.count_if(F.col("tag") == tag).alias(f"n{tag}") for tag in tags])
    has_null = F.exists("key", F.isnull)

    def broken(own: tuple, condition: Callable[[Column], Column]) -> Column:
        i, tag = place[own]
        return F.coalesce(F.sum(F.when((F.col("family") == i) & condition(F.col(f"n{tag}")), F.col(f"n{tag}"))), F.lit(0))

    rules = {rule: broken((table, tuple(columns)), lambda n: (n > 1) | has_null) for rule, table, columns in primary}
    for rule, child, columns, table, keys in foreign:
        parents = F.col(f"n{place[table, tuple(keys)][1]}")
        rules[rule] = broken((child, tuple(columns)), lambda n, parents=parents: (parents == 0) & ~has_null)
    found = counts.agg(*[count.cast("bigint").alias(rule) for rule, count in rules.items()])
    return found.unpivot([], list(rules), "rule", "violations")


def count_zeros(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Rows equal to 0 per column (NULL and negative values do not count)."""
    row = df.agg(*[F.count_if(F.col(c) == 0).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}


class ZeroValueError(ValueError):
    """Raised when a batch must be refused because a checked column holds 0."""


def require_non_zero(df: DataFrame, columns: list[str]) -> None:
    """Refuse the whole batch if any of ``columns`` is 0 in any row."""
    zeros = {c: n for c, n in count_zeros(df, columns).items() if n}
    if zeros:
        raise ZeroValueError(f"batch refused, zero values found: {zeros}")
