"""Validation of tables against the constraints declared in their ``TableSpec``."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tallyworks.functions.columns import first_match, alias_columns
from tallyworks.operators.keys import (
    count_duplicate_rows,
    count_orphans,
    enrich_with_dimension,
    find_duplicate_keys,
)
from tallyworks.operators.reshape import union_by_name
from tallyworks.sources.schemas import TableSpec
from tallyworks.workspace import checkpoint

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"
NOT_NULL = "not_null"
CHECK = "check"
LENGTH = "length"
KINDS = (PRIMARY_KEY, FOREIGN_KEY, NOT_NULL, CHECK, LENGTH)


class RowConstraint(NamedTuple):
    """A constraint that can be evaluated on a single row."""

    kind: str
    column: str
    is_broken: Column

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.column}"


def row_constraints(
    spec: TableSpec, kinds: Collection[str] = KINDS
) -> list[RowConstraint]:
    """Build the not-null, allowed-value and length constraints. Nulls violate only not-null."""
    constraints = []
    for field in spec.fields:
        value = col(field.name)
        if NOT_NULL in kinds and field.required:
            constraints.append(RowConstraint(NOT_NULL, field.name, isnull(value)))
        if CHECK in kinds and field.allowed:
            constraints.append(
                RowConstraint(CHECK, field.name, ~value.isin(*field.allowed))
            )
        if LENGTH in kinds and field.max_length:
            is_too_long = length(value) > field.max_length
            constraints.append(RowConstraint(LENGTH, field.name, is_too_long))
    return constraints


def first_violated_constraint(
    spec: TableSpec, kinds: Collection[str] = KINDS
) -> Column:
    """Return the label of the first violated row constraint, or null if all pass."""
    return first_match(
        (constraint.label, constraint.is_broken)
        for constraint in row_constraints(spec, kinds)
    )


def constraint_violations(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    kinds: Collection[str] = KINDS,
) -> DataFrame:
    """Return one row per declared constraint of the given kinds, with its violation count.

    Primary key violations are the rows beyond the first for each non-null key. Foreign key
    violations are the rows whose non-null value is missing from the parent table.
    """

    def build_finding(kind: str, column: str, violations: Column) -> Column:
        return struct(
            *alias_columns(
                kind=lit(kind), column_name=lit(column), violations=violations
            )
        )

    def build_report(source_df: DataFrame, *findings: Column) -> DataFrame:
        return source_df.select(array(*findings).alias("findings"))

    reports = []
    if PRIMARY_KEY in kinds and spec.key:
        duplicates = count_duplicate_rows(df, spec.key, "extra")
        reports.append(
            build_report(
                duplicates, build_finding(PRIMARY_KEY, ",".join(spec.key), col("extra"))
            )
        )
    for field in spec.fields:
        if FOREIGN_KEY in kinds and field.parent:
            non_null_df = df.filter(isnotnull(field.name))
            orphans = count_orphans(
                non_null_df, parents[field.parent], field.name, "orphans"
            )
            reports.append(
                build_report(
                    orphans, build_finding(FOREIGN_KEY, field.name, col("orphans"))
                )
            )
    if constraints := row_constraints(spec, kinds):
        row_findings = [
            build_finding(kind, column, count_if(violated))
            for kind, column, violated in constraints
        ]
        reports.append(build_report(df, *row_findings))
    if not reports:
        raise ValueError(
            f"{spec.name} declares no constraint of the kinds {', '.join(kinds)}"
        )
    return union_by_name(reports).select(
        lit(spec.name).alias("table_name"), inline("findings")
    )


def validate_rows(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a rejection ``reason`` to each row, which is null for valid rows.

    If the table has a key, exact duplicates are collapsed into one row and counted in ``copies``.
    Conflicting rows with the same key are all rejected, since the correct one cannot be determined.

    ``parents`` are the loaded parent tables, so rejections cascade to child rows.
    """
    columns = df.columns
    df = _deduplicate_by_key(df, list(spec.key))
    conflict_reason = when(col("is_contested"), f"{PRIMARY_KEY}:{','.join(spec.key)}")
    reasons = [first_violated_constraint(spec), conflict_reason]
    for field in spec.fields:
        if field.parent:
            match_column = f"_known_{field.name}"
            parent_keys = parents[field.parent].select(field.name)
            df = enrich_with_dimension(df, parent_keys, field.name, match_column)
            is_orphan = isnotnull(field.name) & ~col(match_column)
            reasons.append(when(is_orphan, f"{FOREIGN_KEY}:{field.name}"))
    return df.select(*columns, "copies", coalesce(*reasons).alias("reason"))


def _deduplicate_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Collapse exact duplicates into ``copies`` and flag key conflicts as ``is_contested``.

    Most tables have unique keys, so checking the key columns first avoids shuffling full rows.
    Otherwise duplicates are merged by aggregation, which reduces even a heavily skewed group
    before the shuffle.
    """
    no_conflict_flag = {"is_contested": lit(False)}
    if not key or count_duplicate_rows(df, key, "extra").first().extra == 0:
        return df.withColumns({"copies": lit(1).cast("bigint"), **no_conflict_flag})
    distinct_df = checkpoint(df.groupBy(*df.columns).agg(count("*").alias("copies")))
    conflicting_keys = checkpoint(
        find_duplicate_keys(distinct_df, key).selectExpr(*key, "true AS is_contested")
    )
    if conflicting_keys.isEmpty():
        return distinct_df.withColumns(no_conflict_flag)
    return distinct_df.join(conflicting_keys, key, "left")
