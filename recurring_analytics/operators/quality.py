"""Data-quality jobs standing in for the warehouse constraints.

Parquet enforces no keys, so the constraints of the declared schema are
checked as Spark jobs: primary keys (NULL and repeated), foreign keys
(dangling references; NULL passes), required dates, declared string lengths
and documented code lists. Comparisons are exact: case and spaces count.

Scale notes: per-table checks are one aggregate pass per table. A foreign
key check first reduces the child to one row per referenced key (a partial,
map-side count), then anti-joins those keys with the parent's distinct keys,
so a key held by a third of the rows costs one row per task. The
row-level quarantine marks repeated keys by joining back the keys whose
partial count exceeds one, rather than a window over each key, which would
put every copy of a hot key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurring_analytics import schemas

def _report_row(table: str, check: str, column: str, count: F.Column) -> F.Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(f"{check}:{column}").alias("check_name"),
        count.cast("long").alias("violations"),
    )


def _table_checks(name: str, df: DataFrame) -> DataFrame:
    """pk_null, pk_duplicate and not_null counts of one table, in one pass."""
    rows = []
    pk = schemas.PRIMARY_KEYS.get(name)
    if pk:
        key = F.col(pk)
        rows.append(_report_row(name, "pk_null", pk, F.count_if(key.isNull())))
        rows.append(
            _report_row(name, "pk_duplicate", pk, F.count(key) - F.countDistinct(key))
        )
    for table, column in schemas.REQUIRED_DATES:
        if table == name:
            rows.append(_report_row(name, "not_null", column, F.count_if(F.col(column).isNull())))
    return df.agg(F.array(*rows).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def _parent_keys(parent: DataFrame, key: str, column: str) -> DataFrame:
    return parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()


def _orphan_key_counts(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL ``column`` values of ``child`` matching no parent ``key``, with
    the number of child rows holding each.

    The child is reduced to one row per key and task before the anti-join, so
    the shuffle carries distinct keys, not rows, however hot a key is.
    """
    refs = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    return refs.join(_parent_keys(parent, key, column), column, "left_anti")


def constraint_violations(tables) -> DataFrame:
    """21 checks (``kind:column``) with their violation counts, zeros included.

    ``tables`` exposes the seven tables as attributes.
    """
    parts = [
        _table_checks(name, getattr(tables, name))
        for name in ("customers", "subscription_plans", "subscriptions", "invoices", "payments", "support_tickets")
    ]
    for child, column, parent, key in schemas.FOREIGN_KEYS:
        orphan = _orphan_key_counts(getattr(tables, child), column, getattr(tables, parent), key)
        parts.append(
            orphan.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("n")).select(
                _report_row(child, "fk_orphan", column, F.col("n")).alias("r")
            ).select("r.*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mark_failed_checks(tables) -> dict[str, DataFrame]:
    """Every table's rows with ``_failed``: the names of the checks the row fails.

    The same 21 checks as ``constraint_violations``, applied to single rows.
    A repeated key fails every copy.
    """
    fk_by_child: dict[str, list[tuple[str, str, str]]] = {}
    for child, column, parent, key in schemas.FOREIGN_KEYS:
        fk_by_child.setdefault(child, []).append((column, parent, key))
    out: dict[str, DataFrame] = {}
    for name in schemas.LOAD_ORDER:
        df = getattr(tables, name)
        base_cols = df.columns
        pk = schemas.PRIMARY_KEYS.get(name)
        flags: list[tuple[str, F.Column]] = []
        work = df
        if pk:
            key = F.col(pk)
            # Keys seen more than once, from a partial (map-side) count: a key
            # whose copies fill a third of the table still shuffles one row per
            # task, and the join back lets adaptive execution split it.
            repeated = (
                df.where(key.isNotNull())
                .groupBy(pk)
                .agg(F.count(F.lit(1)).alias("_key_rows"))
                .where(F.col("_key_rows") > 1)
                .select(pk, F.lit(True).alias("_repeated"))
            )
            work = work.join(repeated, pk, "left")
            flags.append((f"pk_null:{pk}", key.isNull()))
            flags.append((f"pk_duplicate:{pk}", F.coalesce(F.col("_repeated"), F.lit(False))))
        for i, (column, parent, key_col) in enumerate(fk_by_child.get(name, [])):
            # Rows meet only the (usually small) set of dangling keys, which
            # adaptive execution can broadcast, instead of every parent key.
            marker = f"_orphan_{i}"
            orphan_keys = _orphan_key_counts(df, column, getattr(tables, parent), key_col).select(
                column, F.lit(True).alias(marker)
            )
            work = work.join(orphan_keys, column, "left")
            flags.append((f"fk_orphan:{column}", F.coalesce(F.col(marker), F.lit(False))))
        for table, column in schemas.REQUIRED_DATES:
            if table == name:
                flags.append((f"not_null:{column}", F.col(column).isNull()))
        failed = F.filter(
            F.array(*[F.when(cond, F.lit(check)) for check, cond in flags]),
            lambda c: c.isNotNull(),
        ) if flags else F.array().cast(T.ArrayType(T.StringType()))
        out[name] = work.select(*base_cols, failed.alias("_failed"))
    return out


def clean_rows(marked: DataFrame) -> DataFrame:
    """The rows of a marked table that fail no check, with the table's columns."""
    return marked.where(F.size("_failed") == 0).drop("_failed")


def failed_checks(marked: DataFrame, name: str) -> DataFrame:
    """One row per failing (row, check) pair: table_name, check_name, row_key
    (the first-column value, or NULL for a table without a key)."""
    pk = schemas.PRIMARY_KEYS.get(name)
    row_key = F.col(pk).cast("string") if pk else F.lit(None).cast("string")
    return marked.where(F.size("_failed") > 0).select(
        F.lit(name).alias("table_name"),
        F.explode("_failed").alias("check_name"),
        row_key.alias("row_key"),
    )


def quarantine_bad_rows(tables) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Split every table into (clean rows, failed checks)."""
    return {
        name: (clean_rows(marked), failed_checks(marked, name))
        for name, marked in mark_failed_checks(tables).items()
    }


def quarantined_rows(tables) -> DataFrame:
    """All failing (row, check) pairs of the seven tables in one DataFrame."""
    parts = [bad for _, bad in quarantine_bad_rows(tables).values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_length_violations(tables) -> DataFrame:
    """Per string column: rows longer than the declared limit and the longest length."""
    parts = []
    for name in schemas.LOAD_ORDER:
        df = getattr(tables, name)
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        structs = []
        for c in cols:
            limit = schemas.STRING_LIMITS.get((name, c), schemas.DEFAULT_STRING_LIMIT)
            length = F.char_length(F.col(c))
            structs.append(
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.count_if(length > limit).alias("violations"),
                    F.max(length).cast("int").alias("max_length"),
                )
            )
        parts.append(df.agg(F.array(*structs).alias("r")).select(F.explode("r").alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)


def status_domain_violations(tables) -> DataFrame:
    """Values outside the documented code lists (NULL included) with row counts."""
    parts = []
    for name, column, allowed in schemas.CODE_LISTS:
        value = F.col(column)
        outside = value.isNull() | ~value.isin(*allowed)
        parts.append(
            getattr(tables, name)
            .where(outside)
            .groupBy(value.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
