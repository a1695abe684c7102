"""Change audit of any keyed table from two snapshots.

A full outer join on the key classifies each key: only after is INSERT, only
before is DELETE, an active flag going true to false is DEACTIVATE and false to
true is ACTIVATE; any other difference is UPDATE. Rows equal on every column,
NULLs compared as equal, produce nothing. Running it on every save records net
changes, not touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_audit(
    before: DataFrame,
    after: DataFrame,
    key: str,
    actor: str = "system",
    active: str = "active_flag",
    tracked: dict[str, str] | None = None,
) -> DataFrame:
    """One row per changed key with old and new values of the ``tracked`` columns.

    ``tracked`` maps output names to column names; both sides must share a schema.
    """
    cols = [c for c in before.columns if c != key]
    b = before.select(F.col(key).alias("_key"), *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_b"))
    a = after.select(F.col(key).alias("_key"), *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_in_a"))
    joined = b.join(a, "_key", "full_outer")
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    in_a = F.coalesce(F.col("_in_a"), F.lit(False))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    old_active, new_active = F.col(f"o_{active}"), F.col(f"n_{active}")
    change = (
        F.when(~in_b, "INSERT")
        .when(~in_a, "DELETE")
        .when(F.coalesce(old_active, F.lit(False)) & (new_active == F.lit(False)), "DEACTIVATE")
        .when((old_active == F.lit(False)) & F.coalesce(new_active, F.lit(False)), "ACTIVATE")
        .otherwise("UPDATE")
    )
    changed = joined.where(~(in_a & in_b & same))
    tracked = tracked or {}
    extra = []
    for out, col in tracked.items():
        extra += [F.col(f"o_{col}").alias(f"old_{out}"), F.col(f"n_{col}").alias(f"new_{out}")]
    return changed.select(
        F.col("_key").alias(key), change.alias("change_type"), F.lit(actor).alias("changed_by"), *extra
    )


def rule_change_log(before: DataFrame, after: DataFrame, actor: str = "system") -> DataFrame:
    """Changes of rule definitions with old and new SQL, action and active flag."""
    out = change_audit(
        before, after, "id", actor, "active_flag",
        {"sql": "sql_statement", "action": "action", "active": "active_flag"},
    )
    return out.select(
        F.col("id").alias("rule_id"), "change_type", "changed_by", "old_sql", "new_sql",
        "old_action", "new_action", "old_active", "new_active",
    )
