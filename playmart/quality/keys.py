"""Not-null, unique key and foreign key checks, run before and after the star schema is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.errors import ConstraintError
from playmart.operators.constraints import find_duplicate_keys
from playmart.operators.merging import union_all
from playmart.plans import star
from playmart.schemas import (
    ARTISTS,
    FOREIGN_KEYS,
    SONGPLAY,
    SONGS,
    STAR_TABLES,
    USERS,
    Table,
)
from playmart.sources.scratch import checkpoint
from playmart.sources.warehouse import Warehouse


def count_missing_values(
    events: DataFrame, catalogue: DataFrame, *, load_stamped: bool = False
) -> DataFrame:
    """Count candidate rows, rows missing a required value and nulls per column for each table loaded from staging.

    With ``load_stamped``, plays use the load time as their start time, so the event timestamp is not required.
    """
    source_columns = {"p_user_id": "se_userid", "p_session_id": "se_sessionid"}
    if not load_stamped:
        source_columns["p_start_time"] = "se_ts"
    # Only nullness matters here, so reducing values to flags leaves just a few rows per song to join.
    plays = star.count_matched_pairs(
        events,
        catalogue,
        {
            name: f"nvl2({source}, true, NULL)"
            for name, source in source_columns.items()
        },
    )
    candidates_by_table = {SONGPLAY: plays} | _project_dimensions(events, catalogue)

    def build_count_sql(condition: str) -> str:
        return f"coalesce(sum(p_copies) FILTER (WHERE {condition}), 0)"

    def count_nulls(table: Table, candidates: DataFrame) -> DataFrame:
        null_conditions = {
            name: f"{name} IS NULL"
            for name in table.required
            if name in candidates.columns
        }
        null_counts_sql = ", ".join(
            f"'{name}', {build_count_sql(condition)}"
            for name, condition in null_conditions.items()
        )
        return star.with_copies(candidates).selectExpr(
            f"'{table.name}' AS table_name",
            f"{build_count_sql('true')} AS offered_rows",
            f"{build_count_sql(' OR '.join(null_conditions.values()))} AS violating_rows",
            f"map({null_counts_sql}) AS null_rows",
        )

    return union_all(
        count_nulls(table, candidates)
        for table, candidates in candidates_by_table.items()
    )


def null_report(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per required column loaded from staging, with the number of nulls it would receive."""
    return (
        count_missing_values(events, catalogue)
        .selectExpr(
            "table_name",
            "offered_rows",
            "explode(null_rows) AS (column_name, null_rows)",
        )
        .selectExpr(
            "table_name",
            "column_name",
            "offered_rows",
            "null_rows",
            "null_rows = 0 AS passed",
        )
    )


def duplicate_report(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Report duplicate dimension keys in staging. More than one variant indicates conflicting rows."""
    return union_all(
        find_duplicate_keys(candidates, table).selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.key[0]}) AS key_value",
            "row_count",
            "variants",
        )
        for table, candidates in _project_dimensions(events, catalogue).items()
    )


def audit_star(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct keys, keys referenced by plays and orphaned foreign keys for each star schema table.

    Keys and their references are counted in one aggregation, which avoids a skewed join or shuffle on popular songs.
    """
    fact = warehouse.read(SONGPLAY)

    def audit_table(table: Table) -> DataFrame:
        is_fact = table is SONGPLAY
        keys = warehouse.read(table).selectExpr(
            f"{table.key[0]} AS key", "1 AS rows", f"{is_fact} AS used"
        )
        if not is_fact:
            keys = keys.union(fact.selectExpr(FOREIGN_KEYS[table], "0", "true"))
        return (
            keys.groupBy("key")
            .agg(F.expr("sum(rows) AS rows"), F.expr("any(used) AS used"))
            .selectExpr(
                f"'{table.name}' AS table_name",
                "coalesce(sum(rows), 0) AS row_count",
                "count_if(rows > 0) AS distinct_keys",
                "count_if(rows > 0 AND used) AS used_keys",
                "count_if(rows = 0) AS missing_keys",
            )
        )

    return union_all(audit_table(table) for table in STAR_TABLES)


def verify_star(warehouse: Warehouse) -> DataFrame:
    """Return the star schema audit, or raise ``ConstraintError`` on duplicate keys or orphaned foreign keys."""
    audit = checkpoint(audit_star(warehouse))
    if violations := audit.where(
        "row_count > distinct_keys OR missing_keys > 0"
    ).collect():
        raise ConstraintError(
            f"the star is inconsistent: {[row.asDict() for row in violations]}"
        )
    return audit


def _project_dimensions(
    events: DataFrame, catalogue: DataFrame
) -> dict[Table, DataFrame]:
    return {
        USERS: star.project_users(events),
        SONGS: star.project_songs(catalogue),
        ARTISTS: star.project_artists(catalogue),
    }
