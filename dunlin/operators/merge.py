"""MERGE semantics as a DataFrame transform."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTION = "_action"
INSERTED = "inserted"
MATCHED = "matched"
UNTOUCHED = "untouched"


def take(*columns: str, when: str = "true") -> dict[str, str]:
    """Build update expressions that copy columns from the incoming row, including nulls, if a SQL condition holds."""
    return {name: f"if({when}, incoming.{name}, stored.{name})" for name in columns}


def merge_rows(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, str],
    *,
    corrections: DataFrame | None = None,
    bucketed_by: Sequence[str] = (),
    complete: bool = False,
) -> DataFrame:
    """Upsert `incoming` into `stored` and return the result, with each row's merge action in `ACTION`.

    Args:
        stored: The target rows, one per key.
        incoming: The source rows with the same columns, one per key.
        keys: The merge key columns; never null.
        update: New value of each column to update on a match, as SQL over `stored.*` and `incoming.*`.
        corrections: Overrides, one row per key. Non-null values are applied after the merge.
        bucketed_by: The keys by which `stored` is already partitioned, so that it isn't shuffled.
        complete: Whether the untouched rows will be deleted. If so, their `update` columns are set to null, so that
            stored values that are no longer needed are neither read nor shuffled.
    """
    overrides = (
        {}
        if corrections is None
        else {name: f"_new_{name}" for name in corrections.drop(*keys).columns}
    )

    def build_merge_expr(name: str) -> str:
        on_match = f"WHEN _incoming THEN {update[name]}" if name in update else ""
        otherwise = "" if complete and name in update else f"ELSE stored.{name}"
        value = (
            f"CASE WHEN _stored IS NULL THEN incoming.{name} {on_match} {otherwise} END"
        )
        return (
            f"coalesce({overrides[name]}, {value}) AS {name}"
            if name in overrides
            else f"{value} AS {name}"
        )

    def build_key_condition(key: str) -> str:
        # An equality on a non-bucket key would make Spark shuffle both sides by all the keys.
        if bucketed_by and key not in bucketed_by:
            return f"stored.{key} >= incoming.{key} AND stored.{key} <= incoming.{key}"
        return f"stored.{key} = incoming.{key}"

    source = incoming.selectExpr("*", "true AS _incoming")
    if corrections is not None:
        source = source.join(
            corrections.withColumnsRenamed(overrides), list(keys), "full"
        )
    target = stored.selectExpr("*", "true AS _stored").alias("stored")
    keys_match = " AND ".join(map(build_key_condition, keys))
    joined = target.join(source.alias("incoming"), F.expr(keys_match), "full").filter(
        "_stored OR _incoming"
    )
    action = f"CASE WHEN _stored IS NULL THEN '{INSERTED}' WHEN _incoming THEN '{MATCHED}' ELSE '{UNTOUCHED}' END"
    return joined.selectExpr(
        *map(build_merge_expr, stored.columns), f"{action} AS {ACTION}"
    )
