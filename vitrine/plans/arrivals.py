"""Adding newly arrived raw rows to a published clean layer, without cleaning everything again.

Six tables only grow: the new rows are written as files of their own, and the layer's next version names them beside
the earlier ones. Reviews and geolocation keep one row per key, which new rows can change. There the touched keys are
reduced again from all their raw rows, so the layer always equals a full load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.columns import strip_spaces
from vitrine.operators.cleaning import LOAD_TIME_COLUMN
from vitrine.plans.loads import ConstraintViolation
from vitrine.plans.silver import CLEAN_NAMES, CLEANERS
from vitrine.plans.validation import arrival_violations
from vitrine.session import stored
from vitrine.sources import layers

# Raw table with one clean row per key -> that key in the raw and in the clean table.
REDUCED = {
    "order_reviews": (F.col, "review_id", "id_avaliacao"),
    "geolocation": (strip_spaces, "geolocation_zip_code_prefix", "prefixo_cep"),
}
MOST_PARTS = 50  # a table in more parts is written anew, so that its files don't become many and small


def add_arrival(
    spark: SparkSession, earlier: Mapping[str, DataFrame], arriving: Mapping[str, DataFrame], root: str, arrival: str,
    as_of: dt.datetime,
) -> DataFrame:
    """Add the raw rows ``arriving`` to the clean layer at ``root`` and publish all tables together.

    ``earlier`` has the raw rows that the layer was built from. Rows that are new or changed carry ``as_of`` as their
    load time, all others keep theirs. If the combined layer breaks a key or the score check,
    :class:`~vitrine.plans.loads.ConstraintViolation` is raised and the layer stays as it was. An arrival is known by its
    name: adding it again changes nothing.

    Returns ``table_name, rows_before, rows_added, rows_replaced, rows_after``. Replaced rows have an old key and
    another value in any column but the load time.
    """
    run_id = layers.run_of_arrival(spark, root, arrival) or _added(spark, earlier, arriving, root, arrival, as_of)
    names = CLEAN_NAMES.values()
    before = layers.run_parts(spark, root, layers.run_before(spark, root, run_id), names)
    after = layers.run_parts(spark, root, run_id, names)
    sizes = layers.row_counts(layers.read_parts(spark, root, before)).withColumnRenamed("row_count", "rows_before").join(
        layers.row_counts(layers.read_parts(spark, root, after)).withColumnRenamed("row_count", "rows_after"), "table_name"
    )
    replaced = F.lit(0).cast("long")
    for name, rows in layers.replaced_rows(spark, root, run_id).items():
        replaced = F.when(F.col("table_name") == name, F.lit(rows).cast("long")).otherwise(replaced)
    return sizes.select(
        "table_name", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_added"),
        replaced.alias("rows_replaced"), "rows_after",
    )


def _added(spark, earlier, arriving, root: str, arrival: str, as_of: dt.datetime) -> str:
    current = layers.run_parts(spark, root, layers.current_run(spark, root), CLEAN_NAMES.values())
    present = layers.read_parts(spark, root, current)
    run_id, run_dir = layers.new_run(root)
    written, parts, replaced = {}, {}, {}
    for raw_name, name in CLEAN_NAMES.items():
        kept = present[name]
        if raw_name not in REDUCED:
            written[name] = CLEANERS[raw_name](arriving[raw_name], as_of)
        elif arriving[raw_name].isEmpty():
            parts[name] = current[name]
            continue
        else:
            renewed = _renewed(raw_name, earlier[raw_name], arriving[raw_name], kept, as_of)
            written[name], changed = renewed.drop("_changed"), renewed.where("_changed")
            replaced[name] = changed.count()
            if replaced[name]:
                key = REDUCED[raw_name][2]
                kept = _with_keys(kept, key, changed.select(F.col(key).alias("_key")), "left_anti")
        parts[name] = [*current[name], run_id]
        if replaced.get(name) or len(parts[name]) > MOST_PARTS:
            written[name], parts[name] = kept.unionByName(written[name]), [run_id]
    layers.write_tables(written, run_dir)
    combined = layers.read_parts(spark, root, parts)
    added = {name: layers.read_parts(spark, root, {name: [run_id]})[name] if name in written else combined[name].limit(0)
             for name in parts}
    violations = arrival_violations(added, combined)
    if any(violations.values()):
        raise ConstraintViolation(f"arrival {arrival} not added: violations {violations}")
    layers.publish(spark, root, run_id, parts, parts, arrival, replaced)
    return run_id


def _renewed(raw_name: str, earlier: DataFrame, arriving: DataFrame, present: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The clean rows that are new or, with ``_changed``, differ from the present ones, after reducing their keys again.

    Few arriving keys are old ones as a rule. These are found by the keys alone and stored, so that Spark knows how few
    they are and needn't shuffle whole tables to find their rows.
    """
    read, raw_key, key = REDUCED[raw_name]
    touched = arriving.select(read(raw_key).alias("_key")).distinct()
    old = stored(_with_keys(touched, "_key", present.select(F.col(key).alias("_old_key")), "left_semi"), "arrivals")
    again = _with_keys(earlier, read(raw_key), old, "left_semi").unionByName(arriving)
    held = _with_keys(present, key, old, "left_semi").select(F.col(key).alias("_key"), F.struct(*present.columns).alias("_old"))
    fresh = _with_keys(CLEANERS[raw_name](again, as_of), key, stored(held, "arrivals"), "left")
    fresh = fresh.where(F.col("_old").isNull() | ~_unchanged(present.columns))
    return stored(fresh.select(*present.columns, F.col("_old").isNotNull().alias("_changed")), "arrivals", "zstd")


def _with_keys(table: DataFrame, key: Column | str, keys: DataFrame, how: str) -> DataFrame:
    """``table`` joined with ``keys`` by the first column of these; NULL is a key like any other."""
    return table.join(keys, (F.col(key) if isinstance(key, str) else key).eqNullSafe(F.col(keys.columns[0])), how)


def _unchanged(columns: list[str]) -> Column:
    values = [c for c in columns if c != LOAD_TIME_COLUMN]
    return F.struct(*values).eqNullSafe(F.struct(*[F.col("_old")[c].alias(c) for c in values]))
