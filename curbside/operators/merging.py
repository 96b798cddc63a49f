"""Upsert as a DataFrame transformation that returns the merged table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from curbside.broadcasting import fits_broadcast
from curbside.functions.sql_text import identifier
from curbside.operators.lookups import join_null_safe
from curbside.operators.salting import (
    SALT,
    replicate_per_salt,
    collect_salts,
    with_salt,
)
from curbside.scratch import Scratch


def merge_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Upsert ``source`` into ``target`` on null-safe keys, adding each row's ``outcome``.

    ``source`` must have one row per key. Matching target rows take its values and are marked
    ``updated``, or ``confirmed`` if unchanged. Unmatched source rows are ``inserted``, with null
    in target-only columns. Unmatched target rows are ``untouched``.

    The source is first joined to just the target's keys to separate updates from inserts. Full
    target rows are then joined to the updates only: by broadcast if there are few, otherwise by a
    salted shuffle that spreads hot keys across tasks. The result reads from ``scratch``.
    """
    target_cols = [identifier(name) for name in target.columns if name != "outcome"]
    update_cols = [identifier(name) for name in source.columns if name not in keys]
    preserved_cols = [name for name in target_cols if name not in update_cols]
    target = with_salt(target, f"xxhash64({', '.join(preserved_cols)})")

    source = scratch.store(source)
    candidates = target
    source_keys = source.select(*keys)
    if fits_broadcast(source_keys, source.count()):
        candidates = join_null_safe(target, broadcast(source_keys), keys, "left_semi")
    salts_by_key = candidates.groupBy(*keys).agg(collect_salts())
    matched_df = scratch.store(join_null_safe(source, salts_by_key, keys))

    updates = replicate_per_salt(matched_df).selectExpr(
        *keys, SALT, f"struct({', '.join(update_cols)}) AS _new"
    )
    merged_cols = [
        (
            f"if(_new IS NULL, {name}, _new.{name}) AS {name}"
            if name in update_cols
            else name
        )
        for name in target_cols
    ]
    outcome = f"""CASE
        WHEN _new IS NULL THEN 'untouched'
        WHEN {" AND ".join(f"{name} <=> _new.{name}" for name in update_cols)} THEN 'confirmed'
        ELSE 'updated'
    END AS outcome"""
    joined_df = join_null_safe(target, updates, [*keys, SALT], "left")
    inserts = join_null_safe(source, matched_df.select(*keys), keys, "left_anti")
    return joined_df.selectExpr(*merged_cols, outcome).unionByName(
        inserts.withColumn("outcome", lit("inserted")), allowMissingColumns=True
    )
