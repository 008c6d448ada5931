"""Incremental referral counts from a stream of sign-ups, which may arrive out of order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, posexplode

from cohortloom.operators import referrals
from cohortloom.sources.scratch import checkpoint
from cohortloom.sources.warehouse import (
    Append,
    Change,
    Layout,
    Upsert,
    Warehouse,
    id_range_partition_sql,
)
from cohortloom.streaming.runner import StreamJob

SIGN_UPS = "referral_sign_ups"
COUNTS = "referral_counts"


def build_referral_influence_job(
    warehouse: Warehouse, customers: DataFrame, max_depth: int = referrals.MAX_DEPTH
) -> StreamJob:
    """Build a job that maintains direct and indirect referral counts, updating only affected rows.

    Counts are stored per depth, including for referrers whose own sign-up hasn't arrived yet. Each
    new customer and any descendants already counted for them are credited to their referrer, and
    these deltas are then propagated up the referral graph.
    """
    depth_cols = [f"depth_{depth}" for depth in range(1, max_depth + 1)]

    def read_counts(roots_df: DataFrame) -> DataFrame:
        return warehouse.read_near(COUNTS, roots_df).join(
            roots_df, "root_id", "left_semi"
        )

    def propagate_to_ancestors(
        level_df: DataFrame, batch_df: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the deltas per ancestor level, reading only the sign-up partitions each hop needs."""
        for hop in range(max_depth):
            if hop:
                sign_ups_df = warehouse.read_near(
                    SIGN_UPS, level_df.withColumnRenamed("root_id", "id")
                )
                level_df = level_df.join(
                    sign_ups_df.unionByName(batch_df), expr("root_id = id")
                ).selectExpr("referrer_id AS root_id", "depth + 1 AS depth", "referred")
            level_df = checkpoint(
                level_df.filter(
                    f"root_id IS NOT NULL AND referred > 0 AND depth <= {max_depth}"
                )
                .groupBy("root_id", "depth")
                .agg(F.sum("referred").alias("referred"))
            )
            yield level_df

    def build_changes(batch_df: DataFrame) -> list[Change]:
        new_roots_df = batch_df.withColumnRenamed("id", "root_id")
        descendants_df = new_roots_df.join(read_counts(new_roots_df), "root_id").select(
            "referrer_id", posexplode(array(*depth_cols)).alias("position", "referred")
        )
        direct_df = batch_df.selectExpr(
            "referrer_id AS root_id", "1 AS depth", "1L AS referred"
        )
        seed_df = direct_df.union(
            descendants_df.selectExpr("referrer_id", "position + 2", "referred")
        )
        deltas_df = (
            reduce(DataFrame.unionByName, propagate_to_ancestors(seed_df, batch_df))
            .selectExpr(
                "root_id",
                "false AS arrived",
                *(
                    f"IF(depth = {n}, referred, 0) AS {name}"
                    for n, name in enumerate(depth_cols, 1)
                ),
            )
            .union(batch_df.selectExpr("id", "true", *["0L"] * max_depth))
        )
        updated_df = (
            deltas_df.unionByName(read_counts(deltas_df))
            .groupBy("root_id")
            .agg(
                F.max("arrived").alias("arrived"),
                *(F.sum(name).alias(name) for name in depth_cols),
            )
        )
        return [Append(SIGN_UPS, batch_df), Upsert(COUNTS, updated_df, ["root_id"])]

    def read_result() -> DataFrame:
        return (
            warehouse.read(COUNTS)
            .filter("arrived")
            .selectExpr(
                "root_id",
                f"CAST({depth_cols[0]} AS int) AS direct_refs",
                f"CAST({' + '.join(['0', *depth_cols[1:]])} AS int) AS indirect_refs",
            )
        )

    depth_ddl = ", ".join(f"{name} bigint" for name in depth_cols)
    return StreamJob(
        name="referral_influence",
        warehouse=warehouse,
        rows=customers.select("id", "referrer_id"),
        schemas={
            SIGN_UPS: "id bigint, referrer_id bigint",
            COUNTS: f"root_id bigint, arrived boolean, {depth_ddl}",
        },
        layouts={
            SIGN_UPS: Layout(id_range_partition_sql("id")),
            COUNTS: Layout(id_range_partition_sql("root_id")),
        },
        changes=build_changes,
        result=read_result,
    )
