"""Resolution of order-dependent outcomes, as if requests were applied sequentially.

A join resolves only one step of a dependency chain per pass, and chains can be arbitrarily long.
Dependent requests are therefore range-partitioned into slices of bounded size, and a task
processes each slice in arrival order. Cross-slice dependencies are deferred to the next pass.
Each pass fully resolves at least its first slice, and usually almost all requests.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, when

from cohortloom.operators import skew
from cohortloom.operators.skew import SLICE
from cohortloom.sources.scratch import checkpoint, materialize

# State of a key after the earlier batches in a slice: unclaimed, possibly acquired or acquired.
_FREE, _IN_DOUBT, _WON = range(3)


def find_conflicting_batches(claims: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``batch_id`` of each batch that claims a key acquired by an earlier batch.

    ``claims`` has one row per batch and ``key``, with a flag for whether the batch is ``eligible``.
    A batch acquires all of its keys if it is eligible and has no conflict, and otherwise none.
    """
    conflict_dfs = []
    while True:
        blocked = checkpoint(_resolve_conflicts_in_slices(claims, list(key)))
        conflict_dfs.append(blocked.filter("beaten").select("batch_id"))
        if blocked.filter("NOT beaten").isEmpty():
            return reduce(DataFrame.unionByName, conflict_dfs)
        unresolved = claims.join(blocked.filter("NOT beaten"), "batch_id", "left_semi")
        acquired_keys = (
            claims.filter("eligible")
            .join(blocked, "batch_id", "left_anti")
            .select(*key, col("batch_id").alias("winner"))
        )
        conflicting_claims = unresolved.join(acquired_keys, list(key)).filter(
            "winner < batch_id"
        )
        conflict_dfs.append(
            checkpoint(conflicting_claims.select("batch_id").distinct())
        )
        claims = materialize(unresolved.join(conflict_dfs[-1], "batch_id", "left_anti"))


def find_requests_with_parent(requests: DataFrame) -> DataFrame:
    """Return the ``request_id`` of each request whose parent row exists when it arrives.

    ``requests`` has request_id, id, parent_id and ``supported``, which is true if no new parent is
    needed. Any other request becomes supported once an earlier supported one inserts its parent.
    """

    def propagate_support(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("request_id")
        ids = rows["id"].unique()
        id_indices, parent_indices = (
            pc.index_in(rows[name], ids).fill_null(len(ids)).to_numpy()
            for name in ("id", "parent_id")
        )
        is_supported = rows["supported"].to_numpy().copy()
        is_inserted = bytearray(len(ids) + 1)
        for i, (id_index, parent_index) in enumerate(zip(id_indices, parent_indices)):
            if is_supported[i] or is_inserted[parent_index]:
                is_supported[i] = is_inserted[id_index] = True
        return rows.drop_columns("supported").append_column(
            "supported", pa.array(is_supported)
        )

    columns = ["request_id", "id", "parent_id"]
    supported_dfs = []
    while True:
        supported_dfs.append(requests.filter("supported").select("request_id"))
        parents = requests.groupBy(col("id").alias("parent_id")).agg(
            F.min("request_id").alias("first_asked"),
            expr("min(request_id) FILTER (WHERE supported)").alias("first_present"),
        )
        unsupported = requests.filter("NOT supported")
        pending = checkpoint(
            skew.join_lookup(unsupported, parents, ["parent_id"], "request_id")
            .filter("first_asked < request_id")
            .selectExpr(
                *columns, "coalesce(first_present < request_id, false) AS supported"
            )
        )
        if pending.filter("supported").isEmpty():
            return reduce(DataFrame.unionByName, supported_dfs)
        sliced = skew.with_range_slices(pending, "request_id")
        requests = materialize(
            sliced.groupBy(SLICE).applyInArrow(propagate_support, sliced.schema)
        )


def _resolve_conflicts_in_slices(claims: DataFrame, key: list[str]) -> DataFrame:
    """Return the batches blocked in this pass: a definite conflict if ``beaten``, else unresolved."""

    def resolve_slice(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("batch_id")
        shared_keys = rows["shared_key"].drop_null().unique()
        batch_ids, starts = np.unique(rows["batch_id"].to_numpy(), return_index=True)
        key_indices = pc.index_in(rows["shared_key"], shared_keys).fill_null(
            len(shared_keys)
        )
        keys_by_batch = np.split(key_indices.to_numpy(), starts[1:])
        eligible = rows["eligible"].to_numpy()[starts]
        claimed_earlier = rows["wanted_earlier"].fill_null(False).to_numpy()
        conflict_states = np.maximum.reduceat(
            np.where(claimed_earlier, _IN_DOUBT, _FREE), starts
        )
        key_states = np.full(len(shared_keys) + 1, _FREE)
        for i, keys in enumerate(keys_by_batch):
            conflict_states[i] = max(conflict_states[i], key_states[keys].max())
            if eligible[i] and conflict_states[i] != _WON:
                key_states[keys[keys < len(shared_keys)]] = (
                    _WON if conflict_states[i] == _FREE else _IN_DOUBT
                )
        result = pa.table({"batch_id": batch_ids, "beaten": conflict_states == _WON})
        return result.filter(conflict_states != _FREE)

    sliced = skew.with_range_slices(claims, "batch_id")
    first_slice = F.min(when(col("any_eligible"), col(SLICE))).over(
        Window.partitionBy(*key)
    )
    contended_keys = (
        sliced.groupBy(*key, SLICE)
        .agg((count("*") > 1).alias("shared"), F.max("eligible").alias("any_eligible"))
        .withColumn("wanted_earlier", first_slice < col(SLICE))
        .filter("shared OR wanted_earlier")
    )
    # Send each task only the keys shared within its slice, so even a huge batch yields few rows.
    shared_key = when(col("shared"), concat_ws("/", *key)).alias("shared_key")
    return (
        sliced.join(contended_keys, [*key, SLICE])
        .select(SLICE, "batch_id", "eligible", "wanted_earlier", shared_key)
        .distinct()
        .groupBy(SLICE)
        .applyInArrow(resolve_slice, "batch_id bigint, beaten boolean")
    )
