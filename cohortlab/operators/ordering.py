"""Running totals and ranks over an ordered table, without a single-task window.

A window ordered over a whole table (or over one huge group, such as a subject
holding a large share of all rows) runs in one task.  Instead:

1. ``orderBy`` range-partitions and sorts the rows by (group, order) across
   the cluster;
2. an Arrow pass over each sorted partition computes partition-local running
   sums per group, in order;
3. per (partition, group) totals are summed into a carry: because rows are
   globally sorted, only the first group of a partition can continue from
   earlier partitions, so the carry table has at most one row per partition
   and is broadcast with that bound;
4. each row adds its partition's carry.

The output of step 2 is checkpointed, so steps 3 and 4 read one stored
partitioning; recomputing the sort for each of them could partition the rows
differently.

Results do not depend on the partitioning, provided the order columns make a
total order (callers add a unique key as the last order column).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import quote
from cohortlab.session import materialize

PID = "_pid"


def _group_starts(columns) -> np.ndarray:
    """True where a row's key differs from the previous row's (row 0 left False).

    Adjacent rows compare column by column in Arrow; two NULLs count as equal.
    """
    import pyarrow.compute as pc

    n = len(columns[0])
    starts = np.zeros(n, dtype=bool)
    if n < 2:
        return starts
    for c in columns:
        cur, prev = c.slice(1), c.slice(0, n - 1)
        differs = pc.not_equal(cur, prev)
        null_mismatch = pc.xor(pc.is_null(cur), pc.is_null(prev))
        differs = pc.or_(pc.fill_null(differs, False), null_mismatch)
        starts[1:] |= differs.to_numpy(zero_copy_only=False)
    return starts


def _local_running(group_cols: Sequence[str], value_cols: Sequence[str], out_cols: Sequence[str]):
    """Per-partition pass: running sums per group, in the partition's order."""

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        prev_key = None
        carry = np.zeros(len(value_cols))
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            vals = np.column_stack([
                rb.column(v).to_numpy(zero_copy_only=False).astype(float) for v in value_cols
            ]) if value_cols else np.zeros((n, 0))
            vals = np.nan_to_num(vals, nan=0.0)
            if group_cols:
                starts = _group_starts([rb.column(g) for g in group_cols])
                first = tuple(rb.column(g)[0].as_py() for g in group_cols)
                starts[0] = first != prev_key
                prev_key = tuple(rb.column(g)[n - 1].as_py() for g in group_cols)
            else:
                starts = np.zeros(n, dtype=bool)
            cs = np.cumsum(vals, axis=0)
            seg = np.cumsum(starts)  # segment id; 0 means continuing the previous batch's group
            # value of cs just before each segment start, broadcast over the segment
            before = np.zeros_like(cs)
            start_idx = np.flatnonzero(starts)
            base = np.zeros((len(start_idx) + 1, cs.shape[1]))
            for j, s in enumerate(start_idx):
                base[j + 1] = cs[s - 1] if s > 0 else 0.0
            before = base[seg]
            local = cs - before
            cont = seg == 0
            local[cont] += carry
            carry = local[-1].copy()
            arrays = [rb.column(i) for i in range(rb.num_columns)]
            names = list(rb.schema.names)
            arrays.append(pa.array(np.full(n, pid, dtype=np.int32)))
            names.append(PID)
            for j, name in enumerate(out_cols):
                arrays.append(pa.array(local[:, j]))
                names.append(name)
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def _sorted(df: DataFrame, keys: Sequence[Column], partitions: int | None) -> DataFrame:
    """The rows in order of the keys, over a given number of partitions or as many as Spark chooses."""
    if partitions is None:
        return df.orderBy(*keys)
    return df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)


def sums_of_equal(df: DataFrame, keys: Sequence[str], sums: Sequence[str], partitions: int | None = None) -> DataFrame:
    """One row per distinct keys, with the totals of the long columns ``sums``.

    For keys that hardly repeat, where a grouping would hold a hash table of nearly all rows
    in memory: here equal keys are neighbours in a sorted partition, and sorting can spill.
    """
    ordered = _sorted(df.select(*keys, *sums), [F.col(k) for k in keys], partitions)

    def run(batches):
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last row waits, as the next batch may go on with its keys.
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            starts = _group_starts([table[k].combine_chunks() for k in keys])
            starts[0] = True
            at = np.flatnonzero(starts)
            added = [pa.array(np.add.reduceat(table[s].to_numpy(), at)) for s in sums]
            found = pa.RecordBatch.from_arrays(
                [*(table[k].combine_chunks().take(pa.array(at)) for k in keys), *added], schema=batch.schema)
            last = found.slice(len(at) - 1)
            yield found.slice(0, len(at) - 1)
        if last is not None:
            yield last

    return ordered.mapInArrow(run, ordered.schema)


def running_totals(df: DataFrame, group_cols: Sequence[str], order: Sequence[str | tuple[str, str]],
                   values: dict[str, Column], prefix: str = "cum_", partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``values`` within each group, in ``order``.

    ``order`` lists column names, ascending, or (name, 'desc') pairs; it must
    make a total order within a group.  Returns the input rows
    with one ``<prefix><name>`` double column per value.  ``partitions`` bounds the rows
    that one task sorts; without it Spark chooses.
    """
    # The Arrow map cannot take dotted names, so columns travel under
    # positional names and get their own names back at the end.
    original = list(df.columns)
    safe = {c: f"_c{i}" for i, c in enumerate(original)}
    src = df.withColumns({f"_v_{k}": v.cast("double") for k, v in values.items()})
    src = src.select(*[F.col(quote(c)).alias(safe[c]) for c in original],
                     *[f"_v_{k}" for k in values])
    value_cols = [f"_v_{k}" for k in values]
    local_cols = [f"_l_{k}" for k in values]
    group_cols = [safe[g] for g in group_cols]
    sort_keys = [F.col(g) for g in group_cols] + [_rename_order(o, safe) for o in order]
    ordered = _sorted(src, sort_keys, partitions)
    out_schema = T.StructType(list(ordered.schema.fields)
                              + [T.StructField(PID, T.IntegerType(), False)]
                              + [T.StructField(c, T.DoubleType(), False) for c in local_cols])
    # The pass output is stored once: the per-partition totals and the rows
    # below must see the same partitioning, and two range exchanges over the
    # same input may choose different bounds (their samples depend on the
    # order in which shuffled rows arrive).
    local = materialize(ordered.mapInArrow(
        _local_running(list(group_cols), value_cols, local_cols), out_schema))
    # Totals per (partition, group), then what earlier partitions add to each
    # partition's first group.  At most one carried row per partition.
    totals = local.groupBy(PID, *group_cols).agg(
        *[F.sum(c).alias(c) for c in value_cols], F.count(F.lit(1)).alias("_n"))
    base = Window.partitionBy(*group_cols) if group_cols else Window
    w = base.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = (totals
             .select(PID, *group_cols, F.count(F.lit(1)).over(w).alias("_earlier"),
                     *[F.sum(c).over(w).alias(f"_o_{c}") for c in value_cols])
             .where(F.col("_earlier") > 0)
             .drop("_earlier"))
    # NULL is a group like any other.
    keys = [PID, *group_cols]
    carry = carry.withColumnsRenamed({k: f"_c_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys]
    joined = local.join(F.broadcast(carry), same, "left")
    result = joined.withColumns({
        f"{prefix}{k}": F.col(lc) + F.coalesce(F.col(f"_o_{vc}"), F.lit(0.0))
        for k, lc, vc in zip(values, local_cols, value_cols)})
    return result.select(*[F.col(safe[c]).alias(c) for c in original],
                         *[f"{prefix}{k}" for k in values])


def _rename_order(o, safe: dict[str, str]) -> Column:
    """An order key on the positional names: a column name, or (name, 'desc')."""
    if isinstance(o, str):
        return F.col(safe[o])
    name, direction = o
    c = F.col(safe[name])
    return c.desc() if direction == "desc" else c.asc()


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[str | tuple[str, str]],
                name: str = "rank") -> DataFrame:
    """1-based position of each row within its group, in ``order`` (a total order)."""
    out = running_totals(df, group_cols, order, {"_one": F.lit(1)}, prefix="_cum")
    return out.withColumn(name, F.col("_cum_one").cast("long")).drop("_cum_one")
