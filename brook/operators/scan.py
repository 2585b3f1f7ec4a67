"""Ordered running aggregates that stay balanced when one key is huge.

``running(df, keys, order, aggs)`` adds, to every row, aggregates over the
rows of the same key up to that row in ``order`` (one output row per input
row). With no keys the scan runs over the whole table in order, which gives
global watermarks and global row numbers.

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task, so
a key holding a third of the data becomes a third of the job in one task.
Instead:

1. ``repartitionByRange`` on (keys, order) cuts the sorted sequence into
   partitions of similar size; a hot key spans many of them.
2. Each partition is scanned in order (``mapInPandas``, vectorized numpy).
3. A summary of one row per partition (its first key and the state of its
   last key, from its two outermost rows) goes through a tiny ordered pass that computes, per partition,
   the carry-in from earlier partitions of the same key. Its size is the
   partition count, so broadcasting it is always safe.
4. A broadcast join on the partition id adds the carry to the rows of the
   partition's first key.

The scan output is written once to the shared work folder and both the
summary and the final join read that table, so they agree on partitions.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.session import new_work_dir, shuffle_partitions

KINDS = ("sum", "count", "max", "min", "first", "last", "max_before", "top", "session")


@dataclass(frozen=True)
class Agg:
    """One running aggregate.

    kind: ``sum`` (nulls count 0), ``count`` (rows), ``max`` / ``min``
    (nulls ignored), ``max_before`` (max over strictly earlier rows),
    ``first`` (value of the key's first row, null or not), ``last``
    (latest non-null value, carried forward), ``top``
    (the ``n`` largest values, descending, repeats kept), ``session`` (the
    start of the row's session: ``col`` is the order, a non-null integer
    time, and rows at most ``n`` apart belong to one session).
    """

    kind: str
    col: str | None
    out: str
    n: int = 3

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")
        if self.kind != "count" and self.col is None:
            raise ValueError(f"{self.kind} needs a column")


def sort_exprs(keys: list[str], order: list[Column | str]) -> list[Column]:
    exprs = [F.col(k).asc_nulls_first() for k in keys]
    for o in order:
        exprs.append(F.col(o).asc_nulls_first() if isinstance(o, str) else o)
    return exprs


def _out_type(agg: Agg, schema: T.StructType) -> T.DataType:
    if agg.kind == "count":
        return T.LongType()
    src = schema[agg.col].dataType
    if agg.kind == "sum":
        return T.DoubleType() if isinstance(src, (T.FloatType, T.DoubleType)) else T.LongType()
    if agg.kind == "top":
        return T.ArrayType(src)
    return src


def _is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def _state_fields(aggs: list[Agg], schema: T.StructType) -> list[T.StructField]:
    fields = []
    for a in aggs:
        fields.append(T.StructField(a.out, _out_type(a, schema), True))
        if a.kind == "max_before":
            fields.append(T.StructField(f"__incl_{a.out}", _out_type(a, schema), True))
        if a.kind == "session":
            fields.append(T.StructField(f"__seg_{a.out}", T.BooleanType(), True))
            fields.append(T.StructField(f"__last_{a.out}", _out_type(a, schema), True))
    return fields


def _py(v):
    """A pandas / numpy scalar as a plain Python value, missing as None."""
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_py(x) for x in v]
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v.item() if hasattr(v, "item") else v


def _key_of(pdf: pd.DataFrame, keys: list[str], i: int) -> tuple:
    return tuple(_py(pdf[k].iat[i]) for k in keys)


def _combine(agg: Agg, carry, local):
    """Fold the state of earlier rows (carry) into a later run's value.

    Only called when earlier rows of the same key exist; for ``first`` their
    first value wins even when it is null.
    """
    if agg.kind == "first":
        return carry
    if carry is None:
        return local
    if agg.kind in ("sum", "count"):
        return (carry or 0) + (local or 0)
    if agg.kind in ("max", "max_before"):
        vals = [v for v in (carry, local) if v is not None]
        return max(vals) if vals else None
    if agg.kind == "min":
        vals = [v for v in (carry, local) if v is not None]
        return min(vals) if vals else None
    if agg.kind == "last":
        return local if local is not None else carry
    if agg.kind == "top":
        return heapq.nlargest(agg.n, list(carry or []) + list(local or []))
    raise ValueError(agg.kind)


def _scan_batch(pdf, keys, aggs, types, state):
    """Scan one sorted batch; ``state`` is (key, {out: value}) of the open run."""
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for k in keys:
        codes, _ = pd.factorize(pdf[k], use_na_sentinel=True)
        change[1:] |= codes[1:] != codes[:-1]
    continues = state is not None and state[0] == _key_of(pdf, keys, 0)
    run_id = np.cumsum(change) - 1
    starts = np.flatnonzero(change)
    start_pos = starts[run_id]
    run0 = run_id == 0
    carry = state[1] if continues else {}
    out = {}
    for a in aggs:
        dt = types[a.out]
        if a.kind == "count":
            v = (np.arange(n) - start_pos + 1).astype(np.int64)
            if continues:
                v[run0] += carry[a.out]
            out[a.out] = v
        elif a.kind == "sum":
            col = pdf[a.col]
            if _is_integral(dt):
                x = col.fillna(0).to_numpy(dtype=np.int64)
                cs = np.cumsum(x)
                v = cs - (cs[start_pos] - x[start_pos])
            else:
                x = col.fillna(0.0).astype(np.float64)
                v = x.groupby(run_id).cumsum().to_numpy()
            if continues:
                v[run0] += carry[a.out]
            out[a.out] = v
        elif a.kind in ("max", "min", "max_before"):
            col = pdf[a.col]
            exact_int = _is_integral(dt) and not col.isna().any()
            x = col.astype(np.int64) if exact_int else col.astype(np.float64)
            g = x.groupby(run_id)
            incl = g.cummin() if a.kind == "min" else g.cummax()
            if not exact_int:
                incl = incl.groupby(run_id).ffill()
            incl = incl.to_numpy(dtype=np.float64 if not exact_int else np.int64).copy()
            if a.kind == "max_before":
                excl = pd.Series(incl).groupby(run_id).shift(1).to_numpy(dtype=np.float64)
                if continues and carry[f"__incl_{a.out}"] is not None:
                    c = carry[f"__incl_{a.out}"]
                    excl[run0] = np.fmax(excl[run0], c)
                    incl = incl.astype(np.float64) if not exact_int else incl
                    incl[run0] = np.maximum(incl[run0], c) if exact_int else np.fmax(incl[run0], c)
                out[a.out] = excl
                out[f"__incl_{a.out}"] = incl
            else:
                if continues and carry[a.out] is not None:
                    c = carry[a.out]
                    f = np.maximum if a.kind == "max" else np.minimum
                    if not exact_int:
                        f = np.fmax if a.kind == "max" else np.fmin
                    incl[run0] = f(incl[run0], c)
                out[a.out] = incl
        elif a.kind == "first":
            vals = pdf[a.col].to_numpy(dtype=object)
            v = vals[start_pos].copy()
            if continues:
                v[run0] = carry[a.out]
            out[a.out] = v
        elif a.kind == "session":
            x = pdf[a.col].to_numpy(dtype=np.int64)
            new = change.copy()
            new[1:] |= (x[1:] - x[:-1]) > a.n
            seg_id = np.cumsum(new)
            # In the first session of its run (within this partition so far).
            seg = seg_id == seg_id[start_pos]
            first_of_session = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            start = x[first_of_session].copy()
            if continues:
                if x[0] - carry[f"__last_{a.out}"] <= a.n:
                    start[run0 & seg] = carry[a.out]
                    seg[run0] &= bool(carry[f"__seg_{a.out}"])
                else:
                    seg[run0] = False
            out[a.out] = start
            out[f"__seg_{a.out}"] = seg
            out[f"__last_{a.out}"] = x.copy()
        elif a.kind == "last":
            col = pdf[a.col]
            v = col.groupby(run_id).ffill().to_numpy(dtype=object)
            v = np.where(pd.isna(v), None, v)
            if continues and carry[a.out] is not None:
                missing = run0 & pd.isna(pd.Series(v)).to_numpy()
                v[missing] = carry[a.out]
            out[a.out] = v
        elif a.kind == "top":
            vals = pdf[a.col].to_numpy(dtype=object)
            res = np.empty(n, dtype=object)
            cur: list = list(carry[a.out]) if continues else []
            for i in range(n):
                if change[i] and not (i == 0 and continues):
                    cur = []
                x = _py(vals[i])
                if x is not None:
                    cur = heapq.nlargest(a.n, cur + [x])
                res[i] = list(cur)
            out[a.out] = res
    last = n - 1
    new_state = (
        _key_of(pdf, keys, last),
        {name: _py(arr[last]) for name, arr in out.items()},
    )
    return out, new_state


def _to_series(arr, dt: T.DataType) -> pd.Series:
    s = pd.Series(arr)
    if _is_integral(dt):
        return s.astype("Int64") if s.dtype == object or s.isna().any() else s.astype(np.int64)
    return s


def _local_scan(keys, aggs, schema):
    types = {f.name: f.dataType for f in _state_fields(aggs, schema)}

    def scan(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        state = None
        seq = 0
        held = None  # the latest batch, until it is known whether it is the last
        for pdf in batches:
            if len(pdf) == 0:
                continue
            out, state = _scan_batch(pdf, keys, aggs, types, state)
            res = pdf.copy()
            for name, arr in out.items():
                res[name] = _to_series(arr, types[name]).values
            res["_pid"] = np.int32(pid)
            res["_seq"] = np.arange(seq, seq + len(pdf), dtype=np.int64)
            res["_edge"] = res["_seq"] == 0
            seq += len(pdf)
            if held is not None:
                yield held
            held = res
        if held is not None:
            held.iloc[-1, held.columns.get_loc("_edge")] = True
            yield held

    return scan


def _carry_pass(keys, aggs, out_schema):
    state_names = [f.name for f in out_schema.fields if f.name.startswith(("_c_", "_cl_"))]

    def carries(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pid")
        rows = []
        state = None  # (key, {out: value}) at the end of the previous partitions
        for r in pdf.to_dict("records"):
            first_key = tuple(_py(r[f"_fk_{i}"]) for i in range(len(keys)))
            last_key = tuple(_py(r[f"_lk_{i}"]) for i in range(len(keys)))
            last_vals = {a.out: _py(r[f"_lv_{j}"]) for j, a in enumerate(aggs)}
            incl = {
                a.out: _py(r[f"_li_{j}"])
                for j, a in enumerate(aggs)
                if a.kind == "max_before"
            }
            has = state is not None and state[0] == first_key
            row = {"_pid": int(r["_pid"]), "_has": has}
            for i, k in enumerate(keys):
                row[f"_ck_{k}"] = first_key[i]
            for a in aggs:
                c = state[1].get(a.out) if has else None
                if a.kind == "max_before":
                    c = state[1].get(f"__incl_{a.out}") if has else None
                if a.kind == "session":
                    row[f"_cl_{a.out}"] = state[1].get(f"__last_{a.out}") if has else None
                row[f"_c_{a.out}"] = c
            rows.append(row)
            # The state after this partition: its last run, plus the carry if
            # the whole partition was one run of the carried key.
            single = first_key == last_key
            new_vals = {}
            for j, a in enumerate(aggs):
                if a.kind == "session":
                    # The session running at the end of this partition: the
                    # carried one if the whole partition continued it.
                    joined = (
                        has and single and _py(r[f"_lseg_{j}"])
                        and _py(r[f"_fs_{j}"]) - state[1][f"__last_{a.out}"] <= a.n
                    )
                    new_vals[a.out] = state[1][a.out] if joined else last_vals[a.out]
                    new_vals[f"__last_{a.out}"] = _py(r[f"_llast_{j}"])
                elif a.kind == "max_before":
                    loc = incl[a.out]
                    prev = state[1].get(f"__incl_{a.out}") if (has and single) else None
                    new_vals[f"__incl_{a.out}"] = _combine(a, prev, loc) if prev is not None else loc
                else:
                    # Scanned values are partition-local: fold the carry in
                    # when the partition continues the carried key throughout.
                    loc = last_vals[a.out]
                    prev = state[1].get(a.out) if (has and single) else None
                    new_vals[a.out] = _combine(a, prev, loc) if (has and single) else loc
            state = (last_key, new_vals)
        res = pd.DataFrame(rows, columns=["_pid", "_has"] + [f"_ck_{k}" for k in keys] + state_names)
        for f in out_schema.fields:
            if _is_integral(f.dataType) and f.name != "_pid":
                res[f.name] = res[f.name].astype("Int64")
        return res

    return carries


def partitions_for(size: int, target: int) -> int:
    """How many partitions to cut ``size`` bytes into, for a target size of each.

    The shuffle's blocks and the carries between partitions grow with this number, so
    beyond 1024 it doubles only where the input is four times as large: about 40,000
    partitions for 100 TB at 64 MB.
    """
    count = -(-size // target)
    return count if count <= 1024 else math.isqrt(1024 * count)


def table_bytes(df: DataFrame) -> int | None:
    """Size of the tables that ``df`` reads; None where a source has no statistics."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    return size if size < 1 << 62 else None


def scan_partitions(df: DataFrame) -> int:
    """Partitions for a scan: by the size of the tables read and the advisory
    partition size, and at least the default parallelism. Where a size is not
    known, the session's shuffle partitions."""
    spark = df.sparkSession
    usual = shuffle_partitions(spark)
    size = table_bytes(df)
    if size is None:
        return usual
    setting = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    target = int(spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)) or (64 << 20)
    return max(min(usual, spark.sparkContext.defaultParallelism), partitions_for(size, target))


def running(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    aggs: list[Agg],
    partitions: int | None = None,
) -> DataFrame:
    """Add running aggregates per key in ``order`` to every row of ``df``.

    ``order`` should make rows unique within a key; rows that tie completely
    must be interchangeable (identical), since their relative order is open.
    """
    spark = df.sparkSession
    n = partitions or scan_partitions(df)
    schema = df.schema
    sort = sort_exprs(keys, order)
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)

    state_fields = _state_fields(aggs, schema)
    local_schema = T.StructType(
        list(schema.fields)
        + state_fields
        + [T.StructField("_pid", T.IntegerType(), False), T.StructField("_seq", T.LongType(), False),
           T.StructField("_edge", T.BooleanType(), False)]
    )
    scanned = ranged.mapInPandas(_local_scan(keys, aggs, schema), local_schema)
    # The summary and the final join must see the very same partitions, but
    # two executions of a range exchange may sample different bounds. So the
    # scan runs once and is written as a table in the shared work folder;
    # both branches read it, and the lineage is cut there.
    path = new_work_dir(spark, "ordered-scan")
    scanned.write.mode("overwrite").parquet(path)
    local = spark.read.parquet(path)

    # One row per partition: its first key and the state of its last row.
    last_fields, first_fields = [], []
    for j, a in enumerate(aggs):
        last_fields.append(F.col(a.out).alias(f"_lv_{j}"))
        if a.kind == "max_before":
            last_fields.append(F.col(f"__incl_{a.out}").alias(f"_li_{j}"))
        if a.kind == "session":
            last_fields.append(F.col(f"__seg_{a.out}").alias(f"_lseg_{j}"))
            last_fields.append(F.col(f"__last_{a.out}").alias(f"_llast_{j}"))
            first_fields.append(F.col(a.out).alias(f"_fs_{j}"))
    summary = local.where("_edge").groupBy("_pid").agg(
        F.min_by(
            F.struct(*[F.col(k).alias(f"_fk_{i}") for i, k in enumerate(keys)], *first_fields, F.lit(1).alias("_")),
            "_seq",
        ).alias("_first"),
        F.max_by(
            F.struct(*[F.col(k).alias(f"_lk_{i}") for i, k in enumerate(keys)], *last_fields, F.lit(1).alias("_")),
            "_seq",
        ).alias("_last"),
    ).select("_pid", "_first.*", "_last.*").drop("_")

    carry_fields = [T.StructField("_pid", T.IntegerType(), False), T.StructField("_has", T.BooleanType(), False)]
    carry_fields += [T.StructField(f"_ck_{k}", schema[k].dataType, True) for k in keys]
    for a in aggs:
        carry_fields.append(T.StructField(f"_c_{a.out}", _out_type(a, schema), True))
        if a.kind == "session":
            carry_fields.append(T.StructField(f"_cl_{a.out}", _out_type(a, schema), True))
    carry_schema = T.StructType(carry_fields)
    carries = (
        summary.withColumn("_one", F.lit(0))
        .groupBy("_one")
        .applyInPandas(_carry_pass(keys, aggs, carry_schema), carry_schema)
    )

    joined = local.join(F.broadcast(carries), "_pid", "left")
    same = F.coalesce(F.col("_has"), F.lit(False))
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_ck_{k}"))
    cols = [F.col(c) for c in schema.names]
    for a in aggs:
        loc, car = F.col(a.out), F.col(f"_c_{a.out}")
        if a.kind in ("sum", "count"):
            val = F.when(same, loc + F.coalesce(car, F.lit(0))).otherwise(loc)
        elif a.kind in ("max", "max_before"):
            val = F.when(same, F.greatest(loc, car)).otherwise(loc)
        elif a.kind == "min":
            val = F.when(same, F.least(loc, car)).otherwise(loc)
        elif a.kind == "first":
            val = F.when(same, car).otherwise(loc)
        elif a.kind == "last":
            val = F.when(same, F.coalesce(loc, car)).otherwise(loc)
        elif a.kind == "session":
            # Rows of the partition's first session join the carried session
            # when the gap from its last row allows.
            joins = same & F.col(f"__seg_{a.out}") & (loc - F.col(f"_cl_{a.out}") <= a.n)
            val = F.when(joins, car).otherwise(loc)
        else:  # top
            val = F.when(
                same & car.isNotNull(),
                F.slice(F.sort_array(F.concat(loc, car), asc=False), 1, a.n),
            ).otherwise(loc)
        cols.append(val.cast(_out_type(a, schema)).alias(a.out))
    return joined.select(*cols)
