"""Ranks, positions, top-k and sequence numbers that stay distributed.

``Window.orderBy`` without ``partitionBy`` moves every row into one task. For
whole-table orderings this module instead range-partitions on the sort key
(Spark samples the key to pick balanced boundaries, so even a key that holds a
third of all rows is spread across ranges when a tie-breaker follows it),
numbers rows inside each partition, and adds per-partition offsets. The offsets
table has one row per partition, a size bounded by the partition count, so it
is broadcast.

Within-group sequences (copy numbers) reuse the global position, with the group's
start from a grouped ``min``. Where earlier rows are needed (lag, moving averages), each
range also gets the last rows of the range before it. So no group is ever sorted inside
one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from quarry.session import cut_lineage

_PID = "__pid"
_MID = "__mid"


def _as_sort(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _ranged_and_tagged(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort once, tag partition id and in-partition index, checkpoint.

    Range boundaries come from a sample whose seed depends on the RDD, so two
    evaluations of the same plan could choose different boundaries. The tagged
    rows are therefore written once to the shared checkpoint folder and every
    later use (partition counts, offsets, the rows themselves) reads that copy;
    it also survives executor loss without recomputing the sort.
    """
    sort = _as_sort(order)
    ranged = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    tagged = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    return cut_lineage(tagged)


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..N following ``order``, without a single-partition window.

    ``order`` should be a total order (end it with a unique column); tied rows
    otherwise get distinct positions in an arbitrary order.
    """
    tagged = _ranged_and_tagged(df, order)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: bounded by the partition count, safe to broadcast
    # and to order in a single task.
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("__off") + local + 1)
        .drop(_PID, _MID, "__off")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        c = left[k].eqNullSafe(renamed[f"__k{i}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, "left")
    return out.drop(*[f"__k{i}" for i in range(len(keys))])


def global_rank(
    df: DataFrame,
    keys: Sequence[tuple[str, bool]],
    tie_break: Sequence[str] = (),
    row_number: str | None = "row_num",
    rank: str | None = "rnk",
    dense_rank: str | None = "dense_rnk",
) -> DataFrame:
    """Whole-table row_number, rank and dense_rank over ``keys``.

    ``keys`` is a list of ``(column, ascending)``; NULLs sort last. Equal keys
    share ``rank`` (with gaps) and ``dense_rank`` (without); ``row_number``
    breaks ties on ``tie_break`` columns, ascending.
    """
    key_names = [k for k, _ in keys]
    sort = [
        (F.col(k).asc_nulls_last() if asc else F.col(k).desc_nulls_last()) for k, asc in keys
    ] + [F.col(c).asc_nulls_last() for c in tie_break]
    pos = global_position(df, sort, "__rn")
    out = pos
    if rank or dense_rank:
        # First position of each distinct key: its rank. One row per distinct
        # key; the join back is an ordinary shuffle join (AQE splits hot keys).
        firsts = pos.groupBy(*key_names).agg(F.min("__rn").alias("__rank"))
        if dense_rank:
            firsts = global_position(firsts, [F.col("__rank")], "__dense")
        out = _null_safe_join(pos, firsts, key_names)
        if rank:
            out = out.withColumn(rank, F.col("__rank").cast("int"))
        if dense_rank:
            out = out.withColumn(dense_rank, F.col("__dense").cast("int"))
        out = out.drop("__rank", "__dense")
    if row_number:
        out = out.withColumn(row_number, F.col("__rn").cast("int"))
    return out.drop("__rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` first rows in ``order`` with their rank 1..k.

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject: each partition keeps
    its own best ``k`` and only those cross to the final merge.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # At most k rows remain, so numbering them in one task is bounded.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Best ``k`` rows of each group, numbered 1..k.

    The filter on ``row_number`` is planned with a WindowGroupLimit that also
    runs before the shuffle, so a hot group sends at most ``k`` rows per map
    partition.
    """
    w = Window.partitionBy(*[F.col(b) for b in by]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def sequence_in_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str = "seq"
) -> DataFrame:
    """Number rows 1, 2, ... within each group of ``by`` (NULL keys form a group).

    Positions are global (range-partitioned), so a huge group is numbered by
    many tasks; the group's first position comes from a grouped ``min``.
    """
    sort = [F.col(b).asc_nulls_last() for b in by] + _as_sort(order)
    pos = global_position(df, sort, "__gp")
    starts = pos.groupBy(*by).agg(F.min("__gp").alias("__g0"))
    out = _null_safe_join(pos, starts, list(by))
    return out.withColumn(name, (F.col("__gp") - F.col("__g0") + 1).cast("int")).drop("__gp", "__g0")


def with_rows_before(df: DataFrame, order: Sequence[Column | str], reach: int, columns: Callable[[WindowSpec], dict[str, Column]]) -> DataFrame:
    """Add window columns that look back over up to ``reach`` rows of the whole table in ``order``.

    ``columns`` gets the window and returns the new columns by name. Each sorted range is handled by one task, to
    which the last ``reach`` rows (one or more) before the range are copied, so no row is looked up in another table.
    """
    tagged = _ranged_and_tagged(df, order)
    place = F.struct(_PID, _MID)
    # The last rows of each range: ``reach`` rows for each partition, so one task can put them in order.
    last = F.row_number().over(Window.partitionBy(_PID).orderBy(F.desc(_MID)))
    tails = tagged.withColumn("__last", last).filter(F.col("__last") <= reach).drop("__last")
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    before = Window.orderBy(place)
    edges = tails.select(
        _PID, F.lag(_PID).over(before).alias("__other"), F.collect_list(row).over(before.rowsBetween(-reach, -1)).alias("__rows")
    ).filter(F.col("__other") != F.col(_PID))
    copied = edges.select(_PID, F.posexplode("__rows").alias("__at", "__row")).select("__row.*", _PID, (F.col("__at") - reach).cast("bigint").alias(_MID))
    both = tagged.withColumn("__own", F.lit(True)).unionByName(copied.withColumn("__own", F.lit(False)))
    return both.withColumns(columns(Window.partitionBy(_PID).orderBy(_MID))).filter("__own").drop(_PID, _MID, "__own")


def lag_in_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    offsets: Sequence[int] = (1,),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """``lag(value, n)`` within groups for each ``n`` in ``offsets``; a group may spread over many tasks.

    The row ``n`` places earlier in the whole table counts if it belongs to the same group (NULL keys form a group).
    """
    names = list(names) if names else [f"{value}_lag{n}" for n in offsets]
    sort = [F.col(b).asc_nulls_last() for b in by] + _as_sort(order)
    group = F.struct(F.lit(0).alias("none"), *[F.col(b) for b in by])

    def earlier(window: WindowSpec) -> dict[str, Column]:
        return {name: F.when(F.lag(group, n).over(window).eqNullSafe(group), F.lag(value, n).over(window)) for n, name in zip(offsets, names)}

    return with_rows_before(df, sort, max(offsets), earlier)


def running_sums(df: DataFrame, order: Sequence[Column | str], sums: dict[str, str]) -> DataFrame:
    """Running sums over the whole table in ``order`` (a total order): ``sums`` names the column that each new one adds up.

    Range partitions carry the rows; per-partition totals (one row each,
    broadcast) give the offsets, and the running sum inside a partition is a
    window keyed by the partition id, so each window task holds one range.
    """
    tagged = _ranged_and_tagged(df, order)
    totals = tagged.groupBy(_PID).agg(*[F.sum(value).alias(f"__t{i}") for i, value in enumerate(sums.values())])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *[F.sum(f"__t{i}").over(before).alias(f"__off{i}") for i in range(len(sums))])
    within = Window.partitionBy(_PID).orderBy(_MID).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.select("*", *[F.sum(value).over(within).alias(f"__local{i}") for i, value in enumerate(sums.values())])
    added = {name: F.coalesce(F.col(f"__off{i}"), F.lit(0).cast(df.schema[value].dataType)) + F.col(f"__local{i}") for i, (name, value) in enumerate(sums.items())}
    helpers = [f"__{kind}{i}" for kind in ("off", "local") for i in range(len(sums))]
    return local.join(F.broadcast(offsets), _PID).withColumns(added).drop(_PID, _MID, *helpers)


def global_cumsum(df: DataFrame, order: Sequence[Column | str], value: str, name: str = "cumsum") -> DataFrame:
    """Running sum of ``value`` over the whole table in ``order`` (a total order)."""
    return running_sums(df, order, {name: value})
