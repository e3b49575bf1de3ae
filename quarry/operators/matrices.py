"""Products of large sparse matrices that are kept as tables of entries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows and columns of a tile; a tile has at most SIDE x SIDE entries.
SIDE = 512
#: Tiles that are added up in one task before the partial sums are shuffled.
CHAIN = 64
#: Tiles of the result, one below the other, that are computed together, so that ``right`` is sent once for all of them.
BAND = 32
_PLACED = ["across", "along", "chain"]


def _tiles(entries: DataFrame, outer: str, inner: str) -> DataFrame:
    """One row for each tile with entries, holding their places and values."""
    place = F.pmod(outer, F.lit(SIDE)) * SIDE + F.pmod(inner, F.lit(SIDE))
    entry = F.struct(place.cast("int").alias("place"), F.col("value").cast("double").alias("value"))
    tile = [F.floor(F.col(name) / SIDE).alias(alias) for name, alias in ((outer, "outer"), (inner, "tile"))]
    whole = entries.groupBy("row", "column").agg(F.sum("value").alias("value")).groupBy(*tile).agg(F.collect_list(entry).alias("entries"))
    return whole.select("outer", "tile", F.col("entries.place").alias("places"), F.col("entries.value").alias("values"))


def _met(entries: DataFrame, outer: str, inner: str, size: int, name: str) -> DataFrame:
    """The tiles, or bands of them, in which ``entries`` has something for a tile of the other matrix: far fewer rows than entries."""
    return F.broadcast(entries.select(F.floor(F.col(outer) / size).alias(name), F.floor(F.col(inner) / SIDE).alias("tile")).distinct())


def _best(values: np.ndarray, best: int, digits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and rounded values of the ``best`` largest values above 0 in each row; ties go to the first columns."""
    rounded = np.floor(values * 10.0**digits + 0.5) / 10.0**digits
    column = np.argsort(-rounded, axis=1, kind="stable")[:, :best]
    value = np.take_along_axis(rounded, column, 1)
    row, nth = np.nonzero(value > 0)
    return row, column[row, nth], value[row, nth]


def _multiply(batches: Iterable[pa.RecordBatch], best: int | None, digits: int) -> Iterator[pa.RecordBatch]:
    """Add up the products of tiles that belong to the same band of the result; they come one after the other.

    A band starts with the places to leave out. Then each tile of the right matrix comes before those of the left one that it meets.
    """
    now, total, right = None, {}, None

    def entries() -> Iterator[pa.RecordBatch]:
        for outer, values in total.items():
            if best:
                row, column, value = _best(values, best, digits)
            else:
                row, column = np.nonzero(values)
                value = values[row, column]
            yield pa.record_batch({"row": pa.array(outer * SIDE + row, pa.int64()), "column": pa.array(now[1] * SIDE + column, pa.int64()), "value": value})

    for batch in batches:
        for i, (*work, tile, outer) in enumerate(zip(*(batch[name].to_pylist() for name in (*_PLACED, "tile", "outer")))):
            if work != now:
                yield from entries()
                now, total = work, {}
            dense = np.zeros(SIDE * SIDE)
            dense[batch["places"][i].values.to_numpy()] = -np.inf if tile is None else batch["values"][i].values.to_numpy()
            dense = dense.reshape(SIDE, SIDE)
            if outer is None:
                right = dense.T
            elif tile is None:
                total[outer] = dense
            elif outer in total:
                total[outer] += dense @ right
            else:
                total[outer] = dense @ right
    yield from entries()


def matrix_product(left: DataFrame, right: DataFrame, best: int | None = None, without: DataFrame | None = None, digits: int = 9) -> DataFrame:
    """The entries other than 0 of ``left`` times ``right``: (``row``, ``column``, ``value``).

    Both have the columns ``row``, ``column`` and ``value``, with whole numbers from 0 as places;
    entries with the same place are added up, and places without an entry are 0. Places should be
    numbered without large gaps. Each task multiplies tiles of bounded size, so neither a long row
    nor a long column has to fit into memory. The work grows with the tiles that hold entries.

    With ``best``, a row keeps only its largest values above 0, rounded to ``digits`` decimals: ``best`` of them
    for every ``SIDE`` columns, so the largest of the whole row are among them, ties going to the first columns.
    Places with an entry in ``without`` don't count then. The full product, which can be far larger than both
    matrices, never leaves the tasks.
    """
    if without is not None and not best:
        raise ValueError("without needs best")
    across, chain = F.floor(F.col("outer") / BAND), F.lit(0).cast("long") if best else F.floor(F.col("tile") / CHAIN)
    columns = [*_PLACED, "tile", "outer", "places", "values"]
    a = _tiles(left, "row", "column").join(_met(right, "column", "row", SIDE, "along"), "tile").withColumns({"across": across, "chain": chain})
    b = _tiles(right, "column", "row").withColumnRenamed("outer", "along").join(_met(left, "row", "column", SIDE * BAND, "across"), "tile")
    work = a.select(*columns).union(b.withColumns({"chain": chain, "outer": F.lit(None).cast("long")}).select(*columns))
    if without is not None:
        left_out = _tiles(without, "row", "column").withColumnRenamed("tile", "along")
        work = work.union(left_out.withColumns({"across": across, "chain": chain, "tile": F.lit(None).cast("long")}).select(*columns))
    # The work of a task isn't in proportion to its bytes, so small partitions stay apart.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_work = work.repartition(tasks, *_PLACED).sortWithinPartitions(*_PLACED, F.asc_nulls_first("tile"), F.asc_nulls_first("outer"))
    parts = sorted_work.mapInArrow(lambda batches: _multiply(batches, best, digits), "row long, column long, value double")
    return parts if best else parts.groupBy("row", "column").agg(F.sum("value").alias("value"))
