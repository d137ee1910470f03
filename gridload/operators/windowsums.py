"""Sums over many time windows at once, cell by cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Stands in for the cell in the rows of windows, which come before all cells.
NO_CELL = -(2**63)

#: Answers that are sent on together.
ANSWER_ROWS = 100_000

#: Amounts that a task gathers before it lists them by cell, and the longest list.
GATHERED = 2**21
LISTED = 512


def lists_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of map, cell, second and amount as lists of seconds and amounts per map and cell.

    A cell may have several lists, as only so many rows are held at a time.
    Spark then sends and sorts lists, of which there are far fewer than rows.
    """
    held, waiting = [], 0

    def listed() -> pa.RecordBatch:
        maps, cells, seconds, amounts = map(np.concatenate, zip(*held))
        held.clear()
        # Cells of two maps that get the same number here only end up in shorter lists.
        order = np.argsort(cells + maps.astype("int64") * 2**24)
        maps, cells = maps[order], cells[order]
        changes = np.flatnonzero((maps[1:] != maps[:-1]) | (cells[1:] != cells[:-1])) + 1
        starts = np.union1d(changes, np.arange(0, order.size, LISTED))
        offsets = pa.array(np.append(starts, order.size).astype("int32"))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(column[order])) for column in (seconds, amounts)]
        return pa.RecordBatch.from_arrays([pa.array(maps[starts]), pa.array(cells[starts]), *lists], ["map", "cell", "second", "amount"])

    for batch in batches:
        if batch.num_rows:
            held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            waiting += batch.num_rows
        if waiting >= GATHERED:
            yield listed()
            waiting = 0
    if held:
        yield listed()


def unlisted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows with lists of seconds and amounts as one row per second and amount."""
    maps, shares, cells, seconds, until, amounts = batch.columns
    rows = np.repeat(np.arange(batch.num_rows), seconds.value_lengths().to_numpy(zero_copy_only=False))
    single = [pa.array(column.to_numpy(zero_copy_only=False)[rows]) for column in (maps, shares, cells, until)]
    return pa.RecordBatch.from_arrays([*single[:3], seconds.flatten(), single[3], amounts.flatten()], batch.schema.names)


def window_sums_of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``window_sums`` of rows that hold lists of seconds and amounts."""
    return window_sums(map(unlisted, batches))


class Windows:
    """Closed windows of seconds and, for the cell at hand, what was counted between their edges."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, ids: np.ndarray):
        edges = np.concatenate([starts, ends + 1])
        order = np.argsort(edges, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(order.size)
        self.ids, self.edges, self.starts, self.ends = ids, edges[order], place[: ids.size], place[ids.size :]
        self.open_cell()

    def open_cell(self) -> None:
        self.rows, self.sums = np.zeros(self.edges.size + 1, "int64"), np.zeros(self.edges.size + 1, "int64")

    def add(self, seconds: np.ndarray, amounts: np.ndarray) -> None:
        """Take in amounts of the cell, in any order."""
        places = np.searchsorted(self.edges, seconds, "right")
        np.add.at(self.rows, places, 1)
        np.add.at(self.sums, places, amounts)

    def close_cell(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the windows that hold any row of the cell, and their sums."""
        rows, sums = np.cumsum(self.rows), np.cumsum(self.sums)
        some = np.flatnonzero(rows[self.ends] > rows[self.starts])
        self.open_cell()
        return self.ids[some], sums[self.ends[some]] - sums[self.starts[some]]


def window_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each window the summed amounts per cell, where it holds any: request_id, cell, value.

    Rows hold map, share, cell, second, until and amount and come in the order
    of the first three.  Those of a share's windows are first: ``second`` to
    ``until``, with the request's id as amount.  Only one share's windows and one batch of
    amounts are held at a time.
    """
    here, cell, told, windows = None, NO_CELL, [], None
    found, waiting = [], 0

    def sent() -> pa.RecordBatch:
        columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, ["request_id", "cell", "value"])

    def close_cell() -> int:
        if cell == NO_CELL:
            return 0
        ids, sums = windows.close_cell()
        found.append((ids, np.full(ids.size, cell), sums))
        return ids.size

    for batch in batches:
        maps, shares, cells, seconds, until, amounts = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        changes = np.flatnonzero((maps[1:] != maps[:-1]) | (shares[1:] != shares[:-1]) | (cells[1:] != cells[:-1])) + 1
        edges = [0, *changes.tolist(), len(cells)]
        for rows in (slice(a, b) for a, b in zip(edges, edges[1:]) if a < b):
            place = maps[rows.start], shares[rows.start]
            if place != here or cells[rows.start] != cell:
                waiting += close_cell()
                cell = cells[rows.start]
            if place != here:
                here, told, windows = place, [], None
            if cell == NO_CELL:
                told.append([column[rows].copy() for column in (seconds, until, amounts)])
                continue
            if windows is None:
                windows = Windows(*map(np.concatenate, zip(*told)))
            windows.add(seconds[rows], amounts[rows])
            if waiting >= ANSWER_ROWS:
                yield sent()
                waiting = 0
    close_cell()
    if found:
        yield sent()
