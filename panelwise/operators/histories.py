"""Every statistic of short histories in one pass over sorted rows.

Rows come sorted by entity and time.  Measures stay side by side in arrays of rows x
measures, in batches that hold whole entities, so nothing is turned long before it
is summed up.  The rules are those of :mod:`panelwise.operators.summaries`; missing
values are NaN here.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelwise.functions.numeric import quantize_array


def whole_entities(batches):
    """The same rows in tables that never part an entity (the first column), and a
    number per row that tells entities apart."""
    kept = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*kept, batch]).combine_chunks()
            entity = numbered(rows)
            start = int(np.searchsorted(entity, entity[-1]))
            if start:
                yield rows.slice(0, start), entity[:start]
            kept = rows.slice(start).to_batches()
    if kept:
        rows = pa.Table.from_batches(kept)
        yield rows, numbered(rows)


def numbered(rows: pa.Table) -> np.ndarray:
    """Entities numbered in the order in which they come."""
    return rows.column(0).combine_chunks().dictionary_encode("encode").indices.to_numpy()


def summarize(x: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rows: np.ndarray | None = None,
              digits: int | None = None) -> dict[str, np.ndarray]:
    """Quantized statistics per entity and measure of ``x``, of the marked ``rows`` only."""
    if rows is not None:
        x = np.where(rows[:, None], x, np.nan)
    held = ~np.isnan(x)
    n, total = np.add.reduceat(held, starts, 0, np.int64), np.add.reduceat(np.where(held, x, 0), starts, 0)
    mean = total / np.where(n, n, np.nan)
    found = {
        "mean": mean, "std": deviation(x, starts, sizes),
        "min": np.where(n, np.minimum.reduceat(np.where(held, x, np.inf), starts, 0), np.nan),
        "max": np.where(n, np.maximum.reduceat(np.where(held, x, -np.inf), starts, 0), np.nan),
        "sum": total if rows is None else np.where(np.add.reduceat(rows, starts, 0, np.int64)[:, None] > 0, total, np.nan),
        "last": latest(x, held, starts),
    }
    if digits is not None:
        found |= {s: np.round(found[s], digits) for s in ("mean", "std", "sum")}
    return {s: quantize_array(v) for s, v in found.items()}


def deviation(x: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sample deviations, row after row as Spark's ``stddev_samp`` computes them: many
    lie on whole hundredths, where any other rounding would quantize differently."""
    n, mean, squares = (np.zeros((len(starts), x.shape[1])) for _ in range(3))
    longest_first = np.argsort(-sizes, kind="stable")
    lengths = -sizes[longest_first]
    for k in range(sizes.max()):
        who = longest_first[:np.searchsorted(lengths, -k)]
        value = x[starts[who] + k]
        held = ~np.isnan(value)
        count = n[who] + held
        delta = np.where(held, value - mean[who], 0)
        part = delta / np.maximum(count, 1)
        n[who], mean[who] = count, mean[who] + part
        squares[who] += delta * (delta - part)
    return np.sqrt(squares / np.where(n > 1, n - 1, np.nan))


def latest(x: np.ndarray, held: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each entity's last value that is not missing."""
    at = np.maximum.reduceat(np.where(held, np.arange(len(x))[:, None], -1), starts, 0)
    return np.where(at >= 0, np.take_along_axis(x, np.maximum(at, 0), 0), np.nan)


def rank_of_latest(x: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The percentile of each entity's latest value within its own history."""
    held = ~np.isnan(x)
    last = np.repeat(latest(x, held, starts), sizes, 0)
    below, equal, n = (np.add.reduceat(m, starts, 0, np.int64) for m in (x < last, x == last, held))
    return (below + (equal + 1) / 2.0) / np.where(n, n, np.nan)


def changes(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each row minus the entity's row before it."""
    out = np.full_like(x, np.nan)
    out[1:] = x[1:] - x[:-1]
    out[starts] = np.nan
    return out


def date_ranks(days: np.ndarray, entity: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each row's rank by date within its entity, latest first, ties averaged."""
    first = np.flatnonzero(np.r_[True, (days[1:] != days[:-1]) | (entity[1:] != entity[:-1])])
    n = np.diff(np.r_[first, len(days)])
    return np.repeat(starts + sizes, sizes) - np.repeat(first + n, n) + (np.repeat(n, n) + 1) / 2.0


def value_counts(batch: pa.RecordBatch, columns: list):
    """How many rows hold each value, per group (the first column) and measure."""
    groups = np.array(batch.column(0).to_pylist(), object)
    for group in batch.column(0).unique().to_pylist():
        rows, found = groups == group, []
        for j, c in enumerate(columns, 1):
            x = batch.column(j).to_numpy(zero_copy_only=False)[rows]
            found.append(np.unique(x[~np.isnan(x)], return_counts=True))
        each = [len(v) for v, _ in found]
        yield pa.RecordBatch.from_arrays([
            pa.array([group] * sum(each), pa.string()), pa.array(np.repeat(np.array(columns, object), each), pa.string()),
            pa.array(np.concatenate([v for v, _ in found])), pa.array(np.concatenate([n for _, n in found]).astype(np.int64))],
            ["year_month", "column", "value", "rows"])


def ranks_within(x: np.ndarray, groups: np.ndarray, tables: dict, columns: list) -> np.ndarray:
    """Each value's rank in the table of its group and measure: ascending values and
    their ranks, which hold every value of ``x``."""
    out = np.full_like(x, np.nan)
    for group in np.unique(groups):
        rows = np.flatnonzero(groups == group)
        for j, c in enumerate(columns):
            if (group, c) in tables:
                values, ranks = tables[group, c]
                mine = x[rows, j]
                out[rows, j] = np.where(np.isnan(mine), np.nan, ranks[np.minimum(np.searchsorted(values, mine), len(values) - 1)])
    return out
