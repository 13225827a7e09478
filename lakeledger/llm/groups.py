"""Stream sorted rows through a task in pieces that never cut a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str,
                 rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows holding all rows of each of their ``key`` values.

    The batches must arrive sorted by ``key``. Memory is bounded by ``rows`` and the largest
    group, not by the size of the partition.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            count -= cut
    if held:
        yield pa.Table.from_batches(held)
