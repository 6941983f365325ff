"""Task-local arrays and a priority queue that keep one page in memory and spill to disk.

Spill files are anonymous temporary files in Spark's local directory. They are deleted when the task
ends and nothing else reads them, so losing an executor only loses the task's own work.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from slatewright.llm.arrays import run_start_mask

VACANT = -1


def create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def spillable_zeros(size: int, dtype: DTypeLike, page: int) -> np.ndarray:
    """Return a zero-filled array, memory-mapped if it has more than `page` entries."""
    if size <= page:
        return np.zeros(size, dtype)
    with create_spill_file() as file:
        return np.memmap(file, dtype, "w+", shape=size).view(np.ndarray)


class DiskQueue:
    """A priority queue of non-negative items with unique priorities from 0 to `size` - 1.

    Only the current page of priorities is in memory. Items for later pages are buffered, appended
    to a spill file grouped by page, and read back when their page is reached. Each item is
    therefore written and read at most once.
    """

    def __init__(self, size: int, page: int):
        self._size = size
        self._page = page
        self._first = 0
        self._front = np.full(min(size, page) + 1, VACANT)
        self._buffer: list[np.ndarray] = []
        self._n_buffered = 0
        self._file: BinaryIO | None = None
        self._extents = defaultdict(list)

    def push(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Enqueue items. Their priorities must come after all those already dequeued."""
        if (page_end := self._first + self._page) < self._size:
            is_deferred = priorities >= page_end
            deferred = is_deferred.nonzero()[0]
            current = (~is_deferred).nonzero()[0]
            self._buffer.append(
                np.array([priorities.take(deferred), items.take(deferred)])
            )
            self._n_buffered += len(deferred) + 16
            if self._n_buffered >= self._page:
                self._spill()
            priorities = priorities.take(current)
            items = items.take(current)
        self._front[priorities - self._first] = items

    def drain(self, max_batch_size: int) -> Iterator[np.ndarray]:
        """Yield all items in priority order, in batches that stop at the first item not yet pushed.

        The consumer must push that item before requesting the next batch.
        """
        for self._first in range(0, self._size, self._page):
            if self._first:
                self._turn_page()
            pos, count = 0, 0
            while pos < min(self._page, self._size - self._first):
                lookahead = self._front[
                    pos : pos + min(max_batch_size, 4 * count + 1024)
                ]
                first_vacant = (lookahead == VACANT).argmax()
                count = (
                    first_vacant
                    if lookahead[first_vacant] == VACANT
                    else len(lookahead)
                )
                if not count:
                    raise RuntimeError(
                        f"No item was pushed for priority {self._first + pos}."
                    )
                yield lookahead[:count]
                pos += count
        if self._file:
            self._file.close()

    def _spill(self) -> None:
        if not self._buffer:
            return
        self._file = self._file or create_spill_file()
        entries = np.concatenate(self._buffer, axis=1)
        self._buffer, self._n_buffered = [], 0
        pages = (entries[0] // self._page).astype(
            np.min_scalar_type(self._size // self._page)
        )
        order = np.argsort(pages, kind="stable")
        for indices in np.split(order, np.flatnonzero(run_start_mask(pages[order])))[
            1:
        ]:
            offset = self._file.seek(0, os.SEEK_END)
            self._extents[pages[indices[0]]].append(
                (offset, self._file.write(entries.take(indices, 1)))
            )

    def _turn_page(self) -> None:
        self._spill()
        self._front.fill(VACANT)
        for offset, n_bytes in self._extents.pop(self._first // self._page, ()):
            self._file.seek(offset)
            priorities, items = np.frombuffer(
                self._file.read(n_bytes), np.int64
            ).reshape(2, -1)
            self._front[priorities - self._first] = items
