"""Greedy matching step of list alignment. It runs in Python because each match depends on the previous ones.

This module has no other chartloom imports and is pickled by value for the executors.
"""

from collections import OrderedDict, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa

# A cell is the integer id of a member's (name, value) pair. The id is negative if the value is empty.
CellSet = frozenset[int]

_PAIR_BATCH_SIZE = 10_000


def pair_greedily(
    elements: dict[int, tuple[CellSet, int]], rows: dict[int, CellSet]
) -> Iterator[tuple[int, int]]:
    """Yield matching (element, row) positions from two ordered lists: largest overlap first, then by element and row.

    Each element specifies the minimum number of cells it must share, at least one of which must be non-empty. Uses
    prefix filtering: a row that shares all but ``n`` of an element's cells must contain one of its ``n + 1`` rarest,
    so only those rows are checked.
    """
    unmatched_rows_by_cell = defaultdict(OrderedDict)
    unmatched_elements = dict(elements)
    for position, cells in rows.items():
        for cell in cells:
            unmatched_rows_by_cell[cell][position] = cells

    def find_first_matches(cells: CellSet, target_overlap: int) -> Iterator[int]:
        for candidates in sorted(
            (unmatched_rows_by_cell[cell] for cell in cells), key=len
        )[: len(cells) - target_overlap + 1]:
            overlaps = (
                (position, cells & row_cells)
                for position, row_cells in candidates.items()
            )
            yield from islice(
                (
                    position
                    for position, overlap in overlaps
                    if len(overlap) >= target_overlap and max(overlap) >= 0
                ),
                1,
            )

    for target_overlap in range(
        max((len(cells) for cells, _ in elements.values()), default=0), 0, -1
    ):
        unmatchable_cell_sets = set()
        for position, (cells, min_overlap) in list(unmatched_elements.items()):
            if (
                not min_overlap <= target_overlap <= len(cells)
                or cells in unmatchable_cell_sets
            ):
                continue
            row_position = min(find_first_matches(cells, target_overlap), default=None)
            if row_position is None:
                unmatchable_cell_sets.add(cells)
                continue
            del unmatched_elements[position]
            for cell in rows[row_position]:
                del unmatched_rows_by_cell[cell][row_position]
            yield position, row_position


def pair_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each list's pairs from sorted batches of ``list``, ``is_element``, ``place``, ``cells`` and ``least``."""

    def generate_pairs() -> Iterator[dict]:
        items = (item for batch in batches for item in batch.to_pylist())
        for list_key, list_items in groupby(items, lambda item: item["list"]):
            elements, rows = {}, {}
            for item in list_items:
                if item["is_element"]:
                    elements[item["place"]] = frozenset(item["cells"]), item["least"]
                else:
                    rows[item["place"]] = frozenset(item["cells"])
            yield from (
                {"list": list_key, "element": element, "row": row}
                for element, row in pair_greedily(elements, rows)
            )

    pairs = generate_pairs()
    while pair_batch := list(islice(pairs, _PAIR_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(pair_batch)
