"""Counting pairs of ranked ids by direct addressing, for use inside tasks.

The plane of all pairs is cut into square tiles, and a pair's address is its tile and its cell in
it. Low ids are the frequent ones, so a few tiles near the origin take most pairs and are counted in
dense arrays. The others are nearly empty, and are counted as sorted lists of coordinates.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = -1
"""Stands in a stream of ids wherever no pair may reach across."""

_CELLS_PER_PAIR = 4
"""A tile is dense if it has no more cells than this for each pair, which bounds the arrays."""


class Pairs(NamedTuple):
    tiles: np.ndarray
    cells: np.ndarray


@dataclass(frozen=True)
class Grid:
    n_ids: int
    side: int

    def __post_init__(self) -> None:
        if self.bands**2 >= 1 << 63 or self.side**2 >= 1 << 31:
            raise ValueError(
                f"tiles of side {self.side} cannot address {self.n_ids} ids"
            )

    @property
    def bands(self) -> int:
        return self.n_ids // self.side + 1

    def neighbours(self, ids: np.ndarray) -> tuple[np.ndarray, Pairs]:
        """Where in a stream two ids stand side by side, and the addresses of these pairs."""
        starts = np.flatnonzero((ids[:-1] != GAP) & (ids[1:] != GAP))
        bands, lines = np.divmod(ids, self.side)
        tiles = bands[starts] * self.bands + bands[starts + 1]
        cells = lines[starts] * self.side + lines[starts + 1]
        return starts, Pairs(tiles, cells.astype(np.int32))

    def ids(self) -> dict[str, Column]:
        """The ``left`` and ``right`` id at the address in the columns ``tile`` and ``cell``."""
        return {
            name: F.expr(
                f"(tile {part} {self.bands}) * {self.side} + (cell {part} {self.side})"
            )
            for name, part in (("left", "DIV"), ("right", "%"))
        }

    def _keys(self, pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
        """The tiles that occur, and each pair's place if only these were laid end to end."""
        used = pa.array(pairs.tiles).dictionary_encode()
        slots = used.indices.to_numpy().astype(np.int64)
        return used.dictionary.to_numpy(), slots * self.side**2 + pairs.cells

    def count(
        self, pairs: Pairs, weights: np.ndarray | None = None
    ) -> tuple[Pairs, np.ndarray]:
        """The distinct pairs, with how often each occurs or with the sum of its weights."""
        area = self.side**2
        tiles, keys = self._keys(pairs)
        weights = (
            np.ones(len(keys), np.int64)
            if weights is None
            else weights.astype(np.int64)
        )
        slots = keys // area
        is_dense = np.bincount(slots, minlength=len(tiles)) * _CELLS_PER_PAIR >= area
        dense = is_dense[slots]

        places = (np.cumsum(is_dense) - 1)[slots[dense]] * area + pairs.cells[dense]
        table = np.bincount(places, weights[dense])
        filled = np.flatnonzero(table)

        order = np.flatnonzero(~dense)[np.argsort(keys[~dense])]
        firsts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        listed = order[firsts]

        distinct = Pairs(
            np.concatenate([tiles[is_dense][filled // area], pairs.tiles[listed]]),
            np.concatenate([(filled % area).astype(np.int32), pairs.cells[listed]]),
        )
        sums = table[filled].astype(np.int64), np.add.reduceat(weights[order], firsts)
        return distinct, np.concatenate(sums)

    def look_up(self, pairs: Pairs, known: Pairs, values: np.ndarray) -> np.ndarray:
        """For each pair, the value of the equal one among ``known``, or else ``GAP``."""
        _, keys = self._keys(
            Pairs(*map(np.concatenate, zip(known, pairs, strict=True)))
        )
        places = pc.index_in(keys[len(values) :], pa.array(keys[: len(values)]))
        return np.append(values, GAP)[places.fill_null(len(values)).to_numpy()]
