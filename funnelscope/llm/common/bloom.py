"""Bit-sliced Bloom filters: multiple sets share one table, so a single lookup tests all of them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns

_NUM_HASHES = 3
_CELLS_PER_KEY = 16


@dataclass(frozen=True)
class BitSlicedBloomFilter:
    """Bloom filters over 64-bit hashes. Set `s` uses bit `s % 8` of each cell in `planes[s // 8]`."""

    planes: np.ndarray
    n_sets: int

    @classmethod
    def of(
        cls, members_df: DataFrame, n_sets: int = 1, max_bytes: int = 1 << 25
    ) -> BitSlicedBloomFilter:
        """Build the filters from a materialized DataFrame of `key` and `set` (an index below `n_sets`).

        Bits are aggregated on the cluster, and only the bit table (at most `max_bytes`) is collected.
        Exceeding its capacity raises the false positive rate but never causes false negatives.
        """
        n_planes = max(1, -(-n_sets // 8))
        max_set_size = (
            members_df.groupBy("set").count().agg(F.max("count")).first()[0] or 0
        )
        target_cells = max(2 * _CELLS_PER_KEY * max_set_size, 1 << 16)
        n_cells = 1 << min(target_cells, max(8, max_bytes // n_planes)).bit_length() - 1

        low = F.col("key").bitwiseAND(0xFFFFFFFF)
        high = F.shiftrightunsigned("key", 32)
        cells = F.array(
            *((low + probe * high) % n_cells for probe in range(_NUM_HASHES))
        )
        bit_index = (
            8 * (F.expr("set div 8") * n_cells + F.col("cell")) + F.col("set") % 8
        )
        words = (
            members_df.select("set", F.explode(cells).alias("cell"))
            .select(bit_index.alias("bit"))
            .groupBy(F.expr("bit div 64").alias("word"))
            .agg(*alias_columns(bits=F.bit_or(F.expr("shiftleft(1L, int(bit % 64))"))))
            .toArrow()
        )
        table = np.zeros(n_planes * n_cells // 8, "<i8")
        table[words["word"].to_numpy()] = words["bits"].to_numpy()
        return cls(table.view(np.uint8).reshape(n_planes, n_cells), n_sets)

    def masks(self, keys: np.ndarray, plane: int = 0) -> np.ndarray:
        """Return a bitmask per key indicating which of the plane's eight sets may contain it."""
        cells = self.planes[plane]
        low = keys.astype(np.uint32)
        high = (keys >> 32).astype(np.uint32)
        masks = np.full(len(keys), 0xFF, np.uint8)
        for _ in range(_NUM_HASHES):
            masks &= cells.take(low & (len(cells) - 1))
            low += high
        return masks

    def false_positive_rates(self) -> np.ndarray:
        """Return the estimated false positive rate of each set."""
        bit_counts = [
            np.count_nonzero(self.planes[s // 8] & 1 << s % 8)
            for s in range(self.n_sets)
        ]
        return (np.array(bit_counts) / self.planes.shape[1]) ** _NUM_HASHES
