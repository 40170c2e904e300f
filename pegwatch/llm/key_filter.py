"""A bit set over hashes, small enough for every task, that tells which keys a table may have."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MOST_BITS = 28  # log2 of the greatest size: 32 MB
_PIECE_BITS = 22


class KeyFilter:
    """A bit for each hash prefix in a table with a column ``key`` (bigint, a hash).

    It may let other keys pass, which a join then drops. It grows with the table up to ``MOST_BITS``; with still more
    keys it spares less work and changes no result.
    """

    def __init__(self, keys: DataFrame):
        self.size = min(MOST_BITS, max(_PIECE_BITS, (BITS_PER_KEY * keys.count()).bit_length()))
        places = keys.select(F.shiftrightunsigned("key", 64 - self.size).cast("int").alias("place"))
        if self.size == MOST_BITS:  # a smaller filter has few keys, and most have a place of their own
            places = places.distinct()

        def pack(key: tuple, table: pa.Table) -> pa.Table:
            bits = np.zeros(1 << _PIECE_BITS, dtype=bool)
            bits[table.column("place").to_numpy() & ((1 << _PIECE_BITS) - 1)] = True
            return pa.table({"piece": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

        pieces = places.groupBy(F.shiftright("place", _PIECE_BITS).alias("piece")).applyInArrow(pack, "piece int, bits binary")
        bits = np.zeros((1 << (self.size - _PIECE_BITS), 1 << (_PIECE_BITS - 3)), dtype=np.uint8)
        for row in pieces.toLocalIterator():
            bits[row.piece] = np.frombuffer(row.bits, dtype=np.uint8)
        self.bits = bits.reshape(-1)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - self.size)
        return (self.bits[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1
