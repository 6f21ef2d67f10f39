"""Compute corpus-wide shingle frequencies without creating a row per shingle.

Each requester (`asker`) sends its distinct shingles, pre-aggregated and sorted by hash, to the reducers that own their
hash ranges, and receives one byte per shingle in the same order. With more than FAN_OUT reducers, requests pass through
relays that aggregate and forward them. This keeps messages large at any scale and limits skew: even a shingle that
appears in every text reaches any one task at most a few thousand times.

Reducers identify shingles by 32-bit keys. A collision only overestimates both frequencies, equally for all requesters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.common.ragged import from_binary, to_binary

LEVELS_PER_DOUBLING = 6
FAN_OUT = 4096
REQUEST_SCHEMA = "asker long, hash_range long, keys binary, counts binary"

_RESPONSE_SCHEMA = "asker long, hash_range long, levels binary"


@dataclass(frozen=True)
class ShingleFrequencyCounter:
    """Multi-stage shingle counter. `ranges` holds the number of hash ranges per stage; the last is the reducer count."""

    ranges: tuple[int, ...]

    @classmethod
    def of(cls, min_reducers: int) -> ShingleFrequencyCounter:
        """Create a counter with at least `min_reducers` reducers, splitting each range evenly at the next stage."""
        ranges = [min(min_reducers, FAN_OUT)]
        while ranges[-1] < min_reducers:
            ranges.append(
                ranges[-1] * min(math.ceil(min_reducers / ranges[-1]), FAN_OUT)
            )
        return cls(tuple(ranges))

    def ask(
        self, requester_id: int, shingles: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build REQUEST_SCHEMA rows from a requester's sorted, distinct shingles and their local `counts`."""
        range_ids = assign_hash_ranges(shingles, self.ranges[0])
        offsets = np.flatnonzero(np.diff(range_ids, prepend=-1, append=self.ranges[0]))
        return pa.table(
            {
                "asker": np.full(len(offsets) - 1, requester_id),
                "hash_range": range_ids[offsets[:-1]],
                "keys": to_binary(shingles.astype(self._key_type), offsets),
                "counts": to_binary(
                    np.minimum(counts, 2**32 - 1).astype(np.uint32), offsets
                ),
            }
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return one response row per request, to be grouped by `asker` and read with `decode_frequency_levels`."""
        if len(self.ranges) == 1:
            return requests_df.groupBy("hash_range").applyInArrow(
                lambda requests: self._tally(requests), _RESPONSE_SCHEMA
            )
        next_stage = ShingleFrequencyCounter(self.ranges[1:])
        relays_per_range = self.ranges[-1] // self.ranges[0]
        routed_df = requests_df.withColumn(
            "relay",
            F.col("hash_range") * relays_per_range
            + F.pmod(F.xxhash64("asker"), F.lit(relays_per_range)),
        )

        def forward_requests(requests: pa.Table) -> pa.Table:
            return next_stage.ask(
                requests["relay"][0].as_py(), *self._totals(requests)[:2]
            )

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return self._reply(
                requests, decode_frequency_levels(responses)[self._totals(requests)[2]]
            )

        responses_df = next_stage.answer(
            routed_df.groupBy("relay").applyInArrow(forward_requests, REQUEST_SCHEMA)
        )
        return (
            routed_df.groupBy("relay")
            .cogroup(responses_df.groupBy("asker"))
            .applyInArrow(route_responses, _RESPONSE_SCHEMA)
        )

    @property
    def _key_type(self) -> type:
        return np.uint32 if len(self.ranges) == 1 else np.uint64

    def _totals(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct keys, their summed counts, and each requested key's index into them."""
        distinct_keys, inverse_indices = np.unique(
            from_binary(requests["keys"], self._key_type)[0], return_inverse=True
        )
        return (
            distinct_keys,
            np.bincount(
                inverse_indices, weights=from_binary(requests["counts"], np.uint32)[0]
            ),
            inverse_indices,
        )

    def _tally(self, requests: pa.Table) -> pa.Table:
        _, totals, inverse_indices = self._totals(requests)
        levels = np.minimum(np.ceil(LEVELS_PER_DOUBLING * np.log2(totals)), 255).astype(
            np.uint8
        )
        return self._reply(requests, levels[inverse_indices])

    def _reply(self, requests: pa.Table, levels: np.ndarray) -> pa.Table:
        offsets = from_binary(requests["keys"], self._key_type)[1]
        return requests.select(["asker", "hash_range"]).append_column(
            "levels", to_binary(levels, offsets)
        )


def decode_frequency_levels(responses: pa.Table) -> np.ndarray:
    """Return one requester's frequency levels in request order. Levels are log-scaled counts, so a count of 1 is 0."""
    return from_binary(responses.sort_by("hash_range")["levels"])[0]


def assign_hash_ranges(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each hash to one of `num_ranges` equal-width ranges of the hash space."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)).astype(
        np.int64
    )
