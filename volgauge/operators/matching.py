"""Semi and anti joins against a key set too large to broadcast, without shuffling the entire left table.

The join keys are hashed into a fixed-size Bloom filter, which is broadcast as a table of bit masks. A row whose
bits are not set cannot match. Only the remaining rows reach the exact join, so false positives cost time but never
change the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volgauge.operators.sizing import is_auto_broadcast

_MASKS = 2**19


def _prefilter_by_keys(
    left: DataFrame, right_keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``left`` into candidate matches and definite non-matches; return ``(left, None)`` if no filter applies."""
    join_keys = right_keys.columns
    # Equal values of different types have different hashes.
    if (
        is_auto_broadcast(right_keys)
        or left.select(join_keys).dtypes != right_keys.dtypes
    ):
        return left, None
    key_hash = F.xxhash64(*join_keys)

    def hash_to_bit(shift: int) -> Column:
        return F.call_function(
            "shiftleft",
            F.expr("1L"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )

    mask_index = F.pmod(key_hash, _MASKS).alias("_mask_place")
    key_bits = hash_to_bit(32).bitwiseOR(hash_to_bit(48))
    masks = right_keys.groupBy(mask_index).agg(F.bit_or(key_bits).alias("_mask"))
    joined = left.select("*", mask_index).join(
        F.broadcast(masks), "_mask_place", "left"
    )
    may_match = F.coalesce("_mask", F.lit(0)).bitwiseAND(key_bits) == key_bits
    return joined.filter(may_match).drop("_mask_place", "_mask"), joined.filter(
        ~may_match
    ).drop("_mask_place", "_mask")


def find_candidate_matches(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``left`` for an exact join, keeping every row that matches ``right`` plus possible false positives."""
    return _prefilter_by_keys(left, right.select(*join_keys))[0]


def matching(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a match in ``right`` (a semi join). ``right`` is read twice."""
    return find_candidate_matches(left, right, join_keys).join(
        right, list(join_keys), "semi"
    )


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``. Both are read twice, so they should be materialized."""
    candidates, non_candidates = _prefilter_by_keys(left, right.select(*join_keys))
    unmatched = candidates.join(right, list(join_keys), "anti")
    return (
        unmatched if non_candidates is None else unmatched.unionByName(non_candidates)
    )
