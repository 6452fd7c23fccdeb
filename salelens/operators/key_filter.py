"""Filter a large stored table by a batch's sale keys, at a cost that scales with the batch rather than the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salelens.operators.frames import aggregate, is_broadcastable
from salelens.schemas import SALE_KEY
from salelens.sources.scratch import materialize

# Stored files are sorted by item name, so pushing down a name filter lets the reader skip most pages.
MAX_PUSHED_NAMES = 1_000
# Key sets too large to broadcast use a Bloom filter, stored as a table of at most this many 64-bit words.
# With 30 million keys, the false positive rate is about 3%.
BLOOM_WORDS = 2**22

_HASH = f"xxhash64({', '.join(SALE_KEY)})"
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright({_HASH}, {shift}) & 63))"
    for shift in (40, 46, 52, 58)
)


class SaleFilter:
    """Filters rows to the sale keys present in a batch."""

    def __init__(self, batch: DataFrame):
        self._keys = materialize(batch.select(*SALE_KEY).distinct())
        self._are_few = is_broadcastable(self._keys)
        names = [
            name
            for (name,) in self._keys.select("market_hash_name")
            .distinct()
            .take(MAX_PUSHED_NAMES + 1)
        ]
        self._by_name = (
            F.col("market_hash_name").isin(names)
            if len(names) <= MAX_PUSHED_NAMES
            else F.lit(True)
        )

    def roughly(self, rows: DataFrame) -> DataFrame:
        """Prefilter rows by the batch's keys without a shuffle. The result may include false positives."""
        rows = rows.filter(self._by_name)
        if self._are_few:
            return rows.join(
                F.broadcast(self._keys), list(SALE_KEY), "left_semi"
            ).select(*rows.columns)
        word_index = f"pmod({_HASH}, {BLOOM_WORDS})"
        bloom_filter = aggregate(
            self._keys, [f"{word_index} AS _word"], f"bit_or({_BLOOM_MASK}) AS _bits"
        )
        return rows.join(
            F.broadcast(bloom_filter),
            F.expr(f"_word = {word_index} AND _bits | {_BLOOM_MASK} = _bits"),
            "left_semi",
        )

    def exactly(self, candidates: DataFrame) -> DataFrame:
        """Remove the false positives left by `roughly`. Reduce the input to one row per sale first to avoid skew."""
        return (
            candidates
            if self._are_few
            else candidates.join(self._keys, list(SALE_KEY), "left_semi").select(
                *candidates.columns
            )
        )
