"""Matching transactions to listed addresses without multiplying rows or skewing shuffles.

Listings (contracts, scam reports) may repeat an address, and the analyses count a transaction
once per listing row. Instead of emitting every (transaction, listing) pair, the listings are
reduced to one row per address with its number of rows (`weight`), and sums are multiplied by
the weight. Totals are exactly those over all pairs.

The analyses aggregate transactions to the (address[, month]) grain before joining: partial
aggregation collapses a hot address (one contract takes a tenth of all rows) map-side, and the
join then meets one row per key on each side, so no join partition is skewed.

Short listings (scam reports) may also filter the transactions first, with `restrict_to_listed`.
The plan is the same at every size; whether a join broadcasts a side is left to Spark, which
measures it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from chainscope.functions.time import month_start

def listing_weights(listings: DataFrame, key: str = "address", weight: str = "weight") -> DataFrame:
    """One row per non-NULL listed address with its number of listing rows."""
    return listings.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(weight))


def distinct_addresses(listings: DataFrame, key: str = "address") -> DataFrame:
    return listings.where(F.col(key).isNotNull()).select(key).distinct()


def restrict_to_listed(txs: DataFrame, listings: DataFrame, key: str = "address") -> DataFrame:
    """`txs` limited to rows sent to a listed address."""
    listed = listings.where(F.col(key).isNotNull()).select(key)
    return txs.join(listed, txs["to_address"] == F.col(key), "left_semi")


def recipient_rollup(txs: DataFrame, *measures: Column, by_month: bool = False) -> DataFrame:
    """`measures` per recipient (and month, as `month_start`): one row per key for a later match
    with listings."""
    keys = [F.col("to_address")] + ([month_start("block_timestamp").alias("month_start")] if by_month else [])
    return txs.where(F.col("to_address").isNotNull()).groupBy(*keys).agg(*measures)


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of `df`.

    The one-row side is broadcast and matched on a constant key, so `df` is never shuffled.
    When `one_row` is empty the result is empty.
    """
    key = "_scalar_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)


#: Bits of the map that `mark_likely` sends to every task: 4 MB.
MAP_BITS = 1 << 25


def mark_likely(rows: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """`rows` with a boolean column `name`: true where the 64-bit hash `key` is among `keys` (column `key`), and
    for a few others.

    The keys become a map of bits with a fixed size. So most rows without a match can be told apart before
    anything is shuffled, however many keys there are; with very many, more rows are marked.
    """
    place = lambda hashed: F.pmod(hashed, F.lit(MAP_BITS)) + 1
    bits = keys.select(place(F.col("key")).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("_part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("_bits"))
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("_part", F.bitmap_bucket_number(place(key))).join(F.broadcast(bits), "_part", "left") \
        .withColumn(name, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("_part", "_bits")
