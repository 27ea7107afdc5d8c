"""Column expressions for ids and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrate.functions.numbers import ColumnOrName

SPLIT_BUCKETS = 10_000


def in_test_split(key: ColumnOrName, test_fraction: float, seed: int) -> Column:
    """Check whether an id is in the test split. Assignment is by id hash, so it stays stable as the data grows."""
    digest = F.md5(F.concat(key, F.lit(f":{seed}")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % SPLIT_BUCKETS
    return bucket < round(test_fraction * SPLIT_BUCKETS)


def random_sort_key(key: ColumnOrName, seed: int) -> Column:
    """Return a pseudorandom sort key that is deterministic across partitionings and task retries."""
    return F.xxhash64(F.lit(seed), key)


def sort_prefix_hash(*keys: ColumnOrName) -> Column:
    """Return a hash to sort on ahead of a string id when the sort only needs to group equal ids.

    Spark sorts on an eight-byte prefix and falls back to full row comparison on ties, and ids often share a prefix.
    """
    return F.xxhash64(*keys)


def hash_bucket(n_buckets: int, *keys: ColumnOrName) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))


def trip_start_seconds(trip_id: ColumnOrName = "trip_id") -> Column:
    """Extract the start time in epoch seconds from a trip id's suffix, or null if the id has another format."""
    return F.regexp_extract(trip_id, r"_([0-9]{1,10})\z", 1).try_cast("bigint")


def full_name() -> Column:
    return F.trim(F.concat_ws(" ", "first_name", "last_name"))
