"""Detect hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from schemaledger.session import get_group_limit, get_shuffle_partitions

# Expected number of sampled rows for a key whose size equals the group limit.
_SAMPLES_PER_HOT_KEY = 200


def find_hot_key_hashes(df: DataFrame, key_columns: Sequence[str]) -> list[int]:
    """Return the `xxhash64` of each key that is large enough to split across several tasks.

    Key sizes are estimated by sampling, which affects only partitioning and never the results. At
    most one key per shuffle partition is returned, since a key ranked below that many larger keys
    cannot exceed the average partition size.
    """
    spark = df.sparkSession
    sample_threshold = min(_SAMPLES_PER_HOT_KEY, get_group_limit(spark))
    sampled_keys = df.select(*key_columns).sample(
        sample_threshold / get_group_limit(spark), seed=0
    )
    key_counts = sampled_keys.groupBy(xxhash64(*key_columns).alias("hash")).count()
    hot_keys = key_counts.filter(col("count") > sample_threshold).orderBy(desc("count"))
    return [row["hash"] for row in hot_keys.take(get_shuffle_partitions(spark))]
