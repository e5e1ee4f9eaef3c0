"""Top-N selection per group and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their 1-based `rank`.

    Spark applies the limit in every input partition before the shuffle, so even a skewed group
    shuffles at most `n` rows per partition.
    """
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("long")
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key_cols`, keeping the row with the highest `version_cols` values."""
    return top_n_per_group(
        df, key_cols, [F.desc(name) for name in version_cols], 1
    ).drop("rank")
