"""Size-limited sampling of labelled rows for training classifiers."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, from_json, lit, pmod, xxhash64

from fleetwear.sources.scratch import materialize

_HASH_RANGE = 1 << 52


def balanced_sample(
    df: DataFrame, label_col: str, key: Column, max_rows: int, seed: int
) -> DataFrame:
    """Return a stratified sample of at most `max_rows` distinct rows, with labels as balanced as the data allows.

    Rare labels contribute all their rows, and their unused quota is redistributed to the other labels. Rows are
    sampled by the hash of `key`, so the result is independent of row order and partitioning. Rows with a null label
    are excluded.
    """
    label = col(label_col).cast("string")
    label_counts = df.filter(label.isNotNull()).groupBy(label.alias("name")).count()
    ascending_counts = (
        label_counts.orderBy(desc("count"), "name").limit(max_rows).collect()[::-1]
    )
    fractions, remaining = {}, max_rows
    for i, (label_value, count) in enumerate(ascending_counts):
        quota = min(count, remaining / (len(ascending_counts) - i))
        fractions[label_value] = quota / count
        remaining -= quota
    fraction = from_json(lit(json.dumps(fractions)), "map<string, double>")[label]
    uniform_hash = pmod(xxhash64(lit(seed), key), lit(_HASH_RANGE)) / _HASH_RANGE
    return materialize(
        df.filter(uniform_hash < fraction)
        .distinct()
        .orderBy(xxhash64(key), label_col)
        .limit(max_rows)
    )
