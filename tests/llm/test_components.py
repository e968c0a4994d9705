import random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from fleetwear.llm.components import connected_components
from fleetwear.llm.sampling import balanced_sample
from fleetwear.llm.skew import skew_aware_join, salted_join
from tests.llm.brute_force import components


@pytest.fixture
def fixed_tasks(configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("links_per_task", [200, 10**6])
def test_finds_components_of_chains_stars_and_random_graphs(table, links_per_task):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *[(n, n + 1) for n in range(-100, 200)],
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2**62, n) for n in range(2000, 2500)],
        *[(rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(600)],
        *[(7, 7), (9000, 9001), (9001, 9000), (9000, 9001)],
    ]
    result_df = connected_components(
        table(edges, "a long, b long").repartition(7), links_per_task
    )
    edges = [(src, dst) for src, dst in edges if src != dst]
    assert sorted(result_df.collect()) == sorted(
        components({node for edge in edges for node in edge}, edges).items()
    )


def test_ignores_self_loops_and_null_endpoints(table):
    assert (
        connected_components(table([(1, 1), (2, None)], "a long, b long")).collect()
        == []
    )


def test_skew_joins_spread_hot_key_across_partitions(spark, fixed_tasks):
    skewed_df = spark.range(0, 9000, numPartitions=8).withColumn(
        "key", expr("IF(id % 3 > 0, -1, id % 500)")
    )
    counts_df = skewed_df.groupBy("key").count()
    expected = sorted(skewed_df.join(counts_df, "key").collect())
    for joined_df in (
        skew_aware_join(skewed_df, counts_df, "key", "count"),
        salted_join(skewed_df, counts_df, ["key"], "id"),
    ):
        assert sorted(joined_df.collect()) == expected
        assert largest_partition_fraction(joined_df) < 0.4


def test_balanced_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    df = spark.range(5000).withColumn(
        "label", expr("CASE WHEN id < 20 THEN 'rare' WHEN id > 50 THEN 'common' END")
    )
    sample, repartitioned_sample = (
        sorted(balanced_sample(input_df, "label", col("id"), 200, 1).collect())
        for input_df in (df, df.repartition(5))
    )
    assert sample == repartitioned_sample
    assert 150 < len(sample) <= 200
    assert [row.id for row in sample if row.label != "common"] == list(range(20))
