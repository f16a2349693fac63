"""Test table operators against brute-force Python references on skewed and edge-case data."""

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate, combinations
from statistics import median as plain_median

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_tuples
from tillbook.operators.components import connected_components, shared_key_components
from tillbook.operators.cooccurrence import cooccurrence_counts
from tillbook.operators.frequent import heavy_hitters
from tillbook.operators.joins import lookup
from tillbook.operators.latest import latest_per_key
from tillbook.operators.ordering import with_position, with_previous, with_running_total
from tillbook.operators.quantiles import (
    group_medians,
    median,
    value_counts,
    values_at_ranks,
)
from tillbook.operators.sampling import stratified_sample
from tillbook.operators.similarity import edit_distance_join, find_single_edit_pairs


@pytest.fixture
def chance() -> random.Random:
    return random.Random(0)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def group_by_label(labels_df) -> set[frozenset]:
    groups = defaultdict(set)
    for node, component in collect_tuples(labels_df):
        groups[component].add(node)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_is_null_safe_and_returns_all_matches(any_spark, chance, how):
    facts = [
        (chance.choice(["hot", "hot", None, None, "", "a", "stray"]), n)
        for n in range(400)
    ]
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unused", 5)]
    matched = [
        (*fact, value) for fact in facts for key, value in lookup_rows if key == fact[0]
    ]
    unmatched = [fact for fact in facts if fact[0] not in dict(lookup_rows)]
    expected = {
        "left": matched + [(*fact, None) for fact in unmatched],
        "inner": matched,
        "left_semi": [fact for fact in facts if fact[0] in dict(lookup_rows)],
        "left_anti": unmatched,
    }
    facts_df = make_df(any_spark, "key string, n int", facts).repartition(6, "n")
    joined_df = lookup(
        facts_df, make_df(any_spark, "key string, value int", lookup_rows), ["key"], how
    )
    assert Counter(collect_tuples(joined_df)) == Counter(expected[how])


@pytest.mark.parametrize("is_counted", [False, True])
@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_distributes_hot_key_across_partitions(large_spark, hot_key, is_counted):
    session = large_spark.newSession()
    for setting in (
        "autoBroadcastJoinThreshold",
        "adaptive.coalescePartitions.enabled",
    ):
        session.conf.set(
            f"spark.sql.{setting}", large_spark.conf.get(f"spark.sql.{setting}")
        )
    session.conf.set("spark.sql.shuffle.partitions", "16")
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id")).alias("key")
    facts_df = session.range(90_000, numPartitions=32).select(key)
    lookup_df = session.range(90_000).toDF("key").withColumn("value", F.lit(1))
    counts_df = facts_df.withColumn("rows", F.lit(1)) if is_counted else None
    joined_df = lookup(facts_df, lookup_df, ["key"], key_counts=counts_df)
    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 2 * 90_000 / 16


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_last(spark):
    rows = [("a", 2, "new", None), ("a", 1, "old", "x"), ("a", None, "none", "y")]
    rows.append((None, None, "z", "z"))
    df = make_df(spark, "key string, version int, name string, note string", rows)
    df = df.withColumnRenamed("name", "odd.`name")
    latest_df = latest_per_key(df, ["key"], ["version"], rows=F.count("*"))
    assert set(collect_tuples(latest_df)) == {
        ("a", 2, "new", None, 3),
        (None, None, "z", "z", 1),
    }


def test_positions_and_running_totals_span_all_partitions(any_spark, chance):
    rows = [
        (n, Decimal(chance.choice([5, 5, chance.randrange(-9, 10**15)])))
        for n in range(600)
    ]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(amount for _, amount in sorted_rows))
    df = make_df(any_spark, "n int, amount money", rows)
    order_by = [F.desc("amount"), "n"]

    expected = [(*row, position) for position, row in enumerate(sorted_rows, start=1)]
    assert collect_tuples(with_position(df, order_by).orderBy("position")) == expected
    assert collect_tuples(
        with_running_total(df, order_by, "amount").orderBy("position")
    ) == [
        (*row, running_total, totals[-1])
        for row, running_total in zip(expected, totals)
    ]


def test_with_previous_crosses_block_boundaries_but_not_keys(any_spark, chance):
    rows = [
        (chance.choice(["hot", "hot", None, f"k{n % 40}"]), n * n) for n in range(300)
    ]
    previous_by_key, expected = {}, set()
    for key, value in rows:
        expected.add((key, value, previous_by_key.get(key)))
        previous_by_key[key] = value
    df = make_df(any_spark, "key string, n int", rows)
    result_df = with_previous(df, "key", ["n"], ["n"], block_rows=7)
    assert Counter(collect_tuples(result_df, "key", "n", "previous.n")) == Counter(
        expected
    )


def test_medians_are_exact_for_dense_large_and_tied_values(any_spark, chance):
    unit = Decimal("0.0001")
    groups = {
        "dense": [1000 + chance.randrange(3000) * unit for _ in range(2000)],
        "huge": [10**16 - chance.randrange(1, 50) * unit for _ in range(10)],
        "apart": [Decimal(-(10**15)), Decimal(3)],
        "half": [unit, 2 * unit],
        "minus half": [-unit, -2 * unit],
        "tied": [Decimal(0)] * 6 + [Decimal(9)] * 5,
        "": [Decimal(4)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    rows += [("half", None), ("half", None), ("no values", None), (None, Decimal(1000))]
    counts_df = value_counts(
        make_df(any_spark, "key string, amount money", rows), "amount", ["key"]
    )

    def reference_median(values: list[Decimal]) -> Decimal:
        return plain_median(values).quantize(unit, ROUND_HALF_UP)

    assert set(collect_tuples(group_medians(counts_df, "key"))) == {
        (key, reference_median(values), 2 if key == "half" else 0)
        for key, values in groups.items()
    }
    sorted_values = sorted(value for _, value in rows if value is not None)
    assert median(counts_df) == reference_median(sorted_values)
    actual = values_at_ranks(counts_df, lambda n: [1, 4, 700, n - 3, n])
    assert actual == [sorted_values[index] for index in (0, 3, 699, -4, -1)]


@pytest.mark.parametrize("length", [300, 5000])
def test_connected_components_handles_long_chain_and_large_star(
    any_spark, chance, length
):
    chain = chance.sample(range(-length, 0), length)
    edges = [*zip(chain, chain[1:]), *((1000, n) for n in range(1001, 3000))]
    edges += [(5000, 5001), (5001, 5000), (5001, 5002), (5002, 5000), (6000, 6000)]
    assert group_by_label(
        connected_components(make_df(any_spark, "a int, b int", edges))
    ) == {
        frozenset(chain),
        frozenset(range(1000, 3000)),
        frozenset(range(5000, 5003)),
    }


def test_shared_keys_connect_members_transitively(spark):
    memberships = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2")]
    memberships += [("d", "3"), ("d", "3"), ("e", "a")]
    components_df = shared_key_components(
        make_df(spark, "member string, key string", memberships)
    )
    assert group_by_label(components_df) == {frozenset("abc")}


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_returns_all_pairs_within_limit(spark, chance, limit):
    def make_random_strings() -> set[str]:
        return {
            "".join(chance.choices("abé😀", k=chance.randrange(9))) for _ in range(170)
        }

    texts = make_random_strings() | {"ab" * 200}
    candidates = make_random_strings() | {"b" + "ab" * 199}
    result_df = edit_distance_join(
        make_df(spark, "text string", zip(texts)),
        "text",
        make_df(spark, "candidate string", zip(candidates)),
        "candidate",
        limit,
    )
    all_pairs = {
        (left, right, edit_distance(left, right))
        for left in texts
        for right in candidates
    }
    assert set(collect_tuples(result_df)) == {
        pair for pair in all_pairs if pair[2] <= limit
    }


def test_single_edit_pairs_include_typos_and_adjacent_transpositions(spark):
    texts = ["marten", "martin", "marteen", "maren", "matren", "morton"]
    df = make_df(spark, "key string, text string", zip(texts, texts))
    pairs_df = find_single_edit_pairs(df, "key", "text")
    assert {other for key, other in collect_tuples(pairs_df) if key == "marten"} == set(
        texts[1:5]
    )


def test_cooccurrence_counts_handles_small_and_large_itemsets(any_spark, chance):
    sizes = [1, 2, 2, 3, 5] * 60 + [250, 280]
    itemsets = [
        (sorted(chance.sample(range(300), size)), chance.choice([1, 1, 4]))
        for size in sizes
    ]
    pair_counts = Counter()
    for items, copies in itemsets:
        pair_counts.update(dict.fromkeys(combinations(items, 2), copies))
    result_df = cooccurrence_counts(
        make_df(any_spark, "items ints, copies bigint", itemsets), min_count=3
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 3
    )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col % 100 == 0, -1)
        .when(id_col % 1000 == 1, -2)
        .when(id_col % 5 != 2, id_col)
    )
    ((heavy_hitter, estimate, row_count),) = collect_tuples(
        heavy_hitters(spark.range(600_000), value_col, 0.005)
    )
    assert (heavy_hitter, row_count) == (-1, 600_000)
    assert abs(estimate - 6000) <= 0.0003 * row_count


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(
    spark, large_spark
):
    rows = [("big", n) for n in range(5001)] + [(None, 1)] * 51 + [("single", None)]
    sample = collect_tuples(
        stratified_sample(
            make_df(spark, "stratum string, n int", rows), ["stratum"], 50
        )
    )
    assert Counter(row[0] for row in sample) == {"big": 101, None: 2, "single": 1}
    assert sum(row[3] for row in sample) == pytest.approx(len(rows))

    shuffled_df = make_df(large_spark, "stratum string, n int", rows[::-1]).repartition(
        5
    )
    assert Counter(
        collect_tuples(stratified_sample(shuffled_df, ["stratum"], 50))
    ) == Counter(sample)


def test_stratified_sample_is_unbiased_for_duplicate_rows(spark):
    value_col = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(300_000).select(
        F.lit("all").alias("stratum"), value_col.alias("n")
    )
    sample_df = stratified_sample(df, ["stratum"], 50)
    assert sample_df.count() == 6000
    assert sample_df.filter("n = -1").count() == pytest.approx(2000, abs=150)
