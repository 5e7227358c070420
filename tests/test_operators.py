import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations, pairwise, permutations, product

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from cratehouse.operators.components import connected_components
from cratehouse.operators.itemsets import Baskets
from cratehouse.operators.joins import prune_to_batch_keys
from cratehouse.operators.merge import merge_dimension
from cratehouse.operators.ranking import Scan, number_rows
from cratehouse.operators.sequences import continue_sequence
from cratehouse.operators.spans import join_days, merge_overlapping_spans
from cratehouse.session import changed_settings
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.mark.parametrize(
    ("limit", "rows_kept"), [("-1", 41), ("1kb", 5), ("1mb", 10_000)]
)
def test_large_table_is_pruned_to_batch_keys_or_key_range(spark, limit, rows_kept):
    stored = spark.range(10_000)
    batch = spark.range(10).selectExpr("id % 5 * 10 AS id")
    batch = batch.join(stored, "id")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert prune_to_batch_keys(stored, batch, "id").count() == rows_kept


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    ids = random.Random(1).sample(range(-(10**12), 10**12), 500)
    df = spark.createDataFrame([(row_id,) for row_id in ids], "id bigint")
    numbered = number_rows(df, "place", ["id"], after=40)
    assert collect_tuples(numbered, "place id") == list(enumerate(sorted(ids), 41))


def test_scan_splits_skewed_group_across_partitions_with_exact_totals(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([0, rng.randint(1, 30)]), i, rng.randint(-9, 9)) for i in range(900)
    ]
    df = spark.createDataFrame(rows, "grp int, at int, value int")
    scan = Scan.over(df, ["at"], by=["grp"])
    result = scan.sums(total=col("value")).maxima(peak=col("total")).result()

    expected = []
    for group in {row[0] for row in rows}:
        members = [row for row in rows if row[0] == group]
        totals = list(accumulate(value for _, _, value in members))
        expected += [
            (*row, *aggs)
            for row, *aggs in zip(members, totals, accumulate(totals, max))
        ]
    assert collect_tuples(result, "grp at value total peak") == sorted(expected)
    tasks = (
        result.withColumn("task", spark_partition_id()).filter("grp = 0").select("task")
    )
    assert tasks.distinct().count() > 1


def test_continue_sequence_handles_mixed_explicit_and_null_values(spark):
    cases = list(product([None, -2, 3], product([None, -3, 1, 5], repeat=4)))
    incoming, stored, expected = [], [], []
    for parent, (max_seq, seqs) in enumerate(cases):
        assigned = [] if max_seq is None else [max_seq]
        stored += [(parent, seq) for seq in assigned]
        for arrival, seq in enumerate(seqs):
            incoming.append((parent, arrival, seq))
            assigned.append(max(assigned, default=0) + 1 if seq is None else seq)
            expected.append((parent, arrival, assigned[-1]))
    filled = continue_sequence(
        spark.createDataFrame(incoming, "parent bigint, arrival bigint, seq bigint"),
        spark.createDataFrame(stored, "parent bigint, seq bigint"),
        "parent",
        "arrival",
    )
    assert collect_tuples(filled, "parent arrival seq") == expected


@pytest.mark.parametrize(
    ("version", "second_row"), [(None, (9, 2, "stale", 4)), ("edit", (9, 2, "b", 5))]
)
def test_merge_upserts_and_preserves_unmatched_rows(spark, version, second_row):
    schema = "id bigint, name string, edit int"
    current = [(7, 1, "a", None), (9, 2, "b", 5), (3, 3, "c", 1)]
    incoming = [(1, None, 2), (2, "stale", 4), (5, "e", 6), (0, "d", 7)]
    merged = merge_dimension(
        spark.createDataFrame(current, f"key bigint, {schema}"),
        spark.createDataFrame(incoming, schema),
        "id",
        "key",
        version,
    )
    unchanged = (3, 3, "c", 1)
    nulled = (7, 1, None, 2)
    assert collect_tuples(merged) == [
        unchanged,
        nulled,
        second_row,
        (10, 0, "d", 7),
        (11, 5, "e", 6),
    ]


def test_connected_components_of_chain_star_and_pairs(spark):
    nodes = random.Random(3).sample(range(-(2**62), 2**62, 2**20), 500)
    chain = nodes[:150]
    star = nodes[150:400]
    rest = nodes[400:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star if node != max(star)),
        *pairs * 2,
    ]
    df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "node bigint, parent bigint"
    )
    expected = [
        (n, min(group))
        for group in [chain, star, *pairs]
        for n in group
        if n != min(group)
    ]
    assert collect_tuples(connected_components(df), "node parent") == sorted(expected)


def test_spans_merge_only_when_they_overlap(spark):
    day_ranges = [(1, 10), (1, 2), (3, 4), (10, 12), (13, 13)]
    spans = spark.createDataFrame(
        [(1, date(2026, 1, start), date(2026, 1, end)) for start, end in day_ranges],
        "key int, first_day date, last_day date",
    )
    merged = collect_tuples(
        merge_overlapping_spans(spans, "key"), "first_day stretch_start"
    )
    assert [(a.day, b.day) for a, b in merged] == [(1, 1), (3, 1), (10, 1), (13, 13)]


def test_frequent_itemsets_are_exact_with_oversized_and_multi_block_baskets(spark):
    rng = random.Random(4)
    sizes = [24, 22, 20, 13, 11, 9, *(rng.randint(1, 6) for _ in range(60))]
    baskets = [sorted(rng.sample(range(-3, 27), size)) for size in sizes]
    baskets += [baskets[5]] * 2 + [baskets[-1][:2]] * 30 + [[1, 2, 3]] * 4
    rows = [(i, item) for i, items in enumerate(baskets) for item in items + items[:1]]
    df = spark.createDataFrame(rows, "basket bigint, item bigint")

    counts = Counter(
        s for items in baskets for n in (2, 3, 4) for s in combinations(items, n)
    )
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= 3
    )
    itemsets = Baskets.of(
        df, "basket", "item", min_baskets=3, block_size=4
    ).frequent_sets(4)
    assert collect_tuples(itemsets, "items baskets") == expected


def test_full_catalog_basket_is_counted_without_enumerating_pairs(spark):
    items = spark.range(60_000).selectExpr("id AS item")
    df = items.selectExpr(
        "explode(array(-1, item div 2 * 2, item div 2 * 2 + 1)) AS b", "item"
    )
    pairs = Baskets.of(df, "b", "item", min_baskets=3).frequent_sets(2)
    assert collect_tuples(pairs.groupBy("baskets").count()) == [(3, 30_000)]


def test_top_partners_are_exact_when_oversized_baskets_share_items(spark):
    rng = random.Random(5)
    baskets = [rng.sample(range(60), size) for size in [50] * 4 + [6] * 80]
    rows = [(i, item) for i, items in enumerate(baskets) for item in items]
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    expected = []
    for item in range(60):
        ranked = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == item and n >= 3
        )
        expected += [
            (item, rank, partner, -n) for rank, (n, partner) in enumerate(ranked[:4], 1)
        ]
    df = spark.createDataFrame(rows, "basket bigint, item bigint")
    miner = Baskets.of(df, "basket", "item", min_baskets=3, block_size=8)
    assert (
        collect_tuples(miner.top_partners(4), "item rank partner baskets") == expected
    )
    item_counts = Counter(item for _, item in rows)
    assert collect_tuples(miner.frequent_items()) == sorted(
        row for row in item_counts.items() if row[1] >= 3
    )


def test_ten_large_baskets_are_counted_without_enumerating_pairs(spark):
    # A full enumeration would yield 700 million pairs. Only items 0 to 2 are in 5 or more baskets.
    df = spark.range(30_000).selectExpr("id AS item", "explode(sequence(0L, 9L)) AS b")
    df = df.filter("item < 3 OR (item + b) % 10 < 4")
    itemsets = Baskets.of(df, "b", "item", min_baskets=5).frequent_sets(4)
    assert collect_tuples(itemsets) == [
        ([0, 1], 10),
        ([0, 1, 2], 10),
        ([0, 2], 10),
        ([1, 2], 10),
    ]
    partners = (
        Baskets.of(df, "b", "item", min_baskets=3)
        .top_partners(5)
        .filter("item = 29999")
    )
    assert collect_tuples(partners, "partner baskets") == [
        (0, 4),
        (1, 4),
        (2, 4),
        (9, 4),
        (19, 4),
    ]


def test_join_days_matches_only_days_in_range_for_any_span_length(spark):
    first = date(2026, 1, 1)
    days = [date(2026, 1, 1) + timedelta(n) for n in range(0, 90, 4)]
    spans = [
        (first, first),
        (date(2026, 1, 6), date(2026, 2, 2)),
        (date(1, 1, 3), date.max),
    ]
    joined = join_days(
        spark.createDataFrame(spans, "first_day date, last_day date").withColumn(
            "k", lit(1)
        ),
        spark.createDataFrame(
            [(key, day) for key in (1, 2) for day in days], "k int, day date"
        ),
        "k",
        "day",
    )
    expected = [
        (start, day) for start, end in spans for day in days if start <= day <= end
    ]
    assert collect_tuples(joined, "first_day day") == sorted(expected)
