"""Test DataFrame operators against brute-force Python, using random rows with hot keys, nulls and duplicates."""

import json
import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chartloom.operators import sequencing
from chartloom.operators.cooccurrence import count_item_pairs
from chartloom.operators.graphs import (
    find_ancestor_paths,
    find_chain_roots,
    connected_components,
    page_rank,
)
from chartloom.operators.intervals import (
    expand_weekly_rules,
    merge_intervals,
    with_event_days,
    with_event_stats,
)
from chartloom.operators.joins import (
    lookup,
    lookup_summary,
    lookup_unique,
    filter_to_referenced,
    filter_by_keys,
    salted_join,
)
from chartloom.operators.json_tree import json_leaves, json_paths
from chartloom.operators.sizing import (
    HOT_GROUP_ROWS,
    SMALL_INPUT_BYTES,
    broadcast_if_small,
    find_hot_groups,
    repartition_for_parallelism,
)
from tests.support import get_physical_plan, settings, create_df, values

LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES: 0,
    HOT_GROUP_ROWS: 50,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
BASE_DATE = date(2026, 1, 1)


def day(offset: int | None) -> date | None:
    return None if offset is None else BASE_DATE + timedelta(days=offset)


def test_with_ordinal_computes_row_number_lag_and_lead_for_hot_and_small_groups(spark):
    choice = random.Random(0).choice
    rows = [
        (
            choice([1, 1, None, choice(range(2, 30))]),
            position,
            choice([None] * 40 + [position]),
        )
        for position in range(900)
    ]
    expected = set()
    for key in {row[0] for row in rows}:
        group = sorted((row for row in rows if row[0] == key), key=lambda row: -row[1])
        last_non_null = None
        for index, (_, position, value) in enumerate(group):
            expected.add(
                (
                    key,
                    position,
                    value,
                    index + 1,
                    last_non_null,
                    group[index + 1][1] if group[index + 1 :] else None,
                )
            )
            last_non_null = last_non_null if value is None else value
    df = create_df(spark, "key bigint, place int, mark int", rows)
    with settings(spark, LARGE_INPUT_CONF):
        assert len(find_hot_groups(df, ["key"])) == 2
        numbered_df = sequencing.with_ordinal(
            df,
            ["key"],
            [F.desc("place")],
            previous={"last": "mark"},
            following={"next": "place"},
        )
    assert Counter(map(tuple, numbered_df.collect())) == Counter(expected)


def test_with_ordinal_splits_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "id div 4000 AS key", "'copy' AS text"
    )
    with settings(spark, LARGE_INPUT_CONF):
        assert values(
            sequencing.with_ordinal(duplicates_df, ["key"], ["text"]), "ordinal"
        ) == [(n + 1,) for n in range(4000)]
    block_sizes_df = (
        sequencing._range_partition_rows(duplicates_df, ["key"], ["text"])
        .groupBy("_block")
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 1000


def test_with_ordinal_stages_only_hot_group_rows(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, 0, id) AS key", "id")
    with settings(spark, LARGE_INPUT_CONF):
        assert not sequencing.with_ordinal(df, ["id"], ["key"]).inputFiles()
        assert (
            spark.read.parquet(
                *sequencing.with_ordinal(df, ["key"], ["id"]).inputFiles()
            ).count()
            == 1000
        )


def test_lookup_unique_does_not_shuffle_hot_key_rows(spark):
    df = spark.range(9000, numPartitions=9).selectExpr("if(id % 3 = 0, 0, id) AS key")
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = lookup_unique(
            df, df.groupBy("key").count(), "key", "key", size="count"
        )
        partition_counts = values(
            joined_df.groupBy("size", F.spark_partition_id()).count(), "size count"
        )
    assert [count for size, count in partition_counts if size == 3000] == [333] * 6 + [
        334
    ] * 3
    assert sum(count for size, count in partition_counts if size == 1) == 6000


def test_salted_join_matches_inner_join_and_distributes_hot_keys(spark):
    left_df = spark.range(600, numPartitions=4).selectExpr(
        "if(id < 300, 0, id) AS key", "id % 100 AS a"
    )
    right_df = spark.range(600, numPartitions=4).selectExpr(
        "if(id < 200, 300 * (id % 2), id) AS key", "id AS b"
    )
    with settings(spark, LARGE_INPUT_CONF | {"spark.sql.adaptive.enabled": False}):
        joined_df = salted_join(
            left_df,
            right_df,
            ["key"],
            find_hot_groups(left_df, ["key"]),
            find_hot_groups(right_df, ["key"]),
        )
        actual = values(
            joined_df.withColumn("task", F.spark_partition_id()), "key a b task"
        )
    assert [row[:3] for row in actual] == values(
        left_df.join(right_df, "key"), "key a b"
    )
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3


def test_lookup_summary_uses_skew_join_against_own_aggregate(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id)) AS text"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_summary(
            df, df.groupBy("key").count(), "key", "key", siblings="count"
        )
        totals_df = joined_df.agg(F.count("*"), F.max("siblings"), F.max("text"))
        assert totals_df.collect()[0][:2] == (90_000, 30_012)
    assert "skew=true" in get_physical_plan(totals_df)


def test_lookup_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(spark):
    df = create_df(spark, "ref int", [(1,), (2,), (None,)])
    lookup_df = create_df(
        spark, "id int, name string", [(1, "a"), (1, "b"), (None, "never")]
    )
    assert values(lookup(df, lookup_df, "ref", "id", "name"), "ref name") == [
        (None, None),
        (1, "a"),
        (1, "b"),
        (2, None),
    ]


def test_filter_by_keys_accepts_scalar_list_or_dataframe_with_duplicates(spark):
    df = spark.range(5)
    cohort_df = create_df(spark, "any_name bigint", [(3,), (3,), (None,)])
    actual = [
        values(filter_by_keys(df, "id", keys), "id")
        for keys in (0, [1, 2, 2], cohort_df, [])
    ]
    assert actual == [[(0,)], [(1,), (2,)], [(3,)], []]


def test_input_size_determines_filtering_and_broadcast(spark):
    people_df = spark.range(100)
    visits_df = create_df(spark, "doctor bigint, nurse bigint", [(7, None), (7, 9)])
    assert filter_to_referenced(people_df, "id", visits_df) is people_df
    assert broadcast_if_small(people_df) is not people_df
    with settings(spark, LARGE_INPUT_CONF):
        assert values(filter_to_referenced(people_df, "id", visits_df), "id") == [
            (7,),
            (9,),
        ]
        assert broadcast_if_small(people_df) is people_df


def test_repartitions_only_inputs_with_too_few_files(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in {1, num_cores}:
        path = f"{tmp_path}/{num_files}"
        spark.range(50_000, numPartitions=num_files).selectExpr(
            "id", "md5(string(id))"
        ).write.parquet(path)
        df = spark.read.parquet(path)
        assert (repartition_for_parallelism(df, "id") is df) == (
            2 * num_files >= num_cores
        )


@pytest.fixture
def ranges() -> list[tuple]:
    """Return (id, key, first day, last day) rows, including open-ended and reversed intervals."""
    rng = random.Random(1)
    starts = [(rng.choice([1, 1, 2, 3, 4]), rng.randrange(300)) for _ in range(80)]
    lengths = [None, -1, 0, 1, 2, 5, 9, 150] + [3] * 20
    return [
        (
            interval_id,
            key,
            start,
            None if (length := rng.choice(lengths)) is None else start + length,
        )
        for interval_id, (key, start) in enumerate(starts)
    ]


def make_interval_df(spark, ranges):
    rows = [
        (interval_id, key, day(first), day(last))
        for interval_id, key, first, last in ranges
    ]
    return create_df(spark, "id int, key int, first date, last date", rows)


def day_range(first: int, last: int | None) -> range:
    return range(first, 1000 if last is None else last + 1)


def test_merge_intervals_returns_contiguous_date_ranges(spark, ranges):
    expected = []
    for key in (1, 2, 3, 4):
        covered = {
            offset
            for _, interval_key, first, last in ranges
            if interval_key == key
            for offset in day_range(first, last)
        }
        starts = sorted(offset for offset in covered if offset - 1 not in covered)
        ends = sorted(offset for offset in covered if offset + 1 not in covered)
        for index, (start, end) in enumerate(zip(starts, ends)):
            gap = start - ends[index - 1] - 1 if index else None
            expected.append(
                (key, index + 1, day(start), None if end == 999 else day(end), gap)
            )
    merged_df = merge_intervals(
        make_interval_df(spark, ranges), ["key"], "first", "last", reach_days=1
    )
    assert values(merged_df, "key ordinal first_day last_day gap_days") == expected


def test_range_joins_match_brute_force_join(spark, ranges):
    rng = random.Random(2)
    events = [
        (rng.choice([1, 1, 1, 1, 2, 9]), rng.randrange(330), event_id)
        for event_id in range(400)
    ] + [(3, 50, 400)]
    events_by_interval = {
        interval_id: sorted(
            (offset, event_id)
            for event_key, offset, event_id in events
            if event_key == key and offset in day_range(first, last)
        )
        for interval_id, key, first, last in ranges
    }
    intervals_df = make_interval_df(spark, ranges)
    events_df = create_df(
        spark,
        "key int, day date, event int",
        [(key, day(offset), event_id) for key, offset, event_id in events],
    )
    stats_df = with_event_stats(
        intervals_df, events_df, ["key"], "first", "last", "event"
    )
    assert values(stats_df, "id events first_day first_event") == [
        (
            interval_id,
            len(matches),
            *((day(matches[0][0]), matches[0][1]) if matches else (None, None)),
        )
        for interval_id, matches in events_by_interval.items()
    ]
    event_days_df = with_event_days(
        intervals_df, events_df, ["key"], "first", "last"
    ).withColumn("day", F.explode("days"))
    assert values(event_days_df, "id day") == sorted(
        {
            (interval_id, day(offset))
            for interval_id in events_by_interval
            for offset, _ in events_by_interval[interval_id]
        }
    )


def test_weekly_rules_expand_to_distinct_days(spark):
    rules_df = create_df(
        spark,
        "who int, weekday int, startdate date, enddate date",
        [
            (1, 7, day(0), None),
            (1, 7, day(9), day(17)),
            (2, 4, day(0), day(7)),
            (3, 4, None, None),
            (4, 0, day(0), None),
        ],
    )
    sundays = [(1, day(n)) for n in (3, 10, 17)]
    thursdays = [(2, day(0)), (2, day(7))]
    assert (
        values(expand_weekly_rules(rules_df, ["who"], day(0), day(23)), "who day")
        == sundays + thursdays
    )
    with pytest.raises(ValueError, match="lies after the end"):
        expand_weekly_rules(rules_df, ["who"], day(1), day(0))


def test_expanded_weekly_rules_are_not_broadcast_even_for_small_input(spark):
    rules_df = create_df(
        spark,
        "who int, weekday int, startdate date, enddate date",
        [(1, 7, day(0), None)],
    )
    visits_df = spark.range(10**6).select(
        F.col("id").alias("who"), F.lit(day(3)).alias("day")
    )
    available_days_df = expand_weekly_rules(
        rules_df, ["who"], day(0), day(23)
    ).distinct()
    joined_df = lookup_summary(
        visits_df, available_days_df, ["who", "day"], ["who", "day"], fits=F.lit(True)
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert values(joined_df.filter("who < 2"), "who fits") == [(0, None), (1, True)]


def test_pair_counts_are_exact_for_multi_chunk_baskets(spark):
    rng = random.Random(3)
    rows = [(rng.choice([0, rng.randrange(12)]), rng.randrange(25)) for _ in range(150)]
    baskets = [
        sorted({item for row_basket, item in rows if row_basket == basket})
        for basket in range(12)
    ]
    expected = Counter(pair for items in baskets for pair in combinations(items, 2))
    pair_counts_df = count_item_pairs(
        create_df(spark, "basket int, item int", rows), "basket", "item", chunk_size=3
    )
    assert {(a, b): count for a, b, count in pair_counts_df.collect()} == expected


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = [(n + 1, n) for n in range(150)]
    star = [(500, n) for n in range(200, 300)]
    edges = [
        *chain,
        *star,
        (600, 601),
        (601, 602),
        (602, 600),
        (600, 601),
        (700, 700),
        (800, None),
    ]
    expected = dict.fromkeys(range(151), 0) | dict.fromkeys(
        [500, *range(200, 300)], 200
    )
    expected |= dict.fromkeys([600, 601, 602], 600)
    assert (
        dict(
            connected_components(
                create_df(spark, "a bigint, b bigint", edges)
            ).collect()
        )
        == expected
    )


def test_find_chain_roots_resolves_roots_and_rejects_cycles(spark):
    edges = [(0, None), *[(n, n - 1) for n in range(1, 70)], (70, 3), (99, None)]
    roots_df = find_chain_roots(create_df(spark, "node bigint, parent bigint", edges))
    assert values(roots_df, "node origin depth") == [
        *[(n, 0, n) for n in range(70)],
        (70, 0, 4),
        (99, 99, 0),
    ]
    with pytest.raises(ValueError, match="loop"):
        find_chain_roots(
            create_df(spark, "node bigint, parent bigint", [(1, 2), (2, 1)])
        )


def test_ancestor_paths_stop_at_missing_parent_or_cycle(spark):
    edges_df = create_df(
        spark,
        "node bigint, parent bigint",
        [(1, 2), (2, 3), (3, 4), (4, 2), (5, 5), (6, 404), (7, 6)],
    )
    expected = {
        1: [1, 2, 3, 4],
        2: [2, 3, 4],
        3: [3, 4, 2],
        4: [4, 2, 3],
        5: [5],
        6: [6],
        7: [7, 6],
    }
    assert dict(find_ancestor_paths(edges_df).collect()) == expected


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 1), (4, 1, 2)]
    out_weights, scores = {1: 4, 2: 1, 4: 2}, dict.fromkeys((1, 2, 3, 4), 0.25)
    for _ in range(3):
        contributions = {
            node: sum(
                scores[src] * weight / out_weights[src]
                for src, dst, weight in edges
                if dst == node
            )
            for node in scores
        }
        scores = {
            node: 0.15 / 4 + 0.85 * (contributions[node] + scores[3] / 4)
            for node in scores
        }
    ranks_df = page_rank(
        create_df(spark, "a bigint, b bigint, weight bigint", edges),
        iterations=3,
        damping=0.85,
    )
    assert dict(values(ranks_df, "node score")) == pytest.approx(scores)


def test_flattens_json_at_any_depth(spark):
    nested = 'bottom "[{'
    for _ in range(10):
        nested = {"in": [nested]}
    document = {
        "a.b": 1,
        "a": {"b": 1.50},
        "none": None,
        "empty": {},
        "list": [[], True],
        "deep": nested,
    }
    df = create_df(spark, "id int, text string", [(1, json.dumps(document)), (2, "[]")])
    assert values(
        json_leaves(df, ["id"], "text"), "id jsonpath jsontype leafvalue"
    ) == [
        (1, "$.a.b", "integer", "1"),
        (1, "$.a.b", "number", "1.5"),
        (1, "$.deep" + ".in[0]" * 10, "string", 'bottom "[{'),
        (1, "$.empty", "object", None),
        (1, "$.list[0]", "array", None),
        (1, "$.list[1]", "boolean", "true"),
        (1, "$.none", "null", None),
        (2, "$", "array", None),
    ]
    type_counts = Counter(
        row.jsontype for row in json_paths(df, ["id"], "text").collect()
    )
    assert type_counts == {
        "object": 13,
        "array": 13,
        "integer": 1,
        "number": 1,
        "string": 1,
        "boolean": 1,
        "null": 1,
    }
