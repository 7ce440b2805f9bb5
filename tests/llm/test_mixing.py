"""Test per-source targets, min-cost flow allocation and document sampling for data mixing."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.llm.min_cost_flow import Arc, min_cost_flow
from sensorlake.llm.mixing import apply_mix, plan_mix
from sensorlake.llm.quotas import cyclic_weights, with_targets, with_weights
from tests.comparison import assert_rows, collect_rows

SCHEMA = "doc_id long, size long, sources array<string>"


def collect_by_source(sources, column):
    return dict(sources.select("source", column).collect())


def collect_flows(plan):
    return {
        tuple(row.pattern): dict(zip(row.pattern, row.flows))
        for row in plan.patterns.collect()
    }


def test_min_cost_flow_reroutes_to_reach_max_flow():
    arcs = [
        Arc("s", "a", 1, 1),
        Arc("s", "b", 1, 5),
        Arc("a", "b", 1, 1),
        Arc("a", "t", 1, 5),
        Arc("b", "t", 1, 1),
    ]
    assert min_cost_flow(arcs, "s", "t") == [1, 1, 0, 1, 1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.builds(Arc, *(st.integers(0, max_value) for max_value in (3, 3, 2, 5))),
        min_size=4,
        max_size=7,
    )
)
def test_min_cost_flow_matches_brute_force_optimum(arcs):
    def net_inflow(flows, node):
        return sum(
            flow * ((arc.head == node) - (arc.tail == node))
            for arc, flow in zip(arcs, flows)
        )

    def objective(flows):
        return net_inflow(flows, 1), -sum(
            arc.cost * flow for arc, flow in zip(arcs, flows)
        )

    candidates = product(*(range(arc.capacity + 1) for arc in arcs))
    feasible = [
        flows
        for flows in candidates
        if net_inflow(flows, 2) == net_inflow(flows, 3) == 0
    ]
    actual = tuple(min_cost_flow(arcs, 0, 1))
    assert actual in feasible and objective(actual) == max(map(objective, feasible))


def test_excess_over_cap_is_redistributed_iteratively(spark):
    caps = {"a": 10, "b": 40, "c": 99, None: 99, "d": 9}
    sources = spark.createDataFrame(list(caps.items()), "source string, ceiling long")
    weighted = with_weights(sources, {"a": 5, "b": 3, "c": 1, None: 1, "absent": 7})
    targets = collect_by_source(with_targets(weighted, 100, F.col("ceiling")), "target")
    assert targets == {"a": 10, "b": 40, "c": 25, None: 25, "d": 0}
    assert collect_by_source(
        with_targets(weighted, 1_000, F.col("ceiling")), "target"
    ) == caps | {"d": 0}


def test_shared_documents_are_allocated_to_avoid_upsampling(spark):
    patterns = [["big"]] * 50 + [["small", "big", "big"]] * 40 + [["small"]] * 10
    docs = spark.createDataFrame(
        [(doc_id, 10, sources) for doc_id, sources in enumerate(patterns)], SCHEMA
    )
    mixed = apply_mix(docs, plan_mix(docs, {"big": 1, "small": 1}))
    assert_rows(
        mixed.select("doc_id", "taken_for", "taken"),
        [(n, [patterns[n][0]], 10) for n in range(100)],
    )

    flows = collect_flows(plan_mix(docs, {"big": 1, "small": 9}, share=1.5))
    assert flows[("big",)] == {"big": 150} and flows["big", "small"]["big"] == 0
    assert (
        flows["big", "small"]["small"] >= 2 * 400
        and flows[("small",)]["small"] >= 2 * 100
    )


def test_sampled_size_per_source_is_within_tolerance_of_target(spark):
    rng = random.Random(0)
    source_names = ["hot"] * 600 + ["B"] * 20 + ["é"] * 200 + [None] * 200
    rows = [
        (doc_id, rng.randint(0, 90), [name]) for doc_id, name in enumerate(source_names)
    ]
    rows += [
        (None, 5, ["B"]),
        (None, 5, ["B"]),
        (-1, None, ["B"]),
        (-2, 50, None),
        (-3, 50, []),
        (-4, 0, ["zero"]),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(("slice", "row", "Taken"), F.lit("mine"))
    )
    plan = plan_mix(docs, cyclic_weights(5, 2, 1))
    targets = collect_by_source(plan.sources, "target")
    assert (
        targets["B"] == 3 * collect_by_source(plan.sources, "source_size")["B"]
        and targets["zero"] == 0
    )
    assert (
        targets["é"] / 5 == pytest.approx(targets["hot"] / 2)
        and targets["hot"] == targets[None]
    )

    mixed = apply_mix(docs, plan, slice_rows=50)
    sampled_sizes = Counter()
    for row in mixed.collect():
        sampled_sizes.update(
            {source: row.size * row.taken_for.count(source) for source in row.taken_for}
        )
        assert (
            row.taken == len(row.taken_for) * (row.size or 0)
            and len(row.taken_for) <= 3
            and row.row == "mine"
        )
    assert mixed.count() == len(rows)
    assert all(
        abs(sampled_sizes[source] - target) <= 23 for source, target in targets.items()
    )
    assert_rows(
        apply_mix(docs.repartition(5), plan, slice_rows=50), collect_rows(mixed)
    )
    assert not apply_mix(docs, plan, seed=1, slice_rows=50).exceptAll(mixed).isEmpty()


def test_meets_targets_with_high_cardinality_sources(spark):
    unique_source = F.array(F.format_string("site-%06d", "id"))
    docs = (
        spark.range(255_000)
        .select("id", F.lit(8), unique_source)
        .toDF("doc_id", "size", "sources")
    )
    plan = plan_mix(docs, cyclic_weights(2, 1, 0))
    assert_rows(
        plan.patterns.groupBy(F.col("flows")[0]).count(),
        [(16, 85_000), (8, 85_000), (0, 85_000)],
    )
    mixed = apply_mix(docs.filter("doc_id < 300"), plan)
    assert_rows(
        mixed.select("doc_id", "taken"),
        [(doc_id, (16, 8, 0)[doc_id % 3]) for doc_id in range(300)],
    )


def test_heavily_overlapping_sources_meet_targets_without_upsampling(spark):
    source_names = [*"abcdefghijk", None]
    patterns = [
        list(subset)
        for count in range(len(source_names))
        for subset in combinations(source_names, count + 1)
    ]
    docs = spark.createDataFrame(
        [(doc_id, 12, sources) for doc_id, sources in enumerate(patterns)], SCHEMA
    )
    flows = collect_flows(plan_mix(docs, dict.fromkeys(source_names, 1)))
    assert len(flows) == 4_095 and all(
        sum(flow.values()) == 12 for flow in flows.values()
    )
    assert sum(map(Counter, flows.values()), Counter()) == dict.fromkeys(
        source_names, 4_095
    )


def test_empty_input_returns_empty_mix(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert apply_mix(docs, plan_mix(docs, {})).collect() == []
