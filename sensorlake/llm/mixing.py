"""Sample a data mixture with target source weights, where a document may belong to several sources.

A *pattern* is a distinct set of sources, and documents are grouped by it. Allocation is modelled as a
min-cost flow problem: each pattern has one incoming arc per epoch, with increasing cost, and routes words
to its sources' quotas. The optimal flow therefore minimizes repetition: shared documents go to the source
with few exclusive ones. Whole documents are then allocated in a seeded random order until each flow is met.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.frames import group_count, other_columns, seeded_fraction
from sensorlake.llm.min_cost_flow import Arc, min_cost_flow
from sensorlake.llm.parcels import arrow_schema
from sensorlake.llm.quotas import Source, Weights, with_targets, with_weights
from sensorlake.operators.components import connected_components
from sensorlake.operators.skew import lookup_join
from sensorlake.session import add_package_to_worker_path
from sensorlake.sources.scratch import spill_to_parquet

Pattern = tuple[Source, ...]

_FLOWS_SCHEMA = (
    "pattern array<string>, pattern_size long, pattern_rows long, flows array<long>"
)
# Approximate number of (pattern, source) pairs per call. Small networks are batched and solved together.
_MEMBERS_PER_BATCH = 20_000
# A single task computes the running total over a pattern's slices, so cap their count and let them grow instead.
_SLICES_PER_PATTERN = 1_000_000


@dataclass(frozen=True)
class MixPlan:
    """Two materialized tables that describe a mix, with sizes in words.

    ``sources`` has one row per ``source`` with its ``source_size``, ``weight`` and ``target``. ``patterns`` has one row
    per ``pattern`` with its ``pattern_size``, ``pattern_rows`` and the ``flows`` to its sources, in pattern order.
    """

    sources: DataFrame
    patterns: DataFrame


def plan_mix(
    docs: DataFrame, weights: Weights, share: float = 1.0, max_repeats: int = 3
) -> MixPlan:
    """Plan a mix containing ``share`` of all words, using each document's ``size`` and ``sources`` array.

    A source's target is proportional to its weight (0 if missing) and capped at ``max_repeats`` times its size,
    with the excess redistributed to other sources. If overlaps leave too few words to meet all targets, the flow
    falls short rather than exceeding the repeat limit. Null is a valid source, a null or empty array means
    no source, and a null size counts as 0.

    The number of sources is unbounded. Sources connected by shared documents form one flow network, which
    a single task solves at the pattern level.
    """
    add_package_to_worker_path(docs.sparkSession)
    totals = F.sum(_size()).alias("pattern_size"), F.count("*").alias("pattern_rows")
    patterns = spill_to_parquet(docs.groupBy(_pattern()).agg(*totals))
    has_source = F.size("pattern") > 0
    total_words, num_members = (
        patterns.filter(has_source)
        .agg(F.sum("pattern_size"), F.sum(F.size("pattern")))
        .first()
    )

    members = patterns.withColumn("source", F.explode("pattern"))
    source_sizes = members.groupBy("source").agg(
        F.sum("pattern_size").alias("source_size")
    )
    weighted = spill_to_parquet(with_weights(source_sizes, weights))
    sources = with_targets(
        weighted, share * (total_words or 0), max_repeats * F.col("source_size")
    )

    num_batches = group_count(docs.sparkSession, num_members, _MEMBERS_PER_BATCH)
    schema = arrow_schema(_FLOWS_SCHEMA)
    routed = (
        _with_networks(members, sources)
        .groupBy(F.pmod(F.xxhash64("network"), F.lit(num_batches)))
        .applyInArrow(
            lambda batch: pa.Table.from_pylist(
                _solve_networks(batch, max_repeats), schema
            ),
            _FLOWS_SCHEMA,
        )
    )
    unrouted = patterns.filter(~has_source).withColumn(
        "flows", F.array().cast("array<long>")
    )
    return MixPlan(sources, spill_to_parquet(routed.unionByName(unrouted)))


def apply_mix(
    docs: DataFrame, plan: MixPlan, seed: int = 0, slice_rows: int = 1_000
) -> DataFrame:
    """Add ``taken_for`` (one source for each time the document is sampled) and ``taken`` (total words sampled).

    Each pattern's documents are put in a seeded random order, repeated every epoch, and its sources are assigned
    consecutive ranges of that sequence. The sequence is split into slices of about ``slice_rows`` rows, so no task
    has to process a whole pattern. At the end of a range, documents that no longer fit are skipped for ones that
    do, so each flow is met to within half a document, and usually to within a few words.

    Empty documents are never sampled, and duplicate rows count separately. ``docs`` must be the input of the plan.
    It is read more than once and needs a ``doc_id`` column, which may be null. Documents are never split, regardless
    of length. Empty input returns an empty result.
    """
    add_package_to_worker_path(docs.sparkSession)
    row = F.struct(*other_columns(docs, "taken_for", "taken")).alias("row")
    randomized = docs.select(
        row, _pattern(), _size(), seeded_fraction(seed, "doc_id", "size").alias("draw")
    )
    num_slices = F.least(
        F.floor(F.col("pattern_rows") / slice_rows) + 1, F.lit(_SLICES_PER_PATTERN)
    )
    sliced = lookup_join(
        randomized, plan.patterns.select("pattern", "pattern_rows"), ["pattern"]
    ).select(
        "row",
        "size",
        "draw",
        "pattern",
        F.floor(F.col("draw") * num_slices).alias("slice"),
    )
    running_total = F.sum(F.sum("size")).over(
        Window.partitionBy("pattern").orderBy("slice")
    )
    offsets = spill_to_parquet(
        sliced.groupBy("pattern", "slice").agg(
            (running_total - F.sum("size")).alias("start")
        )
    )
    slice_plans = lookup_join(offsets, plan.patterns, ["pattern"]).groupBy(
        "pattern", "slice"
    )

    schema = sliced.select(
        "row", "size", F.lit(None).cast("array<string>").alias("taken_for")
    ).schema
    allocated = (
        sliced.groupBy("pattern", "slice")
        .cogroup(slice_plans)
        .applyInArrow(_allocate_slice, schema)
    )
    return allocated.select(
        "row.*", "taken_for", (F.size("taken_for") * F.col("size")).alias("taken")
    )


def _with_networks(members: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the source's ``target`` and the ``network`` id to each (pattern, source) pair."""
    # Use the source's single-element pattern as its join key, which makes the join null-safe.
    source_key = F.array("source")
    components = connected_components(
        members.select(F.col("pattern").alias("a"), source_key.alias("b"))
    )
    source_nodes = sources.select(source_key.alias("node"), "target").join(
        components, "node", "left"
    )
    networks = source_nodes.select(
        "node", "target", F.coalesce("component", "node").alias("network")
    )
    return lookup_join(
        members.withColumn("node", source_key), networks, ["node"], derived_from=sources
    ).drop("node")


def _solve_networks(members: pa.Table, max_repeats: int) -> list[dict]:
    """Solve each flow network in a batch. Arcs are added in name order to break ties deterministically."""
    networks = defaultdict(list)
    for member in sorted(
        members.to_pylist(), key=lambda row: (repr(row["pattern"]), repr(row["source"]))
    ):
        networks[tuple(member["network"])].append(member)
    routed = []
    for network in networks.values():
        patterns = {tuple(member["pattern"]): member for member in network}
        sizes = {
            pattern: member["pattern_size"] for pattern, member in patterns.items()
        }
        flows = _solve_flows(
            sizes,
            {member["source"]: member["target"] for member in network},
            max_repeats,
        )
        routed += [
            member | {"flows": flows[pattern]} for pattern, member in patterns.items()
        ]
    return routed


def _solve_flows(
    sizes: Mapping[Pattern, int], targets: Mapping[Source, float], max_repeats: int
) -> dict[Pattern, list]:
    """Solve one network's min-cost flow. Epoch n costs 2n - 1 per word, so a word used n times costs n squared."""
    supply, demand = object(), object()
    member_arcs = [
        Arc(pattern, source, max_repeats * size)
        for pattern, size in sizes.items()
        for source in pattern
    ]
    epoch_arcs = [
        Arc(supply, pattern, size, 2 * n + 1)
        for pattern, size in sizes.items()
        for n in range(max_repeats)
    ]
    quota_arcs = [
        Arc(source, demand, round(target)) for source, target in targets.items()
    ]
    flows = defaultdict(list)
    for arc, words in zip(
        member_arcs,
        min_cost_flow(member_arcs + epoch_arcs + quota_arcs, supply, demand),
    ):
        flows[arc.tail].append(words)
    return flows


def _allocate_slice(rows: pa.Table, place: pa.Table) -> pa.Table:
    (slice_plan,), rows = place.to_pylist(), rows.sort_by("draw")
    flows = dict(zip(slice_plan["pattern"], slice_plan["flows"]))
    assignments = _allocate_documents(
        rows["size"].to_pylist(), slice_plan["start"], slice_plan["pattern_size"], flows
    )
    return rows.select(["row", "size"]).append_column(
        "taken_for", pa.array(assignments, pa.list_(pa.string()))
    )


def _allocate_documents(
    sizes: Sequence[int], start: int, epoch_size: int, flows: Mapping[Source, int]
) -> list[list[Source]]:
    """Assign sources to each document of a slice at offset ``start`` in every epoch of ``epoch_size`` words."""
    assignments = [[] for _ in sizes]
    slice_size = sum(sizes)
    bounds = [0, *accumulate(flows.values())]
    for slice_start in range(start, bounds[-1], max(epoch_size, 1)):
        unassigned, position = [
            index for index, size in enumerate(sizes) if size > 0
        ], slice_start
        for source, (begin, end) in zip(flows, pairwise(bounds)):
            if max(begin, slice_start) < min(end, slice_start + slice_size):
                selected = _fill_quota(unassigned, sizes, end - position)
                for index in selected:
                    assignments[index].append(source)
                    position += sizes[index]
                unassigned = [index for index in unassigned if index not in selected]
    return assignments


def _fill_quota(
    candidates: Sequence[int], sizes: Sequence[int], remaining: int
) -> set[int]:
    """Greedily select documents that fit, then add the smallest skipped one if that gets closer to the quota."""
    selected = set()
    for index in candidates:
        if sizes[index] <= remaining:
            selected.add(index)
            remaining -= sizes[index]
    smallest = min(
        (index for index in candidates if index not in selected),
        key=sizes.__getitem__,
        default=None,
    )
    return (
        selected | {smallest}
        if smallest is not None and sizes[smallest] < 2 * remaining
        else selected
    )


def _pattern() -> Column:
    return F.array_sort(
        F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))
    ).alias("pattern")


def _size() -> Column:
    return F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size")
