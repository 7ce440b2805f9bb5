"""Manual correction rules for station names and coordinates in a raw export."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sensorlake.functions.text import matches_pattern
from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.ordered import (
    RunningAggregate,
    assign_sequential_ids,
    with_running_aggregates,
)
from sensorlake.operators.pattern_join import find_pattern_matches
from sensorlake.operators.skew import lookup_join
from sensorlake.schemas import CORRECTIONS_SCHEMA
from sensorlake.sources.scratch import materialize, spill_to_parquet

_CORRECTED_COLUMNS = {
    "nombreestacion": "nombre",
    "latitud": "latitud",
    "longitud": "longitud",
}


def apply_corrections(
    raw: DataFrame, corrections: DataFrame, unindexed_rules: int = 100
) -> DataFrame:
    """Apply matching rules by ascending ``orden`` and record the number applied in ``reglas_aplicadas``.

    A rule applies when the upper-cased station name matches its ``patron``. It sets the name and the
    coordinates, and later rules see the new name. Ties in ``orden`` are broken by the remaining columns.

    The result depends only on the name, so it is computed once per distinct name and joined back to the rows.
    Up to ``unindexed_rules`` rules are evaluated sequentially. Larger rule sets use an index, with the same result.
    """
    names = raw.select("nombreestacion").distinct()
    rules = corrections.select(*CORRECTIONS_SCHEMA.names)
    first_rules = rules.orderBy(*rules.columns).take(unindexed_rules + 1)
    outcomes = (
        _apply_rules_sequentially(names, first_rules)
        if len(first_rules) <= unindexed_rules
        else _apply_indexed_rules(names, rules)
    )

    outcome = F.col("_outcome")
    corrected = {
        column: F.coalesce(outcome["rule"][field], column)
        for column, field in _CORRECTED_COLUMNS.items()
    }
    return (
        lookup_join(
            raw,
            materialize(outcomes).filter(outcome["fired"] > 0),
            ["nombreestacion"],
            "left",
        )
        .withColumns(corrected)
        .select(
            *raw.columns,
            F.coalesce(outcome["fired"], F.lit(0)).alias("reglas_aplicadas")
        )
    )


def _outcome(name: Column, last_rule: Column, applied_count: Column) -> Column:
    return F.struct(
        name.alias("name"), last_rule.alias("rule"), applied_count.alias("fired")
    )


def _apply_rules_sequentially(names: DataFrame, rules: list[Row]) -> DataFrame:
    def apply_rule(outcome: Column, rule: Column) -> Column:
        is_match = matches_pattern(outcome["name"], rule["patron"])
        return F.when(
            is_match, _outcome(F.upper(rule["nombre"]), rule, outcome["fired"] + 1)
        ).otherwise(outcome)

    rules_array = F.from_json(
        F.lit(json.dumps([rule.asDict() for rule in rules])),
        ArrayType(CORRECTIONS_SCHEMA),
    )
    initial = _outcome(
        F.upper("nombreestacion"), F.lit(None).cast(CORRECTIONS_SCHEMA), F.lit(0)
    )
    return names.withColumn("_outcome", F.aggregate(rules_array, initial, apply_rule))


def _apply_indexed_rules(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Resolve each name by finding its first matching rule and the last rule in that rule's chain.

    A rule's output name does not depend on its input, so the rules that apply after it form a fixed chain.
    """
    names = spill_to_parquet(names.withColumn("texto", F.upper("nombreestacion")))
    ordered_rules = assign_sequential_ids(rules, rules.columns).withColumn(
        "texto", F.upper("nombre")
    )
    states = union_by_name(
        [
            names.select("texto", F.lit(0).alias("id")).distinct(),
            ordered_rules.select("texto", "id"),
        ]
    )
    transitions = spill_to_parquet(_find_next_rules(states, ordered_rules))

    chain_starts = lookup_join(
        names,
        transitions.filter(F.col("id") == 0).select("texto", F.col("next").alias("id")),
        ["texto"],
    )
    chain_ends = lookup_join(
        chain_starts.drop("texto"),
        _resolve_chain_ends(transitions.filter(F.col("id") > 0)),
        ["id"],
        "left",
    ).fillna(0, "hops")
    outcome = _outcome(
        F.col("texto"), F.struct(*rules.columns), (F.col("hops") + 1).cast("int")
    )
    resolved = lookup_join(
        chain_ends.withColumn("id", F.coalesce("last", "id")), ordered_rules, ["id"]
    )
    return resolved.select("nombreestacion", outcome.alias("_outcome"))


def _find_next_rules(states: DataFrame, ordered_rules: DataFrame) -> DataFrame:
    """Find the ``next`` matching rule, if any, for each state: the name ``texto`` after rule ``id``.

    Each state is unioned with the rules of every matching pattern, and a backward running minimum finds the next
    rule. Many rules sharing a pattern therefore cost no more than the same number with distinct patterns.
    """
    matched = lookup_join(
        states, spill_to_parquet(find_pattern_matches(states, ordered_rules)), ["texto"]
    ).withColumn("place", F.col("id") + 1)
    combined = union_by_name(
        [
            matched,
            ordered_rules.select(
                "patron", F.col("id").alias("place"), F.col("id").alias("step")
            ),
        ]
    )
    with_next = with_running_aggregates(
        combined,
        ["patron"],
        ["place"],
        next=RunningAggregate("min", F.col("step"), backwards=True),
    )
    return (
        with_next.dropna(subset=["id", "next"])
        .groupBy("texto", "id")
        .agg(F.min("next").alias("next"))
    )


def _resolve_chain_ends(transitions: DataFrame) -> DataFrame:
    """Use pointer jumping to find the chain end (``last``) and distance (``hops``) for each ``id`` with a ``next``."""
    chains = transitions.select(
        "id", F.col("next").alias("last"), F.lit(1).alias("hops")
    )
    while True:
        extended = lookup_join(
            chains, chains.toDF("last", "beyond", "further"), ["last"], "left"
        )
        extended = spill_to_parquet(extended.fillna(0, "further"))
        if extended.filter(F.col("further") > 0).isEmpty():
            return chains
        chains = extended.select(
            "id",
            F.coalesce("beyond", "last").alias("last"),
            F.expr("hops + further AS hops"),
        )
