"""Compare bulk correction rules with a sequential reference implementation. All names are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.corrections import apply_corrections
from sensorlake.operators.pattern_join import find_candidate_matches
from tests.builders import make_raw_df, raw_row, table
from tests.comparison import assert_rows


def apply_rules_sequentially(names, rules):
    wildcards = {"%": ".*", "_": "."}
    ordered_rules = [
        (max(re.split("[%_]", pattern), key=len), pattern, *rest)
        for _, pattern, *rest in sorted(rules)
    ]
    for name in names:
        latitude = 5.0
        applied_count = 0
        upper = (name or "").upper()
        for literal, pattern, new_name, new_latitude, _ in (
            ordered_rules if name is not None else ()
        ):
            if literal in upper and re.fullmatch(
                "".join(wildcards.get(c, re.escape(c)) for c in pattern), upper, re.S
            ):
                name = new_name
                upper = new_name.upper()
                latitude = new_latitude
                applied_count = applied_count + 1
        yield name, latitude, applied_count


def assert_applied_in_order(spark, names, rules, **options):
    raw_df = make_raw_df(spark, *(raw_row(nombreestacion=name) for name in names))
    corrected_df = apply_corrections(
        raw_df, table(spark, "correcciones", rules), **options
    )
    assert_rows(
        corrected_df.select("nombreestacion", "latitud", "reglas_aplicadas"),
        apply_rules_sequentially(names, rules),
    )


@pytest.mark.parametrize("unindexed_rules", [5, 100])
def test_applies_all_rules_with_equal_priority(spark, unindexed_rules):
    rules = [(1, f"N{i}", f"n{i + 1}", float(i), 0.0) for i in reversed(range(10))]
    rules += [(2, "%", "fin", 0.5, 0.0)] * 2
    assert list(apply_rules_sequentially(["n0"], rules)) == [("fin", 0.5, 12)]
    assert_applied_in_order(
        spark, ["n0", "N7", "otra", "", None], rules, unindexed_rules=unindexed_rules
    )


def test_pattern_index_matches_reference_on_random_patterns(spark, any_scale):
    rng = random.Random(7)

    def random_text(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    names = [random_text("abñ\\\n\x02%\U0001f600", 12) for _ in range(300)] + [
        "b" * 5_000 + "ña"
    ]
    patterns = [
        f"%{random_text('ABÑ\\\n\x02\U0001f600__', 3)}A_{random_text('AB%', 2)}%"
        for _ in range(60)
    ]
    patterns += [name.upper() for name in names[:40]] + [
        "",
        "__",
        "%BBBBBBBBBBÑA",
        *["A%"] * 80,
    ]
    rules = [
        (rng.randrange(50), pattern, rng.choice(names[:99]), rng.random(), 0.0)
        for pattern in patterns
    ]
    assert_applied_in_order(spark, names, rules, unindexed_rules=0)


def test_pattern_index_prunes_candidates_for_100k_rules(spark):
    templates = ["ESTACION {:06d}", "%ION {:06d}%", "ESTACI_N {:06d} %", "%{:06d}"]
    rules = [
        (i, templates[i % 4].format(i), f"Estacion {i * 7 + 3:06d}", float(i), 0.0)
        for i in range(100_000)
    ]
    names = [
        f"estacion {i:06d}{suffix}"
        for i in range(0, 110_000, 1_009)
        for suffix in ("", " alta")
    ]
    assert_applied_in_order(spark, names, rules)

    rules_df = table(spark, "correcciones", rules)
    assert find_candidate_matches(
        rules_df.select(F.upper("nombre").alias("texto")), rules_df
    ).count() < len(rules)
