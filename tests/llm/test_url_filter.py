"""Test URL parsing, rule matching and classifier training. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sensorlake.llm.boosted_trees import fit_boosted_trees
from sensorlake.llm.queries import URL_RULES
from sensorlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    _entropy,
    fit_url_model,
    classify_urls,
    match_rules,
)
from tests.comparison import assert_rows

URL_CASES = [
    (
        "http://A.Example.NET/en/X?q=/#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    ("http://net/", "net", "/", "net/", BLOCK),
    ("http://example.net?/en/", "example.net", "", None, None),
    ("http://example.net:80/", "example.net:80", "/", None, None),
    ("http://planet/", "planet", "/", None, None),
    ("a/b://É.org/fr/\n://x#", "É.org", "/fr/\n://x", "org/fr/", ALLOW),
    (
        "http://example.com/de/" + "9/" * 50_000,
        "example.com",
        "/de/" + "9/" * 50_000,
        "example.com/de/",
        BLOCK,
    ),
    *[(url, "", "", None, None) for url in ("example.net/", "", "://", None, None)],
]


@pytest.fixture
def pages(spark):
    urls = spark.createDataFrame([row[:1] for row in URL_CASES], "url string")
    return urls.withColumns(
        dict.fromkeys(("host", "features", "row", "block_score"), F.lit("mine"))
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_longest_matching_rule_takes_precedence(spark, pages, as_table, at_scale):
    rules = (
        spark.createDataFrame([*URL_RULES, *URL_RULES, Rule(BLOCK, None, "/")])
        if as_table
        else URL_RULES
    )
    assert_rows(
        match_rules(pages, rules).select("url", "host", "path", "rule", "verdict"),
        URL_CASES,
    )


def test_matching_100k_rules_agrees_with_reference(spark):
    rng = random.Random(0)

    def generate_host_and_path(num_labels):
        host = ".".join(str(rng.randrange(30)) for _ in range(num_labels))
        return host, "/" + "".join(rng.choices("ab/é", k=rng.randrange(7)))

    rules = [
        Rule(
            rng.choice([ALLOW, BLOCK]),
            *generate_host_and_path(rng.choices([2, 3, 4], [1, 9, 9])[0]),
        )
        for _ in range(100_000)
    ]
    rules_by_tld, expected = {}, []
    for rule in rules:
        rules_by_tld.setdefault(rule.host.rpartition(".")[2], []).append(rule)
    for host, path in (generate_host_and_path(rng.randint(1, 5)) for _ in range(1_000)):
        candidates = rules_by_tld[host.rpartition(".")[2]]
        matching_rules = [
            rule
            for rule in candidates
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                best and best.host + best.path,
                best and best.verdict,
            )
        )

    matched = match_rules(
        spark.createDataFrame([row[:1] for row in expected], "url string"), rules
    )
    assert_rows(matched, expected)
    assert not re.search(
        "Python|Arrow|Pandas", matched._jdf.queryExecution().executedPlan().toString()
    )


def test_model_distinguishes_long_from_very_long_urls(spark):
    def make_urls_df(*lengths):
        rows = [
            (
                f"http://example.org/{'ab' * (size // 2)}",
                BLOCK if size > 1_000 else ALLOW,
            )
            for size in lengths
        ]
        return spark.createDataFrame(rows * 10, "url string, verdict string")

    model = fit_url_model(make_urls_df(300, 3_000), trees=1, depth=1)
    (length_feature, _), classified = model.trees.trees[0].splits[1], classify_urls(
        make_urls_df(400, 50_000), [], model
    )
    assert length_feature == 0
    assert_rows(
        classified.select(F.length("url"), "verdict").distinct(),
        [(419, ALLOW), (50_019, BLOCK)],
    )


def test_unmatched_urls_are_allowed_without_training_data(spark, pages):
    empty_df = spark.createDataFrame([], "url string, verdict string")
    model = fit_url_model(empty_df)
    classified = classify_urls(pages, URL_RULES, model).select(
        "url", "verdict", "block_score", "features", "row"
    )
    assert_rows(
        classified,
        [(row[0], row[-1] or ALLOW, 0.5, "mine", "mine") for row in URL_CASES],
    )
    assert classify_urls(empty_df, [], model).collect() == []


def test_entropy_is_in_bits_per_character(spark):
    texts = spark.createDataFrame(
        [("",), ("aaa",), ("a.a.",), ("aa\U0001f600c",)], "text string"
    )
    assert_rows(texts.select(_entropy(F.col("text"))), [(0,), (0,), (1,), (1.5,)])


def test_single_tree_leaf_values_equal_newton_step(spark):
    examples = [([7, value], value > 1) for value in range(4)] * 4
    train_df = spark.createDataFrame(examples, "features array<int>, label boolean")
    (tree,) = fit_boosted_trees(train_df, trees=1, depth=2, learning_rate=1.0).trees
    assert tree.splits == {1: (1, 1)} and tree.leaves == pytest.approx(
        {2: -4 / 3, 3: 4 / 3}
    )


def test_classifies_held_out_urls_by_lexical_features_in_jvm(spark):
    rng = random.Random(0)

    def generate_labelled_url():
        name = "".join(rng.choices("abcdefgh", k=rng.randint(4, 9)))
        return rng.choice(
            [
                (f"https://{name}.example.org/{name}/index.html", ALLOW),
                (f"https://www.{name}.example/news?page={rng.randrange(9)}", ALLOW),
                (f"https://{name}.example.org/{name}/index.exe", BLOCK),
                (f"https://{rng.getrandbits(40)}.example/news?a={name}&b=1&c=2", BLOCK),
            ]
        )

    train_df, test_df = (
        spark.createDataFrame(
            [generate_labelled_url() for _ in range(300)], "url string, truth string"
        )
        for _ in "ab"
    )
    classified = classify_urls(
        test_df,
        [],
        fit_url_model(train_df.withColumnRenamed("truth", "verdict"), trees=3, depth=2),
    )
    assert classified.where("verdict = truth").count() == 300
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        classified._jdf.queryExecution().executedPlan().toString(),
    )
