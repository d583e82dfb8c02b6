"""Test URL rules against a reference implementation and boosted trees on held-out data. All URLs are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    ascii_lower,
    sorted_rows,
    generate_text,
    read_arrow_table,
    with_extra_columns,
)
from tests.support import table
from tickfolio.llm import jobs
from tickfolio.llm.boosting import train_boosted_trees
from tickfolio.llm.tables import read_table
from tickfolio.llm.urls import (
    ABUSE_WORDS,
    BLOCK,
    Rule,
    character_entropy,
    filter_urls,
    label_urls,
    train_url_model,
)

LABELLED_SCHEMA = "url string, blocked boolean"


def reference_rule_match(url):
    _, separator, rest = (url or "").partition("://")
    host, path = (
        re.match(r"([^/?#]*)([^?#]*)", rest).groups() if separator else ("", "")
    )
    host = ascii_lower(host)
    matching_rules = [
        r
        for r in jobs.CRAWL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def invented_url(seed):
    rng = random.Random(seed)
    word = generate_text(seed, 1)
    random_name = "".join(rng.choices(string.ascii_lowercase + string.digits * 2, k=14))
    return rng.choice(
        [
            (
                f"https://www.{word}.example/{generate_text(seed + 1, 2).replace(' ', '/')}.html",
                False,
            ),
            (f"https://{word}.example/news/{rng.randrange(999)}?page=2", False),
            (f"https://{word}.test/{word}", False),
            (f"http://{random_name}.example/", True),
            (f"https://{word}.invalid/{word}", True),
            (
                f"https://www.{word}.example/{generate_text(seed + 1, 2).replace(' ', '/')}.scrx",
                True,
            ),
            (f"https://{word}.example/go?a=1&b=2&c=3&d={rng.randrange(9)}", True),
        ]
    )


def test_url_verdicts_job_applies_rules_and_blocks_abusive_hosts(spark, larger_sample):
    result_df = jobs.url_verdicts(spark, larger_sample.folder)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    rows_by_id = {row.page_id: row for row in result_df.collect()}
    for page in read_arrow_table(larger_sample, "pages").to_pylist():
        host, path, rule, verdict = reference_rule_match(page["url"])
        actual = rows_by_id[page["page_id"]]
        assert actual[1:5] == (
            host,
            path,
            rule,
            verdict or ("block" if actual.block_probability > 0.8 else "allow"),
        )
    unmatched_rows = [row for row in rows_by_id.values() if not row.rule]
    abusive_ids = {
        row.page_id
        for row in unmatched_rows
        if set(re.findall("[a-z]+", row.host)) & set(ABUSE_WORDS)
    }
    assert (
        abusive_ids
        and {row.page_id for row in unmatched_rows if row.verdict == "block"}
        == abusive_ids
    )


def test_weakly_supervised_model_uses_host_keywords_not_hyphens(spark, larger_sample):
    labelled_df = label_urls(
        read_table(spark, larger_sample.folder, "pages"), jobs.CRAWL_RULES
    )
    labels = {
        "red-cross": False,
        "my-school": False,
        "city-library": False,
        "casino": True,
        "malware": True,
    }
    urls = [
        (f"https://{name}.example.{tld}/en/1", labels[name])
        for name in labels
        for tld in ("net", "com")
    ]
    predictions_df = filter_urls(
        table(spark, LABELLED_SCHEMA, urls), train_url_model(labelled_df, ABUSE_WORDS)
    )
    assert dict(
        predictions_df.selectExpr("url", "verdict = 'block'").collect()
    ) == dict(urls)


def test_manual_labels_generalize_to_held_out_hosts_regardless_of_hyphens(
    spark, tmp_path
):
    def make_labelled_page(seed):
        rng, blocked = random.Random(seed), seed % 4 == 0
        topics = (
            "jackpot roulette keygen escorts"
            if blocked
            else "library schools museum gardens weather recipes"
        )
        name = rng.choice(["-", "", "."]).join(
            rng.sample([generate_text(seed, 1), rng.choice(topics.split())], 2)
        )
        return (
            seed,
            f"https://{name}{seed % 97}.example/{generate_text(-seed, 1)}",
            blocked,
        )

    table(
        spark,
        f"page_id long, {LABELLED_SCHEMA}",
        [*map(make_labelled_page, range(600))],
    ).write.parquet(f"{tmp_path}/labels")
    table(
        spark,
        f"page_id long, {LABELLED_SCHEMA}",
        [*map(make_labelled_page, range(600, 1000))],
    ).write.parquet(f"{tmp_path}/pages.parquet")
    predictions = jobs.url_verdicts(
        spark, str(tmp_path), labels=f"{tmp_path}/labels"
    ).collect()
    training_hosts = {
        reference_rule_match(make_labelled_page(seed)[1])[0] for seed in range(600)
    }
    confusion = Counter(
        (row.page_id % 4 == 0, row.verdict)
        for row in predictions
        if row.host not in training_hosts
    )
    true_positives = confusion[True, "block"]
    assert (
        true_positives / (true_positives + confusion[False, "block"]) > 0.97
        and true_positives / (true_positives + confusion[True, "allow"]) > 0.97
    )


def test_classifies_held_out_urls_by_lexical_features(spark_at_scale):
    training_rows = [*map(invented_url, range(700)), (None, True), ("x", None)]
    model = train_url_model(table(spark_at_scale, LABELLED_SCHEMA, training_rows))
    predictions = filter_urls(
        table(
            spark_at_scale, LABELLED_SCHEMA, list(map(invented_url, range(1000, 1400)))
        ),
        model,
    ).collect()
    assert (
        sum(row.blocked == (row.verdict == "block") for row in predictions)
        / len(predictions)
        > 0.97
    )


def test_handles_edge_case_urls_and_empty_training_set(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://ORG/",
        "http://org",
        "http://xorg/",
        "http://a.org:80/",
    ]
    urls += [
        "x://A.Example.ORG/es/1#f",
        "http://example.org/en/10?q=/",
        "http://example.org/ES/",
        "http://É.com/de/\n",
    ]
    urls += [
        "http://a.com?u=http://b.org/",
        "http://notexample.org/es/",
        "http://a.com/fr/" + "é/" * 20_000,
    ]
    rows = [*enumerate(urls), (None, urls[4]), (4, urls[4])]
    pages_df = with_extra_columns(
        table(spark, "page_id long, url string", rows),
        "host",
        "row",
        "features",
        "blocked",
    )
    model = train_url_model(table(spark, LABELLED_SCHEMA, []))
    predictions_df = filter_urls(pages_df, model, jobs.CRAWL_RULES)
    expected = [
        (
            i,
            url,
            *["extra"] * 3,
            *reference_rule_match(url)[:3],
            reference_rule_match(url)[3] or "allow",
            0.5,
        )
        for i, url in rows
    ]
    assert sorted_rows(predictions_df.collect()) == sorted_rows(expected)
    assert filter_urls(pages_df.limit(0), model).isEmpty()


def test_weak_labels_use_abuse_words_and_site_wide_rules(spark):
    labels = {
        "http://spam-x.org/": True,
        "http://a.org/": False,
        "http://a.com/de/": False,
    }
    labels |= {
        "http://spammy.net/": False,
        "http://www.shunned.net/a": True,
        None: False,
    }
    rules = [*jobs.CRAWL_RULES, Rule(BLOCK, "shunned.net", "/")]
    assert (
        dict(
            label_urls(
                table(spark, "url string", [(url,) for url in labels]), rules
            ).collect()
        )
        == labels
    )


def test_character_entropy(spark):
    expected_bits = {"": 0, "aaaa": 0, "abab": 1, "aab😀": 1.5}
    texts_df = table(spark, "text string", [(text,) for text in expected_bits])
    assert dict(
        texts_df.select("text", character_entropy(col("text"))).collect()
    ) == pytest.approx(expected_bits)


def test_single_split_leaf_values_match_newton_step(spark):
    rows = [([7, value], value > 2) for value in (1, 2, 3, 4)] * 10
    model = train_boosted_trees(
        table(spark, "features array<int>, label boolean", rows),
        trees=1,
        learning_rate=1,
    )
    assert model.prior == math.log(1) and model.trees[0].splits == {1: (1, 2)}
    assert model.trees[0].values == pytest.approx({2: -10 / 6, 3: 10 / 6})


def reference_boosting(rows, num_trees, max_depth):
    """Return each row's predicted probability from gradient boosting with an exhaustive split search."""
    num_positives = sum(label for _, label in rows)
    log_odds = [math.log((num_positives + 1) / (len(rows) - num_positives + 1))] * len(
        rows
    )

    def sum_grad_hess(indices):
        return (
            sum(probs[i] - rows[i][1] for i in indices),
            sum(probs[i] * (1 - probs[i]) for i in indices) + 1,
        )

    def score_nodes(*nodes):
        return (
            sum(
                gradient**2 / hessian for gradient, hessian in map(sum_grad_hess, nodes)
            )
            / 2
        )

    def build_leaves(indices, remaining_depth):
        candidate_splits = (
            {i for i in indices if rows[i][0][feature] <= threshold}
            for feature in range(3)
            for threshold in range(6)
        )
        left = max(candidate_splits, key=lambda left: score_nodes(left, indices - left))
        if (
            not remaining_depth
            or score_nodes(left, indices - left) - score_nodes(indices) < 2
        ):
            return [indices]
        return build_leaves(left, remaining_depth - 1) + build_leaves(
            indices - left, remaining_depth - 1
        )

    for _ in range(num_trees):
        probs = [1 / (1 + math.exp(-value)) for value in log_odds]
        for indices in build_leaves(set(range(len(rows))), max_depth):
            gradient, hessian = sum_grad_hess(indices)
            for i in indices:
                log_odds[i] -= 0.5 * gradient / hessian
    return [1 / (1 + math.exp(-value)) for value in log_odds]


def test_boosted_trees_match_reference(spark):
    rng = random.Random(3)
    points = [rng.choices(range(6), k=3) for _ in range(900)]
    rows = [
        ([a, b, c], rng.random() < (0.9 if a > 2 and b < 4 else c / 12))
        for a, b, c in points
    ]
    training_df = table(spark, "features array<int>, label boolean", rows)
    model = train_boosted_trees(training_df, trees=3, depth=2)
    predictions = {
        tuple(features): p
        for features, p in training_df.select(
            "features", model.probability("features")
        ).collect()
    }
    assert [predictions[tuple(point)] for point in points] == pytest.approx(
        reference_boosting(rows, 3, 2), abs=1e-5
    )
