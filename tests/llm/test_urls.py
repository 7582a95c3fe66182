"""Test URL rules and the fallback boosted tree classifier. The labeled URLs are synthetic."""

import math
import random
import re

import pytest

from daybrief.llm import queries, urls
from daybrief.llm.queries import URL_RULES
from daybrief.llm.urls import Rule, fit_url_model, classify_urls
from tests.llm.samples import create_df, generate_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

PAGES = "page_id long, url string"
LABELLED = "url string, label int"


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        create_df(spark, [("http://a.org", None), (None, 7)], LABELLED)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, untrained):
    long_path = "/" + "a" * 100_000
    expected = {
        "http://A.Example.NET/en/1?x=/y#z": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://a.net?to=http://b.org/fr/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://É.example.com/de/\nx": (
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        f"http://internet{long_path}": ("internet", long_path, None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        create_df(spark, list(enumerate(expected)), PAGES), URL_RULES, untrained
    )
    assert [row[1:5] for row in collect_sorted_rows(classified_df)] == list(
        expected.values()
    )


def test_tied_rules_duplicates_conflicting_columns_and_empty_input(spark, untrained):
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, "http://a.org/")] * 2, PAGES)
    )
    tied_rules = [Rule("allow", "a.org"), Rule("block", "a.org")]
    assert [
        row.verdict for row in classify_urls(pages_df, tied_rules, untrained).collect()
    ] == ["block"] * 2
    assert [row.rule for row in classify_urls(pages_df, [], untrained).collect()] == [
        None
    ] * 2
    assert classify_urls(create_df(spark, [], PAGES), URL_RULES, untrained).count() == 0


def test_extracts_url_features(spark):
    page_df = create_df(spark, [(1, "ab://a-a.zzz/1/2.html?k=1&v")], PAGES)
    row = urls._with_features(urls._parse_urls(page_df)).first()
    assert (row.path_depth, row.parameters, row.file_suffix_length) == (2, 2, 4)
    assert (row.host_depth, row.host_hyphens, row.host_suffix_is_common) == (1, 1, 0)
    assert (row.digit_ratio, row.host_entropy) == pytest.approx(
        (3 / 27, 1.84237), rel=1e-5
    )


def test_model_learns_feature_interaction(spark):
    rng, rows = random.Random(6), []
    for seed in range(1200):
        has_digits = rng.random() < 0.4
        is_deep = rng.random() < 0.3
        host = generate_text(seed, 1).strip(".") + (
            str(rng.randrange(10**4)) if has_digits else ""
        )
        path = generate_text(-seed, 5 if is_deep else 2).replace(" ", "/")
        rows.append((f"https://{host}.org/{path}", int(has_digits != is_deep)))
    model = fit_url_model(create_df(spark, rows[:900], LABELLED), trees=4)
    holdout_df = create_df(spark, [(label, url) for url, label in rows[900:]], PAGES)
    predictions = classify_urls(holdout_df, [], model).collect()
    assert sum(
        row.page_id == (row.verdict == "block") for row in predictions
    ) >= 0.97 * len(predictions)


def test_classifies_sample_pages_without_python_udfs_or_shuffles(spark, medium_tables):
    classified_df = queries.url_verdicts(spark, medium_tables)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|RDD", get_physical_plan(classified_df)
    )
    predictions = classified_df.where("rule IS NULL").collect()
    blocked_hosts = {row.host for row in predictions if row.verdict == "block"}
    abuse_pattern = re.compile("|".join(urls.ABUSE_WORDS))
    assert blocked_hosts == {
        row.host for row in predictions if abuse_pattern.search(row.host)
    }


def generate_labeled_urls(count: int) -> list[tuple[str, int]]:
    """Generate one labeled URL per host.

    Hyphens, digits, rare suffixes and query parameters occur in both classes.
    """
    rng, rows_by_host = random.Random(9), {}
    benign_words = "uni city learn museum library recipes weather travel garden essex adsorb".split()
    while len(rows_by_host) < count:
        label = int(rng.random() < 0.4)
        abuse_type = rng.choice(["words", "generated", "phishing"])
        words = [generate_text(rng.random(), 1).strip("."), rng.choice(benign_words)]
        suffix = rng.choice(["com", "org", "de", "io", "top"])
        path = rng.choice(["", "news/2024/5", "docs/index.html", "shop?item=4&lang=en"])
        if label and abuse_type == "words":
            words[rng.randrange(2)] = rng.choice(
                ["casino", "jackpot", "pills", "escort"]
            )
        elif label and abuse_type == "generated":
            words = [
                "".join(rng.choices("bcdfghjkqvwxz0123456789", k=rng.randint(12, 20)))
            ]
        elif label:
            suffix = rng.choice(["top", "click"])
            path = "account/verify/login.php?session=1"
        elif rng.random() < 0.2:
            words.append(str(rng.randrange(100)))
        host = f"{rng.choice(['', 'www.'])}{rng.choice(['-', '.', '-']).join(words)}.{suffix}"
        rows_by_host[host] = (f"https://{host}/{path}", label)
    return list(rows_by_host.values())


def test_model_trained_on_label_table_generalizes_to_unseen_hosts(spark, tmp_path):
    rows = generate_labeled_urls(2400)
    # A high-volume host with noisy labels must not outweigh any other host.
    noisy_host_rows = [
        (f"https://museum.example.org/news/2024/{n}", 1) for n in range(3000)
    ]
    create_df(spark, rows[:1800] + noisy_host_rows, LABELLED).write.parquet(
        f"{tmp_path}/url_labels.parquet"
    )
    holdout_rows = [(label, url) for url, label in rows[1800:]]
    create_df(spark, holdout_rows, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    predictions = queries.url_verdicts(spark, str(tmp_path)).collect()
    model_accuracy = sum(
        row.page_id == (row.verdict == "block") for row in predictions
    ) / len(predictions)
    hyphen_baseline_accuracy = sum(
        row.page_id == ("-" in row.host) for row in predictions
    ) / len(predictions)
    assert model_accuracy > 0.97 and hyphen_baseline_accuracy < 0.6


def test_model_trained_on_lists_learns_abuse_words_not_hyphens(spark, medium_tables):
    pages_df = spark.read.parquet(f"{medium_tables}/pages.parquet")
    labeled_df = urls.label_by_lists(pages_df, URL_RULES).union(
        urls.generate_contrastive_examples(pages_df)
    )
    hosts = [
        "scikit-learn.org",
        "www.uni-heidelberg.de",
        "www.casino.com",
        "porn.example.org",
    ]
    assert not set(hosts) & {row.url.split("/")[2] for row in labeled_df.collect()}
    model = fit_url_model(labeled_df, trees=3)
    unseen_df = create_df(
        spark,
        [(page_id, f"https://{host}/") for page_id, host in enumerate(hosts)],
        PAGES,
    )
    predictions = collect_sorted_rows(classify_urls(unseen_df, [], model))
    assert [row[4] for row in predictions] == ["allow", "allow", "block", "block"]

    features_df = urls._with_features(urls._parse_urls(unseen_df, "page_id"))
    for row in features_df.withColumns(model.odds.features()).collect():
        log_odds = model.trees.intercept
        for tree in model.trees.trees:
            node = 1
            while node in tree.splits:
                feature, last_bin = tree.splits[node]
                threshold = model.trees.edges[feature][last_bin]
                node = 2 * node + (row[model.trees.features[feature]] > threshold)
            log_odds += tree.values[node]
        assert predictions[row.page_id][5] == pytest.approx(
            1 / (1 + math.exp(-log_odds))
        )
