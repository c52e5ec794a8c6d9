"""Test quality signals against a Python reference, and verdicts on hosts of known quality."""

import random
import re
from collections import Counter

import pytest

from studwork.llm import queries, queries_sql
from studwork.llm.quality import (
    SIGNALS,
    drop_low_quality_documents,
    fit_prior,
    with_signals,
    with_verdicts,
)
from studwork.operators.frames import create_metadata_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    make_documents_df,
    write_corpus_tables,
    documents_from_texts,
    random_text,
    with_conflicting_columns,
)


def reference_signals(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text))
    return *counts, len(lines), len(lines) - len(set(lines)), len(repeated_positions)


def make_site_pages(source, num_good, num_bad):
    return [
        (random_text(60, (source, n)) if n < num_good else "short", source)
        for n in range(num_good + num_bad)
    ]


def make_corpus_df(spark, pages):
    return make_documents_df(
        spark, [(n, text, "en", source) for n, (text, source) in enumerate(pages)]
    )


def test_signals_match_python_reference(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "a ",
        "b ",
        "é🚀",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\xa0",
        "\u2028",
        "#",
        "<|",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3_000)
    ]
    texts += [*EDGE_CASE_TEXTS, random_text(250_000, "long")]
    result = with_signals(documents_from_texts(spark, texts)).select("doc_id", *SIGNALS)
    assert_same_rows(
        result, [(n, *reference_signals(text or "")) for n, text in enumerate(texts)]
    )


def test_rule_thresholds_are_inclusive(spark):
    words = [f"word{n}" for n in range(100)]
    failed_rules_by_text = {
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["too_short"],
        " ".join(words[:75] + words[:25]): [],
        " ".join(words[:74] + words[:26]): ["repeated_words"],
        " ".join(words) + "#" * 20: [],
        " ".join(words) + "#" * 21: ["symbols"],
        " ".join(words) + "\nmenu" * 3: [],
        " ".join(words) + "\nmenu" * 4: ["repeated_lines"],
        " ".join(word * 3 for word in words): ["word_length"],
    }
    verdicts_df = with_verdicts(
        with_signals(documents_from_texts(spark, failed_rules_by_text))
    )
    expected = [
        (n, rules, not rules) for n, rules in enumerate(failed_rules_by_text.values())
    ]
    assert_same_rows(verdicts_df.select("doc_id", "failed_rules", "kept"), expected)


def test_passing_documents_are_dropped_only_for_hosts_with_enough_failures(
    spark, tmp_path
):
    pages = [
        page
        for n in range(12)
        for page in make_site_pages(f"fine{n}.example", 18, n % 4)
    ]
    pages += (
        make_site_pages("spam.example", 3, 57)
        + make_site_pages("tiny.example", 1, 3)
        + make_site_pages(None, 1, 40)
    )
    folder = write_corpus_tables(tmp_path, documents=make_corpus_df(spark, pages))
    result = queries.quality_verdicts(spark, folder)
    assert_matches_statement(result, folder, "documents", queries_sql.QUALITY_VERDICTS)

    passing_by_host = {
        row.host: row for row in result.filter("failed_rules = ''").collect()
    }
    assert [host for host, row in passing_by_host.items() if not row.kept] == [
        "spam.example"
    ]
    assert passing_by_host["tiny.example"].host_failure_rate < 0.6
    assert passing_by_host["spam.example"].host_failure_rate > 0.9
    filtered_df = drop_low_quality_documents(make_corpus_df(spark, pages))
    assert_same_rows(
        filtered_df.select("doc_id"), result.filter("kept").select("doc_id")
    )


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(4)
    sizes = [rng.randint(1, 60) for _ in range(5_000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes
    ]
    counts_with_outlier = [*host_counts, (10**9, 10**9)]
    prior = fit_prior(
        create_metadata_df(spark, counts_with_outlier, "documents long, failures long")
    )
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.1)


def test_source_urls_are_normalized_to_host(spark):
    hosts = {
        "HTTPS://ann@www.Site.example:8080/a?b=c@d": "site.example",
        "site.example/page": "site.example",
        "http://[::1]:80/": "[::1]",
        " ": None,
    }
    verdicts_df = with_verdicts(
        with_signals(make_corpus_df(spark, [("x", source) for source in hosts]))
    )
    assert_same_rows(verdicts_df.select("source", "host"), hosts.items())


def test_every_edge_case_row_gets_a_verdict(spark):
    passing_row = (None, random_text(80, 0), None, None)
    df = make_documents_df(
        spark, [passing_row, passing_row, *((1, text) for text in EDGE_CASE_TEXTS)]
    )
    df = with_conflicting_columns(
        df, "kept", "host", "HOST_REJECTED", "n_words", "documents"
    )
    verdicts_df = with_verdicts(with_signals(df)).select("kept", "documents", "Lane")
    assert_same_rows(
        verdicts_df, [(n < 2, "mine", "mine") for n in range(2 + len(EDGE_CASE_TEXTS))]
    )
    assert with_verdicts(with_signals(documents_from_texts(spark, []))).isEmpty()


def test_query_matches_reference_sql(spark, sample_folder):
    result = queries.quality_verdicts(spark, sample_folder)
    assert_matches_statement(
        result, sample_folder, "documents", queries_sql.QUALITY_VERDICTS
    )
