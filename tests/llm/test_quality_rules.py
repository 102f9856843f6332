import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from quaymart.llm.jobs import rule_verdicts
from quaymart.llm.quality_rules import (
    apply_host_rules,
    estimate_beta_prior,
    compute_text_signals,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


def reference_quality_signals(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def host(
    source: str | None, num_good: int, num_bad: int, junk: str = "too short"
) -> list[tuple]:
    return [(0, generate_text(seed, 40), None, source) for seed in range(num_good)] + [
        (1, junk, None, source)
    ] * num_bad


def test_text_signals_match_reference(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "a ", "b#\n", "\n", "\r\n", "é\t"], k=size))
        for size in range(150)
    ]
    texts += [
        "x " * 8,
        "x " * 9,
        "x " * 30_000,
        f"{generate_text(1, 20_000)} {generate_text(1, 10)}",
        "ab c " * 4 + "a bc " * 4,
    ]
    corpus = [*enumerate(texts), *make_edge_case_rows()]
    signals_df = compute_text_signals(
        with_conflicting_columns(documents(spark, corpus))
    )
    assert_rows_equal(
        signals_df,
        [(doc_id, None, *reference_quality_signals(text)) for doc_id, text in corpus],
    )


def test_base_rules_fail_just_past_thresholds(spark):
    def make_numbered_words(start, count):
        return " ".join(f"w{i}" for i in range(start, start + count))

    repeated_text = f"{make_numbered_words(0, 15)} {make_numbered_words(0, 15)}"
    texts = [
        make_numbered_words(0, 19),
        make_numbered_words(0, 20),
        f"{repeated_text} {make_numbered_words(100, 70)}",
        f"{repeated_text} {make_numbered_words(100, 69)}",
        None,
    ]
    verdicts_df = apply_host_rules(documents(spark, texts)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows_equal(
        verdicts_df,
        [
            (0, True, False),
            (1, False, True),
            (2, False, True),
            (3, True, False),
            (4, True, False),
        ],
    )


def test_host_rules_drop_good_pages_from_low_quality_hosts_but_not_small_hosts(
    spark, plans_run
):
    baseline_rows = [
        row
        for i in range(40)
        for row in host(f"site{i}.example", 18 - i % 3, 2 + i % 3)
    ]
    outlier_rows = [
        *host("https://WWW.junk.example:8080/a?b", 3, 20),
        *host("junk.example", 2, 25, junk=generate_text(1, 40).replace(" ", " $$$ ")),
        *host("small.example", 1, 2),
        *host(None, 1, 30),
    ]
    verdicts = collect_records(
        apply_host_rules(
            with_conflicting_columns(documents(spark, baseline_rows + outlier_rows))
        )
    )
    assert len(verdicts) == len(baseline_rows + outlier_rows)
    assert {
        row["host"] for row in verdicts if not row["base_failed"] and not row["kept"]
    } == {"junk.example"}
    failure_rates = {row["host"]: row["host_failure_rate"] for row in verdicts}
    assert (
        0.5 < failure_rates["junk.example"] < 0.9
        and 0.2 < failure_rates["small.example"] < 0.5
        and failure_rates[None] is None
    )
    plans = "".join(plans_run())
    assert "Scan parquet" in plans and not re.search("EvalPython|MapIn|InPandas", plans)


def test_beta_prior_is_recovered_from_simulated_hosts():
    rng = np.random.default_rng(1)
    host_sizes = rng.integers(1, 60, 20_000)
    failure_rates = (
        rng.binomial(host_sizes, rng.beta(2, 8, len(host_sizes))) / host_sizes
    )
    assert estimate_beta_prior(
        failure_rates.mean(), failure_rates.var(), (1 / host_sizes).mean()
    ) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "moments",
    [(0, 0, 0), (1, 0, 0.1), (0.3, 0, 0.01), (0.5, 0.25, 1), (0.5, 0.25, 0.01)],
)
def test_beta_prior_is_bounded_and_preserves_mean_for_degenerate_moments(moments):
    alpha, beta = estimate_beta_prior(*moments)
    assert 2 <= alpha + beta <= 1000 and alpha / (alpha + beta) == pytest.approx(
        moments[0]
    )


def test_empty_input_returns_no_verdicts(spark):
    assert rows(apply_host_rules(documents(spark, []))) == []


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        rule_verdicts, rule_verdicts(spark, sample_dir).toArrow(), sample_dir
    )
