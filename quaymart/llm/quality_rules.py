"""Rule-based quality filtering at the document and host level, implemented entirely in Spark SQL.

If a host mostly serves low-quality pages, all its documents are rejected, even those that pass the rules.
Each host's failure rate is first shrunk towards the mean across hosts using a fitted beta prior, so a few
bad pages cause a small host to be rejected only when the variance between hosts supports it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.columns import let, sanitize_text
from quaymart.operators.lookups import salted_lookup
from quaymart.sources.scratch import materialize, materialize_with_metrics

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_HOST = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Word count and repetition limits reject a document. Symbol and duplicate line limits only affect host rates."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        too_many_symbols = 100 * F.col(
            "n_symbols"
        ) > self.max_symbols_per_100_words * F.col("n_words")
        too_many_duplicate_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_duplicate_line_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_duplicate_lines


def apply_host_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    source_col: str = "source",
) -> DataFrame:
    """Return the `compute_text_signals` columns plus `base_failed`, `host_failure_rate` and `kept` for every row.

    A document is kept if it passes the base rules and its host's smoothed failure rate is within the limit.
    Text is read once and never shuffled; skewed hosts are handled with map-side aggregation and a salted join.
    Null and empty texts have no words and fail. Rows without a host get a null rate and are checked against the
    base rules only. Duplicate rows and null ids are counted like any other row. Other columns are ignored.
    """
    signals = materialize(
        compute_text_signals(documents, rules.repeat_window, source_col)
    )
    by_host = signals.filter(F.isnotnull("host")).groupBy("host")
    failure_rate = F.col("failures") / F.col("documents")
    host_stats, moments = materialize_with_metrics(
        by_host.agg(
            F.count("*").alias("documents"),
            F.count_if(rules.any_failed()).alias("failures"),
        ),
        mean=F.avg(failure_rate),
        variance=F.var_pop(failure_rate),
        mean_inverse_size=F.avg(1 / F.col("documents")),
    )
    alpha, beta = estimate_beta_prior(
        **{name: value or 0.0 for name, value in moments.items()}
    )
    smoothed_rate = F.round(
        (F.col("failures") + alpha) / (F.col("documents") + alpha + beta), 9
    )
    joined = salted_lookup(
        signals,
        host_stats.select("host", smoothed_rate.alias("host_failure_rate")),
        ["host"],
        "doc_id",
    )
    host_passed = F.coalesce(
        F.col("host_failure_rate") <= rules.max_host_failure_rate, F.lit(True)
    )
    return joined.select(
        *signals.columns,
        rules.base_failed().alias("base_failed"),
        "host_failure_rate",
        (~rules.base_failed() & host_passed).alias("kept"),
    )


def compute_text_signals(
    documents: DataFrame, repeat_window: int = 8, source_col: str = "source"
) -> DataFrame:
    """Return each row's `doc_id`, the `host` parsed from its source name or URL, and counts over its full `text`.

    Words are separated by ASCII whitespace; `word_chars` counts their code points. `n_lines` counts non-blank
    lines, and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts the words
    covered by any n-gram of `repeat_window` words that occurs more than once in the text.
    """
    host = F.regexp_extract(F.lower(F.trim(sanitize_text(source_col))), _HOST, 1)
    texts = documents.select(
        "doc_id",
        F.nullif(host, F.lit("")).alias("host"),
        sanitize_text("text").alias("text"),
    )
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(_WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), repeat_window),
    }
    return tokenized.select(
        "doc_id",
        "host",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def estimate_beta_prior(
    mean: float, variance: float, mean_inverse_size: float
) -> tuple[float, float]:
    """Estimate alpha and beta from observed host rates by the method of moments, weighting hosts equally.

    Some of the variance between hosts is sampling noise. Only the excess variance weakens the prior.
    """
    min_strength, max_strength = _PRIOR_STRENGTH
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * mean_inverse_size
    strength = (
        (max_variance - variance) / excess_variance
        if excess_variance > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, ngram_size))

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1).text == ngram.text) | (
                F.get(sorted_ngrams, i + 1).text == ngram.text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = F.transform(
            repeat_starts,
            lambda start, i: F.least(
                F.lit(ngram_size), start - F.get(repeat_starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    # Skip the sort when all n-gram hashes are distinct, since there can be no duplicates.
    n_distinct_hashes = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
        )
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(get_ngram(start).alias("text"), start.alias("start")),
    )
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(n_distinct_hashes == F.size(words) - ngram_size + 1, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_repeat_starts), count_covered_words)
        )
    )
