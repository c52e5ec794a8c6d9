"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, its remaining documents are rejected too. Each host's
failure rate is first shrunk towards the mean across hosts, so a small site is not rejected over a
few bad pages.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    sqrt,
    struct,
    trim,
    var_samp,
    when,
)

from studwork.llm.arrays import build_struct_array
from studwork.llm.columns import map_texts, with_struct_fields
from studwork.llm.groups import join_groups, compute_salt
from studwork.sources.scratch import staged

SYMBOLS = b"#*$%&|<>"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# Clamp the prior's weight between that of a uniform prior and that of a large host.
PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)
# Extracts the host from a URL or bare hostname, excluding userinfo, "www." and the port.
HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


@dataclass(frozen=True)
class QualityRules:
    """Document-level and host-level quality thresholds."""

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_repeated_line_percent: int = 50
    max_symbols_per_100_words: int = 20
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5
    # Posterior standard deviations by which a host must exceed the threshold to be rejected.
    host_margin: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a predicate on the signal columns that is true if the rule fails."""
        words, characters, symbols, lines, repeated_lines, repeated_words = map(
            col, SIGNALS
        )
        min_length, max_length = self.mean_word_length
        return {
            "too_short": words < self.min_words,
            "repeated_words": 100 * repeated_words
            > self.max_repeated_word_percent * words,
            "repeated_lines": 100 * repeated_lines
            > self.max_repeated_line_percent * lines,
            "symbols": 100 * symbols > self.max_symbols_per_100_words * words,
            "word_length": ~characters.between(min_length * words, max_length * words),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over host failure rates, defined by its mean and weight (document pseudo-count)."""

    mean: float
    weight: float


def with_signals(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the quality signal columns, computed over the full text. All are 0 for a null text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts characters in ``SYMBOLS``, ``n_lines`` counts non-blank lines, ``n_dup_lines`` counts those
    that duplicate an earlier line, and ``n_repeat_words`` counts words in a repeated trigram.
    """
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return with_struct_fields(documents, map_texts(text_col, _compute_signals, schema))


def with_verdicts(
    signals: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Add failed_rules, host, host_failure_rate (smoothed), host_rejected and kept to ``signals``.

    A document is kept if it passes every rule and its host is not rejected; a value equal to a
    threshold passes. ``source_col`` contains URLs or hostnames. A document without a source has a
    null host, so only document-level rules apply. Duplicate rows are counted separately, and empty
    input produces empty output. Existing output columns are overwritten; all others are preserved.

    The input is scanned twice, so materialize it first if it is narrow. It is shuffled only if the
    host table is too large to broadcast, in which case large hosts are salted across tasks.
    """
    evaluated = _with_failed_rules(signals, rules, source_col).drop(
        "host_failure_rate", "host_rejected"
    )
    with staged(_aggregate_host_stats(evaluated)) as host_stats:
        host_results = evaluate_hosts(host_stats, fit_prior(host_stats), rules).drop(
            "documents", "failures"
        )
        evaluated = join_groups(
            evaluated, host_results, "host", compute_salt("doc_id"), "left"
        )
    host_rejected = coalesce("host_rejected", lit(False))
    return evaluated.withColumns(
        {"host_rejected": host_rejected, "kept": ~_has_failed_rules() & ~host_rejected}
    )


def drop_low_quality_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows ``with_verdicts`` would keep, with exactly the input columns, however named.

    Null and empty texts fail as too short, duplicate rows get the same result, and empty input
    produces empty output. Only rejected hosts are joined back, so a large number of accepted hosts
    never forces a shuffle of the texts. The texts are scanned twice.
    """
    projected = documents.select(
        "doc_id", "text", "source", struct("*").alias("document")
    )
    evaluated = _with_failed_rules(
        with_signals(projected).drop("text"), rules, "source"
    )
    passing_docs = evaluated.where(~_has_failed_rules())
    with staged(_aggregate_host_stats(evaluated)) as host_stats:
        rejected_hosts = evaluate_hosts(host_stats, fit_prior(host_stats), rules).where(
            "host_rejected"
        )
        filtered = join_groups(
            passing_docs,
            rejected_hosts["host", "lanes"],
            "host",
            compute_salt("doc_id"),
            "left_anti",
        )
    return filtered.select("document.*")


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` / ``documents`` using the method of moments.

    Hosts are weighted equally regardless of size. Sampling variance is subtracted from the estimate.
    """
    rate = col("failures") / col("documents")
    mean, variance, mean_inverse_size = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, max_weight)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return BetaPrior(
        mean, max(min_weight, 1 / max(correlation, 1 / (max_weight + 1)) - 1)
    )


def evaluate_hosts(
    host_stats: DataFrame, prior: BetaPrior, rules: QualityRules
) -> DataFrame:
    """Add each host's posterior failure rate and rejection flag.

    A host is rejected if its rate exceeds both the configured threshold and the prior mean by more
    than ``rules.host_margin`` posterior standard deviations.
    """
    posterior_weight = col("documents") + prior.weight
    rate = (col("failures") + prior.mean * prior.weight) / posterior_weight
    stddev = sqrt(rate * (1 - rate) / (posterior_weight + 1))
    threshold = max(rules.max_host_failure_rate, prior.mean)
    return host_stats.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": rate - rules.host_margin * stddev > threshold,
        }
    )


def _with_failed_rules(
    signals: DataFrame, rules: QualityRules, source_col: str
) -> DataFrame:
    failed_rules = [
        when(condition, name) for name, condition in rules.failures().items()
    ]
    host = nullif(trim(regexp_extract(lower(source_col), HOST_PATTERN, 1)), lit(""))
    return signals.withColumns(
        {"failed_rules": array_compact(array(failed_rules)), "host": host}
    )


def _has_failed_rules() -> Column:
    return size("failed_rules") > 0


def _aggregate_host_stats(evaluated: DataFrame) -> DataFrame:
    return (
        evaluated.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(_has_failed_rules()).alias("failures"),
            collect_set(compute_salt("doc_id")).alias("lanes"),
        )
    )


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_ids = words.indices.to_numpy()

    def sum_per_text(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)).astype(np.int64)

    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in text_bytes
    ]
    return build_struct_array(
        n_words=sum_per_text(),
        word_chars=sum_per_text(pc.utf8_length(words.dictionary).to_numpy()[word_ids]),
        n_symbols=[
            len(text) - len(text.translate(None, SYMBOLS)) for text in text_bytes
        ],
        n_lines=[len(lines) for lines in lines_per_text],
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_per_text],
        n_repeat_words=sum_per_text(
            _in_repeated_trigram(row_indices, word_ids, len(words.dictionary))
        ),
    )


def _in_repeated_trigram(
    row_indices: np.ndarray, word_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return a mask of the words belonging to a trigram that occurs more than once in their text."""
    bigram_ids, _ = pd.factorize(
        (row_indices[:-2] * vocab_size + word_ids[:-2]) * vocab_size + word_ids[1:-1]
    )
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    trigram_ids, _ = pd.factorize((bigram_ids * vocab_size + word_ids[2:])[starts])
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask
