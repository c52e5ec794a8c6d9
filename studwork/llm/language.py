"""Language identification: predict the language whose PPM model compresses the text best."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, array, col, explode, xxhash64

from studwork.llm.arrays import build_struct_array
from studwork.llm.columns import (
    map_texts,
    chunk_texts,
    normalize_text,
    with_struct_fields,
)
from studwork.llm.groups import prepare_lookup
from studwork.llm.ppm import MAX_ORDER, WINDOW_BYTES, ContextTree, iter_ngram_windows
from studwork.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
ORDER = 4
MAX_TEXTS_PER_LANGUAGE = 2_000
MAX_NGRAMS = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language, in alphabetical order."""

    trees: Mapping[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits for each language (row) and text (column)."""
        bits = np.zeros((len(self.trees), len(texts)))
        for keys, offsets in iter_ngram_windows(texts, self.order):
            codes, unique_keys = pd.factorize(keys, size_hint=1 << 16)
            nonempty_idx = np.flatnonzero(np.diff(offsets))
            for language_bits, tree in zip(bits, self.trees.values()):
                bits_per_byte = tree.code_lengths(unique_keys)[codes]
                language_bits[nonempty_idx] += np.add.reduceat(
                    bits_per_byte, offsets[nonempty_idx]
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language and return the fields that ``with_language`` adds."""
        bits = self.code_lengths(texts) if self.trees else np.zeros((1, len(texts)))
        min_bits = bits.min(axis=0)
        is_classifiable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.trees
        )
        languages = np.array([*self.trees, UNDETERMINED], object)
        byte_lengths = np.maximum(pc.binary_length(texts).to_numpy(), 1)
        return build_struct_array(
            lang_pred=languages[np.where(is_classifiable, bits.argmin(axis=0), -1)],
            score=is_classifiable / np.exp2(min_bits - bits).sum(axis=0),
            bits_per_byte=pa.array(min_bits / byte_lengths, mask=~is_classifiable),
        )


def train_languages(
    examples: DataFrame,
    order: int = ORDER,
    max_texts_per_language: int = MAX_TEXTS_PER_LANGUAGE,
    max_grams: int = MAX_NGRAMS,
) -> LanguageModel:
    """Train a model by counting byte n-grams per language from the ``text`` and ``lang`` columns.

    Rows with a null language or a null or empty text are ignored, and texts are deduplicated. At
    most ``max_texts_per_language`` whole texts per language are sampled by hash. If there are more
    than ``max_grams`` distinct n-grams in total, the least frequent are pruned, which bounds the
    size of the model that is collected and sent to the executors.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    with scratch_scope(examples.sparkSession):
        counts = materialize(
            _count_ngrams(_sample_per_language(examples, max_texts_per_language), order)
        )
        ngrams = counts.where(
            col("times") > _find_pruning_threshold(counts, max_grams)
        ).toArrow()
    trees = {}
    for language in sorted(ngrams["lang"].unique().to_pylist()):
        subset = ngrams.filter(pc.equal(ngrams["lang"], language))
        trees[language] = ContextTree(
            subset["gram"].to_numpy(), subset["times"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def with_language(
    df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` columns, based only on the full text.

    The score is the language's posterior probability under a uniform prior; ties are broken
    alphabetically. If the text is null or has no letters, or the model has no languages, the result
    is ``und`` with a score of 0 and null ``bits_per_byte``. Rows are scored independently without a
    shuffle, so duplicates are preserved and empty input gives empty output. Long texts are scored
    one window at a time, without truncation. Existing columns with the same names are replaced.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_struct_fields(
        df, map_texts(text_col, model.predict, schema, WINDOW_BYTES, MAX_ORDER)
    )


def _sample_per_language(examples: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct texts with the lowest hashes for each language.

    A prefilter leaves only about twice that many texts for the window to rank.
    """
    texts = examples.select(
        col("lang").cast("string"), normalize_text("text").alias("text")
    )
    texts = texts.where("lang IS NOT NULL AND text != ''").withColumn(
        "draw", xxhash64("text") / 2.0**64 + 0.5
    )
    sample_fractions = texts.groupBy("lang").agg(
        ((2 * sample_size + 50) / approx_count_distinct("draw")).alias("share")
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return (
        texts.join(prepare_lookup(sample_fractions), "lang")
        .where("draw <= share")
        .distinct()
        .withColumn("place", row_number)
        .where(col("place") <= sample_size)
        .select("lang", "text")
    )


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for languages, all_texts in (batch.columns for batch in batches):
            for language in languages.unique():
                texts = all_texts.filter(pc.equal(languages, language))
                for chunk in chunk_texts(texts):
                    for keys, _ in iter_ngram_windows(texts[chunk], order):
                        ngrams, counts = np.unique(keys, return_counts=True)
                        columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                        yield pa.record_batch(columns, ["lang", "gram", "times"])

    sentinel_bits = [1 << 8 * length for length in range(1, order + 2)]
    suffix_ngrams = explode(array([col("gram") % bit + bit for bit in sentinel_bits]))
    return (
        sample.mapInArrow(count_batch_ngrams, "lang string, gram long, times long")
        .withColumn("gram", suffix_ngrams)
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
    )


def _find_pruning_threshold(counts: DataFrame, max_grams: int) -> int:
    """Return the frequency at or below which n-grams must be pruned to fit ``max_grams``.

    An n-gram is never less frequent than a longer one that extends it. A total of n occurrences
    has at most sqrt(2n) distinct frequencies, so the histogram is small enough to collect.
    """
    for frequency, n_ngrams in sorted(
        counts.groupBy("times").count().collect(), reverse=True
    ):
        max_grams -= n_ngrams
        if max_grams < 0:
            return frequency
    return 0
