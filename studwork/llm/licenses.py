"""License detection using n-gram matching and diagonal voting.

Each n-gram of k words in a document is hashed and joined to its occurrences in the templates. Each
hit votes for a diagonal: its document position minus its template position. A verbatim copy puts
all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an
adjacent one. Nearby diagonals are merged, and a span is accepted if it contains enough of the
template's words in order.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    get,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from studwork.llm.columns import normalize_text, with_struct_fields
from studwork.llm.license_templates import TEMPLATES, LicenseTemplate
from studwork.operators.frames import create_metadata_df
from studwork.sources.scratch import materialize

WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Templates with fewer than LONG_GRAM words are matched on the shorter n-grams.
SHORT_GRAM, LONG_GRAM = 2, 4
MAX_DIAGONAL_GAP = 8
MAX_TEMPLATE_WORDS = 200_000
DOCUMENT_KEY = ("doc_id", "text_hash")


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_gap: int = MAX_DIAGONAL_GAP,
) -> DataFrame:
    """Return one row per document with doc_id, n_words and ``licenses``, sorted by match start.

    Each match has start and end (zero-based word offsets, end exclusive), label, template (its
    index in ``templates``) and coverage, the fraction of template words matched. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A notice may have up to
    ``max_gap`` words inserted or deleted at any one position. Matches may overlap.

    A null or empty text has no words and no licenses. Rows with a null or duplicate doc_id each get
    the result for their own text, and empty input gives empty output. All other columns are
    dropped, regardless of name. Texts are scanned once and are never truncated or shuffled.
    """
    spark = documents.sparkSession
    hits = materialize(
        _match_ngrams(documents, _build_template_ngrams(spark, templates))
    )
    spans = _verified(_merge_diagonals(hits.filter("template IS NOT NULL"), max_gap))
    matches = collect_list(struct("start", "end", "label", "template", "coverage"))
    doc_licenses = spans.groupBy(struct(*DOCUMENT_KEY).alias("document")).agg(
        sort_array(matches).alias("licenses")
    )
    end_markers = hits.filter("template IS NULL").withColumn(
        "document", struct(*DOCUMENT_KEY)
    )
    return end_markers.join(doc_licenses, "document", "left").select(
        "doc_id",
        col("place").cast("long").alias("n_words"),
        coalesce("licenses", array()).alias("licenses"),
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a DataFrame of all template n-grams. Its size is capped because it is broadcast."""
    rows = []
    lower = str.maketrans(ascii_uppercase, ascii_lowercase)
    for template_idx, (label, text, min_coverage) in enumerate(templates):
        words = [
            word
            for word in re.split(WORD_SEPARATOR_PATTERN, text.translate(lower))
            if word
        ]
        if len(words) < SHORT_GRAM:
            raise ValueError(f"A template needs at least {SHORT_GRAM} words: {text!r}")
        k = LONG_GRAM if len(words) >= LONG_GRAM else SHORT_GRAM
        metadata = template_idx, label, len(words), min_coverage, k
        rows += [
            (*metadata, pos, words[pos : pos + k]) for pos in range(len(words) - k + 1)
        ]
    if len(rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
        )
    schema = "template int, label string, size int, min_coverage double, k int, template_place int"
    return create_metadata_df(spark, rows, f"{schema}, gram array<string>")


def _match_ngrams(documents: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return document n-grams that match a template, plus one end marker row per document."""
    lowered = translate(normalize_text("text"), ascii_uppercase, ascii_lowercase)
    # Append a null end marker so that documents with no hits still produce a row.
    words = array_append(
        array_remove(split(lowered, WORD_SEPARATOR_PATTERN), ""), lit(None)
    )
    word_cols = [f"word_{i}" for i in range(LONG_GRAM)]
    shifted = [
        F.slice("words", i + 1, size("words")).alias(c) for i, c in enumerate(word_cols)
    ]
    hashes = array([xxhash64(lit(k), *word_cols[:k]) for k in (SHORT_GRAM, LONG_GRAM)])
    doc_ngrams = (
        documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), words.alias("words")
        )
        .select(*DOCUMENT_KEY, posexplode(arrays_zip(*shifted)).alias("place", "run"))
        .select(*DOCUMENT_KEY, "place", "run.*")
        .select("*", posexplode(hashes).alias("variant", "hash"))
    )
    template_words = [get("gram", i) for i in range(LONG_GRAM)]
    same_words = [
        word.isNull() | (word == col(c)) for word, c in zip(template_words, word_cols)
    ]
    same_hash = col("hash") == xxhash64("k", *template_words)
    return (
        doc_ngrams.join(broadcast(template_ngrams), [same_hash, *same_words], "left")
        .filter("template IS NOT NULL OR word_0 IS NULL AND variant = 0")
        .drop("variant", "hash", "gram", *word_cols)
    )


def _merge_diagonals(hits: DataFrame, max_gap: int) -> DataFrame:
    """Merge nearby diagonals into bands, dropping any with too few votes to reach min_coverage."""
    keys = [*DOCUMENT_KEY, "template", "label", "size", "min_coverage", "k"]
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    diagonals = hits.groupBy(*keys, diagonal).agg(
        collect_set("template_place").alias("votes")
    )

    window = Window.partitionBy(*DOCUMENT_KEY, "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    starts_band = gap > when(col("min_coverage") < 1, max_gap).otherwise(0)
    return (
        diagonals.withColumn("starts_band", starts_band)
        .withColumn("band", count_if("starts_band").over(window))
        .groupBy(*keys, "band")
        .agg(
            F.sum(size("votes")).alias("n_votes"),
            collect_list(struct("diagonal", "votes")).alias("diagonals"),
        )
        .filter("n_votes * k / size >= min_coverage")
    )


def _verified(bands: DataFrame) -> DataFrame:
    span_type = pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "matched": pa.int64()}
    )

    def align(diagonals: pa.Array, ngram_sizes: pa.Array) -> pa.Array:
        spans = [
            find_aligned_span(
                ((d["diagonal"] + vote, vote) for d in band for vote in d["votes"]), k
            )
            for band, k in zip(diagonals.to_pylist(), ngram_sizes.to_pylist())
        ]
        return pa.array(spans, span_type)

    span = arrow_udf(align, "start long, end long, matched long")("diagonals", "k")
    spans = with_struct_fields(bands, span).withColumn(
        "coverage", col("matched") / col("size")
    )
    return spans.filter("coverage >= min_coverage")


def find_aligned_span(votes: Iterable[tuple[int, int]], k: int) -> tuple[int, int, int]:
    """Return the start, end and matched word count of the longest increasing subsequence of votes.

    A vote is the (document position, template position) of an n-gram of ``k`` words. The
    subsequence must be strictly increasing in both positions.
    """
    tails: list[int] = []
    chains: list[tuple | None] = [None]
    for vote in sorted(votes, key=lambda vote: (vote[0], -vote[1])):
        length = bisect_left(tails, vote[1])
        tails[length : length + 1] = [vote[1]]
        chains[length + 1 : length + 2] = [(vote, chains[length])]
    backtrace, chain = [], chains[-1]
    while chain:
        vote, chain = chain
        backtrace.append(vote)
    steps = (
        min(k, later[0] - vote[0], later[1] - vote[1])
        for later, vote in pairwise(backtrace)
    )
    return backtrace[-1][0], backtrace[0][0] + k, k + sum(steps)
