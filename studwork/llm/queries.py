"""Predefined queries that each apply one operator to a full table and summarize the result.

Large outputs, such as token ids and span lists, are hashed so that two runs or two tools can be
compared row by row.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from studwork.llm import (
    language,
    licenses,
    near_duplicates,
    packing,
    pii,
    quality,
    secret_scan,
    tokenization,
    vector_search,
    warc,
)
from studwork.llm.license_templates import FAMILY_NAME_TEMPLATES, TEMPLATES
from studwork.llm.spans import count_spans_by_kind, format_spans
from studwork.llm.tables import read_corpus_table
from studwork.sources.scratch import materialize, create_scratch_folder

QUERY_ID_STEP = 100
FOLDS, HELD_OUT_FOLD = 3, 1


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document piece with its position in a 1024-token training sequence."""
    pieces = packing.split_into_pieces(
        _read_documents(spark, folder), tokenization.load_tokenizer()
    )
    return packing.with_placement(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept."""
    clustered_df = near_duplicates.with_duplicate_class(_read_documents(spark, folder))
    return clustered_df.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS kept")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest.

    The counts and digest cover only plaintext matches of the general rules.
    """
    kinds = [rule.kind for rule in secret_scan.GENERAL_RULES]
    plaintext_spans = F.filter(
        "secrets", lambda span: span.kind.isin(kinds) & (size(span.encodings) == 0)
    )
    scanned_df = secret_scan.with_secrets(_read_documents(spark, folder))
    return scanned_df.select(
        "doc_id",
        *_summarize_spans(plaintext_spans, kinds),
        format_spans("secrets").alias("spans"),
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four format detectors."""
    kinds = [detector.kind for detector in pii.FORMAT_DETECTORS]
    format_matches = F.filter("personal_data", lambda span: span.kind.isin(kinds))
    return pii.with_personal_data(_read_documents(spark, folder)).select(
        "doc_id",
        *_summarize_spans(format_matches, kinds),
        format_spans("personal_data").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 matches, excluding itself, of each embedding with an id divisible by 100."""
    vectors = vector_search.quantize(read_corpus_table(spark, folder, "embeddings"))
    return vector_search.find_top_k_matches(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = tokenization.load_tokenizer()
    encoded_df = tokenization.with_token_ids(
        _read_documents(spark, folder), tokenizer
    ).drop("text")
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return tokenization.with_decoded_text(encoded_df, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals, failed rules, host statistics and filter result."""
    signals = quality.with_signals(_read_documents(spark, folder, "source")).drop(
        "text"
    )
    base_rules = lit(["too_short", "repeated_words"])
    return quality.with_verdicts(materialize(signals)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads and read the records back."""
    archive_folder = create_scratch_folder(spark)
    warc.write_archives(
        warc.mark_revisits(read_corpus_table(spark, folder, "pages")), archive_folder
    )
    return warc.read_archives(spark, archive_folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training.

    Documents with a null id are also excluded from training, and their ``held_out`` is null.
    """
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    documents = _read_documents(spark, folder, "lang").withColumn(
        "held_out", fold == HELD_OUT_FOLD
    )
    model = language.train_languages(documents.filter("NOT held_out"))
    return language.with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's mentions of common license families, all labels and a score."""
    family_template_ids = [
        TEMPLATES.index(template) for template in FAMILY_NAME_TEMPLATES
    ]
    family_matches = F.filter(
        "licenses", lambda match: match.template.isin(family_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    return licenses.find_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches.start).alias("first_word"),
        array_max(family_matches.start).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.coverage"), lit(0.0)).alias("score"),
    )


def _summarize_spans(spans: Column, kinds: Iterable[str]) -> list[Column]:
    counts = [count_spans_by_kind(spans, kind).alias(f"n_{kind}") for kind in kinds]
    return [*counts, sha2(format_spans(spans), 256).alias("base_sha256")]


def _read_documents(spark: SparkSession, folder: str, *more_columns: str) -> DataFrame:
    return read_corpus_table(
        spark, folder, "documents", "doc_id", "text", *more_columns
    )
