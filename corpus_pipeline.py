"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input folder. Its result is
materialized as Parquet, so losing an executor recomputes at most part of one stage. All stages
except the last preserve their input columns, regardless of name, and empty input produces empty
output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from studwork.llm import language, near_duplicates, packing, pii, quality
from studwork.llm.tables import read_corpus_table
from studwork.llm.tokenization import load_tokenizer
from studwork.operators.profiling import count_table_rows
from studwork.session import (
    ARROW_BATCH_SETTINGS,
    build_session,
    get_unset_defaults,
    session_settings,
)
from studwork.sources.scratch import materialize_result, scratch_scope
from studwork.sources.store import TableStore

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SEQUENCES = "sequences"
MIN_LANGUAGE_SCORE = 0.5
# A text that the best model cannot compress below its raw size matches none of the languages.
MAX_BITS_PER_BYTE = 8.0


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to set Arrow batch size limits, unless the session already sets them.

    Stages are evaluated lazily, so the settings must stay in effect after the stage returns.
    ``run`` and ``publish`` restore them on exit.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in get_unset_defaults(spark, ARROW_BATCH_SETTINGS).items():
            spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected host.

    Null and empty texts count as too short. A document with no source is evaluated on its own.
    Duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality_documents(docs)


@in_small_batches
def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not confidently match one of the corpus's labelled languages.

    Documents are classified by text, so a null or incorrect label does not drop a document. Texts
    that are null or contain no letters are dropped; if no document is labelled, that is the only
    filter. A tie between two languages passes. Duplicate rows are either all kept or all dropped.
    """
    model = language.train_languages(docs)
    if not model.trees:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        language.with_language(_nest_original_row(docs, "text"), model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .filter(col("bits_per_byte") < MAX_BITS_PER_BYTE)
        .select("document.*")
    )


@in_small_batches
def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest doc_id in each group.

    Duplicate rows collapse to one row, as do all null and empty texts. Rows with a null doc_id
    are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


@in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update n_chars for the changed rows.

    No rows are dropped. Rows without PII, including null and empty texts, are unchanged.
    """
    masked_df = pii.mask_personal_data(_nest_original_row(docs, "text"))
    is_unchanged = col("text").eqNullSafe(col("document.text"))
    n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length("text"))
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return masked_df.select(document.alias("document")).select("document.*")


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token ids and assign each a position in a training sequence.

    A null or empty text yields one piece containing the end token id. Every row is packed,
    including duplicates. ``packing.assemble_sequences`` turns the result into one row per sequence.
    """
    pieces = packing.split_into_pieces(docs, load_tokenizer())
    return packing.with_placement(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", drop_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents and return the packed pieces.

    Each stage writes a scratch table that is deleted as soon as the next one is written.
    """

    def run_stages(stages: Sequence[tuple[str, Stage]]) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_result(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    with session_settings(spark, get_unset_defaults(spark, ARROW_BATCH_SETTINGS)):
        return run_stages(STAGES)


def publish(sf_dir: str, store: TableStore) -> DataFrame:
    """Write each stage's table and the assembled ``sequences`` to a store, and return row counts.

    A store belongs to a single run: calling this again after an interruption resumes after the
    last completed stage. Use a new store for new documents.
    """
    spark, tables = store.spark, {}
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.exists(name):
            with session_settings(
                spark, get_unset_defaults(spark, ARROW_BATCH_SETTINGS)
            ), scratch_scope(spark):
                store.replace(name, stage(spark, docs, sf_dir))
        docs = tables[name] = store.read(name)
    tables[SEQUENCES] = store.replace(SEQUENCES, packing.assemble_sequences(docs))
    return count_table_rows(tables)


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a folder's documents.parquet into training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="folder with documents.parquet")
    parser.add_argument(
        "output", help="folder for the stages' tables and the sequences"
    )
    args = parser.parse_args(arguments)
    publish(args.input, TableStore(build_session(), args.output)).show()


def _nest_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the full row in a struct to avoid column name collisions."""
    return docs.select(*columns, struct("*").alias("document"))


if __name__ == "__main__":
    main()
