"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including any extra ones. Null and empty texts never count
as toxic, repeated or contaminated; they are near duplicates of each other, so one is retained.
Identical rows are kept or dropped together, and rows with a null id are never deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import queries
from ledgerlens.llm.decontamination import drop_contaminated
from ledgerlens.llm.scratch import short_lived_shuffles
from ledgerlens.llm.simhash import drop_near_duplicates
from ledgerlens.llm.spans import remove_document_spans
from ledgerlens.llm.suffix_dedup import find_duplicate_spans
from ledgerlens.llm.toxicity import drop_toxic
from ledgerlens.operators.staging import scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels in ``sf_dir``."""
    return drop_toxic(docs, queries.learn_corpus_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans after their first occurrence and drop documents that become empty."""
    return remove_document_spans(
        docs, find_duplicate_spans(docs, queries.MIN_REPEAT_BYTES)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item in ``sf_dir``."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, benchmark_df, window_words=queries.BENCHMARK_WINDOW_WORDS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, assigned sequence and position in it."""
    return queries.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each result is materialized in the shared checkpoint directory, so executor loss never forces
    an earlier stage to be recomputed. Intermediate files are deleted once the next stage finishes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = scratch_folder(spark, name)
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            with short_lived_shuffles(spark):
                result_df.write.parquet(output.path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.schema(result_df.schema).parquet(output.path)
        previous_output = output
    return docs
