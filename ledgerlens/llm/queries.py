"""Queries that run each operator on a full corpus table with production settings."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import archive, warc
from ledgerlens.llm.decontamination import find_contamination
from ledgerlens.llm.documents import utf8_bytes
from ledgerlens.llm.embedding_dedup import find_near_duplicate_vectors
from ledgerlens.llm.lexicon_learning import learn_lexicon
from ledgerlens.llm.licenses import scan_licenses
from ledgerlens.llm.line_dedup import find_duplicate_units
from ledgerlens.llm.packing import pack_sequences
from ledgerlens.llm.scratch import materialize, short_lived_shuffles
from ledgerlens.llm.sharding import build_directory, write_shards
from ledgerlens.llm.simhash import find_near_duplicate_groups
from ledgerlens.llm.spans import build_span_removal_report
from ledgerlens.llm.suffix_dedup import find_duplicate_spans
from ledgerlens.llm.tokens import tokenize_into_pieces
from ledgerlens.llm.toxicity import Lexicon, toxicity_score
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.staging import release, scratch_folder, scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096
MIN_COSINE = 0.93
MIN_REPEAT_BYTES = 100
PASSAGE_WORDS = 50
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
BENCHMARK_WINDOW_WORDS = 10
MAX_SHARD_BYTES = 64 << 20
MIN_REVISIT_BYTES = 100


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of document ids held out from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learn_corpus_lexicon(spark: SparkSession, sf_dir: str) -> Lexicon:
    """Learn the toxicity lexicon from the corpus labels, excluding the holdout set."""
    training_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return learn_lexicon(read_table(spark, sf_dir, "documents"), training_labels)


def pack_documents(
    documents: DataFrame, with_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents. If ``with_ids`` is false, store only a token id checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    pieces = materialize(pieces if with_ids else pieces.drop("ids"), "pieces")
    packed = pack_sequences(pieces, SEQUENCE_TOKENS)
    release(pieces)
    return packed.select(*packed.drop("ids").columns, *["ids"] * with_ids)


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_table(spark, sf_dir, "documents"), with_ids=False)


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group, comparing within the same label."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), MIN_COSINE, "label"
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    documents = read_table(spark, sf_dir, "documents")
    return build_span_removal_report(
        documents, find_duplicate_spans(documents, MIN_REPEAT_BYTES)
    ).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256"
    )


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = read_table(spark, sf_dir, "documents")
    return find_near_duplicate_groups(
        documents, SHINGLE_WORDS, MAX_BIT_DISTANCE
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )


def lexicon_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = toxicity_score(learn_corpus_lexicon(spark, sf_dir))
    scored = read_table(spark, sf_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's contaminated words and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "benchmark"),
        BENCHMARK_WINDOW_WORDS,
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def extendible_hash_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write shards, then read back each document with its shard's hash prefix and size."""
    documents = read_table(spark, sf_dir, "documents")
    directory = build_directory(documents, MAX_SHARD_BYTES)
    output_path = scratch_path(spark, "shards")
    with short_lived_shuffles(spark):
        write_shards(documents, directory, output_path)
    schema = documents.withColumn("shard_id", F.lit(None).cast("long")).schema
    n_bytes = F.length(utf8_bytes()).cast("long").alias("n_bytes")
    stored = (
        spark.read.schema(schema)
        .parquet(output_path)
        .select("doc_id", n_bytes, "shard_id")
    )
    shards = materialize(directory.shards, "shard-list")
    return lookup_join(stored, shards, "shard_id", salt_on=["doc_id"]).selectExpr(
        "doc_id",
        "n_bytes",
        *shards.columns,
        "substring(bin(shard_id), 2) as hash_prefix",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and long passages, returning the remaining text and removed spans."""
    documents = read_table(spark, sf_dir, "documents")
    return build_span_removal_report(
        documents, find_duplicate_units(documents, passage_words=PASSAGE_WORDS)
    ).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "removed", "string(kept) as text"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses that each document mentions or quotes, with the best match score."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) as n_base",
        "array_min(mentions.word) as first_word",
        "array_max(mentions.word) as last_word",
        "array_join(array_sort(array_distinct(mentions.label)), ',') as base_labels",
        "array_join(labels, ',') as labels",
        "if(size(mentions) > 0, 1D, coalesce(array_max(matches.containment), 0D)) as score",
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC files, load them into an archive and summarize each restored record."""
    pages = read_table(spark, sf_dir, "pages")
    warc_dir = scratch_folder(spark, "warc")
    archive_path = scratch_path(spark, "archive")
    records = warc.page_records(pages, datetime.now(UTC), MIN_REVISIT_BYTES)
    with short_lived_shuffles(spark):
        warc.write_warc(records, warc_dir.path)
    archive.store_records(warc.read_warc(spark, warc_dir.path), archive_path)
    warc_dir.remove()
    return archive.restore_records(spark, archive_path).select(
        warc.page_id_in("WARC-Record-ID").alias("page_id"),
        F.length("content").cast("long").alias("payload_bytes"),
        "payload_digest",
        warc.header_field("WARC-Type").alias("record_type"),
        warc.page_id_in("WARC-Refers-To").alias("refers_to"),
    )
