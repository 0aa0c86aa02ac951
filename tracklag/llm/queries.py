"""Full-table queries for each corpus operator, taking a SparkSession and a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from tracklag.llm import merge_dropout, mixing, token_files, warc
from tracklag.llm.frames import get_tokenizer_path, sanitize_text
from tracklag.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tracklag.llm.projected_search import approximate_top_k
from tracklag.llm.repeats import mark_repeats
from tracklag.llm.threshold_search import exact_top_k
from tracklag.llm.token_counts import count_tokens
from tracklag.llm.toxicity import ToxicityModel, train_toxicity
from tracklag.session import new_scratch_path
from tracklag.sources.paths import escape_glob

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)
# Reference SQL implementations of some queries, used by the tests to verify results.
SQL_FOLDER = Path(__file__).with_name("sql")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with an inferred schema."""
    return spark.read.parquet(f"{escape_glob(str(folder))}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, sf_dir, "documents"), train_labels)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    docs = read_table(spark, sf_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=4))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    scored = toxicity_model(spark, sf_dir).score(read_table(spark, sf_dir, "documents"))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return offsets, counts and checksums."""
    folder = new_scratch_path(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    token_files.write_token_files(
        docs, folder, get_tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    return token_files.read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each record's metadata."""
    folder = new_scratch_path(spark, "archive")
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    records = warc.read_records(warc.read_index(spark, folder), folder)
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def dropout_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document with BPE dropout and check that its ids decode to the original text."""
    model = get_tokenizer_path(PIECE_MODEL)
    encoded = merge_dropout.encode_documents(
        read_table(spark, sf_dir, "documents"), model
    )
    is_lossless = (merge_dropout.decode(col("ids"), model) == sanitize_text()).alias(
        "is_lossless"
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, is_lossless)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mix."""
    docs = read_table(spark, sf_dir, "documents")
    plan = mixing.plan_repeats(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    n_sampled = (col("size") * col("repeats")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "repeats"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 4,096-token context limit."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours of every 50th vector by quantised inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every 20th vector by inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return approximate_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for removing repeated substrings of at least 200 bytes."""
    n_bytes = octet_length(sanitize_text()).cast("long")
    return mark_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
