"""Filter, deduplicate, mix and tokenize raw documents to build a training corpus.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `documents.parquet` and
`labels.parquet`. All stages except the last preserve the input columns, including any extra ones.
Empty input produces empty output. Null text is treated as empty and remains null.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tracklag.llm import merge_dropout, mixing, near_duplicates, queries, repeats
from tracklag.llm.frames import get_tokenizer_path
from tracklag.session import build_session, materialize, temporary_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents."""
    return queries.toxicity_model(spark, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    The similarity threshold is 80% on five-word shingles. Documents without words are not clustered.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings, recompute `n_chars` and drop documents left empty."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows so each source's word count is proportional to its weight."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row, returning `doc_id`, `source`, `ids` (token IDs) and `n_tokens`."""
    encoded_df = merge_dropout.encode_documents(
        docs, get_tokenizer_path(queries.PIECE_MODEL)
    )
    return encoded_df.select(
        "doc_id", "source", "ids", size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing to Parquet between stages."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_steps(spark) as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
