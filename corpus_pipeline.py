"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage consumes the full output of the previous one. All stages except the last only filter rows and preserve the
input schema. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.digest_index import drop_exact_duplicates
from newsloom.llm.jaccard_join import drop_near_duplicates
from newsloom.llm.language_id import filter_by_language_score, train_language_model
from newsloom.llm.mixing import select_mixed_rows, target_mixture
from newsloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from newsloom.session import build_session
from newsloom.sources.tables import read_table_repartitioned
from newsloom.workspace import materialize_steps, temporary_tables


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot classify with confidence.

    Texts that are null or contain no letters are dropped. A null ``lang`` alone does not exclude a row. If no document
    is labelled, all remaining rows are kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by lowest id (nulls last).

    Null and blank texts are treated as equal. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 over five-word shingles).

    Rows with a null id or no words are never matched and are kept. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources according to their target weights until one is exhausted.

    Weights come from the ``source_weights`` table in ``sf_dir``. If it is missing, sources above 10% of the mix are
    downsampled to that share, provided at least half of the documents remain, and other sources keep every row. A null
    source is treated as its own source, and rows with duplicate or null ids are counted normally.
    """
    return select_mixed_rows(docs, target_mixture(spark, sf_dir, docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack, returning ``(doc_id, piece, start, length, ids, sequence_id, offset, ids_crc32)`` per piece.

    Null or empty text yields only the end-of-text token. Rows with duplicate or null ids are packed normally.
    """
    return pack_pieces(split_into_pieces(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_steps(spark, lambda: stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the sequences")
    args, spark = parser.parse_args(), build_session()
    with temporary_tables(spark):
        assemble_sequences(run(spark, args.data_dir)).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
