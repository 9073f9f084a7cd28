"""Jobs that run each operator on a full table in a data directory.

The input tables are ``documents`` (doc_id, text, lang, source) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.digest_index import DigestIndex
from newsloom.llm.fingerprints import BottomKSketcher, fingerprint_documents
from newsloom.llm.jaccard_join import SimilarityConfig, similar_groups
from newsloom.llm.language_id import identify_language, train_language_model
from newsloom.llm.main_text import extract_main_text
from newsloom.llm.merkle import (
    build_manifest,
    find_unlisted_documents,
    verify_documents,
)
from newsloom.llm.mixing import mix_sources, target_mixture
from newsloom.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from newsloom.llm.repeated_spans import RepeatSearchConfig, remove_repeated_spans
from newsloom.llm.spelling import SpellingRules, group_spellings, word_occurrences
from newsloom.llm.token_counts import count_tokens
from newsloom.llm.token_store import read_token_store, write_token_store
from newsloom.llm.vocabularies import BYTE_BPE, SENTENCE_PIECES
from newsloom.llm.warc import read_warc, write_warc
from newsloom.operators.shaping import union_by_name
from newsloom.sources.tables import read_table, read_table_repartitioned
from newsloom.workspace import new_scratch_dir


def jaccard_join(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Cluster documents into connected components by word shingle similarity, labelling each with its lowest id."""
    groups = similar_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width, threshold)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "class_id")


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tokenizer: str = BYTE_BPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Bin-pack all documents into training sequences and return each piece's position and token id checksum.

    If ``out_dir`` is set, also write the assembled sequences there.
    """
    pieces = split_into_pieces(
        read_table_repartitioned(spark, data_dir, "documents"),
        capacity,
        end_id,
        tokenizer,
    )
    packed = pack_pieces(pieces, capacity)
    if out_dir:
        assemble_sequences(packed).write.parquet(out_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Select which document to keep from each set of exact duplicates, ignoring whitespace differences.

    If ``index_dir`` is set, also deduplicate against texts indexed by earlier runs, and add new texts to the index.
    """
    return (
        DigestIndex.open(spark, index_dir)
        .add(read_table(spark, data_dir, "documents"))
        .drop("text_key")
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str = SENTENCE_PIECES
) -> DataFrame:
    """Count each document's tokens with a unigram tokenizer, to budget a training run."""
    return count_tokens(
        read_table_repartitioned(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "n_tokens")


def language_id(
    spark: SparkSession, data_dir: str, vocabulary: str = SENTENCE_PIECES
) -> DataFrame:
    """Train on a 75% split and predict the language of every document; ``held_out`` flags the holdout split."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out), vocabulary
    )
    docs = identify_language(
        read_table_repartitioned(spark, data_dir, "documents"), model
    )
    return docs.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing menus, adverts, comments and markup."""
    pages = extract_main_text(read_table_repartitioned(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, k: int = BottomKSketcher.k
) -> DataFrame:
    """Compute a bottom-k fingerprint of each document for estimating pairwise similarity."""
    docs = fingerprint_documents(
        read_table_repartitioned(spark, data_dir, "documents"), BottomKSketcher(k)
    )
    return docs.select("doc_id", "fingerprint", "n_shingles")


def source_mix(
    spark: SparkSession, data_dir: str, cap: float = 0.1, block_size: int = 1
) -> DataFrame:
    """Interleave all documents so that every source stays within one block of its target weight.

    Weights come from the ``source_weights`` table. If it is missing, sources whose share exceeds ``cap`` are
    downsampled to ``cap``, provided at least half of the documents remain, and the other sources are weighted by size.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(
        docs, target_mixture(spark, data_dir, docs, cap, block_size), block_size
    )


def token_store(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 2,
    tokenizer: str = BYTE_BPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to a token store, read it back and return each document's position and checksum."""
    store_dir = out_dir or new_scratch_dir(spark, "token-store")
    write_token_store(
        read_table(spark, data_dir, "documents"), store_dir, end_id, tokenizer
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, storing duplicate payloads as revisit records, and read the records back."""
    archive_dir = out_dir or new_scratch_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with the Merkle root of all documents and an inclusion proof for each."""
    return build_manifest(read_table(spark, data_dir, "documents"))


def manifest_audit(spark: SparkSession, data_dir: str, manifest_dir: str) -> DataFrame:
    """List the documents that are ``missing``, ``changed`` or ``added`` against the manifest in ``manifest_dir``."""
    docs = read_table(spark, data_dir, "documents")
    manifest = spark.read.parquet(manifest_dir)
    failed = verify_documents(docs, manifest).filter("NOT verified")
    failed = failed.selectExpr(
        "doc_id", "if(folded_root IS NULL, 'missing', 'changed') AS finding"
    )
    added = (
        find_unlisted_documents(docs, manifest)
        .select("doc_id")
        .exceptAll(failed.select("doc_id"))
    )
    return union_by_name(failed, added.withColumn("finding", F.lit("added")))


def passage_dedup(
    spark: SparkSession,
    data_dir: str,
    window: int = RepeatSearchConfig.window,
    out_dir: str | None = None,
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and summarize what was removed and kept.

    If ``out_dir`` is set, write the documents there with ``removed`` spans and ``kept`` bytes in place of ``text``.
    """
    docs = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), RepeatSearchConfig(window)
    ).drop("text")
    if out_dir:
        docs.write.parquet(out_dir)
        docs = spark.read.parquet(out_dir)
    n_removed = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return docs.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def spelling_variants(
    spark: SparkSession,
    data_dir: str,
    min_length: int = SpellingRules.min_length,
    min_count: int = SpellingRules.min_count,
    min_ratio: float = SpellingRules.min_ratio,
) -> DataFrame:
    """Map each word in the documents to a much more frequent spelling at edit distance 1, if one exists."""
    rules = SpellingRules(min_length, min_count, min_ratio)
    return group_spellings(
        word_occurrences(read_table_repartitioned(spark, data_dir, "documents"), rules),
        rules,
    )
