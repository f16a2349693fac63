"""Pipeline that turns raw documents into a tokenised training mix.

Each stage reads the previous stage's output and is materialized before the next one starts,
so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.bpe import encode_texts
from tillbook.llm.line_chunks import remove_repeated_chunks
from tillbook.llm.minhash import drop_near_duplicates
from tillbook.llm.mixing import mix_sources
from tillbook.llm.quality_rules import filter_documents
from tillbook.llm.queries import read_corpus_table, load_default_tokenizer
from tillbook.llm.tables import pack_documents, unpack_documents
from tillbook.sources.scratch import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outside their perplexity band."""
    return filter_documents(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars``, and drop documents left empty.

    Texts that were already null or empty pass through.
    """
    cleaned = remove_repeated_chunks(_with_original_row(docs))
    became_empty = (F.col("n_removed_chunks") > 0) & (F.col("text") == "")
    length = F.length("text").cast("long")
    return unpack_documents(
        cleaned.filter(~became_empty), text=F.col("text"), n_chars=length
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts without words are not grouped."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per sampled copy.

    Texts without words are never sampled, and null is treated as a separate source.
    """
    return unpack_documents(mix_sources(_with_original_row(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null text yields no tokens."""
    return encode_texts(docs, load_default_tokenizer()).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Each frees the table before its own."""

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_corpus_table(spark, sf_dir)
        name, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator's inputs and pack the original row so no column can be overwritten."""
    return pack_documents(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
