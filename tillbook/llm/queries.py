"""Predefined jobs over a directory of Parquet tables: ``documents``, ``pages`` and ``labels``."""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, classifier, minhash
from tillbook.llm.fingerprints import group_by_edit_distance
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.line_chunks import remove_repeated_chunks
from tillbook.llm.main_text import extract_main_text
from tillbook.llm.mixing import mix_sources
from tillbook.llm.quality_rules import evaluate_documents
from tillbook.llm.url_filter import Rule, classify_urls

SITE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
GOOD_QUALITY_SCORE = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the jobs' BPE tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the site rules and the terms in its URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).drop("url")


def without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line chunks that occur earlier in the corpus."""
    deduplicated = remove_repeated_chunks(read_corpus_table(spark, data_dir))
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, perplexity and quality verdict."""
    return evaluate_documents(read_corpus_table(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    findings = scan_licenses(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    label_columns = {
        name: F.array_join(name, ",") for name in ("base_labels", "labels")
    }
    return findings.withColumns(label_columns).drop("text", "matches")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their four-word shingles."""
    config = minhash.SimilarityConfig(shingle_words=4)
    return minhash.near_duplicate_groups(read_corpus_table(spark, data_dir), config)


def edited_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and group those with a relative edit distance of at most 20%."""
    return group_by_edit_distance(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out 20% of IDs from training."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    model = classifier.train_classifier(
        docs, labels.selectExpr("doc_id", "quality AS label")
    )
    score = F.col("probabilities")[1]
    return classifier.classify(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= GOOD_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mix the size of the corpus in which no source dominates."""
    return mix_sources(read_corpus_table(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    tokenizer = load_default_tokenizer()
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return bpe.encode_texts(docs, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.arrow_udf(_id_checksums, "string")("token_ids").alias("ids_sha256"),
        F.arrow_udf(_text_checksums, "string")(bpe.decoded_text(tokenizer)).alias(
            "decoded_sha256"
        ),
    )


def _id_checksums(ids: pa.Array) -> pa.Array:
    return pa.array(
        [sha256(np.asarray(token_ids.values, "<u4")).hexdigest() for token_ids in ids],
        pa.string(),
    )


def _text_checksums(texts: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each text.

    Chaining this UDF after the decoding UDF avoids sending the decoded texts back to the JVM.
    """
    return pa.array(
        [sha256(text.as_buffer()).hexdigest() for text in texts], pa.string()
    )
