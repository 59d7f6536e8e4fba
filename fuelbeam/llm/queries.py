"""Corpus jobs over stored tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelbeam.llm.alignment import align_documents
from fuelbeam.llm.archives import read_archives, write_archives
from fuelbeam.llm.chat import PieceCounter, digest_windows, format_conversations
from fuelbeam.llm.divergence import audit_sources
from fuelbeam.llm.mixing import mix_sources
from fuelbeam.llm.neighbours import nearest_neighbours
from fuelbeam.llm.packing import pack_documents
from fuelbeam.llm.pieces import decode_texts, encode_texts
from fuelbeam.llm.quality import measure_quality
from fuelbeam.llm.repeats import remove_repeats
from fuelbeam.llm.shards import assign_shards
from fuelbeam.llm.simhash import simhash_groups
from fuelbeam.llm.storage import read_table
from fuelbeam.llm.url_rules import filter_urls
from fuelbeam.llm.words import WORD_BREAKS
from fuelbeam.workspace import work_dir

# Length of a training sequence in bytes, for models that read UTF-8 bytes.
SEQUENCE_BYTES = 8192
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = measure_quality(read_table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 20-word passages that occur earlier, as a digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), WORD_BREAKS, " "), F.lit(" "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document among 24 shards."""
    return assign_shards(read_table(spark, root, "documents"), 24)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url judged by the host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash_groups(read_table(spark, root, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Place every text in byte sequences, each text followed by one separator."""
    return pack_documents(docs, SEQUENCE_BYTES, F.octet_length(F.coalesce("text", F.lit(""))) + 1)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack_texts(read_table(spark, root, "documents"))


def conversation_digests(turns: DataFrame, model_file: str | None = None) -> DataFrame:
    """Format conversations into windows of 2,048 tokens and digest what is read back from them.

    ``model_file`` counts the tokens and defaults as in ``document_pieces``.
    """
    counter = PieceCounter(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return digest_windows(format_conversations(turns, budget=2048, tokens=counter))


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """The four best segmentations of every document, with the digest of the text decoded from the best.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, root, "documents"), model_file, n=4)
    decoded = decode_texts(encoded, model_file)
    return decoded.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def page_archives(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every page to web archives under ``path`` (a shared work folder if not given) and list their records."""
    path = path or work_dir(spark, "page-archives")
    write_archives(read_table(spark, root, "pages"), path, date="1970-01-01T00:00:00Z")
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 3, 1 and 2 in turn and is half as long again as the corpus."""
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    mixed = mix_sources(read_table(spark, root, "documents"), n_words, weights=(3, 1, 2), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from one another, and by which terms from the language."""
    return audit_sources(read_table(spark, root, "documents"))


def tokenizer_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document.

    ``tokenizers`` is the folder of the vocabulary files and defaults to the one TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_documents(
        read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
