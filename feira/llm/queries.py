"""Text jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..checkpoints import ensure_checkpoint_dir
from .benchmark_overlap import find_overlaps
from .dataset_manifest import verify_rows
from .languages import identify_languages, learn_languages, load_vocabulary
from .license_texts import scan_licenses
from .personal_data import STRICT, find_personal_data
from .piece_codec import round_trip_digests
from .quality_lines import judge_quality
from .ranked_search import search_documents
from .simhash_groups import simhash_groups
from .texts import ascii_lower
from .toxicity import learn_grammar, score_toxicity
from .url_templates import judge_urls

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model_file() -> str:
    """The public SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL."""
    return judge_urls(table(spark, folder, "pages")).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def _span_list(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(table(spark, folder, "documents"))
    kinds = F.transform("checked", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in STRICT]
    return found.select(
        "doc_id", *counts, F.sha2(_span_list("checked"), 256).alias("base_sha256"), _span_list("spans").alias("spans")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    grammar = learn_grammar(docs, table(spark, folder, "labels"), learn_from=~held_out("doc_id", 5, 0))
    return score_toxicity(docs, grammar).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted", "toxic_clauses"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    model = learn_languages(docs, load_vocabulary(piece_model_file()), learn_from=~held_out("doc_id", 4, 2))
    return identify_languages(docs, model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.size("hit_words").cast("bigint")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return round_trip_digests(table(spark, folder, "documents"), piece_model_file()).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition statistics and quality verdict of every document."""
    return judge_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "boilerplate_chars",
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def manifest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the documents, and what it says after a third of them lost their capital letters."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(altered, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    return verify_rows(table(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], {"text": text})
