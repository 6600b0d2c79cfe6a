"""A corpus pipeline: documents pass toxicity, near-duplicate, benchmark and privacy stages and are tokenised.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the
columns they came with; the last one returns token ids.  ``run`` writes every
stage's result and reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.checkpoints import ensure_checkpoint_dir
from feira.llm.benchmark_overlap import find_overlaps
from feira.llm.personal_data import find_personal_data, redact
from feira.llm.piece_codec import encode_texts
from feira.llm.queries import held_out, piece_model_file, table
from feira.llm.simhash_groups import simhash_groups
from feira.llm.texts import row_key
from feira.llm.toxicity import learn_grammar, score_toxicity


#: Stands before the documents' own column names while an operator adds its results.
_OWN = "document_"


def set_apart(docs: DataFrame) -> DataFrame:
    """The documents with renamed columns, so that an operator's results can't replace one of them."""
    return docs.toDF(*[_OWN + c for c in docs.columns])


def restored(judged: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns under their own names."""
    return judged.select([F.col(f"`{_OWN}{c}`").alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the toxicity grammar, learned from ``labels``, does not reject.

    NULL and empty texts hold nothing toxic and stay.  Repeated rows are judged alike.
    """
    grammar = learn_grammar(docs, table(spark, folder, "labels"), learn_from=~held_out("doc_id", 5, 0))
    return restored(score_toxicity(set_apart(docs), grammar, _OWN + "text").where("predicted = 0"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    A document without an id stays only if no other of its group has one; of repeated
    rows one stays.  NULL and empty texts are one group.
    """
    keyed = docs.withColumn("__row", row_key(F.col("doc_id"), F.col("text")))
    ranked = keyed.select(F.struct(F.col("doc_id").isNull(), "doc_id", "__row").alias("__rank"), "text")
    groups = simhash_groups(ranked, "__rank", "text")
    first = groups.where("__rank = component_id").select("__rank.__row").distinct()
    return keyed.join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without passages of the benchmark.

    NULL and empty texts have none and stay.  Repeated rows are judged alike.
    """
    found = find_overlaps(set_apart(docs), table(spark, folder, "benchmark"), _OWN + "text")
    return restored(found.where(F.size("hit_words") == 0), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew.

    Every row stays.  A NULL text stays NULL and has no number of characters.
    """
    text = _OWN + "text"
    found = find_personal_data(set_apart(docs), text).withColumn(text, redact(F.col(text), F.col("spans")))
    return restored(found.withColumn(_OWN + "n_chars", F.length(text).cast("bigint")), docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with its id, language and source; none for NULL and empty texts."""
    return encode_texts(docs, piece_model_file()).select(
        "doc_id", "lang", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents that the stages keep."""
    docs = table(spark, folder, "documents")
    results = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
