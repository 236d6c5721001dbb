"""Preparing the documents of a corpus for training, in four stages.

Texts in no known language go; of each group of near copies one document stays;
credentials are masked; what is left is packed into sequences. `run` writes each
stage's rows as Parquet and reads them back for the next one, so a stage that fails can
start again from the files of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.llm import languages, near_copies, packing, secrets
from clientele.llm.queries import table, tokenizer
from clientele.session import work_path

#: Documents whose language is less sure than this are rejected. Clean documents score
#: above 0.5, also those that mix two languages.
LEAST_SCORE = 0.1


def apart(docs: DataFrame) -> DataFrame:
    """`docs` with names for its further columns that no stage gives to a column of its own."""
    return docs.toDF(*(name if name in ("doc_id", "text", "lang", "source") else f"further {i}" for i, name in enumerate(docs.columns)))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language can be told. Learns from those with a label."""
    plain = apart(docs)
    found = languages.label_languages(plain, languages.train(plain))
    known = found.where((found["lang_pred"] != languages.UNKNOWN) & (found["score"] >= LEAST_SCORE))
    return known.select(*plain.columns).toDF(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(apart(docs)).toDF(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the credentials in all texts."""
    return secrets.mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    capacity = packing.Capacity()
    return packing.pack(packing.pieces(docs, tokenizer("byte_bpe_50k.json"), capacity.tokens), capacity)


STAGES = [
    ("language identification", known_language),
    ("near-copy removal", without_near_copies),
    ("secret masking", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` of a folder; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    path = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
