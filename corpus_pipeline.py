"""Clean a text corpus for training a language model, in five stages.

Each stage works on all that the one before it kept and is stored before the next
begins, so a run that is stopped repeats one stage.  The result is the token ids of
the documents that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmframe.llm.bpe import encode_texts
from lmframe.llm.common import stored
from lmframe.llm.decontaminate import decontaminate
from lmframe.llm.exact_dedup import drop_exact_copies
from lmframe.llm.near_dedup import drop_near_copies
from lmframe.llm.quality import drop_poor_texts
from lmframe.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` rejects."""
    return drop_poor_texts(docs, read_table(spark, folder, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return drop_exact_copies(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with near-equal texts."""
    return drop_near_copies(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts that are left."""
    return encode_texts(docs)


STAGES = [("quality", keep_good), ("exact copies", keep_first_copies), ("near copies", keep_distinct),
          ("benchmark passages", keep_clean), ("token ids", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
