"""From raw documents to tokens: the stages of a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with their columns; the last one returns their tokens. ``run`` applies them
in order and writes each stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import byte_pairs, exact_dups, language, mixing, near_dups
from hearth.llm.queries import MOST_EPOCHS, rank_file
from hearth.session import fresh_dir
from hearth.sources.tables import table_path

log = logging.getLogger("hearth")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# A document stays if one language has at least this share of its words.
LEAST_LANGUAGE_SHARE = 0.3

# Texts sent to a Python worker at once. A worker holds a batch several times over, and
# texts can be long.
BATCH_TEXTS = 500


def small_batches(stage: Stage) -> Stage:
    """``stage`` with small Arrow batches, from now on in the whole session, as results are
    computed after the stage has returned."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
        return stage(spark, docs, data_dir)
    return run_stage


@small_batches
def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language: those without letters, or without a language that
    stands out, go. The model learns from the documents that name theirs."""
    found = language.trained_identify(docs, docs)
    return found.where((F.col("lang_pred") != language.UNDETERMINED)
                       & (F.col("score") >= LEAST_LANGUAGE_SHARE)).select(*docs.columns)


@small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dups.without_copies(docs)


@small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_dups.without_near_copies(docs)


@small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many tokens as before, with the sources more even: a document of a small
    source may occur more than once, and a large source gives up some."""
    return mixing.mix(docs, most_epochs=MOST_EPOCHS).select(*docs.columns)


@small_batches
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and digests of them and of what they decode to."""
    return byte_pairs.encode(docs, rank_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


STAGES = [
    ("identify languages", keep_identified),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; intermediate tables are
    written below the shared folder."""
    out = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        log.info("%s: %d rows kept", name, docs.count())
    return docs
