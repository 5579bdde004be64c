"""The corpus operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)`` and reads ``documents``, ``labels``,
``pages`` or ``embeddings`` from it, every row and whole text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import (byte_pairs, collocations, exact_dups, html_text, language, licences,
                        mixing, near_dups, nearest, personal_data, repeats, toxicity)
from hearth.sources.tables import table_path

# A source is read up to this often on average when sources are mixed.
MOST_EPOCHS = 1.2


def _read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    table = spark.read.parquet(table_path(data_dir, name))
    return table.select(*columns) if columns else table


def rank_file() -> str:
    """The rank file of the 50k byte-level vocabulary, in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, its size, and
    whether the document stands for it."""
    return near_dups.near_duplicates(_read(spark, data_dir, "documents", "doc_id", "text"))


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, and where."""
    return licences.document_licences(_read(spark, data_dir, "documents", "doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language as its words tell it."""
    return language.document_languages(_read(spark, data_dir, "documents", "doc_id", "text",
                                             "lang"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score and toxic words."""
    return toxicity.document_toxicity(_read(spark, data_dir, "documents", "doc_id", "text"),
                                      _read(spark, data_dir, "labels", "doc_id", "toxic"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mix as large as the corpus, with sources as even as
    ``MOST_EPOCHS`` allows: one row for each time a document is read."""
    docs = _read(spark, data_dir, "documents", "doc_id", "source", "text")
    return mixing.mix(docs, most_epochs=MOST_EPOCHS).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.document_spans(_read(spark, data_dir, "documents", "doc_id", "text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return html_text.page_texts(_read(spark, data_dir, "pages", "page_id", "url", "html"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and of what
    they decode to."""
    return byte_pairs.token_digests(_read(spark, data_dir, "documents", "doc_id", "text"),
                                    rank_file())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, exactly."""
    return nearest.nearest_to_every_fiftieth(_read(spark, data_dir, "embeddings", "vec_id",
                                                   "embedding"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and the document that stays."""
    return exact_dups.exact_groups(_read(spark, data_dir, "documents", "doc_id", "text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages that occur earlier, and a digest of
    the others."""
    found = repeats.without_repeats(_read(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations.collocations(_read(spark, data_dir, "documents", "text", "lang"))
