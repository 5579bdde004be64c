"""Language identification by a word-level conditional random field.

Every word gets a distribution over the languages from its affixes, character
n-grams and form, and from its neighbours through learned transitions, so a text
that switches language midway is labelled word by word. The text's language is
the one with the most expected words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm import chains
from hearth.llm.tasks import Shared, extended, slices
from hearth.llm.training import sample_per_label

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"

# Training texts per language, and words taken from each as one chain each.
TEXTS_PER_LANGUAGE = 400


def switched(examples: list[tuple[str, int]], seed: int = 5
             ) -> list[tuple[list[str], list[int]]]:
    """Training chains from ``(text, language)``: the texts' lines, every
    other one continued by a line of another text, so that the transitions
    between languages are learned as well."""
    rng = np.random.default_rng(seed)
    lines = []
    for text, label in examples:
        words: list[str] = []
        for token in [*chains.TOKEN.findall(text), "\n"]:
            if token == "\n" or len(words) == chains.CHAIN_WORDS:
                if words:
                    lines.append((words, [label] * len(words)))
                words = []
            if token != "\n":
                words.append(token)
    order = rng.permutation(len(lines))
    out = []
    for a, b in zip(order[::3], order[1::3]):
        out.append((lines[a][0] + lines[b][0], lines[a][1] + lines[b][1]))
    return out + [lines[i] for i in order[2::3]]


def fit(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> chains.WordChains:
    """Learn from ``labelled`` (``doc_id, text, lang``). At most
    ``2 * per_language`` texts of each language reach the driver. Without any
    labelled text the model has no language and every prediction is ``und``."""
    rows = sample_per_label(labelled, "lang", per_language).select("text", "lang").collect()
    languages = sorted({r.lang for r in rows})
    number = {lang: i for i, lang in enumerate(languages)}
    examples = sorted((r.text, number[r.lang]) for r in rows)
    if not languages:
        return chains.WordChains([], np.zeros((1, 0)), np.zeros((0, 0)))
    return chains.train(switched(examples), languages, epochs=2)


def predict(model: chains.WordChains, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and share of expected words in it, for every text."""
    names: list[str] = []
    scores: list[float] = []
    filled = [t or "" for t in texts]
    for part in slices(filled):
        if not model.labels:
            names += [UNDETERMINED] * (part.stop - part.start)
            scores += [0.0] * (part.stop - part.start)
            continue
        _, marginals, _, ends = model.tag(filled[part])
        total = np.vstack([np.zeros(len(model.labels)), np.cumsum(marginals, 0, np.float64)])[
            np.concatenate([[0], ends])]
        expected = np.diff(total, axis=0)
        words = expected.sum(1)
        best = expected.argmax(1)
        for i, b in enumerate(best):
            # Number signs like "²" count as words above, but aren't letters.
            known = words[i] > 1e-6 and any(map(str.isalpha, filled[part.start + i]))
            names.append(model.labels[b] if known else UNDETERMINED)
            scores.append(float(min(1.0, expected[i, b] / words[i])) if known else 0.0)
    return names, scores


def identify(docs: DataFrame, model: chains.WordChains) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``.

    A text that is null or has no letter gets ``und`` and 0. Repeated rows get
    the same answer each, an empty table gives an empty result, and columns of
    ``docs`` named like the two new ones are replaced. Only the text is read.
    """
    shared = Shared(docs.sparkSession.sparkContext, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(shared.value, batch.column("text").to_pylist())
            out = {n: batch.column(n) for n in batch.schema.names}
            yield pa.RecordBatch.from_pydict(
                out | {"lang_pred": pa.array(names, pa.string()),
                       "score": pa.array(scores, pa.float64())})

    docs = docs.drop("lang_pred", "score")
    return docs.mapInArrow(run, extended(docs.schema, "lang_pred string, score double"))


def trained_identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Fit on the rows of ``labelled`` that are not held out, then label all of
    ``docs``."""
    from hearth.llm.training import held_out
    return identify(docs, fit(labelled.where(~held_out())))


def document_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every row of ``docs``."""
    from hearth.llm.training import held_out
    found = trained_identify(docs.select("doc_id", "text"), docs)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred",
                        F.col("score"))
