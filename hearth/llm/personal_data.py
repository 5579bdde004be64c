"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns find the regular forms. A character-level bidirectional LSTM with
conditional-random-field transitions, trained from labelled spans, adds forms that
the patterns miss, such as "name at host dot org" or a phone number without its
country code. Texts are tagged in overlapping windows whose decodings are joined,
each position taken from the window in which it has more context.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm import lstm
from hearth.llm.tasks import Shared, extended, slices
from hearth.llm.chains import forward_backward
from hearth.llm.training import sample_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
USER = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

UNITS = 8
WINDOW = 256
OVERLAP = 32

WINDOWS_AT_ONCE = 2048

# Characters have a class each: ASCII its own, letters and others beyond one each.
CLASSES = 130

# Labelled windows that the model learns from.
TRAINING_WINDOWS = 2400

NUMBER = re.compile(r"[0-9]{4}")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a number passes the Luhn check."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost, non-overlapping addresses: from each @ outwards, which takes one
    pass however long the runs of letters are."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in USER:
            start -= 1
        host = HOST.match(text, at) if start < at else None
        if host:
            end = host.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def regular_spans(text: str) -> list[Span]:
    """Spans of the regular forms, leftmost and without overlaps for each kind, by
    kind and start. Matches whose numbers don't check out are dropped."""
    out = list(_emails(text))
    out += [("ip", *m.span()) for m in IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text)
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def character_classes(text: str) -> np.ndarray:
    """The class of each code point."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(code < 128, code, np.where(code < 0x2000, 128, 129)).astype(np.uint8)


@dataclass
class CharacterTagger:
    """Input tables and recurrent weights of both directions, output weights and
    label transitions."""

    weights: dict[str, np.ndarray]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest label sequence of each window of classes (window,
        position)."""
        labels = np.zeros(windows.shape, np.uint8)
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            labels[part] = self._decode(np.ascontiguousarray(windows[part].T).astype(np.intp)).T
        return labels

    def _decode(self, codes: np.ndarray) -> np.ndarray:
        w, moves = self.weights, self.weights["moves"]
        labels = np.zeros(codes.shape, np.uint8)
        scores = np.empty((len(codes), len(LABELS), codes.shape[1]), np.float32)
        scores[:] = w["out"][-1][:, None]
        lstm.read(codes, w["ahead_in"], w["ahead"], w["out"][:UNITS], scores)
        lstm.read(codes, w["back_in"], w["back"], w["out"][UNITS:-1], scores, backwards=True)
        # A label other than "other" gains at most this much at each position, and
        # pays for getting there. Where all gains together can't pay, "other" is the
        # answer everywhere; the rest takes the usual search.
        gain = scores[:, 1].copy()
        for k in range(2, len(LABELS)):
            np.maximum(gain, scores[:, k], out=gain)
        gain -= scores[:, 0]
        inner, enter, leave = moves[1:, 1:].max(), moves[0, 1:].max(), moves[1:, 0].max()
        gain += inner - moves[0, 0]
        cost = inner - max(enter + leave - moves[0, 0], leave, enter)
        open_ = np.flatnonzero((np.maximum(gain, 0).sum(0) >= cost)
                               | (gain.sum(0) >= inner - moves[0, 0]))
        if len(open_):
            labels[:, open_] = self._search(scores[:, :, open_].transpose(0, 2, 1))
        return labels

    def _search(self, scores: np.ndarray) -> np.ndarray:
        """Viterbi search over scores (position, window, label)."""
        moves = self.weights["moves"]
        best, back = scores[0], np.zeros(scores.shape, np.uint8)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + moves
            back[t] = paths.argmax(1)
            best = paths.max(1) + scores[t]
        labels = np.empty(scores.shape[:2], np.uint8)
        now, rows = best.argmax(1), np.arange(scores.shape[1])
        for t in range(len(scores) - 1, -1, -1):
            labels[t] = now
            now = back[t][rows, now]
        return labels


def train(windows: list[tuple[str, list[Span]]], epochs: int = 7, seed: int = 9
          ) -> CharacterTagger:
    """Learn from texts of up to a window's length with their labelled spans."""
    rng = np.random.default_rng(seed)

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.2, shape).astype(np.float32)

    w = {"ahead_in": start(CLASSES, 4 * UNITS), "back_in": start(CLASSES, 4 * UNITS),
         "ahead": start(UNITS, 4 * UNITS), "back": start(UNITS, 4 * UNITS),
         "out": start(2 * UNITS + 1, len(LABELS)),
         "moves": np.eye(len(LABELS), dtype=np.float32)}
    codes = np.full((len(windows), WINDOW), 10, np.uint8)
    truth = np.zeros((len(windows), WINDOW), np.int64)
    for i, (text, spans) in enumerate(windows):
        codes[i, :len(text)] = character_classes(text[:WINDOW])
        for kind, a, b in spans:
            truth[i, a:b] = LABELS.index(kind)
    adam = lstm.Adam(w, 0.02)
    for epoch in range(epochs if windows else 0):
        adam.rate = 0.02 * (1 - epoch / epochs) + 0.001
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            own = order[at:at + 64]
            x, y = codes[own].T, truth[own]
            ahead, kept = lstm.forward(w["ahead_in"][x], w["ahead"])
            back, kept_back = lstm.forward(w["back_in"][x[::-1]], w["back"])
            both = np.concatenate([ahead, back[::-1], np.ones((*x.shape, 1), np.float32)], 2)
            flat = (both @ w["out"]).transpose(1, 0, 2).reshape(-1, len(LABELS))
            starts = np.arange(len(own)) * WINDOW
            marginals, pairs = forward_backward(flat, starts, np.full(len(own), WINDOW),
                                                w["moves"], True)
            marginals[np.arange(len(flat)), y.ravel()] -= 1
            miss = (marginals.reshape(len(own), WINDOW, -1).transpose(1, 0, 2) / len(own)
                    ).astype(np.float32)
            np.add.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), -1)
            dboth = miss @ w["out"].T
            dx, dahead = lstm.backward(dboth[:, :, :UNITS], kept)
            dx_back, dback = lstm.backward(dboth[::-1, :, UNITS:2 * UNITS], kept_back)
            tables = {}
            for name, codes_, grad in (("ahead_in", x, dx), ("back_in", x[::-1], dx_back)):
                tables[name] = np.zeros_like(w[name])
                np.add.at(tables[name], codes_, grad)
            adam.update(tables | {
                "ahead": dahead, "back": dback, "out": np.einsum("tbk,tbl->kl", both, miss),
                "moves": (pairs / len(own)).astype(np.float32)})
    return CharacterTagger(w)


def _other_form(kind: str, found: str, rng: np.random.Generator) -> str:
    """A labelled item as people write it where patterns don't reach."""
    if kind == "email":
        at, dot = ((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"))[rng.integers(3)]
        return found.replace("@", at).replace(".", dot)
    if kind == "phone":
        digits = re.sub(r"\D", "", found)[-10:]
        shape = ("({}) {}-{}", "{}-{}-{}", "{} {} {}")[rng.integers(3)]
        return shape.format(digits[:3], digits[3:6], digits[6:])
    if kind == "ip":
        return found.replace(".", (" . ", "[.]")[rng.integers(2)])
    return re.sub(r"(\d{4})(?=\d)", r"\1" + "./"[rng.integers(2)], re.sub(r"\D", "", found))


def examples(texts: list[str], many: int = TRAINING_WINDOWS, seed: int = 4
             ) -> list[tuple[str, list[Span]]]:
    """Labelled windows: surroundings of regular spans, half of them rewritten to
    another form, and as many stretches without any."""
    rng = np.random.default_rng(seed)
    found: dict[str, list] = {k: [] for k in LABELS}
    for text in texts:
        spans = regular_spans(text)
        for kind, a, b in spans:
            if b - a < WINDOW // 3:
                found[kind].append((text, a, b))
        # Any stretch, and the surroundings of numbers that are nothing personal.
        places = [int(rng.integers(0, max(1, len(text) - WINDOW))) for _ in range(2)]
        places += [max(0, m.start() - int(rng.integers(WINDOW // 2)))
                   for m in list(NUMBER.finditer(text))[:4]]
        for start in places:
            if not any(a < start + WINDOW and b > start for _, a, b in spans):
                found["other"].append((text, start, start))
    out = []
    for kind in LABELS:
        share = many // 2 if kind == "other" else many // (2 * len(KINDS))
        for i in rng.permutation(len(found[kind]))[:share]:
            text, a, b = found[kind][i]
            if kind == "other":
                out.append((text[a:a + WINDOW], []))
                continue
            item = text[a:b] if rng.random() < 0.5 else _other_form(kind, text[a:b], rng)
            before = text[max(0, a - int(rng.integers(1, WINDOW // 3))):a]
            window = (before + item + text[b:b + WINDOW])[:WINDOW]
            own = (kind, len(before), min(WINDOW, len(before) + len(item)))
            out.append((window, [own] + [s for s in regular_spans(window)
                                         if s[2] <= own[1] or s[1] >= own[2]]))
    return out


# What an added span must look like, whatever the model says: an address spells out
# its signs, and the others are numbers of a fitting length.
SPELT = re.compile(r"\w\W*\bat\b\W*\w.*\bdot\b|@", re.I)
DIGITS = {"ip": (4, 12), "card": (16, 19), "phone": (7, 15)}


def plausible(kind: str, item: str) -> bool:
    if kind == "email":
        return bool(SPELT.search(item))
    digits = re.sub(r"\D", "", item)
    low, high = DIGITS[kind]
    return (low <= len(digits) <= high and not any(c.isalpha() for c in item)
            and (kind != "card" or luhn(digits))
            and (kind != "ip" or len(re.findall("[0-9]+", item)) == 4))


def tagged_spans(model: CharacterTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the model finds in each text, in order. Every text is cut into
    windows of its own, so its spans don't depend on its neighbours."""
    stride = WINDOW - OVERLAP
    many = [max(1, -(-(len(t) - OVERLAP) // stride)) for t in texts]
    windows = np.full((sum(many), WINDOW), 10, np.uint8)
    first = np.cumsum([0, *many])
    for text, n, at in zip(texts, many, first):
        codes = np.full(n * stride + OVERLAP, 10, np.uint8)
        codes[:len(text)] = character_classes(text)
        windows[at:at + n] = np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[::stride]
    labels = model.decode(windows)
    out = []
    for text, n, at in zip(texts, many, first):
        own = labels[at:at + n]
        if not own.any():
            out.append([])
            continue
        # Overlaps are split in the middle.
        half = OVERLAP // 2
        line = np.concatenate([own[0, :half], own[:, half:half + stride].ravel(),
                               own[-1, half + stride:]])[:len(text)]
        edges = np.flatnonzero(np.diff(line, prepend=0, append=0))
        found = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            item = text[a:b]
            if line[a] and plausible(LABELS[line[a]], item):
                found.append((LABELS[line[a]], a + len(item) - len(item.lstrip()),
                              b - len(item) + len(item.rstrip())))
        out.append(found)
    return out


def find(model: CharacterTagger, texts: list[str | None]
         ) -> list[tuple[list[Span], list[Span]]]:
    """For each text its regular spans, and all spans: those and the model's that
    overlap none of them. Both are ordered by kind, then start."""
    filled = [t or "" for t in texts]
    out = []
    for part in slices(filled):
        for text, extra in zip(filled[part], tagged_spans(model, filled[part])):
            regular = regular_spans(text)
            taken = sorted((a, b) for _, a, b in regular)
            added = [s for s in extra if all(s[2] <= a or s[1] >= b for a, b in taken)]
            out.append((regular, sorted(regular + added,
                                        key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def detect(docs: DataFrame, model: CharacterTagger) -> DataFrame:
    """``docs`` plus ``regular_spans`` and ``all_spans``: kind, start and end (code
    points, end exclusive), ordered by kind and start.

    Null and empty texts have none. Repeated rows get the same spans each, and
    columns of ``docs`` named like the new ones are replaced.
    """
    shared = Shared(docs.sparkSession.sparkContext, model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find(shared.value, batch.column("text").to_pylist())
            columns = [[[dict(zip(("kind", "start", "end"), s)) for s in own] for own in side]
                       for side in (zip(*found) if found else ((), ()))]
            yield pa.RecordBatch.from_pydict(
                {n: batch.column(n) for n in batch.schema.names}
                | {"regular_spans": pa.array(columns[0], kind),
                   "all_spans": pa.array(columns[1], kind)})

    docs = docs.drop("regular_spans", "all_spans")
    return docs.mapInArrow(run, extended(
        docs.schema, f"regular_spans {SPAN_TYPE}, all_spans {SPAN_TYPE}"))


def fit(docs: DataFrame, texts: int = 6000) -> CharacterTagger:
    """Learn from ``texts`` different texts of ``docs`` that hold a digit or an @, with
    the regular spans as labels; the texts are at most 20,000 characters long."""
    return train(examples(sample_texts(docs.where(F.col("text").rlike("@|[0-9]{4}")), "text",
                                       texts)))


def document_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of regular spans of each kind, the SHA-256 digest of the
    regular spans, and all spans as text (kind:start:end, comma-joined)."""
    found = detect(docs.select("doc_id", "text"), fit(docs))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str):
        return F.size(F.filter("regular_spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("regular_spans"), 256)
                        .alias("base_sha256"), joined("all_spans").alias("spans"))
