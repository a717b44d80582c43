"""Language identification in two steps: the language family, then the language within it.

Texts are bags of hashed byte trigrams of their lower-cased letters.  A linear support vector
machine per family (one against the rest) picks the family; within it, one machine per pair of
languages votes.  Closely related languages are so told apart by what differs between just them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = 1 << 13
UNDETERMINED = "und"
#: Families of languages by code; a language that is in none is a family of its own.
FAMILIES = {
    "germanic": ["de", "en", "nl", "sv", "da", "no", "is"],
    "romance": ["es", "fr", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr"],
}
_SLICE_BYTES = 1 << 20


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature of every trigram of all texts, where each text's begin, and whether it has a letter."""
    clean = pc.utf8_lower(pa.array(texts, pa.large_string()))
    letters = pc.match_substring_regex(clean, r"\pL").to_numpy(zero_copy_only=False)
    # Digits, symbols and white space all count as one space, at either end as well.
    clean = pc.replace_substring_regex(clean, r"[^\pL]+", " ")
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    clean = pc.binary_join_element_wise(space, clean, space, nothing)
    offsets = np.frombuffer(clean.buffers()[1], np.int64)[clean.offset:clean.offset + len(clean) + 1]
    data = np.frombuffer(clean.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.uint32)
    code = data.copy()
    code[1:] += data[:-1] << 8
    code[2:] += data[:-2] << 16
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - 13)).astype(np.int32), offsets - offsets[0], letters


def _slices(texts: list[str | None]):
    """Runs of texts of about a megabyte together."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= _SLICE_BYTES:
            yield at, i + 1
            at, size = i + 1, 0
    if at < len(texts):
        yield at, len(texts)


def _scores(texts: list[str | None], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean weight of each text's trigrams per machine, and whether the text has a letter."""
    scores, known = [np.zeros((0, weights.shape[1]))], [np.zeros(0, bool)]
    for a, b in _slices(texts):
        features, starts, letters = _trigrams([t or "" for t in texts[a:b]])
        out = np.empty((b - a, weights.shape[1]))
        for k in range(weights.shape[1]):
            sums = np.concatenate([[0.0], np.cumsum(weights[:, k][features])])
            out[:, k] = (sums[starts[1:]] - sums[starts[:-1]]) / np.diff(starts)
        scores.append(out)
        known.append(letters)
    return np.concatenate(scores), np.concatenate(known)


def _train(x: np.ndarray, y: np.ndarray, steps: int = 120, loss_weight: float = 100.0) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; ``y`` is 1 or -1."""
    balance = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    y = y.astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (1 + 2 * loss_weight * float((balance * (x * x).sum(1)).sum()))
    for step in range(1, steps + 1):
        miss = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - 2 * loss_weight * (x.T @ (balance * miss * y)))
        w, ahead = new, new + (step - 1) / (step + 2) * (new - w)
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Machines of all families and pairs; ``weights`` has one column for each."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        raw, known = _scores(texts, self.weights)
        languages, sure = [], np.zeros(len(texts))
        for i in range(len(texts)):
            if not known[i] or not self.families:
                languages.append(UNDETERMINED)
                continue
            best = int(np.argmax(raw[i, :len(self.families)]))
            margins = np.sort(raw[i, :len(self.families)])
            margin = margins[-1] - margins[-2] if len(margins) > 1 else np.inf
            votes = {x: [0, 0.0] for x in self.families[best]}
            for (a, b), s in zip(self.pairs, raw[i, len(self.families):]):
                if a in votes:
                    winner = votes[a if s >= 0 else b]
                    winner[0] += 1
                    winner[1] += abs(s)
            chosen = max(votes, key=lambda x: (*votes[x], x))
            if len(votes) > 1:
                margin = min(margin, votes[chosen][1] / max(1, votes[chosen][0]))
            languages.append(chosen)
            sure[i] = 1 / (1 + np.exp(-min(50.0, 2 * margin)))
        return languages, sure


def fit(labelled: DataFrame, texts_per_language: int = 500) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of a sample of at most ``texts_per_language`` documents per language.

    The sample is taken in order of a hash of the text.  Rows without text or language are ignored.
    """
    order = Window.partitionBy("lang").orderBy("at")
    chosen = (labelled.filter("text is not null and lang is not null").select("lang", F.xxhash64("text").alias("at")).distinct()
              .withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= texts_per_language).select("lang", "at"))
    texts = labelled.select("lang", "text", F.xxhash64("text").alias("at")).join(F.broadcast(chosen), ["lang", "at"])

    def bags(batches):
        for batch in batches:
            rows = batch.column("text").to_pylist()
            out = []
            for text in rows:
                features, _, _ = _trigrams([text])
                counts = np.bincount(features, minlength=FEATURES)
                out.append((counts / counts.sum()).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("at"), pa.array(out, pa.binary())], ["lang", "at", "bag"])

    rows = texts.mapInArrow(bags, "lang string, at long, bag binary").dropDuplicates(["lang", "at"]).collect()
    rows.sort(key=lambda r: (r["lang"], r["at"]))
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return LanguageModel([], [], np.zeros((FEATURES, 0)))
    x, lang = np.stack([np.frombuffer(r["bag"], np.float32) for r in rows]), np.array([r["lang"] for r in rows])
    spread = (1 / np.sqrt(x.mean(0) + 1e-5)).astype(np.float32)  # rare trigrams weigh as much as frequent ones
    x *= spread
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    groups: dict[str, list[str]] = {}
    for code in languages:
        groups.setdefault(family.get(code, code), []).append(code)
    families = list(groups.values())
    pairs = [(a, b) for group in families for i, a in enumerate(group) for b in group[i + 1:]]
    machines = [_train(x, np.where(np.isin(lang, group), 1.0, -1.0)) for group in families]
    for a, b in pairs:
        own = np.isin(lang, (a, b))
        machines.append(_train(x[own], np.where(lang[own] == a, 1.0, -1.0)))
    return LanguageModel(families, pairs, np.stack(machines, 1) * spread[:, None])


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1).

    Only ``text`` is read.  Null texts and texts without a letter are ``und`` with score 0.  An
    empty table gives an empty result; a model fitted on no rows answers ``und`` throughout.
    """
    def predict(batches):
        for batch in batches:
            languages, scores = model.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
