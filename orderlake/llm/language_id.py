"""The language of a text, by averaged subword embeddings and a linear softmax.

A text's hashed byte n-grams each have an embedding; their average goes through
a linear layer to one score per language.  The model is trained with stochastic
gradient descent on a bounded sample of labelled documents, given as whole
texts and, so that short texts work as well, as random thinnings of them.  On
documents of the sample held back from training, the scores are calibrated with
a temperature, and the score is chosen below which a prediction is rejected.

A text that is NULL or has no letter is ``und`` with score 0 and rejected.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import per_document, text_function

BUCKETS = 1 << 14
DIMENSIONS = 16
#: Documents per language that the model is fitted on, on average.
SAMPLE_PER_LANGUAGE = 600
#: The share of rightly labelled held-back documents that the rejection may cost.
REJECTED_SHARE = 0.001
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_BLOCK = 1 << 20
#: ASCII other than letters separates words; it says nothing about a language.
_LETTERS_ONLY = bytes(b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in range(256))
_MIX = np.uint32(2654435761)


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket is hit by the text's n-grams of 2 to 4 bytes."""
    body = b" " + b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split()) + b" "
    counts = np.zeros(BUCKETS)
    for at in range(0, len(body), _BLOCK):
        gram = np.frombuffer(body[at:at + _BLOCK + 3], np.uint8).astype(np.uint32)
        single = gram
        for n in (2, 3, 4):
            gram = (gram[:-1] << np.uint32(8)) | single[n - 1:]
            starts = gram[:_BLOCK]
            counts += np.bincount((starts * _MIX + np.uint32(n)) >> np.uint32(18), minlength=BUCKETS)
    return counts


def _featurizer():
    def features(text: str | None) -> tuple[bytes, bytes]:
        counts = ngram_counts(text or "")
        hit = np.flatnonzero(counts)
        return hit.astype(np.int32).tobytes(), counts[hit].astype(np.float32).tobytes()
    return lambda texts: [features(text) for text in texts]


@dataclass
class LanguageModel:
    """Scores per bucket and language (embedding times output layer), with its calibration."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return counts @ self.weights / counts.sum(axis=-1, keepdims=True) + self.bias

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.logits(counts) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def labelled_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled documents of each language, chosen by a hash of their id."""
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not totals:
        return labelled
    share = F.create_map(*[F.lit(x) for lang, n in totals.items()
                           for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    return labelled.filter(draw < share[F.col("lang")])


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 30,
          seed: int = 1) -> LanguageModel:
    """Fits a model on a sample of the documents that have a language.

    Bucket counts of the sampled documents come to the driver: at most
    ``BUCKETS`` numbers each, however long the text.
    """
    sample = labelled_sample(docs, per_language)
    features = text_function(_featurizer, "hit binary, n binary")
    rows = [row for row in sample.select("lang", features("text").alias("f")).select("lang", "f.*").collect()
            if row["n"]]
    rows.sort()
    languages = sorted({row["lang"] for row in rows})
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0, 0.0)
    labels = np.array([languages.index(row["lang"]) for row in rows])
    hits = [np.frombuffer(row["hit"], np.int32) for row in rows]
    counts = [np.frombuffer(row["n"], np.float32) for row in rows]
    random = np.random.default_rng(seed)

    def dense(chosen: np.ndarray, thin: bool) -> np.ndarray:
        out = np.zeros((len(chosen), BUCKETS), np.float32)
        for row, i in enumerate(chosen):
            n = counts[i]
            if thin and random.random() < 0.5:
                kept = random.binomial(n.astype(int), min(1.0, random.integers(20, 400) / n.sum()))
                n = kept if kept.any() else n
            out[row, hits[i]] = n
        return out / out.sum(axis=1, keepdims=True)

    order = random.permutation(len(labels))
    held, fitted = np.split(order, [len(order) // 5])
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for batch in np.array_split(random.permutation(fitted), max(1, len(fitted) // 32)):
            x = dense(batch, thin=True)
            hidden = x @ embedding
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            back = error @ output.T
            output -= rate * 2 * hidden.T @ error
            bias -= rate * 0.02 * error.sum(axis=0)
            embedding -= rate * 200 * x.T @ back
    model = LanguageModel(languages, embedding @ output, bias, 1.0, 0.0)
    return calibrate(model, dense(held, thin=True), labels[held]) if len(held) else model


def calibrate(model: LanguageModel, x: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """Sets the temperature of least log loss and the score below which to reject."""
    rows, logits = np.arange(len(labels)), model.logits(x)

    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[rows, labels] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.2, 5, 41), key=loss))
    p = _softmax(logits / model.temperature)
    right = p.argmax(axis=1) == labels
    if right.any():
        model.least_score = float(np.quantile(p.max(axis=1)[right], REJECTED_SHARE)) * 0.9
    return model


def _predictor(model: LanguageModel):
    def predict(text: str | None) -> tuple[str, float, bool]:
        if text is None or not _LETTER.search(text):
            return UNDETERMINED, 0.0, False
        counts = ngram_counts(text)
        if not counts.any():
            return UNDETERMINED, 0.0, False
        p = model.probabilities(counts)
        best = int(p.argmax())
        return model.languages[best], float(p[best]), bool(p[best] >= model.least_score)

    return lambda texts: [predict(text) for text in texts]


def prediction(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function from a text to ``lang_pred``, its ``score`` and whether it is ``accepted``."""
    return text_function(_predictor, "lang_pred string, score double, accepted boolean", model)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id`` and the prediction for every document."""
    return per_document(docs, prediction(model))
