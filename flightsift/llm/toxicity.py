"""Toxicity scores from a bag of subwords.

Every word is the mean of vectors for its character n-grams and itself, so a misspelling that the
labels never showed still lands near the word it hides. The words' vectors are averaged into a
linear softmax; vectors and softmax are trained together in numpy.

Abuse is often a few words in a long text, where an average over everything would bury it. The model is
therefore taught with windows of words, and a text is scored by the average of its worst words alone.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS, DIMENSIONS, NGRAMS = 1 << 17, 4, (3, 4, 5, 6)
#: Words in a window. Short windows keep a single word of abuse from drowning.
WINDOW = 8
#: Words that a text is judged by: enough that one unusual word can't condemn it.
WORST = 5
STEPS, RATE, DECAY = 60, 0.1, 0.3
#: Sharpness of the softmax: one word in a window must be able to decide.
SHARPNESS = 16
#: Halfway through, windows of toxic texts below these log odds count as harmless.
HARMLESS = -2
#: Occurrences from which on the model learns from a subword; rarer ones would only be memorised.
LEAST_TEXTS = 20
#: Most windows of labelled texts that the model is fitted on, most texts of either kind that they are from,
#: and most texts that calibrate it.
TRAINING_WINDOWS, TRAINING_TEXTS, CALIBRATION_TEXTS = 80_000, 4_000, 6_000
THRESHOLD = 0.7
#: Word scores that a Python worker remembers.
MEMO_WORDS = 100_000

_words = re.compile(r"\w+").findall


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words' character n-grams, their ends marked, and the word that each is from."""
    marked = [f"<{w}>" for w in words]
    owners = np.repeat(np.arange(len(marked)), [len(m) for m in marked])
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    from_words, buckets = [], []
    for n in NGRAMS:
        size = max(0, len(letters) - n + 1)
        grams = np.full(size, n, np.uint64)
        for i in range(n):
            grams = (grams ^ letters[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(32)
        whole = owners[:size] == owners[n - 1:]
        from_words.append(owners[:size][whole])
        buckets.append((grams[whole] % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(from_words), np.concatenate(buckets)


def windows(text: str | None) -> list[str]:
    """Stretches of ``WINDOW`` words that half overlap; one of all words if there are fewer."""
    words = _words((text or "").lower())
    return [" ".join(words[i:i + WINDOW]) for i in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2)]


def train(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """What each bucket adds to the log odds of a toxic window, and the log odds of one without words.

    Only these sums are needed to score, since the softmax is linear in the average.
    """
    numbers: dict[str, int] = {}
    bags = [array("i", (numbers.setdefault(w, len(numbers)) for w in t.split())) for t in texts]
    rows = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    words = np.concatenate(bags).astype(np.int64)
    parts = len(numbers)
    owners, grams = subwords(list(numbers))
    sizes = np.bincount(owners, minlength=parts)
    texts_with = np.bincount(grams, np.bincount(words, minlength=parts)[owners], BUCKETS)
    common = texts_with[grams] >= LEAST_TEXTS
    owners, grams = owners[common], grams[common]
    per_word = 1 / np.maximum(1, sizes)[:, None]
    per_text = 1 / np.maximum(1, np.bincount(rows, minlength=len(bags)))[:, None]
    total = lambda at, values, of, n: np.stack([np.bincount(at, v[of], n) for v in values.T], 1)

    draw = np.random.default_rng(0)
    model = {"vectors": draw.normal(0, 0.1, (BUCKETS, DIMENSIONS)), "softmax": draw.normal(0, 0.1, (DIMENSIONS, 2)),
             "bias": np.zeros(2)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    wanted = np.stack([1 - toxic, toxic], 1).astype(float)
    for step in range(1, STEPS + 1):
        word_vectors = total(owners, model["vectors"], grams, parts) * per_word
        averages = total(rows, word_vectors, words, len(bags)) * per_text
        logits = averages @ model["softmax"] * SHARPNESS + model["bias"]
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - wanted) / len(bags)
        if step == STEPS // 2:  # a toxic text's harmless windows count as such from here on
            wanted[logits[:, 1] < logits[:, 0] + HARMLESS] = 1, 0
        pull = error * SHARPNESS
        back = total(words, (pull @ model["softmax"].T) * per_text, rows, parts) * per_word
        slopes = {"vectors": total(grams, back, owners, BUCKETS) + DECAY * model["vectors"] / len(bags),
                  "softmax": averages.T @ pull, "bias": error.sum(0)}
        for k, slope in slopes.items():
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            model[k] -= RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-10)
    side = SHARPNESS * (model["softmax"][:, 1] - model["softmax"][:, 0])
    return np.where(texts_with >= LEAST_TEXTS, model["vectors"] @ side, 0).astype(np.float32), float(model["bias"][1] - model["bias"][0])


class Scorer:
    """Scores texts by the log odds of their ``WORST`` words, brought to scale by ``slope`` and ``shift``."""

    def __init__(self, weights: np.ndarray, bias: float, slope: float = 1.0, shift: float = 0.0):
        self.weights, self.bias, self.slope, self.shift, self.memo = weights, bias, slope, shift, {}

    def log_odds(self, text: str | None) -> float:
        words = _words((text or "").lower())
        if not words:
            return self.bias
        if len(self.memo) >= MEMO_WORDS:
            self.memo.clear()
        if new := list({w for w in words if w not in self.memo}):
            owners, buckets = subwords(new)
            sums = np.bincount(owners, self.weights[buckets], len(new))
            self.memo.update(zip(new, (sums / np.maximum(1, np.bincount(owners, minlength=len(new)))).tolist()))
        values = np.array([self.memo[w] for w in words])
        return float(np.sort(values)[-WORST:].mean()) + self.bias

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.log_odds(text) + self.shift, -30, 30))))


def calibration(log_odds: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn texts' log odds into probabilities: a logistic fit of two numbers."""
    if len(set(toxic)) < 2:
        return 1.0, 0.0
    x = np.stack([np.clip(log_odds, -30, 30), np.ones(len(toxic))], 1)
    fitted = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        slope = x.T @ (p - toxic) + 0.1 * fitted
        fitted -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return float(fitted[0]), float(fitted[1])


def training_side(doc_id: Column) -> Column:
    """Whether a document's label may be learnt from; the others are held out to test the model."""
    return F.crc32(doc_id.cast("string")) % 3 != 1


def _drawn(labels: DataFrame, rows: str, most: int) -> DataFrame:
    """At most ``most`` labelled ids for which ``rows`` holds, chosen by hash."""
    return labels.where(rows).orderBy("draw", "doc_id", "toxic").limit(most)


def fit(documents: DataFrame, labels: DataFrame) -> Scorer:
    """A model of the labels' training side, fitted and calibrated on bounded samples of it.

    One in five of those documents calibrates the scores, the others teach the words. Toxic and other
    documents give half of the taught windows each, since abuse is rare; the calibration restores its true
    share. Documents are chosen by their ids, of which a bounded number is sent to the scan, so no text
    moves. Rows with a null text, id or label teach nothing, and without labels every text scores 0.5. The
    samples depend on the rows' content alone, so a second run gives the same model.
    """
    known = (labels.select("doc_id", "toxic").where("toxic is not null").where(training_side(F.col("doc_id")))
             .join(documents.select("doc_id"), "doc_id", "left_semi").withColumn("draw", F.xxhash64("doc_id")))
    texts = documents.select("doc_id", "text").where("text is not null")
    split = F.udf(windows, "array<string>", useArrow=False)
    halves = []
    for side in ("toxic = 1", "toxic <> 1"):
        taught = texts.join(F.broadcast(_drawn(known, f"pmod(draw, 5) > 0 and {side}", TRAINING_TEXTS)), "doc_id")
        halves.append(taught.select("toxic", F.explode(split("text")).alias("window"))
                      .orderBy(F.xxhash64("window"), "window").limit(TRAINING_WINDOWS // 2).toPandas())
    sample = pd.concat(halves)
    if sample.empty:
        return Scorer(np.zeros(BUCKETS, np.float32), 0.0)
    weights, bias = train(sample["window"].tolist(), sample["toxic"].to_numpy(int))
    seen = (texts.join(F.broadcast(_drawn(known, "pmod(draw, 5) = 0", CALIBRATION_TEXTS)), "doc_id")
            .select("toxic", "draw", _apply(F.col("text"), Scorer(weights, bias), "log_odds").alias("odds"))
            .orderBy("draw", "odds").limit(CALIBRATION_TEXTS).toPandas())
    return Scorer(weights, bias, *calibration(seen["odds"].to_numpy(float), seen["toxic"].to_numpy(int)))


def _apply(text: Column, model: Scorer, method: str) -> Column:
    """A column of ``method`` for each text. Workers get few texts at a time, as thousands of long ones need much memory."""
    fresh = Scorer(model.weights, model.bias, model.slope, model.shift)
    return F.udf(getattr(fresh, method), "double", useArrow=False)(text)


def score(text: Column, model: Scorer) -> Column:
    """How likely a text is toxic, from 0 to 1. Null and empty texts get the score of no words."""
    return _apply(text, model, "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out of the training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return documents.select("doc_id", (~training_side(F.col("doc_id"))).alias("held_out"),
                            score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
