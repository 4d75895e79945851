"""Toxicity of a text by a small convolutional network over hashed word embeddings.

Each word is the sum of two vectors from one hashed table: that of the whole word and that of
its first bytes, so that forms of a word never seen still count. Filters of several widths
slide over the words, and the largest answer of each filter over the whole text decides. The
network is trained with numpy on a bounded sample of labelled texts, from vectors that begin
with how much more often toxic texts hold the word than clean ones. Its threshold is then set for
each language, as the language model recognises it from the text alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.language import LanguageModel, letters_of
from rollwise.llm.samples import sample_per_label
from rollwise.llm.words import TextBlock, blocks, map_blocks, span_hashes, split_words

HASHED_WORDS = 1 << 18
PREFIX_BYTES = 6
WIDTHS = (1, 2, 3)
SIZE = 8
#: Labelled texts of either kind that the network is trained on, at most; texts of up to
#: ``USUAL_CHARACTERS`` are taken first.
SAMPLE_TEXTS = 2000
USUAL_CHARACTERS = 20_000
EPOCHS = 8
#: A clean text taken as toxic weighs as much as this many toxic texts missed.
FALSE_ALARM_COST = 4.0


def word_ids(block: TextBlock) -> np.ndarray:
    """Rows of the embedding table for each word: of the word, and of its first bytes."""
    starts, ends = block.starts, block.ends
    hashes = span_hashes(block.data, np.concatenate([starts, starts]),
                         np.concatenate([ends, np.minimum(ends, starts + PREFIX_BYTES)]))
    return (hashes & np.uint64(HASHED_WORDS - 1)).astype(np.int32).reshape(2, -1)


@dataclass
class ToxicityModel:
    """Weights, and by language how much a text's logit must exceed."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    output: np.ndarray
    intercept: float
    languages: LanguageModel
    thresholds: np.ndarray
    _projected: dict = field(default_factory=dict, repr=False)

    def pooled(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The largest answer of each filter over each text, 0 at least."""
        result = np.zeros((len(first) - 1, SIZE * len(WIDTHS)), np.float32)
        for number, width in enumerate(WIDTHS):
            sizes = np.diff(first) - width + 1
            rows = np.flatnonzero(sizes > 0)
            if not len(rows):
                continue
            if width not in self._projected:
                self._projected[width] = [self.embeddings @ part for part in self.filters[width]]
            count = ids.shape[1] - width + 1
            answers = np.zeros((count, SIZE), np.float32)
            for place, table in enumerate(self._projected[width]):
                for kind in ids:
                    answers += table.take(kind[place:place + count], axis=0)
            # A window that runs into the next text answers for neither.
            bounds = np.stack([first[rows], first[rows] + sizes[rows]], axis=1).ravel()
            most = np.maximum.reduceat(np.vstack([answers, np.zeros((1, SIZE), np.float32)]), bounds, axis=0)[::2]
            result[rows, number * SIZE:(number + 1) * SIZE] = np.maximum(most + self.biases[width], 0)
        return result

    def logits(self, block: TextBlock) -> np.ndarray:
        return (self.pooled(word_ids(block), block.first) * self.output).sum(axis=1) + self.intercept

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of prepared texts; 0.5 lies at the threshold of their language."""
        logits = self.logits(split_words(texts))
        if len(self.thresholds) > 1:
            logits = logits - self.thresholds[self.languages.predict(texts)[0]]
        else:
            logits = logits - self.thresholds[0]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(texts: pa.Array, toxic: np.ndarray, languages: LanguageModel, seed: int = 7) -> ToxicityModel:
    """Fit the network to four fifths of the texts, and the thresholds to the rest."""
    random = np.random.default_rng(seed)
    toxic = np.asarray(toxic, np.float32)
    parts = [part.column(0) for part in blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))]
    cut = [(word_ids(block), block.counts) for block in map(split_words, parts)]
    ids = np.concatenate([np.zeros((2, 0), np.int32), *(part for part, _ in cut)], axis=1)
    first = np.cumsum(np.concatenate([np.zeros(1, np.int64), *(counts for _, counts in cut)]))
    held = random.random(len(toxic)) < 0.2
    if len(np.unique(toxic[held])) < 2 or len(np.unique(toxic[~held])) < 2:
        held[:] = False
    weights = {"embeddings": random.normal(0, 0.1, (HASHED_WORDS, SIZE)), "output": random.normal(0, 0.3, SIZE * len(WIDTHS)),
               "intercept": np.zeros(1)}
    for width in WIDTHS:
        weights[f"filters{width}"] = random.normal(0, 0.5, (width, SIZE, SIZE))
        weights[f"biases{width}"] = np.zeros(SIZE)
        weights[f"filters{width}"][:, 0, 0] = 1.0
    weights["embeddings"][:, 0] = _association(ids, np.repeat(np.arange(len(toxic)), np.diff(first)), toxic, ~held)
    weights = {name: value.astype(np.float32) for name, value in weights.items()}
    speed = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in weights.items()}
    balance = np.where(toxic == 1, 0.5 / max(toxic[~held].mean(), 1e-3), 0.5 / max(1 - toxic[~held].mean(), 1e-3)) \
        if (~held).any() else np.ones(len(toxic))
    step = 0
    for _ in range(EPOCHS):
        chosen = random.permutation(np.flatnonzero(~held))
        for begin in range(0, len(chosen), 32):
            step += 1
            _descend(weights, speed, step, ids, first, chosen[begin:begin + 32], toxic, balance)
    model = ToxicityModel(weights["embeddings"], {w: weights[f"filters{w}"] for w in WIDTHS},
                          {w: weights[f"biases{w}"] for w in WIDTHS}, weights["output"], float(weights["intercept"][0]),
                          languages, np.zeros(max(1, len(languages.languages))))
    if len(toxic):
        judged = held if held.any() else np.ones(len(toxic), bool)
        logits = np.concatenate([model.logits(split_words(part)) for part in parts])
        spoken = (np.concatenate([languages.predict(part)[0] for part in parts]) if languages.languages
                  else np.zeros(len(toxic), int))
        usual = _threshold(logits[judged], toxic[judged], 0.0)
        model.thresholds[:] = [_threshold(logits[judged & (spoken == n)], toxic[judged & (spoken == n)], usual)
                               for n in range(len(model.thresholds))]
    model._projected.clear()  # tasks make these tables anew, which is cheaper than sending them
    return model


def _association(ids: np.ndarray, rows: np.ndarray, toxic: np.ndarray, used: np.ndarray) -> np.ndarray:
    """For each row of the table, the log of how much likelier toxic texts are to hold it."""
    shares = []
    for kind in (1, 0):
        chosen = used & (toxic == kind)
        words = np.flatnonzero(chosen[rows])
        pairs = np.unique(np.concatenate([each[words].astype(np.int64) * len(toxic) + rows[words] for each in ids]))
        held = np.bincount(pairs // max(len(toxic), 1), minlength=HASHED_WORDS)
        shares.append((held + 1) / (chosen.sum() + 2))
    odds = np.log(shares[0] / shares[1])
    return odds - np.median(odds)


def _descend(weights: dict, speed: dict, step: int, ids: np.ndarray, first: np.ndarray, rows: np.ndarray,
             toxic: np.ndarray, balance: np.ndarray, rate: float = 0.01) -> None:
    """One step of Adam on the logistic loss over these texts."""
    slopes = {name: np.zeros_like(value) for name, value in weights.items() if name != "embeddings"}
    touched, changes = [], []
    for row in rows:
        words = ids[:, first[row]:first[row + 1]]
        vectors = weights["embeddings"][words].sum(axis=0)
        pooled, peaks = np.zeros(SIZE * len(WIDTHS), np.float32), {}
        for number, width in enumerate(WIDTHS):
            count = len(vectors) - width + 1
            if count > 0:
                answers = sum(vectors[place:place + count] @ weights[f"filters{width}"][place] for place in range(width))
                peaks[width] = answers.argmax(axis=0)
                most = answers[peaks[width], np.arange(SIZE)] + weights[f"biases{width}"]
                pooled[number * SIZE:(number + 1) * SIZE] = np.maximum(most, 0)
        logit = float(pooled @ weights["output"] + weights["intercept"][0])
        error = np.float32((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[row]) * balance[row] / len(rows))
        slopes["output"] += error * pooled
        slopes["intercept"] += error
        for number, width in enumerate(WIDTHS):
            if width in peaks:
                part = slice(number * SIZE, (number + 1) * SIZE)
                back = error * weights["output"][part] * (pooled[part] > 0)
                slopes[f"biases{width}"] += back
                for place in range(width):
                    at = peaks[width] + place
                    slopes[f"filters{width}"][place] += vectors[at].T * back
                    moved = weights[f"filters{width}"][place].T * back[:, None]
                    for kind in words:
                        touched.append(kind[at])
                        changes.append(moved)
    for name, slope in slopes.items():
        mean, square = speed[name]
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope**2 - square)
        weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if touched:  # of the large table, only the rows used move
        used, places = np.unique(np.concatenate(touched), return_inverse=True)
        slope = np.zeros((len(used), SIZE), np.float32)
        np.add.at(slope, places, np.concatenate(changes))
        square = speed["embeddings"][1]
        square[used] += slope**2
        weights["embeddings"][used] -= 5 * rate * slope / (np.sqrt(square[used]) + 1e-6)


def _threshold(logits: np.ndarray, toxic: np.ndarray, usual: float) -> float:
    """The middle of the cheapest gap between logits; ``usual`` with few texts of either kind."""
    if min((toxic == 1).sum(), (toxic == 0).sum()) < 5:
        return usual
    order = np.argsort(logits)
    logits, toxic = logits[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(toxic == 1)])
    alarms = (toxic == 0).sum() - np.concatenate([[0], np.cumsum(toxic == 0)])
    cost = missed + FALSE_ALARM_COST * alarms
    cuts = np.concatenate([[logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]])
    gaps = np.concatenate([[0], np.diff(logits), [0]])
    best = np.flatnonzero(cost == cost.min())
    return float(cuts[best[gaps[best].argmax()]])


def learn_toxicity(docs: DataFrame, labels: DataFrame, languages: LanguageModel) -> ToxicityModel:
    """Fit a model to the texts whose ``doc_id`` the labels have as ``toxic`` (0 or 1), from a
    bounded sample of both kinds."""
    sample = (sample_per_label(docs, labels, "toxic", SAMPLE_TEXTS, USUAL_CHARACTERS)
              .select("label", "slot", letters_of("text").alias("text")).orderBy("label", "slot", "text").toPandas())
    return train(pa.array(sample["text"], pa.string()), sample["label"].to_numpy(), languages)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of each row's whole text, beside its ``doc_id``.

    ``predicted`` is 1 from a score of 0.5 on. A text that is null or has no letter is scored
    as a text without words, which no filter answers to. Repeated rows get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = shared.value.score(batch.column("text"))
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": scores.astype(float),
                                           "predicted": (scores >= 0.5).astype(np.int32)})

    return map_blocks(docs.select(F.col("doc_id").cast("long"), letters_of("text").alias("text")), score,
                      "doc_id long, score double, predicted int")
