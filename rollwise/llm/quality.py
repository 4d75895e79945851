"""Quality of documents by weak supervision.

Simple rules look at the figures of a text, and each votes good, bad or abstains. No rule
is trusted as such: expectation-maximisation over how often each combination of votes
occurs estimates, without labels, how often each rule cries out over good and over bad
texts. A document's probability of being good follows from its votes and these rates.

Only the counts of vote combinations (at most 3 to the number of rules) reach the driver.
A null or empty text has no words, so it fails the base rule and isn't kept. Repeated rows
are rated alike; an empty table gives an empty result. Extra columns are passed on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.words import CAPITALS, TextBlock, map_blocks, ngram_hashes, repeats_in_rows, span_hashes, split_words

SYMBOLS = "#*$%&|<>"
FIGURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

#: Each rule: name, figure, the figure it's a share of, good up to, bad from.
RULES = (
    ("symbols", "n_symbols", "word_chars", 0.01, 0.06),
    ("repeated_words", "n_repeat_words", "n_words", 0.15, 0.4),
    ("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.35),
    ("capitals", "n_capitals", "word_chars", 0.12, 0.4),
    ("exclamations", "n_exclamations", "n_words", 0.05, 0.3),
    ("long_words", "word_chars", "n_words", 9.0, 14.0),
)
ABSTAIN, GOOD, BAD = 0, 1, 2

#: Without a bound, a junk kind that trips a single rule could pass for a habit of good texts.
MOST_FALSE_ALARMS = 0.02


def _line_figures(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Lines holding a word, and those of them equal to an earlier line of the text."""
    if not len(block.starts):
        return np.zeros(block.rows, np.int64), np.zeros(block.rows, np.int64)
    feeds = np.flatnonzero(block.data == 10)
    filled = np.diff(block.offsets) > 0
    starts = np.unique(np.concatenate([block.offsets[:-1][filled], feeds + 1]))
    starts = starts[starts < len(block.data)]
    # A row that ends in a line feed has an empty last line, which starts where the next row does.
    ends = np.append(starts[1:], len(block.data))
    ends = ends - (block.data[ends - 1] == 10)
    worded = np.searchsorted(block.starts, starts) < np.searchsorted(block.starts, ends)
    starts, ends = starts[worded], ends[worded]
    rows = np.searchsorted(block.offsets, starts, side="right") - 1
    again, _ = repeats_in_rows(rows, span_hashes(block.data, starts, ends))
    return np.bincount(rows, minlength=block.rows), np.bincount(rows[again], minlength=block.rows)


def text_figures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text, from all of it."""
    block = split_words(texts)
    lines, repeated_lines = _line_figures(block)
    windows, hashes = ngram_hashes(block, block.hashes(), 3)
    rows = block.word_rows
    _, found_twice = repeats_in_rows(rows[windows], hashes)
    repeated = np.zeros(len(block.starts) + 2, bool)
    for place in range(3):
        repeated[windows[found_twice] + place] = True
    return {
        "n_words": block.counts,
        "word_chars": block.word_characters,
        "n_symbols": block.count(SYMBOLS.encode()),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": np.bincount(rows[repeated[:len(rows)]], minlength=block.rows),
        "n_lines": lines,
        "n_capitals": block.count(CAPITALS.encode()),
        "n_exclamations": block.count(b"!"),
    }


def fails_base(figures: dict[str, np.ndarray]) -> np.ndarray:
    """Texts of under 50 words, or with more than half of the words in repeated runs of three."""
    words = figures["n_words"]
    return (words < 50) | (100 * figures["n_repeat_words"] > 50 * words)


def votes(figures: dict[str, np.ndarray]) -> np.ndarray:
    """The votes of all rules on each text as one number, a base-3 digit for each rule."""
    ballot = np.zeros(len(figures["n_words"]), np.int64)
    for _, figure, whole, good, bad in RULES:
        share = figures[figure] / np.maximum(figures[whole], 1)
        ballot = ballot * 3 + np.where(share >= bad, BAD, np.where(share <= good, GOOD, ABSTAIN))
    return ballot


@dataclass(frozen=True)
class RuleModel:
    """What expectation-maximisation found about the rules.

    Bad texts come in kinds, one for each rule, since a text full of symbols seldom repeats
    lines too. ``shares`` has the share of good texts, then of each kind; ``rates`` has, in
    the same order, how often each rule that doesn't abstain votes bad over them.
    """

    shares: tuple[float, ...]
    rates: tuple[tuple[float, ...], ...]

    def memberships(self, ballots: np.ndarray) -> np.ndarray:
        """Probability of being good, then of each bad kind, for texts with these votes."""
        cast, rates = _digits(ballots)[:, None, :], np.array(self.rates)[None]
        fit = np.where(cast == BAD, np.log(rates), np.where(cast == GOOD, np.log(1 - rates), 0.0)).sum(axis=2)
        fit += np.log(self.shares)
        fit = np.exp(fit - fit.max(axis=1, keepdims=True))
        return fit / fit.sum(axis=1, keepdims=True)

    def good_probability(self, ballots: np.ndarray) -> np.ndarray:
        """Probability that texts with these votes are good."""
        return self.memberships(ballots)[:, 0]


def _digits(ballots: np.ndarray) -> np.ndarray:
    places = 3 ** np.arange(len(RULES) - 1, -1, -1)
    return np.asarray(ballots)[:, None] // places % 3


def estimate_rules(ballots: np.ndarray, counts: np.ndarray, steps: int = 200) -> RuleModel:
    """Fit shares and rates to the number of texts with each combination of votes.

    Before any text is seen, a rule is held to cry out over one good text in a hundred and
    over nine in ten of its own bad kind. That belief weighs as much as one part in a hundred
    of the texts, at every size of the table.
    """
    cast, counts = _digits(ballots), np.asarray(counts, float)
    total, kinds = max(counts.sum(), 1.0), len(RULES)
    belief = np.vstack([np.full(kinds, 0.01), np.full((kinds, kinds), 0.05) + 0.85 * np.eye(kinds)])
    prior = 0.01 * total
    model = RuleModel((0.9, *[0.1 / kinds] * kinds), tuple(map(tuple, belief)))
    for _ in range(steps):
        weights = model.memberships(ballots) * counts[:, None]
        cried = weights.T @ (cast == BAD) + prior * belief
        spoke = weights.T @ (cast != ABSTAIN) + prior
        shares = weights.sum(axis=0) + prior * np.array([0.9, *[0.1 / kinds] * kinds])
        rates = np.clip(cried / spoke, 1e-4, 0.9999)
        rates[0] = np.minimum(rates[0], MOST_FALSE_ALARMS)
        fitted = RuleModel(tuple((shares / shares.sum()).tolist()), tuple(map(tuple, rates.tolist())))
        settled = np.allclose(fitted.rates, model.rates, atol=1e-6)
        model = fitted
        if settled:
            break
    return model


def learn_rules(docs: DataFrame) -> RuleModel:
    """Estimate the rules' rates from the votes on all documents."""

    def ballots(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, counts = np.unique(votes(text_figures(batch.column("text"))), return_counts=True)
        return pa.RecordBatch.from_pydict({"ballot": found, "texts": counts})

    counted = (map_blocks(docs.select("text"), ballots, "ballot long, texts long")
               .groupBy("ballot").agg(F.sum("texts").alias("texts")).orderBy("ballot").toPandas())
    return estimate_rules(counted["ballot"].to_numpy(np.int64), counted["texts"].to_numpy(np.int64))


def rate_documents(docs: DataFrame, model: RuleModel | None = None, threshold: float = 0.5) -> DataFrame:
    """Figures, base verdict, probability of being good and the verdict for each document.

    A document is kept if it passes the base rule and is good with at least ``threshold``.
    """
    model = model or learn_rules(docs)

    def rate(batch: pa.RecordBatch) -> pa.RecordBatch:
        figures = text_figures(batch.column("text"))
        failed, good = fails_base(figures), model.good_probability(votes(figures))
        names = [part.split()[0] for part in FIGURES.split(", ")]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), **{name: figures[name].astype(np.int64) for name in names},
            "base_failed": failed, "kept": ~failed & (good >= threshold), "good_probability": good})

    return map_blocks(docs.select(F.col("doc_id").cast("long"), "text"), rate,
                      f"doc_id long, {FIGURES}, base_failed boolean, kept boolean, good_probability double")


def keep_good(docs: DataFrame, model: RuleModel | None = None, threshold: float = 0.5) -> DataFrame:
    """The documents that ``rate_documents`` keeps, with all their columns."""
    model = model or learn_rules(docs)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        figures = text_figures(batch.column("text"))
        return batch.filter(pa.array(~fails_base(figures) & (model.good_probability(votes(figures)) >= threshold)))

    return map_blocks(docs, keep, docs.schema)
