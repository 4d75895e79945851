"""Language of a text by cross-parsing entropy.

For each language, a suffix automaton holds sample text. A text is then cut into the longest
phrases that occur in that sample: the better the language fits, the fewer phrases it takes.
The phrases, times the bits that name a place in the sample, estimate how many bits the text
takes given the language. The language that needs the fewest bits wins.

The automaton is a table of next states, so numpy follows many texts in all languages at
once. Texts are parsed whole, as lower-case letters with one space for all between words, in
pieces of ``PIECE`` bytes that each begin a new phrase.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.llm.samples import sample_per_label
from rollwise.llm.words import map_blocks, text_bytes

PIECE = 512
#: Labelled texts that the model of each language is made from, at most. They are used whole, and those
#: of up to ``USUAL_CHARACTERS`` are taken first.
SAMPLE_TEXTS = 24
USUAL_CHARACTERS = 2000
UNKNOWN = "und"


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Next states by byte; from state 0, exactly the substrings of ``data`` can be followed."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in data:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and byte not in steps[state]:
            steps[state][byte] = new
            state = link[state]
        if state >= 0:
            target = steps[state][byte]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and steps[state].get(byte) == target:
                    steps[state][byte] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return steps


@dataclass(frozen=True)
class LanguageModel:
    """Automata of all languages in one table.

    ``table`` has, for each state and byte class, the next state times the number of classes,
    doubled, plus 1 where a new phrase begins. ``classes`` maps bytes to classes; class 0 is
    padding and leaves the state alone, class 1 stands for bytes that no sample has.
    """

    languages: tuple[str, ...]
    classes: bytes
    width: int
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray

    def phrases(self, column: pa.Array) -> np.ndarray:
        """Phrases that each text takes in each language (rows by languages)."""
        data, offsets = text_bytes(column)
        counts = np.zeros((len(column), len(self.languages)), np.int64)
        if not len(data) or not self.languages:
            return counts
        coded = np.frombuffer(data.tobytes().translate(self.classes) + bytes(PIECE), np.uint8)
        sizes = np.diff(offsets)
        pieces = -(-sizes // PIECE)
        rows = np.repeat(np.arange(len(sizes)), pieces)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = offsets[rows] + place * PIECE
        lengths = np.minimum(offsets[rows + 1] - starts, PIECE)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        states = np.repeat(self.roots[:, None], len(rows), axis=1)
        found = np.zeros(states.shape, np.int32)
        active = np.searchsorted(-lengths, -np.arange(PIECE), side="left")
        for step, live in enumerate(active):
            if not live:
                break
            reached = self.table.take(states[:, :live] + coded[starts[:live] + step])
            found[:, :live] += reached & 1
            states[:, :live] = reached >> 1
        for language in range(len(self.languages)):
            counts[:, language] = np.bincount(rows[order], found[language], minlength=len(sizes))
        return counts

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text (an index; ties to the first) and how clear it is.

        The score is the share of bits that the best language saves against the next one.
        """
        bits = self.phrases(column) * self.bits
        best = bits.argmin(axis=1)
        if bits.shape[1] == 1:
            return best, np.ones(len(bits))
        least = np.partition(bits, 1, axis=1)
        return best, 1 - least[:, 0] / np.maximum(least[:, 1], 1e-9)


def build_model(samples: dict[str, list[str]]) -> LanguageModel:
    """A model from sample texts of each language."""
    languages = tuple(sorted(samples))
    texts = {name: " ".join(samples[name]).encode() for name in languages}
    known = sorted(set(b"".join(texts.values())))
    classes, width = bytearray([1] * 256), len(known) + 2
    for number, byte in enumerate(known):
        classes[byte] = number + 2
    tables, roots, base = [], [], 0
    for name in languages:
        steps = suffix_automaton(texts[name])
        root = base * width
        first = np.full(width, root * 2 + 1)
        for byte, state in steps[0].items():
            first[classes[byte]] = (base + state) * width * 2 + 1
        table = np.tile(first, (len(steps), 1))
        for state, following in enumerate(steps):
            for byte, target in following.items():
                table[state, classes[byte]] = (base + target) * width * 2 + (state == 0)
        table[:, 0] = (base + np.arange(len(steps))) * width * 2
        tables.append(table)
        roots.append(root)
        base += len(steps)
    table = np.concatenate(tables) if tables else np.zeros((1, width), np.int64)
    return LanguageModel(languages, bytes(classes), width, table.ravel().astype(np.int32), np.array(roots, np.int32),
                         np.array([np.log2(max(len(texts[name]), 2)) for name in languages]))


def letters_of(column: str) -> Column:
    """The words of a text in lower case, without digits and signs; empty if it has no letter.

    Marks belong to the letters before them, so a text that has marks only, as some emoji do, is empty too.
    """
    words = F.lower(F.trim(F.regexp_replace(column, r"[^\p{L}\p{M}]+", " ")))
    return F.when(F.col(column).rlike(r"\p{L}"), words).otherwise("")


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Fit a model to columns ``doc_id``, ``text`` and ``lang``, from a bounded sample of each language."""
    labelled = labelled.where(F.col("text").rlike(r"\p{L}"))
    rows = (sample_per_label(labelled, labelled.select("doc_id", "lang"), "lang", SAMPLE_TEXTS, USUAL_CHARACTERS)
            .select("label", "slot", letters_of("text").alias("text")).orderBy("label", "slot", "text").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.label, []).append(row.text)
    return build_model(samples)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language and score of each row's whole text, beside its ``doc_id``.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the
    model knows no language. Repeated rows get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = shared.value.languages
        if languages:
            best, score = shared.value.predict(batch.column("text"))
        else:
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
        lettered = (np.diff(text_bytes(batch.column("text"))[1]) > 0) & bool(languages)
        names = np.array([*languages, UNKNOWN], object)[np.where(lettered, best, len(languages))]
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                           "score": np.where(lettered, score, 0.0)})

    return map_blocks(docs.select(F.col("doc_id").cast("long"), letters_of("text").alias("text")), predict,
                      "doc_id long, lang_pred string, score double")
