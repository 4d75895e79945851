"""Find and take out personal data, with the terms that would still give it away.

Patterns find protected entities: e-mail and IP addresses, payment cards and phone numbers.
A term can disclose them even when they are gone, if it hardly occurs without one beside it.
How much it tells is its pointwise mutual information with them over all documents, as a share
of the information that a protected entity itself carries. Terms above ``DISCLOSURE`` are taken
out too, wherever they stand.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.words import map_blocks, split_words
from rollwise.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
#: What a span of each kind is generalised to.
INSTEAD = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[REMOVED]"}
#: Words on either side that count as beside an entity.
BESIDE = 3
DISCLOSURE = 0.85
#: A term is tested if it stands beside entities in this many documents, however large the table.
LEAST_DOCUMENTS = 5
#: Up to this many disclosing terms are sent to all tasks; more are joined to the texts that have them.
SENT_TERMS = 100_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only: where that fails, later ones do too.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_FOLD = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

Span = tuple[int, str, int]


def _emails(text: str) -> list[Span]:
    """Each @ with the local part before it and the domain after it, in time linear in the text."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            spans.append((start, "email", found.end()))
        free = found.end() if found else at + 1
        at = text.find("@", free)
    return spans


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])) % 10 == 0


def find_entities(text: str) -> list[Span]:
    """Start, kind and end (code points, exclusive) of protected entities, by start, then kind."""
    spans = _emails(text)
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.groups()):
            spans.append((found.start(), "ip", found.end()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 14:
            digits = _NOT_DIGIT.sub("", found[0])
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append((found.start(), "card", found.end()))
    for found in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
            spans.append((found.start(), "phone", found.end()))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[1])))


def _terms_beside(text: str, spans: list[Span]) -> set[str]:
    """The folded words within ``BESIDE`` words of an entity, without the words it stands in."""
    words = [(found.start(), found.end()) for found in _WORD.finditer(text)]
    starts, ends = np.array([start for start, _ in words]), np.array([end for _, end in words])
    near = np.zeros(len(words), bool)
    own = near.copy()
    for start, _, end in spans:
        first, last = int(np.searchsorted(ends, start, "right")), int(np.searchsorted(starts, end, "left"))
        near[max(0, first - BESIDE):last + BESIDE] = True
        own[first:last] = True
    return {text[start:end].translate(_FOLD) for (start, end), beside in zip(words, near & ~own, strict=True) if beside}


def _hash_terms(terms: list[str]) -> np.ndarray:
    return split_words(pa.array(terms, pa.string())).hashes(fold=True)


def _count_terms_beside(batch: pa.RecordBatch) -> pa.RecordBatch:
    found: Counter[str | None] = Counter()
    for text in batch.column("text").to_pylist():
        found[""] += 1  # no word is empty: this counts all documents, and None those with an entity
        if spans := find_entities(text or ""):
            found[None] += 1
            found.update(_terms_beside(text, spans))
    terms = [term for term in found if term]
    others = [term for term in found if not term]
    return pa.RecordBatch.from_pydict({
        "term": pa.array(terms + others, pa.string()),
        "hash": np.append(_hash_terms(terms), np.zeros(len(others), np.uint64)).view(np.int64),
        "docs": [found[term] for term in terms + others]})


def _words_by_row(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each different folded word of every text."""
    block = split_words(column)
    rows, hashes = block.word_rows, block.hashes(fold=True)
    order = np.lexsort((rows, hashes))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    _, hashes = _words_by_row(batch.column("text"))
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    return pa.RecordBatch.from_pydict({"hash": hashes[first].view(np.int64), "everywhere": np.diff(np.append(first, len(hashes)))})


def disclosing_table(docs: DataFrame) -> DataFrame:
    """Terms that disclose protected entities, measured over all documents, with their ``hash``."""
    checkpoint_dir(docs.sparkSession)
    counted = (map_blocks(docs.select("text"), _count_terms_beside, "term string, hash long, docs long")
               .groupBy("term", "hash").agg(F.sum("docs").alias("docs"))
               .where((F.coalesce("term", F.lit("")) == "") | (F.col("docs") >= LEAST_DOCUMENTS)).checkpoint())
    totals = counted.agg(F.sum(F.when(F.col("term") == "", F.col("docs"))).alias("every"),
                         F.sum(F.when(F.col("term").isNull(), F.col("docs"))).alias("holding")).first()
    tested = counted.where("term != ''")
    if not totals.holding or totals.holding == totals.every:
        return tested.select("term", "hash").limit(0)
    everywhere = (map_blocks(docs.select("text"), _count_words, "hash long, everywhere long")
                  .groupBy("hash").agg(F.sum("everywhere").alias("everywhere")))
    information = -float(np.log2(totals.holding / totals.every))
    told = 1 + F.log2(F.col("docs") / F.greatest("everywhere", "docs")) / information
    return tested.join(everywhere, "hash").where(told >= DISCLOSURE).select("term", "hash").checkpoint()


def disclosing_terms(docs: DataFrame) -> list[str]:
    """The terms of ``disclosing_table`` in order, for tables that have few."""
    return sorted(row.term for row in disclosing_table(docs).collect())


def _terms_column(docs: DataFrame) -> str:
    """A name that the documents don't have yet."""
    name = "_terms"
    while name in docs.columns:
        name = f"_{name}"
    return name


def _join_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The documents with the disclosing terms of each text, or null, in a last column.

    Texts are told apart by hash. Should two share one, each gets the terms of both, which does
    no harm: only those that it has are found in it.
    """

    def words(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, hashes = _words_by_row(batch.column("text"))
        return pa.RecordBatch.from_pydict({"_text": batch.column("_text").take(pa.array(rows)), "hash": hashes.view(np.int64)})

    of_text = (map_blocks(docs.select("text", F.xxhash64("text").alias("_text")), words, "_text long, hash long")
               .join(terms, "hash").groupBy("_text").agg(F.collect_set("term").alias("_terms")))
    return docs.join(of_text, F.xxhash64(docs["text"]) == of_text["_text"], "left").select(docs["*"], of_text["_terms"].alias(_terms_column(docs)))


def _prepare(docs: DataFrame, terms: list[str] | None) -> tuple[DataFrame, Finder]:
    """A finder for these terms, or for the disclosing ones; many of them come with the documents."""
    if terms is None:
        table = disclosing_table(docs)
        terms = [row.term for row in table.select("term").limit(SENT_TERMS + 1).collect()]
        if len(terms) > SENT_TERMS:
            return _join_terms(docs, table), Finder([])
    return docs.select("*", F.lit(None).cast("array<string>").alias(_terms_column(docs))), Finder(terms)


class Finder:
    """Finds entities and disclosing terms in many texts at once."""

    def __init__(self, terms: list[str]):
        self.terms = frozenset(terms)
        self.hashes = _hash_terms(terms)

    def find(self, batch: pa.RecordBatch) -> list[tuple[str, list[Span]]]:
        """Each text with its spans, also of the row's own terms in the last column; a null text is an empty one."""
        column, own = batch.column("text"), batch.columns[-1].to_pylist()
        texts = [text or "" for text in column.to_pylist()]
        holding: set[int] = set()
        if self.terms:
            block = split_words(column)
            holding = set(block.word_rows[np.isin(block.hashes(fold=True), self.hashes)].tolist())
        found = []
        for row, text in enumerate(texts):
            spans = find_entities(text)
            if row in holding or own[row]:
                terms = self.terms.union(own[row] or ())
                taken = [(start, end) for start, _, end in spans]
                spans = sorted(spans + [
                    (word.start(), "term", word.end()) for word in _WORD.finditer(text)
                    if word[0].translate(_FOLD) in terms
                    and not any(start < word.end() and word.start() < end for start, end in taken)], key=lambda s: s[0])
            found.append((text, spans))
        return found


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span generalised to its kind; of overlapping ones, to the first's."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], INSTEAD[kind]]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """Counts and places of personal data in every whole text, beside ``doc_id``.

    ``base_sha256`` is the digest of the protected entities' places, ``spans`` has these and
    the disclosing terms as ``kind:start:end``. A null text has none. Repeated rows are
    searched alike.
    """
    docs, finder = _prepare(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), terms)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [spans for _, spans in finder.find(batch)]
        base = [[span for span in each if span[1] != "term"] for each in spans]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            **{f"n_{kind}": pa.array([sum(span[1] == kind for span in each) for each in base], pa.int64()) for kind in KINDS},
            "base_sha256": [hashlib.sha256(_written(each).encode()).hexdigest() for each in base],
            "spans": [_written(each) for each in spans]})

    return map_blocks(docs, find,
                      "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact_documents(docs: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """The documents with personal data generalised in ``text``; other columns and nulls stay."""
    schema, place = docs.schema, docs.columns.index("text")
    docs, finder = _prepare(docs, terms)

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(place)
        texts = [redact(text, spans) if spans else text for text, spans in finder.find(batch)]
        batch = pa.RecordBatch.from_arrays(batch.columns[:-1], schema=pa.schema(list(batch.schema)[:-1]))
        return batch.set_column(place, batch.schema.field(place),
                                pa.array(texts, column.type, mask=column.is_null().to_numpy(zero_copy_only=False)))

    return map_blocks(docs, clean, schema)
