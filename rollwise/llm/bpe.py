"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

The distinct pieces (words with their leading space) of many texts are encoded together, as one row of
symbols. An index maps each pair of neighbours that can be merged to all its places in the row. Pairs
are taken from it in ascending order of rank and merged wherever they still stand; each merge
enters the pairs that it makes with its neighbours. Places whose pair is gone are passed over when their turn
comes. Encoded pieces are kept for later texts of the same task, up to ``KEPT_PIECES`` of them.

The vocabulary file is in the format of the ``tokenizers`` library, with a byte-level split.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from rollwise.llm.words import map_blocks

_LETTER, _DIGIT, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
#: The byte-level split for texts of Latin-1 characters only; others take the library's own.
LATIN_PIECES = re.compile(f" ?[{_LETTER}]+|'(?:[stmd]|re|ve|ll)| ?[{_DIGIT}]+| ?[^{_SPACE}{_LETTER}{_DIGIT}]+"
                          f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
KEPT_PIECES = 200_000
#: Takes the place of a byte between two pieces.
EDGE = 256
#: Takes the place of a symbol that was merged into the one before.
GONE = -1


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + place): byte for place, byte in enumerate(rest)}


class BytePairCoder:
    """Encodes and decodes texts; made from the text of a vocabulary file."""

    def __init__(self, vocabulary: str):
        told = json.loads(vocabulary)
        ids, of_character = told["model"]["vocab"], byte_characters()
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in told["model"]["merges"]]
        #: By rank: both symbols of a pair, and the one that takes their place.
        self.merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self.rank_of = {(left, right): rank for rank, (left, right, _) in enumerate(self.merges)}
        symbols = [0] * EDGE + [GONE - 1]
        for character, byte in of_character.items():
            symbols[byte] = ids[character]
        self.of_byte = np.array(symbols)
        #: Rank of each pair of bytes; pairs that can't be merged have that of no pair.
        self.byte_ranks = np.array([[self.rank_of.get((left, right), len(pairs)) for right in symbols] for left in symbols])
        self.special = {token["content"]: token["id"] for token in told["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        #: By token id: its bytes, and the id as text.
        self.bytes_of = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for name, number in ids.items():
            self.bytes_of[number] = bytes(of_character.get(c, 0) for c in name)
        for name, number in self.special.items():
            self.bytes_of[number] = name.encode()
        self.written = [str(number) for number in range(len(self.bytes_of))]
        self._split = ByteLevel(add_prefix_space=False, use_regex=True)
        self._known: dict[str, tuple[int, ...]] = {}

    def pieces(self, text: str) -> list[str]:
        """Cut a text into the pieces that are encoded each on its own."""
        found: list[str] = []
        for number, part in enumerate(self.marks.split(text) if self.marks else [text]):
            if number % 2:
                found.append(part)
            else:
                try:
                    part.encode("latin-1")
                    found += LATIN_PIECES.findall(part)
                except UnicodeEncodeError:
                    found += [part[begin:end] for _, (begin, end) in self._split.pre_tokenize_str(part)]
        return found

    def encode(self, texts: Iterable[str]) -> list[list[int]]:
        """Token ids of each text."""
        cut = [self.pieces(text) for text in texts]
        known = self._known
        used = set().union(*cut)
        new = used.difference(known)
        if len(known) + len(new) > KEPT_PIECES:
            known.clear()
            new = used
        known.update(self._merge(list(new)))
        return [list(chain.from_iterable(map(known.__getitem__, pieces))) for pieces in cut]

    def _index(self, row: np.ndarray) -> dict[int, list[int]]:
        """All places of each pair of bytes that can be merged, by the pair's rank."""
        ranks = self.byte_ranks[row[:-1], row[1:]]
        places = np.flatnonzero(ranks < len(self.merges))
        places = places[np.argsort(ranks[places], kind="stable")]
        found, first = np.unique(ranks[places], return_index=True)
        return {rank: part.tolist() for rank, part in zip(found.tolist(), np.split(places, first[1:]), strict=False)}

    def _merge(self, pieces: list[str]) -> dict[str, tuple[int, ...]]:
        """Encode distinct pieces at once by the index of pairs."""
        done = {piece: (self.special[piece],) for piece in pieces if piece in self.special}
        pieces = [piece for piece in pieces if piece not in done]
        coded = [piece.encode() for piece in pieces]
        edges = np.cumsum([0, *(len(piece) + 1 for piece in coded)])
        row = np.frombuffer(b"\0".join([b"", *coded, b""]), np.uint8).astype(np.int64)
        row[edges] = EDGE
        places, symbols, rank_of = self._index(row), self.of_byte[row].tolist(), self.rank_of
        sizes = [1] * len(symbols)  # bytes of each symbol, at its first and its last one
        active = list(places)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, merged = self.merges[rank]
            waiting, put_off = 0, []
            for place in sorted(places.pop(rank)):
                if place < waiting:
                    put_off.append(place)
                    continue
                middle = place + sizes[place]
                if symbols[place] != left or symbols[middle] != right:
                    continue
                end, before = middle + sizes[middle], place - sizes[place - 1]
                symbols[place], symbols[middle] = merged, GONE
                sizes[place] = sizes[end - 1] = end - place
                for start, pair in ((before, (symbols[before], merged)), (place, (merged, symbols[end]))):
                    new = rank_of.get(pair)
                    if new is None:
                        continue
                    if new in places:
                        places[new].append(start)
                    else:
                        places[new] = [start]
                        heappush(active, new)
                    if new < rank:  # comes before the rest of this piece
                        waiting = symbols.index(symbols[0], end)
            if put_off:
                places[rank] = put_off
                heappush(active, rank)
        for piece, begin, end in zip(pieces, edges.tolist(), edges[1:].tolist(), strict=False):
            done[piece] = tuple([symbol for symbol in symbols[begin + 1:end] if symbol != GONE])
        return done

    def forget(self) -> None:
        """Free the encoded pieces, as a worker that goes on to other work would keep them."""
        self._known.clear()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that form no character become the replacement character."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_coders: dict[str, BytePairCoder] = {}


def coder_for(vocabulary: str) -> BytePairCoder:
    """The coder of a vocabulary, made once in each Python process."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _coders:
        _coders[key] = BytePairCoder(vocabulary)
    return _coders[key]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_documents(docs: DataFrame, vocabulary_path: str, digests: bool = False) -> DataFrame:
    """Token ids (``ids``) and decoded text of every whole text, beside ``doc_id``.

    The driver reads the vocabulary, a file of a few megabytes, and hands it to all tasks.
    A null text is encoded as an empty one, which has no tokens. With ``digests``, the ids
    and the decoded text are replaced by their number and SHA-256, for comparing large tables.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_text(encoding="utf-8"))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = coder_for(shared.value)
        encoded = coder.encode(text or "" for text in batch.column("text").to_pylist())
        decoded = [coder.decode(ids) for ids in encoded]
        found = {"doc_id": batch.column("doc_id")}
        if digests:
            found |= {"n_tokens": np.array([len(ids) for ids in encoded], np.int64),
                      "ids_sha256": [_sha256(",".join(map(coder.written.__getitem__, ids))) for ids in encoded],
                      "decoded_sha256": [_sha256(text) for text in decoded]}
        else:
            found |= {"ids": pa.array(encoded, pa.list_(pa.int32())), "decoded": decoded}
        return pa.RecordBatch.from_pydict(found)

    schema = ("doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests
              else "doc_id long, ids array<int>, decoded string")
    return map_blocks(docs.select(F.col("doc_id").cast("long"), "text"), encode, schema, after=lambda: coder_for(shared.value).forget())
