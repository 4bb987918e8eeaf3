"""Fill-in-the-middle texts, put together from sorted pieces.

A text is cut at two line ends into prefix, middle and suffix, and the middle moves to the end, so
that a model learns to fill a gap from both sides. A marker opens each part. The order of prefix
and suffix, and the places of the cuts, are drawn from a hash of the document's id. A text stays
plain if it is empty, holds a marker itself, or isn't drawn for the change.

1. *Pieces.* Each part is cut into pieces of whole lines of up to ``PIECE_BYTES`` (longer lines are
   cut too), numbered by their place in the output. No row after this holds a whole text.
2. *Output.* One shuffle brings a document's pieces together; sorted by place they stream
   past, and the digest of the output grows piece by piece.
3. *Restoration.* The markers in the output tell where its pieces belong in the original. Sorted
   by that, in the partitions where they are, they stream past a second digest.

Rows that share a ``doc_id`` are separate documents. Null texts count as empty, and a null ``doc_id`` as an
empty one in the hash.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.words import bounded_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORIGINAL_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"
PIECE_BYTES = 8192

# A document's rows share doc_id, part (the task that cut it) and digest (of its text).
DOCUMENT = "doc_id BIGINT, part INT, digest BINARY"
FACTS = "n BIGINT, form STRING, prefix_chars BIGINT, middle_chars BIGINT"
PIECES = f"{DOCUMENT}, place INT, piece BINARY, {FACTS}"
OUTPUT = f"{DOCUMENT}, section INT, place INT, piece BINARY, {FACTS}, copies INT, output_sha256 STRING"
DIGESTS = f"doc_id BIGINT, {FACTS}, output_sha256 STRING, restored_sha256 STRING"
KEY = ["doc_id", "part", "digest"]
END = 3  # the section of the row that closes a document


@dataclass(frozen=True)
class Draw:
    """How often texts change their order, and how often the suffix comes first."""

    seed: int = 7
    changed_percent: int = 100
    suffix_first_percent: int = 50

    def numbers(self, doc_id: int | None) -> tuple[int, int, int, int]:
        text = f"{self.seed}:{'' if doc_id is None else doc_id}"
        return struct.unpack(">4I", hashlib.sha256(text.encode()).digest()[:16])


def line_ends(text: bytes) -> np.ndarray:
    """The place after each line of ``text``, from 0 (before the first line) on."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    return np.concatenate([[0], ends, [len(text)] if len(text) and not text.endswith(b"\n") else []]).astype(np.int64)


def pieces_of(text: bytes, start: int, stop: int, ends: np.ndarray, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """``text[start:stop]`` in pieces of whole lines with up to ``size`` bytes; only longer lines are cut."""
    while stop - start > size:
        fitting = int(ends[np.searchsorted(ends, start + size, side="right") - 1])
        cut = fitting if fitting > start else start + size
        yield text[start:cut]
        start = cut
    yield text[start:stop]


def cut_text(text: bytes, doc_id: int | None, draw: Draw) -> tuple[dict, list[bytes]]:
    """The facts about a text's change, and the pieces of its output in order."""
    ends = line_ends(text)
    n = len(ends) - 1
    one, two, change, order = draw.numbers(doc_id)
    if not text or any(marker in text for marker in ORIGINAL_ORDER) or change % 100 >= draw.changed_percent:
        facts = {"n": n, "form": PLAIN, "prefix_chars": None, "middle_chars": None}
        return facts, list(pieces_of(text, 0, len(text), ends))
    first, second = (int(ends[i]) for i in sorted((one % (n + 1), two % (n + 1))))
    form = "spm" if order % 100 < draw.suffix_first_percent else "psm"
    places = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, len(text))}
    pieces = []
    for marker in FORMS[form]:
        opening, *rest = pieces_of(text, *places[marker], ends)
        pieces += [marker + opening, *rest]
    chars = [len(text[slice(*places[part])].decode()) for part in (PREFIX, MIDDLE)]
    return {"n": n, "form": form, "prefix_chars": chars[0], "middle_chars": chars[1]}, pieces


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_TYPES = {"BIGINT": pa.int64(), "INT": pa.int32(), "BINARY": pa.binary(), "STRING": pa.string()}


def _arrow(ddl: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _rows(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[dict]:
    for batch in batches:
        for part in bounded_slices(batch, column):
            yield from part.to_pylist()


def output_pieces(docs: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """The changed texts as pieces: ``doc_id``, ``place``, ``piece`` and, with place 0, what was done to the text.

    A document's pieces lie one after the other in one partition, ready to be written or read as a stream.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def rows() -> Iterator[dict]:
            for row in _rows(batches, "text"):
                text = (row["text"] or "").encode()
                facts, pieces = cut_text(text, row["doc_id"], draw)
                document = {"doc_id": row["doc_id"], "part": part, "digest": hashlib.blake2b(text, digest_size=16).digest()}
                for place, piece in enumerate(pieces):
                    yield document | {"place": place, "piece": piece} | (facts if place == 0 else {})

        return _batches(rows(), _arrow(PIECES))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(cut, PIECES).repartition(*KEY).sortWithinPartitions(*KEY, "place")


def _read_output(rows: Iterator[dict]) -> Iterator[dict]:
    """Digest the output of each document and pass its pieces on with their place in the original text.

    Equal rows of ``docs`` give every piece as often; only the first is used, and ``copies`` counts them.
    """
    document = sha = facts = None
    section = last = copies = 0

    def close() -> dict:
        return document | facts | {"section": END, "place": 0, "copies": copies, "output_sha256": sha.hexdigest()}

    for row in rows:
        own = {name: row[name] for name in KEY}
        if own != document:
            if document:
                yield close()
            document, sha, section, last, copies = own, hashlib.sha256(), 0, -1, 0
            facts = {name: row[name] for name in ("n", "form", "prefix_chars", "middle_chars")}
        copies += row["place"] == 0
        if row["place"] == last:
            continue
        last, piece = row["place"], row["piece"]
        sha.update(piece)
        if facts["form"] != PLAIN and piece[:3] in ORIGINAL_ORDER:
            section, piece = ORIGINAL_ORDER[piece[:3]], piece[3:]
        yield document | {"section": section, "place": last, "piece": piece}
    if document:
        yield close()


def _read_original(rows: Iterator[dict]) -> Iterator[dict]:
    """Digest the original text of each document; the row that closes it has everything else."""
    sha = hashlib.sha256()
    for row in rows:
        if row["section"] != END:
            sha.update(row["piece"])
            continue
        result = {name: row[name] for name in ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256")}
        for _ in range(row["copies"]):
            yield result | {"restored_sha256": sha.hexdigest()}
        sha = hashlib.sha256()


def infill_digests(pieces: DataFrame) -> DataFrame:
    """Per document what was done to it, and SHA-256 digests of its output and of the text restored from that."""
    read = lambda batches: _batches(_read_output(_rows(batches, "piece")), _arrow(OUTPUT))
    restore = lambda batches: _batches(_read_original(_rows(batches, "piece")), _arrow(DIGESTS))
    placed = pieces.mapInArrow(read, OUTPUT).sortWithinPartitions(*KEY, "section", "place")
    return placed.mapInArrow(restore, DIGESTS)
