"""Secrets left in texts, found by what they add to their surroundings.

Three formats are always reported: values assigned to a name such as ``password`` or ``api_key``
(``assign``), access key ids (``access``) and long hexadecimal numbers (``hex``). Any other
string that follows a sensitive word on its line is a candidate too, and counts as a
secret (``novel``) if it can't be compressed: names, paths and words can, random keys can't.

Novelty is the number of bytes that a string adds to its compressed surroundings. The zstandard
compressor knows the text around the string and starts from a dictionary of the corpus's
most frequent identifiers, counted over all documents. Identifiers have letters and underscores
only, so no key can get into the dictionary, however often it is repeated.

Places count code points from 0, ends are exclusive. Null and empty texts hold no secrets. Every
row is answered by itself, so repeated rows and rows without a ``doc_id`` are no special case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.words import bounded_slices, split_words

# Each format, the group that holds the value, and the fewest characters of that group.
FORMATS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
NOVEL = "novel"
KINDS = [*FORMATS, NOVEL]
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
SENSITIVE = r"(?i:pass|pwd|secret|token|key|auth|credential|bearer|private|signature|session|cookie)"
CONTEXT_CHARS = 48

SURROUNDING_CHARS = 500
# Bytes added per character. Random letters and digits add about 1, names and words about 0.5.
NOVEL_FROM = 0.7
DICTIONARY_WORDS = 4000
SAMPLE_STEP = 40
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "_")

FOUND = "doc_id BIGINT, secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, new_bytes: INT>>"


def frequent_identifiers(docs: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The ``most`` frequent identifiers of four letters or more in all texts, the most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch, "text"):
                distinct, index, _ = split_words(rows.column("text"))
                table = pa.table([pc.ascii_trim(distinct, MARKS), np.bincount(index, minlength=len(distinct))], ["word", "n"])
                table = table.filter(pc.match_substring_regex(table["word"], "^[A-Za-z_]{4,40}$"))
                yield from table.group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()

    counts = docs.select("text").mapInArrow(count, "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


class Novelty:
    """Measures how many bytes a string adds to text that is compressed with known identifiers."""

    def __init__(self, identifiers: list[str]):
        # The compressor reaches the end of its dictionary most cheaply.
        words = [w.lower() for w in reversed(identifiers)]
        self.sample = " ".join(words[::SAMPLE_STEP])
        del words[::SAMPLE_STEP]
        known = zstandard.ZstdCompressionDict(" ".join(words).encode(), zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=3)
        self.compressor = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)

    def new_bytes(self, text: str, start: int, end: int) -> int:
        """Bytes that ``text[start:end]`` adds to what is around it; copies of it nearby don't count.

        Letter case is ignored, as names occur in several. Some identifiers that the dictionary
        lacks stand in front, so that a string with nothing around it is coded like a name as well.
        """
        own = text[start:end].lower()
        around = text[max(0, start - SURROUNDING_CHARS) : start] + text[end : end + SURROUNDING_CHARS]
        around = self.sample + around.lower().replace(own, "")
        return self._size(around + own) - self._size(around)

    def _size(self, text: str) -> int:
        return len(self.compressor.compress(text.encode()))


@dataclass(frozen=True)
class Secret:
    start: int
    end: int
    kind: str


def known_formats(text: str, kind: str) -> list[Secret]:
    """Leftmost matches of one format that don't overlap, without those whose value is too short."""
    pattern, group, least = FORMATS[kind]
    found = re.finditer(pattern, text, re.ASCII)
    return [Secret(*m.span(), kind) for m in found if len(m[group]) >= least]


def sensitive_strings(text: str) -> list[Secret]:
    """Long strings that follow a sensitive word on their line."""
    found = (Secret(*m.span(), NOVEL) for m in re.finditer(CANDIDATE, text))
    before = lambda s: text[max(0, s.start - CONTEXT_CHARS) : s.start].rpartition("\n")[2]
    return [s for s in found if re.search(SENSITIVE, before(s))]


def _apart(secret: Secret, others: list[Secret]) -> bool:
    return all(secret.end <= o.start or o.end <= secret.start for o in others)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document: kind, place and novelty, in the order of places and ``KINDS``."""
    identifiers = docs.sparkSession.sparkContext.broadcast(frequent_identifiers(docs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(identifiers.value)
        for batch in batches:
            for rows in bounded_slices(batch, "text"):
                texts = rows.column("text")
                found: list[list[dict]] = [[] for _ in range(rows.num_rows)]
                possible = {kind: _rows_with(texts, pattern) for kind, (pattern, _, _) in FORMATS.items()}
                possible[NOVEL] = _rows_with(texts, CANDIDATE)
                for row in sorted(set().union(*possible.values())):
                    text = texts[row].as_py()
                    known = [s for kind in FORMATS if row in possible[kind] for s in known_formats(text, kind)]
                    others = [s for s in sensitive_strings(text) if _apart(s, known)] if row in possible[NOVEL] else []
                    for s in sorted([*known, *others], key=lambda s: (s.start, KINDS.index(s.kind))):
                        new = novelty.new_bytes(text, s.start, s.end)
                        if s.kind != NOVEL or new >= NOVEL_FROM * (s.end - s.start):
                            found[row].append({"kind": s.kind, "start": s.start, "end": s.end, "new_bytes": new})
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, SECRETS)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, FOUND)


SECRETS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "new_bytes": pa.int32()}))


def _rows_with(texts: pa.Array, pattern: str) -> set[int]:
    """The rows in which ``pattern`` occurs."""
    return set(np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, pattern), False).to_numpy(zero_copy_only=False)))
