"""Fill-in-the-middle texts against a version that holds whole texts. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from rsvpflow.llm import infill

COLUMNS = "doc_id BIGINT, text STRING, piece STRING, place INT, digest STRING, form INT"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, _, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(lines), "plain", None, None, digest(text), digest(text)
    a, b = sorted(x % (len(lines) + 1) for x in (one, two))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    form = "spm" if order % 100 < 50 else "psm"
    output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), form, len(prefix), len(middle), digest(output), digest(text)


def rows() -> list[tuple[int | None, str | None]]:
    draw = random.Random(2)
    texts = [None, "", "\n", "one line", "é\nü", "a<P>b\nc", "a<P", ">\n\n\n<", "x" * 30_000, "é" * 9000 + "\n" + "ab\n" * 20_000]
    texts += ["".join(draw.choices(["word ", "\n", "ça va", "<", "\r\n", "long " * 2000], k=draw.randrange(1, 30))) for _ in range(150)]
    made = list(enumerate(texts))
    # Repeated rows, one id for several texts, and no id.
    return made + made[:20] + made[4:5] * 3 + [(3, "other\ntext"), (None, "a\nb\n"), (None, None)]


def test_output_and_restored_text(spark):
    docs = spark.createDataFrame([(*r, "x", 1, "y", 2) for r in rows()], COLUMNS).repartition(3)
    got = [tuple(r) for r in infill.infill_digests(infill.output_pieces(docs)).collect()]
    assert sorted(got, key=str) == sorted((expected(*r) for r in rows()), key=str)
    assert infill.infill_digests(infill.output_pieces(docs.limit(0))).count() == 0


def test_pieces_are_short_and_whole_lines(spark):
    text = "".join(f"line {i}\n" for i in range(5000))
    pieces = infill.output_pieces(spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING")).collect()
    assert [p.place for p in pieces] == list(range(len(pieces)))
    assert all(len(p.piece) <= infill.PIECE_BYTES + 3 and (p.piece.endswith(b"\n") or len(p.piece) == 3) for p in pieces)


def test_texts_that_are_not_drawn_stay_plain(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb").alias("text"))
    forms = infill.infill_digests(infill.output_pieces(docs, infill.Draw(changed_percent=50, suffix_first_percent=0)))
    counts = {r.form: r["count"] for r in forms.groupBy("form").count().collect()}
    assert set(counts) == {"plain", "psm"} and 150 < counts["plain"] < 250
