"""Secret scan. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
import string

from rsvpflow.llm import queries, secrets

COLUMNS = "doc_id BIGINT, text STRING, secrets STRING, kind STRING, start INT"
FILLER = """def connect(settings):
    client = Client(host=settings["host"], port=8080, timeout=30)
    return client.session(name="default")
"""


def drawn(letters: str, n: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(letters, k=n))


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], COLUMNS)
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}


def test_known_formats_equal_plain_patterns(spark):
    draw = random.Random(3)
    parts = ['password = "', "Token:", "api_key=", "APIKEY='", "passwd : ", "ſecret=", "secret==", "AKIA", "\n", " ", "é", '"', "a" * 5, "b" * 6,
             drawn(string.hexdigits[:16], 23, 1), drawn(string.hexdigits[:16], 24, 2), drawn(string.ascii_uppercase, 16, 3), "x.y-z/9"]
    texts = [None, "", *("".join(draw.choices(parts, k=12)) for _ in range(400))]
    want = {}
    name = "".join  # either case, ASCII letters only
    either = lambda word: name(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join(map(either, ["password", "passwd", "secret", "token", "api_key", "apikey"]))
    patterns = [("assign", rf"""(?:{names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    for i, text in enumerate(texts):
        own = [(m.start(), n, kind, m.end()) for n, (kind, p, g, least) in enumerate(patterns) for m in re.finditer(p, text or "") if len(m[g]) >= least]
        want[i] = [(kind, start, end) for start, _, kind, end in sorted(own)]
    got = found(spark, texts)
    assert {i: [s for s in own if s[0] != secrets.NOVEL] for i, own in got.items()} == want
    assert sum(map(len, want.values())) > 300


def test_random_strings_after_sensitive_words_are_found(spark):
    keys = [drawn(string.ascii_letters + string.digits, 32, i) for i in range(40)]
    leaks = [f"{FILLER}auth(bearer, '{key}')\n{FILLER}" for key in keys]
    names = ["DEFAULT_SESSION_TIMEOUT", "settings/client/session", "connectClientSession", "-" * 40, "settings_client_timeout"]
    clean = [f"{FILLER}auth(bearer, '{name}')\n{FILLER}" for name in names]
    far = [f"{FILLER}checksum of the build\n{keys[0]}\n", f"{FILLER}version {keys[1]}"]
    got = found(spark, [*leaks, *clean, *far])
    hits = [got[i] == [(secrets.NOVEL, leaks[i].index(key), leaks[i].index(key) + 32)] for i, key in enumerate(keys)]
    assert sum(hits) >= 38
    assert not any(got[i] for i in range(len(leaks), len(got)))


def test_a_frequent_secret_stays_out_of_the_dictionary(spark):
    docs = spark.createDataFrame([(i, f"session {drawn(string.ascii_letters + string.digits, 30, 5)} settings") for i in range(50)], "doc_id BIGINT, text STRING")
    assert secrets.frequent_identifiers(docs) == ["session", "settings"]
    assert all(len(r.secrets) == 1 for r in secrets.find_secrets(docs).collect())


def test_every_document_has_a_row(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert queries.leaked_secrets(spark, odd).count() == docs.count()
    assert secrets.find_secrets(docs.limit(0)).count() == 0
