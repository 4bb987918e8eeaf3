"""Documents as token ids in flat binary files that a training job can memory-map.

A token folder holds one shard per write task: ``<shard>.tokens`` has the ids of
its documents one after the other as little-endian unsigned integers (16 bits
where the vocabulary allows, else 32), ``<shard>.offsets`` the position of each
document's first id within the shard and the shard's length at the end, as 64-bit
integers, and ``<shard>.docs`` the 64-bit document ids. ``index.json`` lists the
shards in order with their bases: the numbers of documents and ids before each
shard, as prefix sums over the shards. A global position is base plus offset.

A document without text (null or empty) has only the end id. A document without
an id is written with id -1.
"""

from __future__ import annotations

import gc
import json
import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.llm.words import bounded_slices, small_batches, split_words

SHARD_COLUMNS = "part INT, shard STRING, docs BIGINT, ids BIGINT"
DOCUMENT_COLUMNS = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
WORDS_PER_TEXT = 50
TEXTS_PER_CALL = 100
SLICE_BYTES = 2 << 20
# A word, then ASCII punctuation without the apostrophe, which can start a contraction. In lower case İ ends
# in a combining dot, which joins the punctuation behind it.
WORD_AND_MARKS = r"^(?P<word>[^\PLİ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"


class WordEncoder:
    """Encodes text word by word and remembers the ids of words seen before.

    This equals encoding whole texts for tokenizers that drop white space and
    lower-case, split letters from punctuation and never merge across either.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 200_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.most_words = most_words
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {"": 0}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.lengths = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[array]:
        """Ids of each text. Encodings are large beside their ids, so few are held at a time."""
        ids = []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            part = texts[start : start + TEXTS_PER_CALL]
            ids += [array("I", e.ids) for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        return ids

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of words of letters, many per call, told apart by the ids that end a word."""
        ids, lengths = [], []
        groups = [words[i : i + WORDS_PER_TEXT] for i in range(0, len(words), WORDS_PER_TEXT)]
        for group, found in zip(groups, self._encode([" ".join(g) for g in groups])):
            found = np.array(found, np.uint32)
            ends = np.flatnonzero(self.ends_word[found]) + 1
            if len(ends) != len(group) or ends[-1] != len(found):
                single = self._encode(group)
                found, ends = np.array([i for one in single for i in one], np.uint32), np.cumsum([len(one) for one in single])
            ids.append(found)
            lengths.append(np.diff(ends, prepend=0))
        return np.concatenate(ids), np.concatenate(lengths)

    def _lookup(self, values: pa.Array, plain: bool) -> np.ndarray:
        """The number of each word; new words are encoded. ``plain``: they are only letters."""
        encoded = values.dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in words if w not in self.numbers]
        if new:
            if plain:
                flat, lengths = self._encode_words(new)
            else:
                ids = self._encode(new)
                flat, lengths = np.array([i for one in ids for i in one], np.uint32), np.array([len(one) for one in ids])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, flat])
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        return numbers[encoded.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and each text's number of ids."""
        if len(self.numbers) > self.most_words:
            self._forget()
        distinct, index, offsets = split_words(texts)
        parts = pc.extract_regex(distinct, WORD_AND_MARKS)
        plain = parts.is_valid()
        rows, others = (np.flatnonzero(x.to_numpy(zero_copy_only=False)) for x in (plain, pc.invert(plain)))
        pieces = np.zeros((len(distinct), 2), np.int64)
        parts = parts.filter(plain)
        pieces[rows, 0] = self._lookup(pc.ascii_lower(pc.struct_field(parts, "word")), plain=True)
        pieces[rows, 1] = self._lookup(pc.struct_field(parts, "marks"), plain=False)
        pieces[others, 0] = self._lookup(distinct.filter(pc.invert(plain)), plain=False)

        # The ids of each distinct word, then those of the words in their order.
        lengths = self.lengths[pieces].ravel()
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.starts[pieces].ravel() - (ends - lengths), lengths) + np.arange(total)]
        bounds = np.concatenate([[0], ends[1::2]]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))
        before = np.concatenate([[0], np.cumsum(np.diff(bounds)[index], dtype=np.int64)])
        return lists.take(pa.array(index)).flatten().to_numpy(), np.diff(before[offsets])


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _read_array(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file as an array: memory-mapped where the file system is a mounted one."""
    info = store.get_file_info(path)
    if not info.size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=dtype)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None, order: str = "doc_id"
) -> str:
    """Write the ids of every document to ``folder`` in ascending ``order``; return ``folder``.

    Documents are range partitioned by ``order``, so that each task writes one
    shard of consecutive documents. A retried task writes files under a new name
    and only the names that finished tasks report enter the index.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    vocabulary = max(_vocabulary_size(tokenizer_json), (end_id or 0) + 1)
    dtype = "<u2" if vocabulary <= 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(tokenizer_json)
    store, root = _filesystem(folder)
    store.create_dir(root, recursive=True)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark has a task for every core; threads of the tokenizer would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        shard = f"part-{part:06d}-{attempt}"
        store, root = _filesystem(folder)
        lengths, ids_of_docs, tokens = [], [], None
        for batch in batches:
            for rows in bounded_slices(batch, "text", SLICE_BYTES):
                if encoder is None:
                    encoder = WordEncoder(shared.value)
                    tokens = store.open_output_stream(f"{root}/{shard}.tokens")
                ids, counts = encoder.encode(rows.column("text"))
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    counts = counts + 1
                tokens.write(ids.astype(dtype).tobytes())
                lengths.append(counts)
                ids_of_docs.append(pc.fill_null(rows.column("doc_id"), -1).to_numpy(zero_copy_only=False))
        if tokens is None:
            return
        tokens.close()
        # Workers live on; without this each task would leave its encoder behind.
        encoder = None
        gc.collect()
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<i8")
        for name, values in (("offsets", offsets), ("docs", np.concatenate(ids_of_docs).astype("<i8"))):
            with store.open_output_stream(f"{root}/{shard}.{name}") as file:
                file.write(values.tobytes())
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "shard": [shard], "docs": [len(offsets) - 1], "ids": [int(offsets[-1])]}
        )

    rows = docs.select(F.col(order).alias("_order"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("_order").sortWithinPartitions("_order", "doc_id", "text")
    with small_batches(spark):
        shards = sorted(ordered.select("doc_id", "text").mapInArrow(write_shard, SHARD_COLUMNS).collect())
    doc_bases = accumulate((s.docs for s in shards), initial=0)
    id_bases = accumulate((s.ids for s in shards), initial=0)
    listed = [
        {"shard": s.shard, "docs": s.docs, "ids": s.ids, "first_doc": d, "first_id": i}
        for s, d, i in zip(shards, doc_bases, id_bases)
    ]
    with store.open_output_stream(f"{root}/index.json") as file:
        file.write(json.dumps({"dtype": dtype, "shards": listed}).encode())
    return folder


def _vocabulary_size(tokenizer_json: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a token folder, from its files.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own, and
    ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit integers.
    """
    store, root = _filesystem(folder)
    with store.open_input_file(f"{root}/index.json") as file:
        index = json.loads(file.read())
    dtype = index["dtype"]

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        for batch in batches:
            for shard, base in zip(batch.column("shard").to_pylist(), batch.column("first_id").to_pylist()):
                tokens = _read_array(store, f"{root}/{shard}.tokens", dtype)
                offsets = _read_array(store, f"{root}/{shard}.offsets", "<i8")
                ids = _read_array(store, f"{root}/{shard}.docs", "<i8")
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
                columns = [np.array(ids), offsets[:-1] + base, np.diff(offsets), np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.astype(np.int64)) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    shards = [(s["shard"], s["first_id"]) for s in index["shards"]]
    listed = spark.createDataFrame(shards, "shard STRING, first_id BIGINT")
    return listed.repartition(max(1, len(shards))).mapInArrow(read_shards, DOCUMENT_COLUMNS)
