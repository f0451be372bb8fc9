"""Token ids in compressed binary files with access to single documents.

A file holds one zstandard frame per document. All files share a dictionary trained on
serialized id arrays, which is what makes short documents compress. Layout:

    8 bytes       magic number
    frames        one per document, in ascending order of id
    index         int64 arrays: ids, NULL flags, frame ends, numbers of ids
    32 bytes      documents, start of the index, bytes per id, hash of the dictionary

Ids are little-endian and take two bytes where the vocabulary allows it. Documents are
dealt out by ranges of ids and each task writes one file, so the files in order are the
whole corpus in order. Only files named by finished tasks are part of the output.

Results for odd input: a NULL or empty text is the end id alone; repeated and NULL ids
are documents of their own, NULL first.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodcast.llm import files
from moodcast.session import stored, work_dir

MAGIC = b"TOKENS01"
END = 0
#: The dictionary's size, and the number of documents that it is trained on.
DICTIONARY_BYTES = 1 << 16
DICTIONARY_DOCS = 1000
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000

_BEFORE_WORD = re.compile(r" (?=\S)")
_RUN = re.compile(r" (?!\S)")
#: How byte-level tokenizers of this family cut a text before they merge bytes.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others follow from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()


class Encoder:
    """Ids of texts as bytes, by a tokenizer file.

    Byte-level tokenizers with the usual pattern never join text across a blank that
    stands before a word. Texts are split there, the ids of words seen before are
    remembered, and new words go straight to the tokenizer's merges. That gives the
    same ids as encoding whole texts, several times faster. Other tokenizers encode
    whole texts, and so does this one where a text holds one of its added tokens.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.kind.itemsize == 2 else "I"
        described = json.loads(self.tokenizer.to_str())
        before = described["pre_tokenizer"] or {}
        self.splits = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex")
            and not before.get("add_prefix_space")
            and not described["normalizer"]
        )
        added = [re.escape(token["content"]) for token in described["added_tokens"]]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.words: dict[str, bytes] = {}

    def _merged(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        letters = piece.replace(" ", _LETTERS[32]) if plain else piece.encode().decode("latin-1").translate(_LETTERS)
        return array(self.code, [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _new(self, word: str) -> bytes:
        """Ids of a word after a blank."""
        if word.isalpha():
            ids = self._merged(" " + word)
        else:
            known = self.words.get
            ids = b"".join([p[0] == " " and known(p[1:]) or self._merged(p) for p in _PIECES.findall(" " + word)])
        if len(self.words) < REMEMBERED:
            self.words[word] = ids
        return ids

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.kind).tobytes() for x in encoded]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.splits:
            return self._whole(texts)
        found = []
        for text in texts:
            if self.added.search(text):
                found += self._whole([text])
                continue
            first, *words = _BEFORE_WORD.split(text) if _RUN.search(text) else text.split(" ")
            ids = [known or self._new(word) for word, known in zip(words, map(self.words.get, words), strict=True)]
            found.append(b"".join([*map(self._merged, _PIECES.findall(first)), *ids]))
        return found


@cache
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary for id arrays, from ``DICTIONARY_DOCS`` documents chosen by hash."""
    sample = docs.select("text").where("text != ''").orderBy(F.xxhash64("text")).limit(DICTIONARY_DOCS)
    encoder = _encoder(tokenizer)
    samples = encoder.encode([row[0] for row in sample.toLocalIterator()])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples: use them as they are
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\0" * 8


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = END) -> DataFrame:
    """Writes the ids of ``docs`` and returns one row per file.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. The rows
    hold ``part`` (the order of the files), ``path``, ``n_docs`` and ``n_ids``.
    """
    spark = docs.sparkSession
    dictionary = spark.sparkContext.broadcast(train_dictionary(docs, tokenizer))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        last = np.array([end], encoder.kind).tobytes()
        packer = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary.value))
        path, out = f"{folder}/{uuid.uuid4().hex}.tokens", None
        ids, ends, counts, at = [], [], [], len(MAGIC)
        for batch in batches:
            if out is None:
                out = files.create(path)
                out.write(MAGIC)
            ids.extend(batch.column("doc_id").to_pylist())
            for start in range(0, batch.num_rows, 256):
                texts = batch.column("text").slice(start, 256).to_pylist()
                for encoded in encoder.encode([t or "" for t in texts]):
                    frame = packer.compress(encoded + last)
                    out.write(frame)
                    at += len(frame)
                    ends.append(at)
                    counts.append((len(encoded) + len(last)) // encoder.kind.itemsize)
        if out is None:
            return
        index = [[i or 0 for i in ids], [i is None for i in ids], ends, counts]
        out.write(np.array(index, "<i8").tobytes())
        out.write(np.array([len(ids), at, encoder.kind.itemsize], "<i8").tobytes())
        out.write(hashlib.sha256(dictionary.value).digest()[:8])
        out.close()
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [len(ids)], "n_ids": [sum(counts)]})

    with files.create(f"{folder}/dictionary") as out:
        out.write(dictionary.value)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long")
    return stored(written, "token-files")


def read_token_files(written: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before) and ``ids`` (bytes, 32 bits each)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = written.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with files.open_stream(f"{folder}/dictionary") as source:
            dictionary = source.read()
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for row in (row for batch in batches for row in batch.to_pylist()):
            with files.open_file(row["path"]) as source:
                size = source.size()
                source.seek(size - 32)
                tail = source.read(32)
                n, at, width = np.frombuffer(tail[:24], "<i8").tolist()
                if tail[24:] != hashlib.sha256(dictionary).digest()[:8]:
                    raise ValueError(f"{row['path']} was written with another dictionary")
                source.seek(at)
                ids, none, ends, counts = np.frombuffer(source.read(size - 32 - at), "<i8").reshape(4, n)
                starts = row["before"] + np.cumsum(counts) - counts
                source.seek(len(MAGIC))
                place = len(MAGIC)
                for first in range(0, n, 256):
                    part = slice(first, first + 256)
                    frames = []
                    for stop in ends[part].tolist():
                        frame = unpacker.decompress(source.read(stop - place))
                        frames.append(np.frombuffer(frame, f"<u{width}").astype("<u4").tobytes())
                        place = stop
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[part], mask=none[part] == 1), pa.array(starts[part]), pa.array(frames, pa.binary())],
                        ["doc_id", "start", "ids"],
                    )

    # A given number of partitions keeps Spark from merging these few rows into one task.
    parts = int(written.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files_each = based.select("path", "before").repartition(parts, "path")
    return files_each.mapInArrow(read, "doc_id long, start long, ids binary")


def token_index(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Writes ``docs`` as token files, reads them back and describes each document."""
    folder = work_dir(docs.sparkSession, "tokens")
    back = read_token_files(write_token_files(docs, tokenizer, folder), folder)
    return back.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
