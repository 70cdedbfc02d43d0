"""Token ids of a corpus as Arrow stream files of equal-length sequences.

Every file holds record batches with these columns:

* ``tokens``: fixed-size lists of ids, as narrow as the vocabulary allows,
* ``mask``: fixed-size lists of booleans, false where the last sequence of a
  file is padded,
* ``last``: fixed-size lists of booleans, true at the last id of a document,
* ``doc_ids``: the documents that end in the sequence, in order.

Bodies are not compressed, so a memory-mapped file gives any sequence and its
mask without a copy.  Files sorted by name hold the documents in ascending
``doc_id`` order.  A task writes a file under a hidden name and moves it into
place when it is whole, so a repeated task replaces its own files.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mobiflow.llm.bpe import tokenizer_file
from mobiflow.llm.texts import LONGEST_REMEMBERED, byte_letters, documents, forget_recent, small_batches, utf8
from mobiflow.session import scratch_path

SEQUENCE_LENGTH = 2048
FILE_TOKENS = 64_000_000
BATCH_TOKENS = 1 << 20
END_ID = 2
REMEMBERED_CHUNKS = 900_000

STOPS = ".,;:!?"

# What Unicode counts as white space.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class ChunkEncoder(dict):
    """Ids of a byte-level BPE, remembered for each chunk of a text.

    The pre-tokenizer never joins what stands on both sides of a chunk's edge:
    a chunk is a run without white space, with the single space before it, or
    a run of white space.  The tokenizers library encodes each chunk once.

    In many texts no space or line feed follows another.  There a
    plain split finds the chunks, and a word stands for itself after a space,
    or after the line feed that it starts with.  Chunks of other texts are
    remembered under tuples.
    """

    chunks = re.compile(rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")

    def __init__(self, spec: str) -> None:
        super().__init__()
        self.library = Tokenizer.from_str(spec)
        self.kind = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        added = self.library.get_added_tokens_decoder().values()
        self.added_pattern = re.compile("|".join(re.escape(token.content) for token in added) or "(?!)")
        self.letters = byte_letters()

    def _by_library(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _plain_word(self, word: str) -> bytes | None:
        """Ids of Latin letters after a space, and of stops after them.

        Such a chunk is one piece of letters and one of stops, so the model can
        take them without the pre-tokenizer's pass.
        """
        letters = word.rstrip(STOPS)
        if not letters.isalpha() or max(letters) > "\xff":
            return None
        tokens = self.library.model.tokenize(f" {letters}".encode().decode("latin-1").translate(self.letters))
        if len(letters) < len(word):
            tokens += self.library.model.tokenize(word[len(letters) :])
        return array(self.kind.char, [token.id for token in tokens]).tobytes()

    def __missing__(self, key: str | tuple[str]) -> bytes:
        if isinstance(key, tuple):
            ids = self._by_library(key[0])
        elif key.startswith("\n"):
            ids = self._by_library(key)
        else:
            ids = self._plain_word(key) or self._by_library(f" {key}")
        if len(key[0] if isinstance(key, tuple) else key) <= LONGEST_REMEMBERED:
            forget_recent(self, REMEMBERED_CHUNKS)
            self[key] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if self.added_pattern.search(text):
            out, start = [], 0
            for special in self.added_pattern.finditer(text):
                out += self.encode(text[start : special.start()]), self._by_library(special.group())
                start = special.end()
            return b"".join([*out, self.encode(text[start:])])
        first, *others = text.replace("\n", " \n").split(" ")
        if "" in others or "\n" in others:
            return b"".join(map(self.__getitem__, zip(self.chunks.findall(text), strict=True)))
        return self._by_library(first) + b"".join(map(self.__getitem__, others))


_ENCODERS: dict[str, ChunkEncoder] = {}


def _encoder(spec: str) -> ChunkEncoder:
    """The worker's encoder; it keeps its chunks from task to task."""
    if spec not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[spec] = ChunkEncoder(spec)
    return _ENCODERS[spec]


class SequenceWriter:
    """One Arrow stream file, written in batches of whole sequences."""

    def __init__(self, folder: str, name: str, kind: np.dtype, length: int) -> None:
        self.files, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
        self.files.create_dir(root, recursive=True)
        self.name, self.path, self.hidden = name, f"{root}/{name}", f"{root}/_{name}.{os.getpid()}"
        self.kind, self.length, self.tokens = kind, length, 0
        self.ids, self.ends = bytearray(), []
        id_type = pa.from_numpy_dtype(kind)
        self.schema = pa.schema(
            {
                "tokens": pa.list_(id_type, length),
                "mask": pa.list_(pa.bool_(), length),
                "last": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
            }
        )
        self.sink = self.files.open_output_stream(self.hidden)
        self.stream = pa.ipc.new_stream(self.sink, self.schema)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append one document; ``ids`` is not empty."""
        self.ids += ids
        self.tokens += len(ids) // self.kind.itemsize
        self.ends.append((len(self.ids) // self.kind.itemsize - 1, doc_id))
        if len(self.ids) >= BATCH_TOKENS * self.kind.itemsize:
            self._write(len(self.ids) // self.kind.itemsize // self.length)

    def _write(self, sequences: int) -> None:
        held, size = len(self.ids) // self.kind.itemsize, sequences * self.length
        real = min(held, size)
        tokens = np.zeros(size, self.kind)
        tokens[:real] = np.frombuffer(bytes(self.ids[: real * self.kind.itemsize]), self.kind)
        ended = [end for end in self.ends if end[0] < real]
        at = np.array([position for position, _ in ended], np.int64)
        last = np.zeros(size, bool)
        last[at] = True
        offsets = np.searchsorted(at, np.arange(0, size + 1, self.length))
        columns = [pa.array(tokens), pa.array(np.arange(size) < real), pa.array(last)]
        lists = [pa.FixedSizeListArray.from_arrays(column, self.length) for column in columns]
        owners = pa.array([doc_id for _, doc_id in ended], pa.int64())
        lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), owners))
        self.stream.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        del self.ids[: real * self.kind.itemsize]
        self.ends = [(position - real, doc_id) for position, doc_id in self.ends[len(ended) :]]

    def close(self) -> tuple[str, int]:
        """Finish the file and move it into place; its name and token count."""
        if self.ids:
            self._write(-(-len(self.ids) // self.kind.itemsize // self.length))
        self.stream.close()
        self.sink.close()
        self.files.move(self.hidden, self.path)
        return self.name, self.tokens


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    sequence_length: int = SEQUENCE_LENGTH,
    file_tokens: int = FILE_TOKENS,
) -> list[tuple[str, int]]:
    """Encode all documents into files of ``folder``; file names and token counts.

    Each document ends with ``end_id``, so a null or empty text has that one
    id.  Repeated rows are written each, a null ``doc_id`` comes first, and
    other columns are not read.  ``folder`` must be storage that all
    executors share.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, share = _encoder(spec.value), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.kind).tobytes()
        writer, done = None, []
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if writer is None:
                    name = f"tokens-{share:06d}-{len(done):04d}.arrows"
                    writer = SequenceWriter(folder, name, encoder.kind, sequence_length)
                writer.add(doc_id, encoder.encode(text or "") + end)
                if writer.tokens >= file_tokens:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        names, counts = zip(*done, strict=True) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts, pa.int64())], ["file", "tokens"])

    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(shares, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return sorted(map(tuple, ordered.mapInArrow(write, "file string, tokens long").collect()))


def _documents_in(content: bytes) -> Iterator[tuple[int, int, int, int]]:
    """``doc_id, start, n_tokens, crc`` of a file's documents; start counts in the file."""
    start, size, crc = 0, 0, 0
    for batch in pa.ipc.open_stream(pa.py_buffer(content)):
        mask = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
        tokens = batch.column("tokens").flatten().to_numpy()[: np.count_nonzero(mask)].astype("<u4")
        ends = np.flatnonzero(batch.column("last").flatten().to_numpy(zero_copy_only=False)) + 1
        at = 0
        for end, doc_id in zip(ends.tolist(), batch.column("doc_ids").flatten().to_pylist(), strict=True):
            yield doc_id, start, size + end - at, zlib.crc32(tokens[at:end], crc)
            start += size + end - at
            at, size, crc = end, 0, 0
        size, crc = size + len(tokens) - at, zlib.crc32(tokens[at:], crc)


def read_token_files(spark: SparkSession, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it, over all files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            found = list(_documents_in(utf8(batch.column("content"))[0]))
            columns = [pa.array(column, pa.int64()) for column in zip(*found, strict=True)]
            names = pa.array([batch.column("file")[0].as_py()] * len(found), pa.string())
            yield pa.RecordBatch.from_arrays([names, *columns], ["file", "doc_id", "inside", "n_tokens", "ids_crc32"])

    result = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not files:
        return spark.createDataFrame([], result)
    starts = accumulate((count for _, count in files), initial=0)
    before = spark.createDataFrame([(name, start) for (name, _), start in zip(files, starts, strict=False)], "file string, before long")
    content = spark.read.format("binaryFile").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    rows = content.mapInArrow(read, "file string, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents of the corpus as token files and read them back."""
    folder = scratch_path(spark, "token-files")
    files = write_token_files(documents(spark, data_dir), folder, tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"))
    return read_token_files(spark, folder, files)
