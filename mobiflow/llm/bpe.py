"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a word is never found by replaying merges.  An automaton
reports, at every position of the word, each vocabulary entry that is a suffix
of the prefix read so far.  Exactly one of them can end the prefix's encoding:
the one whose border with the encoding before it survives all merges.  That
last token is stored for every prefix, and following the stored tokens back
from the end of the word gives its ids.

Short words are encoded once and remembered per worker up to a fixed count, so the
time over a corpus is mostly the time to split it.  No rows are shuffled.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mobiflow.llm.texts import LONGEST_REMEMBERED, byte_letters, documents, forget_recent, small_batches, utf8

WORD_END = "\x00"
REMEMBERED_WORDS = 700_000
REMEMBERED_BORDERS = 400_000
NEVER = float("inf")


class PrefixEncoder(dict):
    """Exact ids of white-space separated words, kept as packed integers.

    ``spec`` is a tokenizer description in the JSON format of the tokenizers
    library: a byte-level BPE model whose pre-tokenizer drops white space.
    Its normalizer and pre-tokenizer are applied to each word by the library.
    """

    def __init__(self, spec: str) -> None:
        super().__init__()
        described = json.loads(spec)
        model = described["model"]
        self.library = Tokenizer.from_str(spec)
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        added = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.added = {content.encode(): np.uint32(number).tobytes() for content, number in added.items()}
        self.added_pattern = re.compile(b"|".join(map(re.escape, self.added)) or b"(?!)")
        self.names = {number: token for token, number in (vocab | added).items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(pairs):
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.halves.setdefault(vocab[left + right], (*pair, rank))
        self.right_edges: dict[int, list] = {}
        self.left_edges: dict[int, list] = {}
        self.borders: dict[tuple[int, int], bool] = {}
        self.end = WORD_END if suffix else ""
        self.automaton = ahocorasick.Automaton()
        for token, number in vocab.items():
            if token in added:
                continue
            ends = suffix and token.endswith(suffix) and token != suffix
            text = token.removesuffix(suffix) + WORD_END if ends else token
            self.automaton.add_word(text, (number, len(text)))
        self.automaton.make_automaton()
        self.letters = byte_letters()
        self.lowers = self._lowers_latin()

    def _lowers_latin(self) -> bool:
        """Whether Latin letters are only lowered, and are one piece before a stop."""
        latin = "".join(filter(str.isalpha, map(chr, range(0x100))))
        shown = latin.lower().encode().decode("latin-1").translate(self.letters)
        text = self.library.normalizer.normalize_str(latin) if self.library.normalizer else latin
        pieces = [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(f"{text}.")]
        return text == latin.lower() and pieces == [shown, "."]

    def _pieces(self, word: str) -> list[str]:
        """Normalized pieces of a word; plain words do without the library."""
        letters = word.removesuffix(".")
        if self.lowers and letters.isalpha() and max(letters) <= "\xff":
            shown = letters.lower().encode().decode("latin-1").translate(self.letters)
            return [shown] if letters == word else [shown, "."]
        if self.library.normalizer:
            word = self.library.normalizer.normalize_str(word)
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(word)]

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one edge while ``token`` forms, each with the
        rank of the merge that takes it up."""
        known = self.left_edges if side == 0 else self.right_edges
        if token not in known:
            edge, taken = [], NEVER
            part = token
            while True:
                edge.append((part, taken))
                if part not in self.halves:
                    break
                taken = self.halves[part][2]
                part = self.halves[part][side]
            known[token] = edge
        return known[token]

    def border_holds(self, left: int, right: int) -> bool:
        """Whether no merge ever joins the two tokens.

        A merge across the border happens if its pair stands there before
        either part is taken up elsewhere.  Of equal merges the leftmost runs
        first, so the left part is gone at its own rank, the right one not.
        """
        held = not any(
            (rank := self.rank.get((a, b))) is not None and rank < a_taken and rank <= b_taken
            for a, a_taken in self._edge(left, 1)
            for b, b_taken in self._edge(right, 0)
        )
        forget_recent(self.borders, REMEMBERED_BORDERS)
        self.borders[left, right] = held
        return held

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one pre-tokenized piece."""
        text = piece + self.end
        borders = self.borders
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        for at, match in self.automaton.iter(text):
            if last[at + 1]:
                continue
            start = at + 1 - match[1]
            if start:
                before = last[start]
                if not before:
                    continue
                holds = borders.get((before[0], match[0]))
                if not (self.border_holds(before[0], match[0]) if holds is None else holds):
                    continue
            last[at + 1] = match
        ids, at = [], len(text)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def __missing__(self, word: bytes | str) -> bytes:
        """Packed ids of a word (bytes) or of a pre-tokenized piece (str)."""
        if isinstance(word, str):
            ids = array("I", self.encode_piece(word)).tobytes()
        else:
            ids = b"".join([self[piece] for piece in self._pieces(word.decode())])
        if len(word) <= LONGEST_REMEMBERED:
            forget_recent(self, REMEMBERED_WORDS)
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        of_word, out, start = self.__getitem__, [], 0
        for special in self.added_pattern.finditer(text):
            out += map(of_word, text[start : special.start()].split())
            out.append(self.added[special.group()])
            start = special.end()
        out += map(of_word, (text[start:] if start else text).split())
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids, special tokens included."""
        tokens = map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist())
        if self.library.decoder:
            return self.library.decoder.decode(list(tokens))
        return " ".join(tokens)


_ENCODERS: dict[str, PrefixEncoder] = {}


def _encoder(spec: str) -> PrefixEncoder:
    """The worker's encoder; it keeps its words from task to task."""
    if spec not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[spec] = PrefixEncoder(spec)
    return _ENCODERS[spec]


def tokenizer_file(folder: str | None, name: str) -> str:
    """A tokenizer file of a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _spec(spark: SparkSession, path: str):
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids``: the whole text of every document as packed ids.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null or empty
    text has none.  Repeated rows are encoded each; other columns are not
    read.
    """
    spec = _spec(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in small_batches(batches):
            ids = pa.array(map(encoder.encode, utf8(batch.column("text"))), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids, decoded``: the text that packed ids stand for."""
    spec = _spec(encoded.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in small_batches(batches):
            texts = pa.array(map(encoder.decode, utf8(batch.column("ids"))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded string")


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every document; report counts and digests of both."""
    coded = decode_ids(encode_texts(docs, tokenizer_path), tokenizer_path)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under the word-level BPE."""
    return token_digests(documents(spark, data_dir), tokenizer_file(tokenizer_dir, "word_bpe_49k.json"))
