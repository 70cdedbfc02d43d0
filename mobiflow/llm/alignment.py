"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens are compared by the bytes they cover.  Wherever a token of both ends,
the text is cut, which gives groups of tokens that cover the same bytes.  The
last two tokens of a group are linked, and the links of the whole corpus say
which token of one vocabulary mostly stands for one of the other.

A stretch of text yields a ``Fragment``: tokens before its first common end,
closed groups, and tokens after its last common end.  Fragments compose, and
the order of composing does not matter.  So a very long document is cut into
byte ranges that separate tasks encode, and a tree of small groups puts their
fragments together; a range may begin or end anywhere, also inside a token.

Neither tokenizer joins a word to the white space after it (this is checked), so
a word with the space before it is a fragment of its own, and frequent words
are encoded once per task.

Links are counted by block: documents that one task aligned in a row.  A block
sends each distinct pair once, and gets back the pair's count in the corpus.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.bpe import tokenizer_file
from mobiflow.llm.texts import byte_letters, documents, forget_recent, small_batches, written

CHUNK_CHARS = 65_536  # longer texts are cut into ranges of this length
NEAR_CHARS = 1_000  # a range ends inside a word only if the word ends this close
REMEMBERED_WORDS = 300_000
REMEMBERED_CHARS = 48
BLOCK_WORDS = 2_000_000
FAN_IN = 8

# How byte-level vocabularies part a text before merging.
BYTE_LEVEL_PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A word with the white space before it.  Words only part before a space or line
# feed; other white space may belong to a token of the word before it.
WORD = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
BORDER = re.compile(r"(?<=\S)(?=[ \n])")

Tokens = tuple[tuple[int, ...], tuple[int, ...]]
NONE: Tokens = ((), ())


class Fragment(NamedTuple):
    """Aligned tokens of a stretch of text.

    ``groups`` is text such as ``1,2|7;3|8,9`` and ``links`` holds one 64-bit
    number per group, the ids of its last two tokens.  Without a common end
    (``cut`` false) all tokens are in ``head``.  ``exact`` tells whether both
    token sequences spell the text.
    """

    head: Tokens = NONE
    groups: bytes = b""
    links: bytes = b""
    tail: Tokens = NONE
    n_a: int = 0
    n_b: int = 0
    cut: bool = False
    exact: bool = True


def _joined(first: Tokens, second: Tokens) -> Tokens:
    return first[0] + second[0], first[1] + second[1]


def _group(tokens: Tokens) -> tuple[bytes, bytes]:
    a, b = tokens
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}".encode(), (a[-1] << 32 | b[-1]).to_bytes(8, "little")


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches; associative, with ``Fragment()`` as unit."""
    counts = left.n_a + right.n_a, left.n_b + right.n_b, left.cut or right.cut, left.exact and right.exact
    if not left.cut:
        return Fragment(_joined(left.head, right.head), right.groups, right.links, right.tail, *counts)
    if not right.cut:
        return Fragment(left.head, left.groups, left.links, _joined(left.tail, right.head), *counts)
    between = _joined(left.tail, right.head)
    group, link = _group(between) if between != NONE else (b"", b"")
    groups = b";".join(part for part in (left.groups, group, right.groups) if part)
    return Fragment(left.head, groups, left.links + link + right.links, right.tail, *counts)


class Aligner:
    """Encodes text with both tokenizers and aligns the tokens.

    The first is a byte-level vocabulary file, which must number its tokens in
    the order of their merges; the second is a sentence-piece model.
    """

    def __init__(self, a_file: bytes, b_file: bytes) -> None:
        spec = json.loads(a_file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in merges]
        letters = {letter: byte for byte, letter in byte_letters().items()}
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): number for token, number in vocabulary.items() if token not in special}
        if merged != sorted(merged):
            raise ValueError("the vocabulary does not number its tokens in the order of their merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {number: token for token, number in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        pieces = [self.b.id_to_piece(number) for number in range(self.b.vocab_size())]
        if any(re.search("[^\\s▁][▁\n]", piece) for piece in pieces):
            raise ValueError("a piece joins a word to the space after it, so words cannot be encoded alone")
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(pieces)
        ]
        self.names = [str(number) for number in range(max(*ranks.values(), len(pieces)) + 1)]
        self.known: dict[str, Fragment] = {}

    def tokens(self, word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bool]:
        """Ids and byte ends of both token sequences, and whether both spell the word."""
        a = self.a.encode_ordinary(word)
        # The line feed keeps the tokenizer's own leading space apart from the word.
        b = self.b.encode("\n" + word)[2:]
        a_parts, b_parts = [self.a_bytes[number] for number in a], [self.b_bytes[number] for number in b]
        exact = b"".join(a_parts) == b"".join(b_parts) == word.encode()
        ends = (np.cumsum([len(part) for part in parts], dtype=np.int64) for parts in (a_parts, b_parts))
        return np.array(a, np.int64), np.array(b, np.int64), *ends, exact

    def stretch(self, word: str, start: int, end: int) -> Fragment:
        """The fragment of the tokens of a word that end in the byte range ``(start, end]``."""
        a, b, a_ends, b_ends, exact = self.tokens(word)
        if not exact:
            return Fragment(exact=False)
        a, a_ends = a[(a_ends > start) & (a_ends <= end)], a_ends[(a_ends > start) & (a_ends <= end)]
        b, b_ends = b[(b_ends > start) & (b_ends <= end)], b_ends[(b_ends > start) & (b_ends <= end)]
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_cuts = [0, *(np.searchsorted(a_ends, common) + 1).tolist(), len(a)]
        b_cuts = [0, *(np.searchsorted(b_ends, common) + 1).tolist(), len(b)]
        a_ids, b_ids = a.tolist(), b.tolist()
        parts = [
            (tuple(a_ids[a_cuts[k] : a_cuts[k + 1]]), tuple(b_ids[b_cuts[k] : b_cuts[k + 1]])) for k in range(len(a_cuts) - 1)
        ]
        if start <= 0:  # a word begins where tokens of both begin
            parts.insert(0, NONE)
        elif not len(common):
            return Fragment(parts[0], n_a=len(a), n_b=len(b))
        closed = [_group(part) for part in parts[1:-1]]
        groups, links = b";".join(group for group, _ in closed), b"".join(link for _, link in closed)
        return Fragment(parts[0], groups, links, parts[-1], len(a), len(b), True)

    def whole(self, word: str, a: list[int], b: list[int]) -> Fragment:
        """The fragment of a whole word, given its tokens."""
        a_parts, b_parts, names = [self.a_bytes[number] for number in a], [self.b_bytes[number] for number in b], self.names
        if not b"".join(a_parts) == b"".join(b_parts) == word.encode():
            return Fragment(exact=False)
        text, links = "", []
        k = ahead = 0  # ahead: by how many bytes the tokens of the first kind lead
        a_group = b_group = ""
        for number, part in zip(a, a_parts, strict=True):
            a_group += "," + names[number]
            ahead += len(part)
            while ahead > 0:
                b_group += "," + names[b[k]]
                ahead -= len(b_parts[k])
                k += 1
            if not ahead:
                text += f";{a_group[1:]}|{b_group[1:]}"
                links.append(number << 32 | b[k - 1])
                a_group = b_group = ""
        return Fragment(NONE, text[1:].encode(), array("q", links).tobytes(), NONE, len(a), len(b), True)

    def words(self, text: str) -> list[Fragment]:
        """Fragments of all words; the text starts with a space or line feed."""
        words = WORD.findall(text)
        found = list(map(self.known.get, words))
        if None in found:
            new = list({word for word, fragment in zip(words, found, strict=True) if fragment is None})
            # The line feed keeps the tokenizer's own leading space apart from the word.
            pieces = self.b.encode(["\n" + word for word in new], num_threads=1)
            made = {word: self.whole(word, self.a.encode_ordinary(word), b[2:]) for word, b in zip(new, pieces, strict=True)}
            found = [fragment or made[word] for word, fragment in zip(words, found, strict=True)]
            forget_recent(self.known, REMEMBERED_WORDS)
            self.known.update((word, fragment) for word, fragment in made.items() if len(word) <= REMEMBERED_CHARS)
        return found

    def range(self, text: str, start: int, end: int) -> Fragment:
        """The fragment of the tokens that end in a byte range of a text."""
        done, at, inside = Fragment(), 0, []
        for word in WORD.findall(text):
            after = at + len(word.encode())
            if start <= at and after <= end:
                inside.append(word)
            elif after > start and at < end:
                done = compose(compose(done, _closed(self.words("".join(inside)))), self.stretch(word, start - at, end - at))
                inside = []
            at = after
        return compose(done, _closed(self.words("".join(inside))))


def _closed(words: list[Fragment]) -> Fragment:
    """Compose the fragments of whole words at once."""
    if not words:
        return Fragment()
    _, groups, links, _, n_a, n_b, _, exact = zip(*words, strict=True)
    return Fragment(NONE, b";".join(groups), b"".join(links), NONE, sum(n_a), sum(n_b), True, all(exact))


def byte_ranges(text: str, length: int) -> Iterator[tuple[str, int, int]]:
    """Cut a text, which starts with a space, into ranges for separate tasks.

    Yields ``(words, start, end)``: the words that a range touches, and the
    range's bytes within them.  A range does not end inside a very long word.
    """
    start = begin = 0  # of the range, and of the first word it touches
    while start < len(text):
        edge = start + length
        after = BORDER.search(text, edge) if edge < len(text) else None
        stop = after.start() if after else len(text)
        before = [m.start() for m in BORDER.finditer(text, max(edge - NEAR_CHARS, start + 1), edge + 1)] if after else []
        inside = before and stop - edge <= NEAR_CHARS
        end = edge if inside else stop
        skipped = len(text[begin:start].encode())
        yield text[begin:stop], skipped, skipped + len(text[start:end].encode())
        start, begin = end, before[-1] if inside else stop


class Block:
    """Documents aligned in a row, with their distinct links."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.rows: list[tuple] = []
        self.words: list[np.ndarray] = []
        self.n_words = 0

    def add(self, facts: tuple, links: Iterable[bytes]) -> None:
        for link in set(links).difference(self.numbers):
            self.numbers[link] = len(self.numbers)
        self.words.append(np.fromiter(map(self.numbers.__getitem__, links), np.uint32))
        self.rows.append(facts)
        self.n_words += len(self.words[-1]) + 1

    def batches(self) -> Iterator[pa.RecordBatch]:
        """The block as short rows: its links, its words' links, and its documents."""
        links = np.frombuffer(b"".join(self.numbers), np.int64)
        lengths = np.fromiter((len(link) // 8 for link in self.numbers), np.int64, len(self.numbers))
        pairs, places = np.unique(links, return_inverse=True)
        uses = np.repeat(np.bincount(np.concatenate(self.words), minlength=len(lengths)), lengths)
        counts = np.bincount(places, weights=uses, minlength=len(pairs)).astype(np.int64)
        block = uuid.uuid4().int >> 65
        yield _lines(block, LINK, pair=pa.array(pairs), count=pa.array(counts))
        ends = np.r_[0, np.cumsum(lengths)]
        for number, start in enumerate(range(0, len(lengths), TABLE_WORDS)):
            part = lengths[start : start + TABLE_WORDS]
            cells = part.tobytes(), places[ends[start] : ends[start + len(part)]].astype(np.uint32).tobytes()
            yield _lines(block, WORDS, pair=pa.array([number]), lengths=pa.array(cells[:1]), places=pa.array(cells[1:]))
        for start in range(0, len(self.rows), 256):
            rows = [(*row, words.tobytes()) for row, words in zip(self.rows[start : start + 256], self.words[start : start + 256], strict=True)]
            yield _lines(block, TEXT, document=pa.array([dict(zip(FACTS, row, strict=True)) for row in rows], LINES["document"]))


def _lines(block: int, kind: int, **columns: pa.Array) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    columns |= {"block": pa.array([block] * size, pa.int64()), "kind": pa.array([kind] * size, pa.int32())}
    return pa.RecordBatch.from_pydict({name: columns[name] if name in columns else pa.nulls(size, type_) for name, type_ in LINES.items()})


# Kinds of rows of a block, in the order in which they are read.
LINK, WORDS, TEXT = range(3)
TABLE_WORDS = 100_000  # words in one row of a block

FACTS = {
    "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups": pa.string(), "words": pa.binary(),
}
LINES = {
    "block": pa.int64(), "kind": pa.int32(), "pair": pa.int64(), "count": pa.int64(), "lengths": pa.binary(), "places": pa.binary(),
    "document": pa.struct(list(FACTS.items())),
}
BLOCKS = (
    "block long, kind int, pair long, count long, lengths binary, places binary, "
    "document struct<doc_id:long,n_a:long,n_b:long,n_groups:long,groups:string,words:binary>"
)
FRAGMENTS = (
    "row long, doc_id long, number long, head_a array<long>, head_b array<long>, groups binary, links binary, "
    "tail_a array<long>, tail_b array<long>, n_a long, n_b long, cut boolean, exact boolean"
)
RANGES = "row long, doc_id long, number long, words string, start long, end long"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, KINDS[kind]) for column, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields]
    )


def _blocks(aligned: Iterator[tuple[int | None, list[Fragment]]], shown: Callable[[bytes], str]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents, given the fragments of each."""
    block = Block()
    for doc_id, parts in aligned:
        if not parts or not all(part.exact for part in parts):
            block.add((doc_id, 0, 0, 0, ""), [])
        else:
            _, groups, links, _, n_a, n_b, _, _ = zip(*parts, strict=True)
            text = b";".join(groups)
            block.add((doc_id, sum(n_a), sum(n_b), sum(map(len, links)) // 8, shown(text)), links)
        if block.n_words >= BLOCK_WORDS:
            yield from block.batches()
            block = Block()
    if block.rows:
        yield from block.batches()


def _flat(row: int, doc_id: int | None, number: int, f: Fragment) -> tuple:
    return (row, doc_id, number, *f.head, f.groups, f.links, *f.tail, f.n_a, f.n_b, f.cut, f.exact)


def _fragment(values: list) -> Fragment:
    head_a, head_b, groups, links, tail_a, tail_b, *rest = values
    return Fragment((tuple(head_a), tuple(head_b)), groups, links, (tuple(tail_a), tuple(tail_b)), *rest)


def _rows(batches: Iterator[pa.RecordBatch], size: int = 64) -> Iterator[tuple]:
    for batch in small_batches(batches, size):
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put up to ``FAN_IN`` neighbouring fragments of a document together."""
    for row, number, doc_id, parts in _rows(batches, 1):
        whole = Fragment()
        for part in parts:
            whole = compose(whole, _fragment(list(part.values())[1:]))
        yield _batch([_flat(row, doc_id, number, whole)], FRAGMENTS)


def _long_fragments(texts: DataFrame, aligner: Callable[[], Aligner], chunk_chars: int) -> DataFrame:
    """One fragment for each long text: its ranges are encoded apart, then composed in a tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, doc_id, text in _rows(batches, 1):
            for number, part in enumerate(byte_ranges(" " + text, chunk_chars)):
                yield _batch([(row, doc_id, number, *part)], RANGES)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner()
        for row, doc_id, number, *part in _rows(batches, 1):
            yield _batch([_flat(row, doc_id, number, tool.range(*part))], FRAGMENTS)

    ranges = texts.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "text").mapInArrow(cut, RANGES)
    fragments = written(ranges.repartition("row", "number").mapInArrow(encode, FRAGMENTS), "token-fragments")
    last = fragments.agg(F.max("number")).first()[0] or 0
    state = [name.split()[0] for name in FRAGMENTS.split(", ")][3:]
    while last:
        fragments = (
            fragments.groupBy("row", F.floor(F.col("number") / FAN_IN).alias("next"))
            .agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("number", *state))).alias("parts"))
            .mapInArrow(_composed, FRAGMENTS)
        )
        last //= FAN_IN
    return fragments


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, digests: bool = False, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Align the tokens of a byte-level and a sentence-piece tokenizer.

    ``docs`` has ``doc_id, text``; other columns are not read.  Returns per row
    ``doc_id``, the numbers of tokens, groups and links, ``n_best`` (links whose
    pair is the most frequent of its second token, ties included), ``count_sum``
    (over its links, how often the pair is linked in all documents) and
    ``groups``, or with ``digests`` its SHA-256.  A text that is null, empty or
    not spelled exactly by both token sequences has zeros and empty groups.
    Repeated rows and ids each keep their row and count each time.  Texts longer
    than ``chunk_chars`` are encoded by several tasks.
    """
    context = docs.sparkSession.sparkContext
    files = []
    for path in (a_path, b_path):
        with open(path, "rb") as file:
            files.append(context.broadcast(file.read()))

    def aligner() -> Aligner:
        return Aligner(*(file.value for file in files))

    def shown(groups: bytes) -> str:
        return hashlib.sha256(groups).hexdigest() if digests else groups.decode()

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner()
        yield from _blocks(((doc_id, tool.words(" " + text) if text else []) for doc_id, text in _rows(batches)), shown)

    def long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _blocks(((row[1], [_fragment(list(row[3:]))]) for row in _rows(batches, 1)), shown)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    blocks = texts.where(~is_long).mapInArrow(short, BLOCKS).unionByName(
        _long_fragments(texts.where(is_long), aligner, chunk_chars).mapInArrow(long, BLOCKS)
    )
    blocks = written(blocks, "aligned-blocks")
    return _with_counts(blocks)


def _with_counts(blocks: DataFrame) -> DataFrame:
    """Give each block the counts of its links in the corpus, and add them up by document.

    Rows stay short and are sorted by block, so a task holds one block at a time.
    """
    links = blocks.where(F.col("kind") == LINK).select("block", "kind", "pair", "count")
    totals = links.groupBy("pair").agg(F.sum("count").alias("count"))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("second")
    highest = totals.groupBy(second).agg(F.max("count").alias("highest"))
    totals = totals.withColumn("second", second).join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = links.drop("count").join(totals, "pair")
    rest = blocks.where(F.col("kind") != LINK)
    return (
        rest.unionByName(known, allowMissingColumns=True)
        .repartition("block").sortWithinPartitions("block", "kind", "pair")
        .mapInArrow(_counted, ALIGNED)
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Neighbouring rows of one block and kind, as ``(block, kind, rows)``."""
    for batch in batches:
        blocks, kinds = batch.column("block").to_numpy(), batch.column("kind").to_numpy()
        starts = np.flatnonzero(np.r_[True, (np.diff(blocks) != 0) | (np.diff(kinds) != 0)]) if len(blocks) else []
        for start, end in zip(starts, [*starts[1:], len(blocks)], strict=True):
            yield blocks[start], kinds[start], batch.slice(start, end - start)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of neighbouring values, ``lengths`` of them at a time."""
    return np.diff(np.r_[0, np.cumsum(values)][np.r_[0, np.cumsum(lengths)]])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each document's links; see ``Block.batches`` for the rows."""
    current, nothing = None, np.zeros((2, 0), np.int64)
    for block, kind, rows in _runs(batches):
        if block != current:
            current, known, by_word = block, [nothing], [nothing]
        if kind == LINK:
            known.append(np.stack([rows.column(name).cast(pa.int64()).to_numpy() for name in ("best", "count")]))
        elif kind == WORDS:
            known = [np.concatenate(known, axis=1)]
            for lengths, places in zip(rows.column("lengths").to_pylist(), rows.column("places").to_pylist(), strict=True):
                chosen = known[0][:, np.frombuffer(places, np.uint32)]
                by_word.append(np.stack([_sums(values, np.frombuffer(lengths, np.int64)) for values in chosen]))
        else:
            by_word = [np.concatenate(by_word, axis=1)]
            doc_id, n_a, n_b, n_groups, groups, words = rows.column("document").flatten()
            words = [np.frombuffer(cell, np.uint32) for cell in words.to_pylist()]
            sizes, words = [len(cell) for cell in words], np.concatenate(words)
            best, count = (pa.array(_sums(values[words], sizes).astype(np.int64)) for values in by_word[0])
            columns = [doc_id, n_a, n_b, n_groups, n_groups, best, count, groups]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in ALIGNED.split(", ")])


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned tokens of all documents, with a digest of each one's groups."""
    aligned = align_tokens(
        documents(spark, data_dir), tokenizer_file(None, "byte_bpe_50k.json"), tokenizer_file(None, "piece_bpe_32k.model"), digests=True
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")
