"""Conversations as training text with masks aligned to token offsets.

A conversation is rendered as one text, in which each turn stands between
control strings.  The text is encoded once, with the offsets of its tokens, and
the spans of the assistant's turns are looked up among them by binary search:
the tokens between the two ends count for the loss.  The control strings are
tokens of their own, so no token lies across the edge of a turn.

Control strings that occur inside a text are escaped: ``<|`` becomes ``<\\|``,
and one more backslash goes into anything that already looks like that.  This
can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from mobiflow.llm.texts import byte_letters, small_batches

START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

FORMATTED = "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    """A text without control strings, from which ``unescape`` gets it back."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def chat_tokenizer(spec: str) -> Tokenizer:
    """A byte-level tokenizer with the control strings as tokens of its own."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (START, ROLE_END, END)])
    return tokenizer


def render(turns: list[tuple[str, str]], learned_role: str = LEARNED_ROLE) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the spans of the learned role's texts."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{ROLE_END}", escape(text)
        parts += head, body, END
        if role == learned_role and body:
            spans.append((length + len(head), length + len(head) + len(body)))
        length += len(head) + len(body) + len(END)
    return "".join(parts), spans


def span_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in the spans; both lists are sorted."""
    mask = np.zeros(len(offsets), bool)
    for start, end in spans:
        first = bisect_right(offsets, start, key=lambda offset: offset[1])
        mask[first : bisect_left(offsets, end, key=lambda offset: offset[0])] = True
    return mask


def format_conversations(turns: DataFrame, tokenizer_path: str, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """Every conversation as text, token ids and loss mask.

    ``turns`` has ``conv_id, turn, role, text``.  Turns follow their number,
    then role and text; a null number comes first, and a null role or text is
    empty.  Repeated rows are turns of their own.  Returns ``conv_id,
    formatted, token_ids, loss_mask``.  Rows are sorted by conversation and
    streamed, so a task holds one conversation at a time.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = turns.sparkSession.sparkContext.broadcast(file.read())

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(spec.value)

        def conversation(conv_id: int | None, said: list[tuple[str, str]]) -> pa.RecordBatch:
            text, spans = render(said, learned_role)
            encoded = tokenizer.encode(text, add_special_tokens=False)
            mask = span_mask(encoded.offsets, spans)
            columns = {"conv_id": pa.int64(), "formatted": pa.string(), "token_ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.bool_())}
            values = [conv_id], [text], [encoded.ids], [mask]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values(), strict=True)], list(columns))

        current, said = None, []
        for batch in small_batches(batches, 4096):
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if said and conv_id != current:
                    yield conversation(current, said)
                    said = []
                current = conv_id
                said.append((role or "", text or ""))
        if said:
            yield conversation(current, said)

    return (
        turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(formatted, FORMATTED)
    )


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Read formatted conversations back from their tokens.

    Returns counts and digests of the turns, and of the texts under the mask.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = formatted.sparkSession.sparkContext.broadcast(file.read())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(spec.value)
        values = {letter: byte for byte, letter in byte_letters().items()}
        marks = {tokenizer.token_to_id(mark): mark.encode() for mark in (START, ROLE_END, END)}
        pieces = {number: bytes(values[c] for c in token) for token, number in tokenizer.get_vocab(False).items() if number not in marks}
        pieces |= marks
        for batch in small_batches(batches, 64):
            rows = []
            for conv_id, text, ids, mask in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                said = b"".join(map(pieces.__getitem__, ids)).decode()
                turns = [turn.split(ROLE_END) for turn in said.removeprefix(START).removesuffix(END).split(END + START)]
                read = "".join(f"{unescape(role)}\n{unescape(words)}\n" for role, words in turns)
                edges = np.flatnonzero(np.diff(np.array([False, *mask, False]).astype(np.int8))).tolist()
                learned = "".join(
                    unescape(b"".join(map(pieces.__getitem__, ids[start:end])).decode())
                    for start, end in zip(edges[::2], edges[1::2], strict=True)
                )
                digest = [hashlib.sha256(part.encode()).hexdigest() for part in (read, learned)]
                rows.append((conv_id, len(turns), digest[0], len(learned), digest[1], len(text)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = [field.split()[0] for field in DIGESTS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return formatted.mapInArrow(digests, DIGESTS)
