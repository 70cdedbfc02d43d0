"""Token alignment against plain encoding of whole texts."""

import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from mobiflow.llm import alignment
from mobiflow.llm.bpe import tokenizer_file

SCHEMA = "doc_id long, text string, groups string, pairs string"
# Made-up pieces of text whose tokens end at different places, or whose white space is odd.
PIECES = [
    " ", "  ", "\n", "\t", "\r\n", ";\r", "a", "'s", "the ", "ing", "é", "中文", "。", "<0x0A>", "<|endoftext|>", "</s>",
    "　", "\xa0", "12", "3.4", "ß", "🙂", "\x1c", "\x85", "()", "x", "\x00",
]


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [tokenizer_file(None, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def aligner(files):
    contents = []
    for path in files:
        with open(path, "rb") as file:
            contents.append(file.read())
    aligner = alignment.Aligner(*contents)
    aligner.library = Tokenizer.from_file(files[0])
    aligner.library.encode_special_tokens = True
    return aligner


def plain_groups(aligner, text):
    """Groups of ids between common ends of the whole text's tokens, or None without tokens."""
    streams = []
    for ids, sizes in (
        (aligner.library.encode(f" {text}", add_special_tokens=False).ids, aligner.a_bytes),
        (aligner.b.encode(text), aligner.b_bytes),
    ):
        if not text or b"".join(sizes[k] for k in ids) != f" {text}".encode():
            return None
        ends, at = [], 0
        for k in ids:
            at += len(sizes[k])
            ends.append((at, k))
        streams.append(ends)
    groups, last = [], 0
    for end in sorted({e for e, _ in streams[0]} & {e for e, _ in streams[1]}):
        groups.append(tuple(tuple(k for e, k in stream if last < e <= end) for stream in streams))
        last = end
    return groups


def shown(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups or ())


def test_words_and_ranges_match_whole_texts(aligner, monkeypatch):
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(1, 30)))
        want = shown(plain_groups(aligner, text))
        assert b";".join(part.groups for part in aligner.words(f" {text}")).decode() == want
        monkeypatch.setattr(alignment, "NEAR_CHARS", rng.choice([2, 5, 1000]))
        parts = [aligner.range(*part) for part in alignment.byte_ranges(f" {text}", rng.randint(3, 20))]
        while len(parts) > 1:  # in any order
            k = rng.randrange(len(parts) - 1)
            parts[k : k + 2] = [alignment.compose(*parts[k : k + 2])]
        assert (parts[0].groups.decode(), parts[0].head, parts[0].tail) == (want, alignment.NONE, alignment.NONE)


def test_counts_of_links(spark, files, aligner):
    texts = [None, "", " ", "one two", "one two", "three\n\nfour  five", "a▁b", "hello wonderful world " * 2000, "x" * 9000, "中文。" * 2500]
    rows = [(None if k == 4 else k % 9, text, "x", None) for k, text in enumerate(texts)]
    groups = [plain_groups(aligner, text or "") or [] for text in texts]
    links = [[(a[-1], b[-1]) for a, b in found] for found in groups]
    counts, highest = Counter(link for found in links for link in found), defaultdict(int)
    for (_, b), count in counts.items():
        highest[b] = max(highest[b], count)
    want = Counter(
        (doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
         sum(counts[link] == highest[link[1]] for link in pairs), sum(counts[link] for link in pairs), shown(found))
        for (doc_id, *_), found, pairs in zip(rows, groups, links, strict=True)
    )
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert Counter(map(tuple, alignment.align_tokens(docs, *files, chunk_chars=3000).collect())) == want
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA), *files).count() == 0


def test_blocks_have_short_rows():
    block = alignment.Block()
    for number in range(600):
        block.add((number, 1000, 1000, 1000, ""), [(number * 1000 + k).to_bytes(8, "little") for k in range(1000)])
    batches = list(block.batches())
    assert max(batch.nbytes / batch.num_rows for batch in batches) < 2_000_000
    assert sum(batch.num_rows for batch in batches if batch.column("kind")[0].as_py() == alignment.TEXT) == 600
