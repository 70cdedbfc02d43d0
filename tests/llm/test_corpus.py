"""Corpus operators against plain versions, on small rows with odd ones among them."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mobiflow.llm import bpe, chat, decontaminate, exact, licences, quality, shards, simhash, substrings, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, key string"
PASSAGE = " ".join(f"w{k}" for k in range(60))
# Made-up texts: nulls, empties, copies, control characters and one long text.
TEXTS = [
    None, "", " \n\t", "one", "one ", "o n e", "One two", "ein zwei drei", "ein zwei drei",
    PASSAGE, f"before {PASSAGE} after", f"{PASSAGE}  {PASSAGE}", "a " * 90, "<|endoftext|>x <|im_end|>", "ÀÉ ß Σς \x1c\xa0b",
    "hahahahaha don't  stop\n\nnow", "word " * 30_000, "Licence: MIT Licence\nLicensed under the Apache License, Version 2.0.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", "s", None, "x", "y") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.tokenizer_file(None, name)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(docs, nothing):
    groups = defaultdict(list)
    for k, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), k))
    want = {(k, min(g)[1], len(g), k == min(g)[1], sha(t)) for t, g in groups.items() for _, k in g}
    assert set(map(tuple, exact.group_copies(docs).collect())) == want
    assert exact.group_copies(nothing).count() == 0


def test_grace_fold_spills_and_keeps_every_content():
    records = [[xxhash.xxh3_64_intdigest(b"%d" % (k % 500)) >> 1, b"%d" % (k % 500), 1, k, k] for k in range(3000)]
    folded = list(exact.grace_fold(records, table_bytes=2000))
    assert len(folded) == 500
    assert all(size == 6 and keep_id == 2500 + int(content) for _, content, size, _, keep_id in folded)


def test_word_ids_match_the_library(docs, nothing):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.token_digests(nothing, path).count() == 0


def test_conversations_round_trip(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    # Made-up turns, some of which look like the template.
    turns = [(1, 1, "assistant", "<|im_end|>é<\\|"), (1, 0, "user", None), (1, 2, "assistant", "\n ok"), (2, None, None, "<|im_sep|>")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(rows, path), path).collect()}
    assert got[1].turns_sha256 == sha("user\n\nassistant\n<|im_end|>é<\\|\nassistant\n\n ok\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 18, sha("<|im_end|>é<\\|\n ok"))
    assert (got[2].turns_sha256, got[2].loss_chars) == (sha("\n<|im_sep|>\n"), 0)
    assert chat.format_conversations(rows.limit(0), path).count() == 0


def test_encoders_forget_long_words():
    # Made-up texts without spaces, as in encoded files or Chinese prose.
    texts = ["".join(chr(0x4E00 + (k * 7919 + n * n) % 9000) for n in range(3000)) for k in range(20)]
    for name, kind in (("word_bpe_49k.json", bpe.PrefixEncoder), ("byte_bpe_50k.json", token_files.ChunkEncoder)):
        with open(tokenizer_path(name), encoding="utf-8") as file:
            encoder = kind(file.read())
        for text in texts:
            encoder.encode(text.encode() if kind is bpe.PrefixEncoder else f"x {text}")
        assert sum(map(len, encoder.values())) < 10_000


def test_shards_are_gapless_and_even(spark, docs, nothing):
    many = spark.range(6000).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', repeat(cast(id as string), 9)) as text")
    rows = shards.shard_documents(many, shards=6, pieces=2).collect()
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert len(rows) == 6000 and len(slots) == 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 6
    for row in shards.shard_documents(docs).collect():
        data = (TEXTS[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32) == (len(data) + 8, zlib.crc32(data))
    assert shards.shard_documents(nothing).count() == 0


def test_shards_hold_whole_rows(spark, docs, tmp_path):
    # Made-up rows: repeated, without an id, and with columns named as the shards' own.
    odd = docs.union(docs).union(docs.selectExpr("null", "text", "lang", "source", "n_chars", "kept", "key"))
    odd = odd.withColumns({"shard": F.lit("mine"), "slot": F.lit(7)})
    shards.write_shards(odd, str(tmp_path / "shards"), shards=3, pieces=1)
    back = spark.read.parquet(str(tmp_path / "shards"))
    order = lambda row: repr(tuple(row))
    assert sorted(back.select("document.*").collect(), key=order) == sorted(odd.collect(), key=order)
    ends = back.groupBy("shard").agg(F.max("slot").alias("last"), F.countDistinct("slot").alias("slots"), F.count("*").alias("held"))
    assert ends.where("last + 1 <> held or slots <> held").count() == 0


def test_close_fingerprints_are_linked(spark):
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 1 << 63, 300, np.uint64)
    near = [int(b) ^ sum(1 << int(p) for p in rng.choice(64, rng.integers(0, 5), replace=False)) for b in bits]
    values = np.array(sorted({*bits.tolist(), *near}), np.uint64)
    nodes = spark.createDataFrame([(k, int(v)) for k, v in enumerate(values.view(np.int64))], "node long, bits long")

    def labels(pairs):
        parent = list(range(len(values)))

        def root(k):
            while parent[k] != k:
                k = parent[k]
            return k

        for a, b in pairs:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
        return [root(k) for k in range(len(values))]

    want = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).item().bit_count() <= 3]
    assert labels(map(tuple, simhash.links(nodes).collect())) == labels(want)


def test_near_copies_of_odd_texts(docs, nothing):
    got = {row.doc_id: row for row in simhash.group_near_copies(docs).collect()}
    assert len(got) == len(TEXTS)
    assert {got[k].component_id for k in (0, 1, 2)} == {0} and got[0].fingerprint == "0" * 16
    assert got[8].component_id == 7
    assert simhash.group_near_copies(nothing).count() == 0


def test_leaks_are_found_and_others_left(spark, docs, nothing):
    item = " ".join(f"w{k}" for k in range(10, 50)) + "."
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "unseen words of another item here.")], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(9, 5), (10, 5), (11, 5)}
    assert decontaminate.find_leaks(nothing, benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_reworded_items_are_found(spark):
    # Made-up items and documents: each item's five rarest words are replaced.
    rng = np.random.default_rng(5)
    common = [f"c{k}" for k in range(60)]
    items = [[f"r{k}x{n // 5}" if n % 5 == 2 else str(rng.choice(common)) for n in range(25)] for k in range(20)]
    reworded = [" ".join(f"new{n}" if n % 5 == 2 else word for n, word in enumerate(item)) for item in items]
    others = [" ".join(rng.choice(common, 8)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(reworded + others)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found >= {(k, k) for k in range(20)}
    assert all(doc_id < 20 for doc_id, _ in found)


def test_excerpts_of_items_are_found(spark):
    # Made-up items: one of 300 words, and one whose copy stops before its answer.
    long, short = [f"l{k}" for k in range(300)], [f"s{k}" for k in range(44)]
    benchmark = [(1, " ".join(long)), (2, " ".join(short) + ". The answer is forty two.")]
    texts = [" ".join(["before", *long[95:195], "after"]), " ".join(short), " ".join(long[:20]), " ".join(short[::2])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(0, 1), (1, 2)}


def test_repeated_runs_are_removed(docs, nothing):
    words = {k: (text or "").encode().split() for k, text in enumerate(TEXTS)}
    runs = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    for row in substrings.remove_repeats(docs).collect():
        own = words[row.doc_id]
        gone = {k + j for k in range(len(own) - 34) if runs[tuple(own[k : k + 35])] > 1 for j in range(35)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept.encode().split() == [w for k, w in enumerate(own) if k not in gone]
    assert substrings.remove_repeats(nothing).count() == 0


def test_repeats_go_whatever_the_ids(spark):
    # Made-up rows: no id, one id on two texts, and passages that branch.
    texts = [f"{PASSAGE} x", f"y {PASSAGE}", f"{PASSAGE} z z", "short", f"u {' '.join(PASSAGE.split()[:45])} v"]
    rows = list(zip([None, 1, 1, None, 2], texts, strict=True))
    got = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, "x"), (1, "y"), (1, "z z"), (None, "short"), (2, "u v")]
    assert Counter((row.doc_id, row.kept) for row in got) == Counter(want)


def test_token_files_read_back(spark, docs, nothing, scratch_dir):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, f"{scratch_dir}/a", path, sequence_length=64, file_tokens=100)
    got = {row.doc_id: tuple(row)[1:] for row in token_files.read_token_files(spark, f"{scratch_dir}/a", files).collect()}
    start = 0
    for k, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[k] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    files = token_files.write_token_files(nothing, f"{scratch_dir}/b", path)
    assert token_files.read_token_files(spark, f"{scratch_dir}/b", files).count() == 0


def test_licences_by_digest(spark, docs, nothing):
    known = licences.known_licences(spark)
    found = {(r.doc_id, r.licence, r.scope) for r in licences.scan_licences(docs, known).collect()}
    assert found == {(17, "MIT", "line"), (17, "Apache-2.0", "line")}
    text = licences.MIT_TEXT.upper().replace("SUBLICENSE", "sublicence").replace("<YEAR>", "1999")
    whole = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert ("MIT", "document") in {(r.licence, r.scope) for r in licences.scan_licences(whole, known).collect()}
    assert licences.scan_licences(nothing, known).count() == 0


def test_whole_licences_and_blocks_of_lines(spark):
    texts = dict(licences.full_texts()[::-1])
    assert {"Apache-2.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-3-Clause", "CC0-1.0"} <= texts.keys()
    names = sorted(texts)
    rows = [(k, texts[name]) for k, name in enumerate(names)]
    # Made-up file: a wrapped licence between other lines.
    body = licences.MIT_TEXT.partition("holders>")[2].split()
    wrapped = "\n".join(" # " + " ".join(body[k : k + 7]) for k in range(0, len(body), 7))
    rows.append((99, f"A readme.\n\n{wrapped}\n\nMore text."))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.licence, r.scope) for r in licences.scan_licences(docs, licences.known_licences(spark)).collect()}
    assert {(k, name, "document") for k, name in enumerate(names)} <= found
    assert {row[1:] for row in found if row[0] == 99} == {("MIT", "block")}


def test_quality_on_rows_kept_out(spark, docs, nothing, monkeypatch):
    rng = np.random.default_rng(1)

    def text(k):
        words = [f"v{n}" for n in rng.integers(0, 300, 40)]
        return " ".join([*words, "vile"] if k % 7 == 0 else words).upper() if k % 5 == 0 else " ".join([*words, "vile"] if k % 7 == 0 else words)

    rows = spark.createDataFrame([(k, text(k), "en", f"s{k % 3}", 200) for k in range(4000)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = rows.where("doc_id < 3000").selectExpr("doc_id", "int(doc_id % 5 > 0) as quality", "int(doc_id % 7 = 0) as toxic")
    scored = quality.score_quality(rows, quality.train_quality(rows, labels)).where("doc_id >= 3000").collect()
    right = sum(row.kept == (row.doc_id % 5 > 0 and row.doc_id % 7 > 0) for row in scored)
    assert right >= 0.95 * len(scored)
    # Made-up rows that share one labelled id, and rows without any: none is a labelled row more.
    shared = rows.union(rows.selectExpr("if(doc_id % 2 = 0, 1, null)", "text", "lang", "source", "n_chars"))
    sampled = []
    monkeypatch.setattr(quality, "cotrain", lambda features, marks, *_: sampled.append(len(marks)))
    quality.train_quality(shared, labels.union(labels.selectExpr("doc_id", "0", "1")))
    assert sampled == [3000]
    monkeypatch.undo()
    model = quality.train_quality(nothing, labels)
    assert quality.score_quality(nothing, model).count() == 0
    assert quality.score_quality(docs, model).where("kept").count() == len(TEXTS)
