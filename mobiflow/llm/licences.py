"""Licence scans by canonical digests.

A text is brought to a canonical form: copyright lines go, case and
punctuation are levelled, and equivalent spellings become one.  Two licence
texts that differ only in those ways have the same digest, so a scan is a hash
join with the digests of known licences.  Whole documents are looked up, each of
their lines, since notices mostly stand on a line of their own, and every block
of lines, since a licence may stand inside a longer text and be wrapped in any way.

A block can only match if it has as many words as a known text.  Short hashes of
such blocks come from running sums, and only blocks whose short hash is known
get a digest.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mobiflow.llm.substrings import Runs
from mobiflow.llm.texts import documents, small_batches
from mobiflow.operators.joins import sized_broadcast

TEXTS = Path(__file__).parent / "licence_texts"
START_BLOCK = 4096

# Spellings that licence matching treats as equal, as beginnings of words.
SPELLINGS = {
    "licence": "license",
    "sublicence": "sublicense",
    "organis": "organiz",
    "authoris": "authoriz",
    "recognis": "recogniz",
    "merchantib": "merchantab",
    "favour": "favor",
    "honour": "honor",
    "programme": "program",
    "whilst": "while",
    "fulfil ": "fulfill ",
    "percent": "per cent",
    "https": "http",
}

# SPDX identifiers and the common names that notices use.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}

# Sentences that put a text under a licence.
NOTICES = [
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under {}.",
    "Released under the {}.",
    "Distributed under the {}.",
    "Available under the {}.",
    "This work is licensed under {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "This file is licensed under the {}.",
    "This project is licensed under the {}.",
    "This software is released under the {}.",
]

MIT_TEXT = """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_TEXT = """ISC License

Copyright (c) <year> <copyright holders>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""


def full_texts() -> list[tuple[str, str]]:
    """SPDX identifiers with complete licence texts.

    Each text also comes without its title and without the advice on how to
    apply it that follows the terms, since copies often lack them.
    """
    texts = {"MIT": MIT_TEXT, "ISC": ISC_TEXT} | {path.stem: path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    rows = []
    for spdx, text in texts.items():
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        for form in (text, terms + end, terms):
            rows += [(spdx, form), (spdx, form.strip().partition("\n\n")[2])]
    return rows


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text``: SPDX identifiers with full texts and notices."""
    rows = full_texts()
    rows += [(spdx, notice.format(name)) for spdx, names in NAMES.items() for name in [spdx, *names] for notice in NOTICES]
    rows += [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES]
    return spark.createDataFrame(rows, "licence string, text string")


# Lines that name an owner.  Wrapped licence text may also begin a line with
# "copyright notice" or with "(c)" as a list mark; such lines stay.
OWNER_MARK = re.compile(r"copyright|©|\(c\)|all rights reserved")
OWNER_LINE = re.compile(
    r"(?:(?!©)[\W\d_])*(?:"
    r"(?:copyright\b(?!\W+(?:holder|owner|notice))\s*(?:\(c\)|©|:|by\b|[<\[{]|.*\b\d{4}\b|.*\b(?:authors|contributors|inc|ltd|llc|gmbh)\b)"
    r"|©|\(c\)\s*(?:copyright|\d|<))(?!.*licen[sc]e)"
    r"|all rights reserved[\W_]*$)"
)
BETWEEN_WORDS = re.compile(r"(?:[^\w\n]|_)+")


def canonical_lines(text: str) -> list[list[bytes]]:
    """Canonical form of a text: each line's words without case, marks and variants."""
    text = text.lower()
    if OWNER_MARK.search(text):
        text = "\n".join("" if OWNER_LINE.match(line) else line for line in text.split("\n"))
    text = f" {BETWEEN_WORDS.sub(' ', text)} ".replace("\n", " \n ")
    for variant, usual in SPELLINGS.items():
        text = text.replace(f" {variant}", f" {usual}")
    return [line.split() for line in text.encode("utf-8", "replace").split(b"\n")]


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _known_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = []
        for licence, text in zip(batch.column("licence").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words = [word for line in canonical_lines(text or "") for word in line]
            if words:
                short = Runs(words).hash(np.array([0]), np.array([len(words)])).view(np.int64)[0]
                rows.append({"licence": licence, "digest": _digest(words), "words": len(words), "short": int(short)})
        if rows:
            schema = pa.schema({"licence": pa.string(), "digest": pa.string(), "words": pa.int64(), "short": pa.int64()})
            yield pa.RecordBatch.from_pylist(rows, schema)


def known_blocks(text: str, lengths: np.ndarray, shorts: np.ndarray) -> Iterator[tuple[str, str]]:
    """Scope and digest of a text's blocks of lines whose short hash is known.

    ``lengths`` has the word counts of known texts and ``shorts`` their short
    hashes, both sorted.
    """
    lines = canonical_lines(text)
    words = [word for line in lines for word in line]
    sizes = np.array([len(line) for line in lines if line], np.int64)
    ends = np.cumsum(sizes)
    starts, total = ends - sizes, len(words)
    lengths = lengths[: np.searchsorted(lengths, total, "right")]
    is_end = np.zeros(total + 1, bool)
    is_end[ends] = True
    runs = None
    for first in range(0, len(starts) if len(lengths) else 0, START_BLOCK):
        begin = starts[first : first + START_BLOCK]
        end = begin[:, None] + lengths
        row, column = np.nonzero(is_end[np.minimum(end, total)] & (end <= total))
        if not row.size:
            continue
        runs = runs or Runs(words)
        begin, end = begin[row], end[row, column]
        found = runs.hash(begin, end).view(np.int64)
        known = shorts[np.minimum(np.searchsorted(shorts, found), len(shorts) - 1)] == found
        for start, stop, line_end in zip(begin[known].tolist(), end[known].tolist(), ends[first + row[known]].tolist(), strict=True):
            digest = _digest(words[start:stop])
            if stop - start == total:
                yield "document", digest
            if stop == line_end and len(lines) > 1:
                yield "line", digest
            elif stop - start < total:
                yield "block", digest


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Known licences in documents.

    ``licences`` has ``licence, text``.  Returns ``doc_id, licence, scope,
    matches``: ``scope`` is ``document`` if the whole text is the licence,
    ``line`` if single lines of it are and ``block`` if several successive
    lines together are, and ``matches`` counts them.  Null and empty texts
    match nothing, repeated documents add up, and other columns are not read.
    Known texts are copied to the executors if they are few enough, and
    otherwise joined by a shuffle of digests; their short hashes, 8 bytes for
    each, always go to every task.
    """
    known = licences.select("licence", "text").mapInArrow(_known_digests, "licence string, digest string, words long, short long")
    known = known.distinct()
    shapes = known.select("words", "short").distinct().toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((np.unique(shapes["words"]), np.unique(shapes["short"])))
    id_type = docs.schema["doc_id"].dataType

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [
                (k, *block)
                for k, text in enumerate(batch.column("text").to_pylist())
                if text
                for block in known_blocks(text, *shared.value)
            ]
            if rows:
                at, scopes, digests = zip(*rows, strict=True)
                columns = [batch.column("doc_id").take(pa.array(at)), pa.array(scopes), pa.array(digests)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "scope", "digest"])

    schema = StructType([StructField("doc_id", id_type), StructField("scope", StringType()), StructField("digest", StringType())])
    return (
        docs.select("doc_id", "text")
        .mapInArrow(look, schema)
        .join(sized_broadcast(known.select("licence", "digest")), "digest")
        .groupBy("doc_id", "licence", "scope")
        .agg(F.count("*").alias("matches"))
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences in all documents of the corpus."""
    return scan_licences(documents(spark, data_dir), known_licences(spark))
