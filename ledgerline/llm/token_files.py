"""Token ids as Parquet files that can be read by document, by position or without the ids.

Every document is one row: its id, its part of the files, the tokens ahead of it there, their number, and
a list of ids.  The ids are dictionary encoded (a vocabulary of 50,000 takes two bytes an id before
compression) or, for larger vocabularies, delta encoded; row groups and pages have set
sizes, and page indexes let a reader skip to the pages of a few documents.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import doc_id, keyed, map_batches

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 1 << 18
# Words whose ids a worker remembers before it starts anew.
REMEMBERED = 250_000
MARKS = ".,;:!?"
_docs_a_batch = 1000


def byte_letters() -> dict[int, int]:
    """The character that byte-level tokenizers write for each byte: itself if it is printable, else 256 and on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in plain)}


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word only once.

    Such a tokenizer never joins two words at a single space or line break between other characters, nor
    a letter and the mark after it.  So the ids of a text with no other white space are those of its
    words, each with the sign before it, and those of a word with a mark are the word's and the mark's.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = byte_letters()
        self.codes = [k.to_bytes(4, "little") for k in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.marks = dict(zip(MARKS, self._encode(list(MARKS)), strict=True))
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words.  A first word starts with a carriage return, which is not encoded."""
        marked = {w for w in words if w[-1] in self.marks and w[:-1].isalpha()}
        new = (words - marked) | {stem for w in marked if (stem := w[:-1]) not in self.known}
        model, letters, codes, space = self.tokenizer.model, self.letters, self.codes, chr(self.letters[ord(" ")])
        for w in filter(str.isalpha, new):  # one word of letters needs no splitting, only the model
            # The tokenizer writes ASCII letters as they are.
            tokens = model.tokenize(space + w if w.isascii() else space + w.encode().decode("latin-1").translate(letters))
            self.known[w] = b"".join([codes[t.id] for t in tokens])
        new = [w for w in new if not w.isalpha()]
        texts = [w if w[0] == "\n" else w[1:] if w[0] == "\r" else " " + w for w in new]
        self.known.update(zip(new, self._encode(texts), strict=True))
        self.known.update({w: self.known[w[:-1]] + self.marks[w[-1]] for w in marked})

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut: list[list[str] | None] = []
        if len(self.known) > REMEMBERED:
            self.known = {}
        new: set[str] = set()
        for text in texts:
            words = None
            if text and text.replace("\n", " ") == " ".join(text.split()):
                words = text.replace("\n", " \n").split(" ")
                words[0] = "\r" + words[0]
                new.update(words)
            cut.append(words)
        self._learn(new.difference(self.known))
        whole = iter(self._encode([t for t, w in zip(texts, cut, strict=True) if w is None]))
        return [next(whole) if w is None else b"".join(map(self.known.__getitem__, w)) for w in cut]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, which lasts for all its tasks."""
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      encoding: str = "dictionary", files: int | None = None) -> None:
    """Encode every text and write the ids, in order of document id, to new files below ``path``.

    ``tokenizer`` is the tokenizer's JSON file.  A NULL text is empty; each document ends with ``end_id``.
    Documents without an id come first; equal ids are ordered by a hash of their text.
    ``encoding`` is ``dictionary`` or ``delta``.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = f.read()
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = keyed(docs).repartitionByRange(files, "doc", "row").sortWithinPartitions("doc", "row")
    rows = rows.select(F.spark_partition_id().alias("part"), "doc", "text")
    end = np.array([end_id], "<u4").tobytes()
    written: dict[int, int] = {}  # tokens of each part so far: one task encodes a part, in order

    def encode(batch):
        encode_texts = encoder(vocabulary)
        for lo in range(0, len(batch), _docs_a_batch):
            some = batch.slice(lo, _docs_a_batch)
            ids = [x + end for x in encode_texts([t or "" for t in some["text"].to_pylist()])]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            part = some["part"][0].as_py()
            ahead = offsets[:-1] + written.get(part, 0)
            written[part] = written.get(part, 0) + int(offsets[-1])
            yield [some["part"], some["doc"], pa.array(ahead), pa.array(sizes), tokens]

    encoded = map_batches(rows, encode, "part int, doc long, ahead long, n_tokens long, tokens array<int>")
    (encoded.select("part", doc_id(), "ahead", "n_tokens", "tokens").write
     .option("compression", "zstd")
     .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
     .option("parquet.writer.version", "PARQUET_1_0" if encoding == "dictionary" else "PARQUET_2_0")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.page.row.count.limit", 1000).parquet(path))


def read_tokens(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """Per document: id, ``start`` in the whole token stream, number of tokens, and the tokens.

    Columns that are not used are not read, so lengths and positions come without the ids.  Bounds
    on the id reach the files' statistics and page indexes.
    """
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    if first_doc is not None:
        rows = rows.where(F.col("doc_id") >= first_doc)
    if last_doc is not None:
        rows = rows.where(F.col("doc_id") <= last_doc)
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("base") + F.col("ahead")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``read_tokens`` with the CRC-32 of the ids, as little-endian unsigned 32-bit integers, in their place."""
    def check(batch):
        column = batch["tokens"]
        values, offsets = column.values.to_numpy(zero_copy_only=False).astype("<u4"), column.offsets.to_numpy()
        yield [batch["doc_id"], batch["start"], batch["n_tokens"],
               [zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets, offsets[1:], strict=False)]]

    return map_batches(tokens, check, "doc_id long, start long, n_tokens long, ids_crc32 long")
