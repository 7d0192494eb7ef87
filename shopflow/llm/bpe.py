"""Byte-pair encoding by forced boundaries, and decoding.

Byte-pair merges only ever build tokens of the vocabulary. Two neighbouring
bytes that stand side by side in no token can therefore never be merged, and a
text may be cut between them for certain. The resulting fragments are short and
repeat a lot, so each worker encodes a fragment once and looks it up afterwards.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.sources.tables import read_table

#: Fragments that one worker remembers before it starts afresh: more take memory, fewer take time.
REMEMBERED = 150_000
#: Fragments that the tokenizer gets at a time, as its results are many times their size.
AT_ONCE = 1000
#: Bytes of text that are handled at a time.
BLOCK_BYTES = 1 << 20
ASCII_SPACE = b"\t\n\x0b\x0c\r "


def byte_alphabet() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte.

    Printable Latin-1 bytes stand for themselves, all others for the code
    points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ForcedBoundaryEncoder:
    """Encodes and decodes with one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.path = path
        added = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        alphabet = byte_alphabet()
        self.tokens = [b""] * (1 + max([*spec["model"]["vocab"].values(), *added.values()]))
        for token, i in spec["model"]["vocab"].items():
            self.tokens[i] = bytes(alphabet[c] for c in token if c in alphabet)
        joined = np.ones((256, 256), bool)
        for token in self.tokens:
            pair = np.frombuffer(token, np.uint8)
            joined[pair[:-1], pair[1:]] = False
        for token, i in added.items():
            self.tokens[i] = token
        self.cuts = self._certain(joined).ravel()
        self.added = list(added)
        self.pieces = pa.array(self.tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in self.tokens])
        self.known: dict[bytes, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @staticmethod
    def _certain(never: np.ndarray) -> np.ndarray:
        """Of the pairs that no token holds, those where the word splitter can't notice a cut.

        It looks one character ahead after white space and treats an apostrophe
        by what precedes it, and it must not see half a character.
        """
        never = never.copy()
        space = np.frombuffer(ASCII_SPACE, np.uint8)
        keeps_space = np.ones(256, bool)
        keeps_space[space] = False
        may_be_space = np.zeros(256, bool)       # the last byte of non-ASCII white space
        may_be_space[space] = may_be_space[0x80:] = may_be_space[0x1C:0x20] = True
        never[np.ix_(may_be_space, keeps_space)] = False
        never[:, 0x80:0xC0] = False
        never[:, ord("'")] = False
        return never

    def fragments(self, data: bytes) -> list[bytes]:
        """The pieces between certain cuts; added tokens stay whole."""
        if len(data) < 2:
            return [data] if data else []
        codes = np.frombuffer(data, np.uint8).astype(np.uint16)
        at = self.cuts[(codes[:-1] << 8) | codes[1:]]
        for token in self.added:
            start = data.find(token)
            while start >= 0:
                at[start:start + len(token) - 1] = False
                start = data.find(token, start + len(token))
        ends = (np.flatnonzero(at) + 1).tolist()
        return [data[i:j] for i, j in zip([0, *ends], [*ends, len(data)], strict=True)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers."""
        cut = [self.fragments((t or "").encode("utf-8")) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [f for f in set().union(*cut) if f not in self.known]
        for i in range(0, len(new), AT_ONCE):
            part = new[i:i + AT_ONCE]
            coded = self.tokenizer.encode_batch_fast([f.decode() for f in part], add_special_tokens=False)
            self.known.update((f, np.array(e.ids, "<i4").tobytes()) for f, e in zip(part, coded, strict=True))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in cut]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of the id lists that `offsets` bound; bytes that aren't UTF-8 give U+FFFD."""
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])[offsets]
        data = memoryview(self.pieces.take(pa.array(ids)).buffers()[2] or b"")     # all tokens end to end
        return [str(data[i:j], "utf-8", "replace") for i, j in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> ForcedBoundaryEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ForcedBoundaryEncoder(path)


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one holds about BLOCK_BYTES of the given column, one row at least."""
    for batch in batches:
        n, at = batch.num_rows, 0
        step = max(1, int(n * BLOCK_BYTES / max(1, batch.column(column).nbytes)))
        while at < n:
            yield batch.slice(at, step)
            at += step


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id_col, ids): the token ids of every whole text, one row per input row.

    `tokenizer` is a byte-level vocabulary file in the tokenizers library's
    format, readable on every executor. A null text counts as empty and gives
    an empty list. Texts of added tokens such as an end mark become that token.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in _blocks(batches, 1):
            coded = encoder.encode(batch.column(1).to_pylist())
            offsets = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(coded), "<i4"))
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(offsets, ids)],
                                  ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col))


def decode_ids(coded: DataFrame, tokenizer: str, ids_col: str = "ids",
               text_col: str = "text") -> DataFrame:
    """The input with `text_col` added: the text that each list of token ids spells.

    A null or empty list gives an empty text.
    """
    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer)
        out, step = [pa.array([], pa.string())], 64
        for i in range(0, len(lists), step):
            part = lists.slice(i, step)
            offsets = np.cumsum([0, *part.value_lengths().fill_null(0).to_numpy()])
            out.append(pa.array(encoder.decode(part.flatten().to_numpy(), offsets), pa.string()))
        return pa.concat_arrays(out)

    return coded.withColumn(text_col, text(ids_col))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text of `docs`: doc_id, n_tokens and digests of ids and text."""
    back = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of the documents table.

    The vocabulary defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(read_table(spark, root, "documents"), path)
