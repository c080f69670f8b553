"""Token-ID files with shuffled byte planes.

Texts are encoded in ``doc_id`` order and packed into chunks of whole documents. A chunk's
ids are cut into blocks of fixed size, each block is transposed into its four byte planes,
and every plane is compressed on its own: high bytes are nearly constant, so they shrink to
almost nothing. The files are Parquet, so Spark commits them; beside the planes, each chunk
row holds its index: the documents in it and where their ids begin.
"""

from __future__ import annotations

import os
from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platewise.llm.tables import small

BLOCK_IDS = 1 << 16
CHUNK_IDS = 4 * BLOCK_IDS
REMEMBERED = 1_000_000
#: Where a blank, line end, stop or comma might not begin a token of its own.
TANGLED = r"[^\p{L}\p{N}][.,]|[\s\x{b}\x{85}\p{Z}]{2}"
BEGINS_WORD = np.isin(np.arange(256), list(b" \n.,"))
#: Bytes of text, about, that are cut into words at a time.
CUT_BYTES = 1 << 25


def byte_letters() -> dict[int, int]:
    """The letters by which a byte-level vocabulary spells the 256 bytes: printable ones stand
    for themselves, the others follow from code point 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class WordIds(dict):
    """The ids of words in UTF-8, each encoded when it is first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word.decode().lstrip(" ").isalpha():  # needs no further splitting, so the vocabulary's model can take it
            ids = [t.id for t in self.model.tokenize(word.decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode_batch_fast([word.decode()], add_special_tokens=False)[0].ids
        self[word] = out = array("I", ids).tobytes()
        return out


class TextEncoder:
    """Encodes whole texts, asking the tokenizer only once for words that come again.

    A byte-level tokenizer splits before a blank, line end, stop or comma that follows a
    letter or digit, and after a line end, so the pieces between such places encode on their
    own. Texts in which these places are not clear, or which spell a special token, are
    encoded in one go.
    """

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        pre = self.tokenizer.pre_tokenizer
        self.splits = self.tokenizer.normalizer is None and pre is not None and pre.pre_tokenize_str("ab, c.\nd") == [
            ("ab", (0, 2)), (",", (2, 3)), ("Ġc", (3, 5)), (".", (5, 6)), ("Ċ", (6, 7)), ("d", (7, 8))]
        self.known = WordIds(self.tokenizer)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as unsigned 32-bit integers; a null text is empty."""
        texts = texts.fill_null("")
        clear = pc.invert(pc.match_substring_regex(texts, TANGLED)) if self.splits else pa.array([False] * len(texts))
        for special in self.special:
            clear = pc.and_not(clear, pc.match_substring(texts, special))
        by_words = iter(self.by_words(texts.filter(clear)))
        return [next(by_words) if ok else self.in_one_go(text.as_py()) for ok, text in zip(clear.to_pylist(), texts)]

    def in_one_go(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def by_words(self, texts: pa.Array) -> list[bytes]:
        """The texts' bytes are cut in place; each different word is looked up once."""
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)])
        letters = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        begins = BEGINS_WORD[letters]
        begins[1:] |= letters[:-1] == ord("\n")
        begins[ends[:-1][ends[:-1] < len(letters)]] = True
        at = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(np.append(at, len(letters))), pa.py_buffer(letters)])
        words = words.dictionary_encode()
        found = pa.array(map(self.known.__getitem__, words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        _, starts, ids = found.buffers()
        cuts = np.frombuffer(starts, np.int64)[np.searchsorted(at, ends)].tolist()
        ids = memoryview(ids) if ids else b""
        return [bytes(ids[a:b]) for a, b in zip(cuts, cuts[1:])]


_encoders: dict[str, TextEncoder] = {}


def bounded(batch: pa.RecordBatch, size: int = CUT_BYTES) -> list[pa.RecordBatch]:
    """The rows of (doc_id, text) in parts of about ``size`` bytes of text."""
    part = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0)) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    return [batch.slice(a, b - a) for a, b in zip(starts, [*starts[1:], len(part)])]


def shuffle_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> list[bytes]:
    pack = zstandard.ZstdCompressor(level=1).compress
    size = 4 * block_ids
    return [pack(plane.tobytes()) for at in range(0, len(ids), size)
            for plane in np.frombuffer(ids[at:at + size], np.uint8).reshape(-1, 4).T]


def join_planes(planes: list[bytes]) -> bytes:
    unpack = zstandard.ZstdDecompressor().decompress
    return b"".join(np.array([np.frombuffer(unpack(p), np.uint8) for p in planes[at:at + 4]]).T.tobytes()
                    for at in range(0, len(planes), 4))


def _packer(file: str, end_id: int, id_type: pa.DataType, names: list[str]):
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        encode = _encoders.get(file) or _encoders.setdefault(file, TextEncoder(file))
        shard, first, docs, sizes, ids, held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def chunk():
            columns = [[shard], [first], [docs], [sizes], [shuffle_planes(b"".join(ids))]]
            types = [pa.int32(), pa.int64(), pa.list_(id_type), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for part in (part for batch in batches for part in bounded(batch)):
            for doc, own in zip(part.column(0).to_pylist(), encode(part.column(1))):
                own += end
                docs.append(doc)
                sizes.append(len(own) // 4)
                ids.append(own)
                held += len(own) // 4
                if held >= CHUNK_IDS:
                    yield chunk()
                    first, docs, sizes, ids, held = first + held, [], [], [], 0
        if docs:
            yield chunk()
    return pack


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids, in ascending
    ``doc_id`` order, to a new folder ``path``.

    ``end_id`` follows each document. A null text is empty, a null doc_id comes first, and
    rows that repeat an id are written one after another, in text order. The tokenizer's
    file must be readable at the same path on every executor.
    """
    id_type = docs.schema["doc_id"].dataType
    names = ["shard", "first", "doc_ids", "sizes", "planes"]
    schema = f"shard int, first bigint, doc_ids array<{id_type.simpleString()}>, sizes array<bigint>, planes array<binary>"
    from pyspark.sql.pandas.types import to_arrow_type

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(_packer(tokenizer_file, end_id, to_arrow_type(id_type), names), schema)
     .write.option("compression", "none").parquet(path))


def _unpack(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = memoryview(join_planes(row["planes"]))
            ends = list(accumulate(row["sizes"]))
            starts = [0, *ends[:-1]]
            doc_ids = pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([row["before"] + row["first"] + s for s in starts], pa.int64()), pa.array(row["sizes"], pa.int64()),
                 pa.array([bytes(ids[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it),
    n_tokens, and ids (little-endian unsigned 32-bit integers)."""
    chunks = spark.read.parquet(path)
    sizes = chunks.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = sizes.select(F.col("shard").alias("of"), (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    id_type = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    return (chunks.join(small(before), F.col("shard") == F.col("of")).select("before", "first", "doc_ids", "sizes", "planes")
            .mapInArrow(_unpack, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary"))
