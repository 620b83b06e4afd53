"""Token ids of documents as length-delimited binary records with an offset index.

A record is framed as

    length of the body      8 bytes, little endian
    checksum of the length  4 bytes
    body
    checksum of the body    4 bytes

so that a reader can skip from record to record and notice damage. A checksum is the CRC-32,
turned right by 15 bits plus a constant (masked), because a checksum of bytes that hold their own
checksum is weak. The body is the document id (8 bytes, and 1 byte that says whether there is one)
followed by the token ids, each in 2 bytes if the vocabulary fits, else in 4.

Documents lie in order, by default of their ids, over as many files as there are partitions. The
index, a Parquet table beside the files, has a row per record with file, offset and length: a
shuffled reader picks index rows and reads only those bytes.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MASK_DELTA = 0xA282EAD8
LENGTH, CHECK, ID = "<Q", "<I", "<?q"
INDEX = "file string, position long, doc_id long, offset long, length long, n_tokens long"
#: Bytes of records that a reader asks for at once.
READ_BYTES = 4_000_000


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    """A body with its length and checksums around it."""
    length = struct.pack(LENGTH, len(body))
    return b"".join((length, struct.pack(CHECK, masked_checksum(length)), body,
                     struct.pack(CHECK, masked_checksum(body))))


def unframe(data: bytes | memoryview, offset: int = 0) -> memoryview:
    """The body of the record at ``offset``; raises ValueError where a checksum fails."""
    data = memoryview(data)
    length, = struct.unpack_from(LENGTH, data, offset)
    start = offset + 12
    if masked_checksum(data[offset:offset + 8]) != _check_at(data, offset + 8):
        raise ValueError(f"damaged length at {offset}")
    body = data[start:start + length]
    if len(body) < length or masked_checksum(body) != _check_at(data, start + length):
        raise ValueError(f"damaged record at {offset}")
    return body


def _check_at(data: memoryview, offset: int) -> int:
    return struct.unpack_from(CHECK, data, offset)[0]


def pack_document(doc_id: int | None, ids: bytes) -> bytes:
    """The framed record of one document."""
    return frame(struct.pack(ID, doc_id is not None, doc_id or 0) + ids)


def unpack_document(body: memoryview, dtype: np.dtype) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of a record's body."""
    known, doc_id = struct.unpack_from(ID, body)
    return doc_id if known else None, np.frombuffer(body, dtype, offset=struct.calcsize(ID))


class WordCache:
    """Token ids of texts as packed bytes, working out each distinct word once.

    It suits tokenizers that ignore case, drop white space and cut there, and cut between letters and
    punctuation, so that what stands between two spaces or line ends has the same ids in every text.
    The cache starts anew when it holds ``most`` words, about 150 bytes each.
    """

    PUNCTUATION = ".,;:!?"

    def __init__(self, path: str, most: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = {t.content[0] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.most = most
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, word: str) -> bytes:
        """The ids of a word that stands alone."""
        core = word.rstrip(self.PUNCTUATION)
        if core.isalpha() and core != word:
            return self.one(core) + self.one(word[len(core):])
        steps = self.tokenizer
        if not self.special.isdisjoint(word):   # special tokens are found before all other steps
            ids = steps.encode(word, add_special_tokens=False).ids
        elif word.isascii() and word.isalpha():
            ids = [t.id for t in steps.model.tokenize(word.lower())]
        else:
            pieces = steps.pre_tokenizer.pre_tokenize_str(steps.normalizer.normalize_str(word))
            ids = [t.id for piece, _ in pieces for t in steps.model.tokenize(piece)]
        return np.array(ids, self.dtype).tobytes()

    def one(self, word: str) -> bytes:
        if word not in self.known:
            self.known[word] = self._ids(word)
        return self.known[word]

    def encode(self, text: str) -> bytes:
        """The ids of a text, packed."""
        words, known = text.replace("\n", " ").split(" "), self.known
        if len(known) > self.most:
            known = self.known = {"": b""}
        for word in words:
            if word not in known:
                known[word] = self._ids(word)
        return b"".join(map(known.__getitem__, words))


_caches: dict[str, WordCache] = {}


def word_cache(path: str) -> WordCache:
    """This process's cache for a tokenizer file; later tasks find it filled."""
    if path not in _caches:
        _caches[path] = WordCache(path)
    return _caches[path]


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
                  by_id: bool = True) -> DataFrame:
    """Encode every text, end it with ``end_id``, and write the records and their index.

    ``folder`` must be one that all executors reach, as a path or a URI; ``tokenizer`` is a file of
    the tokenizers library that every executor has. Returns the index as read back: ``file``,
    ``position`` (of the file in the order), ``doc_id``, ``offset``, ``length``, ``n_tokens``.

    With ``by_id`` the documents are put in ascending order of their ids. Without, they stay in the
    order they come in, which keeps a shuffle made before.

    A null text counts as empty and has the end id alone. Rows that repeat an id follow each other;
    rows without an id come first. An empty table gives an empty index. Other columns are ignored.
    A task that runs twice writes two files, and the index names one of them.
    """
    files, base = _filesystem(folder)
    files.create_dir(base, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer)
        end = np.array([end_id], cache.dtype).tobytes()
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        stream, offset = None, 0
        try:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = cache.encode(text.as_py() or "") + end
                    record = pack_document(doc_id, ids)
                    if stream is None:
                        target, folder_path = _filesystem(folder)
                        stream = target.open_output_stream(f"{folder_path}/{name}")
                    stream.write(record)
                    rows.append((doc_id, offset, len(record), len(ids) // cache.dtype.itemsize))
                    offset += len(record)
                ids, offsets, lengths, counts = zip(*rows) if rows else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(rows), pa.string()),
                     pa.array([part] * len(rows), pa.int64()),
                     *(pa.array(c, pa.int64()) for c in (ids, offsets, lengths, counts))],
                    ["file", "position", "doc_id", "offset", "length", "n_tokens"])
        finally:
            if stream is not None:
                stream.close()

    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    if by_id:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = f"{folder.rstrip('/')}/index"
    rows.mapInArrow(write, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


def read_records(index: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """Read the records that the rows of ``index`` name, in whatever order they come.

    Returns ``doc_id``, ``start`` (token ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers. ``index`` must be whole
    for ``start`` to be right. Raises ValueError where a record is damaged.
    """
    totals = index.groupBy("file", "position").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = (index.withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(starts, "file")
            .select("file", "offset", "length", (F.col("base") + F.col("start")).alias("start")))
    dtype = np.dtype(f"<u{id_bytes}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, base = _filesystem(folder)
        for batch in batches:
            out = []
            for name, group in groupby(zip(*(c.to_pylist() for c in batch.columns)),
                                       key=lambda r: r[0]):
                with source.open_input_file(f"{base}/{name}") as stream:
                    for data, at, start in _record_bytes(stream, list(group)):
                        doc_id, ids = unpack_document(unframe(data, at), dtype)
                        out.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))))
            columns = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _record_bytes(stream: pa.NativeFile, rows: list[tuple]) -> Iterator[tuple[bytes, int, int]]:
    """For each row of one file the bytes read, the record's place in them and its start.

    Records that follow each other are read together, up to ``READ_BYTES``.
    """
    i = 0
    while i < len(rows):
        first = rows[i][1]
        j, end = i, first
        while j < len(rows) and rows[j][1] == end and (j == i or end - first < READ_BYTES):
            end += rows[j][2]
            j += 1
        data = stream.read_at(end - first, first)
        for _, offset, _, start in rows[i:j]:
            yield data, offset - first, start
        i = j


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it; a plain path is a local or mounted one."""
    return fs.FileSystem.from_uri(folder.rstrip("/"))


def encode_documents(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
                     by_id: bool = True) -> DataFrame:
    """:func:`write_records` into ``folder``, then :func:`read_records` of all it wrote."""
    index = write_records(docs, folder, tokenizer, end_id, by_id)
    return read_records(index, folder, word_cache(tokenizer).dtype.itemsize)
