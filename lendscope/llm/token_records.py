"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

All numbers are little-endian. A ``.records`` file is a sequence of frames::

    uint64  payload length
    uint32  masked CRC-32 of the length field
    payload int64 doc_id, uint8 has_id flag, uint8 bytes per token id (2 or 4), token ids
    uint32  masked CRC-32 of the payload

The sidecar ``.index`` file has two uint64 values per record: its byte offset and its token offset
within the file. The ``manifest`` Parquet table lists the files in order with their global token offsets.

Each task attempt writes to unique file names, and only files from successful attempts are added to
the manifest. A lost executor can leave orphan files, but readers never see them. The directory must
be accessible to both Spark and PyArrow, such as a shared mount, HDFS or an object store.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.arrays import split_batches
from lendscope.llm.columns import select_id_and_text, text_hash
from lendscope.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, broadcast_encoder
from lendscope.operators.running import running_totals
from lendscope.sources.folders import Folder, escape_glob

FILE_BYTES = 128 * 2**20
BUFFER_BYTES = 4 * 2**20

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_FORMAT = "<q?B"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_DTYPE = np.dtype("<u8")
# Added to the rotated CRC so that the checksum stays reliable for data with embedded checksums.
_MASK_DELTA = 0xA282EAD8

_FILE_STATS_SCHEMA = "task long, number long, file string, records long, tokens long"
_RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

Record = tuple[int | None, np.ndarray]


class CorruptRecordError(ValueError):
    """Raised when a frame is truncated or fails checksum validation."""


def write_records(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    *,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize the documents and write one record per document, in ascending ``doc_id`` order.

    Each record ends with ``end_id``; a null or empty text produces only that token. Documents are
    never split or truncated. Null ids sort first, ties on ``doc_id`` are broken by text hash, and
    duplicate rows are preserved. Other columns are ignored. Empty input produces an empty
    manifest. ``output_dir`` must not already contain a manifest.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, output_dir).path
    if Folder(spark, output_dir).find("manifest"):
        raise FileExistsError(f"{output_dir} already holds records.")
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        records = _encode_documents(batches, encoder.value)
        for file_number, first_record in zip(count(), records):
            file_name = f"part-{partition_id:07d}-{file_number:04d}-{attempt_id}"
            file_stats = _write_file(
                f"{output_dir}/{file_name}", chain([first_record], records), file_bytes
            )
            entry = {
                "task": partition_id,
                "number": file_number,
                "file": file_name,
                **file_stats,
            }
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = ["doc_id", "text_hash"]
    df = select_id_and_text(docs, text_hash().alias("text_hash"))
    files = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _FILE_STATS_SCHEMA)
    )
    manifest = running_totals(files, ["tokens"], ["task", "number"])
    manifest.drop("task", "number", "tokens_total").write.parquet(
        f"{output_dir}/manifest"
    )


def read_records(spark: SparkSession, records_dir: str) -> DataFrame:
    """Scan each file sequentially, raising ``CorruptRecordError`` on a corrupt frame.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``, packed as
    little-endian uint32 values.
    """
    records_dir = Folder(spark, records_dir).path

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Record]]:
        for file_info in _rows(batches):
            token_offset = file_info["tokens_before"]
            filesystem, path = _resolve_filesystem(
                f"{records_dir}/{file_info['file']}.records"
            )
            with filesystem.open_input_stream(path, buffer_size=BUFFER_BYTES) as stream:
                for _ in range(file_info["records"]):
                    doc_id, token_ids = read_frame(stream)
                    yield token_offset, (doc_id, token_ids)
                    token_offset += len(token_ids)

    return _files(spark, records_dir).mapInArrow(
        lambda batches: _batch_records(scan_files(batches)), _RECORD_SCHEMA
    )


def read_index(spark: SparkSession, records_dir: str) -> DataFrame:
    """Return one row per record with its ``file``, byte ``offset`` and global token offset (``start``)."""
    records_dir = Folder(spark, records_dir).path

    def load_index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info in _rows(batches):
            filesystem, path = _resolve_filesystem(
                f"{records_dir}/{file_info['file']}.index"
            )
            with filesystem.open_input_stream(path) as stream:
                entries = np.frombuffer(stream.read(), _INDEX_DTYPE).astype(np.int64)
            offsets, starts = entries.reshape(file_info["records"], 2).T
            file_names = pa.repeat(file_info["file"], len(offsets))
            starts = starts + file_info["tokens_before"]
            yield pa.record_batch(
                {"file": file_names, "offset": offsets, "start": starts}
            )

    return _files(spark, records_dir).mapInArrow(
        load_index_files, "file string, offset long, start long"
    )


def read_shuffled(spark: SparkSession, records_dir: str, seed: int) -> DataFrame:
    """Return the rows of ``read_records`` in a seeded random order. Only the index is shuffled."""
    records_dir = Folder(spark, records_dir).path

    def fetch_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Record]]:
        filesystem, root = _resolve_filesystem(records_dir)
        for file_name, entries in groupby(
            _rows(batches), key=lambda entry: entry["file"]
        ):
            with filesystem.open_input_file(f"{root}/{file_name}.records") as file:
                for entry in entries:
                    file.seek(entry["offset"])
                    yield entry["start"], read_frame(file)

    shuffled_index = read_index(spark, records_dir).orderBy(
        F.xxhash64(F.lit(seed), "start"), "start"
    )
    return shuffled_index.mapInArrow(
        lambda batches: _batch_records(fetch_records(batches)), _RECORD_SCHEMA
    )


def encode_frame(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one record, using two bytes per token id if all of them fit in uint16."""
    width = 2 if token_ids.max(initial=0) < 2**16 else 4
    header = struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
    payload = header + token_ids.astype(f"<u{width}").tobytes()
    length_prefix = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [
            length_prefix,
            _masked_checksum(length_prefix),
            payload,
            _masked_checksum(payload),
        ]
    )


def read_frame(stream: pa.NativeFile) -> Record:
    """Read the record at the current position, validating the length prefix before using it."""
    length = int.from_bytes(_read_checked(stream, _LENGTH_BYTES), "little")
    payload = _read_checked(stream, length)
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_HEADER_BYTES
    )


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def _read_checked(stream: pa.NativeFile, length: int) -> bytes:
    data = stream.read(length + _CHECKSUM_BYTES)
    if data[length:] != _masked_checksum(data[:length]):
        raise CorruptRecordError(
            "A record is cut short or does not match its checksum."
        )
    return data[:length]


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[Record]:
    for batch in split_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]), strict=True
        )


def _write_file(
    base_path: str, records: Iterable[Record], file_bytes: int
) -> dict[str, int]:
    """Write records until ``file_bytes`` is reached, then the index. Remaining records are not consumed."""
    filesystem, path = _resolve_filesystem(base_path)
    filesystem.create_dir(path.rpartition("/")[0])
    index, offset, num_tokens = [], 0, 0
    with filesystem.open_output_stream(
        f"{path}.records", buffer_size=BUFFER_BYTES
    ) as stream:
        for doc_id, token_ids in records:
            index.append((offset, num_tokens))
            offset += stream.write(encode_frame(doc_id, token_ids))
            num_tokens += len(token_ids)
            if offset >= file_bytes:
                break
    with filesystem.open_output_stream(f"{path}.index") as stream:
        stream.write(np.array(index, _INDEX_DTYPE).tobytes())
    return {"records": len(index), "tokens": num_tokens}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and path."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else path)


def _files(spark: SparkSession, records_dir: str) -> DataFrame:
    """Read the manifest and repartition it to roughly one file per task."""
    manifest = spark.read.parquet(f"{escape_glob(records_dir)}/manifest")
    return manifest.repartition(max(manifest.count(), 1))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batch_records(records: Iterator[tuple[int, Record]]) -> Iterator[pa.RecordBatch]:
    int_fields = dict.fromkeys(("doc_id", "start", "n_tokens"), pa.int64())
    schema = pa.schema({**int_fields, "ids": pa.binary()})
    rows, batch_bytes = [], 0
    for token_offset, (doc_id, token_ids) in records:
        rows.append(
            (
                doc_id,
                token_offset,
                len(token_ids),
                token_ids.astype(TOKEN_ID_DTYPE).tobytes(),
            )
        )
        batch_bytes += len(token_ids) * TOKEN_ID_DTYPE.itemsize + _HEADER_BYTES
        if batch_bytes >= BUFFER_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema)
