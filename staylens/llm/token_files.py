"""Read and write a tokenised corpus as binary shards, ordered by document id.

Token ids are stored as their corpus-wide frequency rank, so the 256 most frequent take one byte each
(``stream_vbyte``). All integers are little-endian. A corpus folder contains:

- ``ids_by_rank.u32``: the lookup table from rank to token id.
- ``shard-*.tokens``: blocks of whole documents. A block has a header of five 32-bit integers (document count, null id
  count, control size, data size, CRC-32 of the body), followed by the 64-bit document ids, their 32-bit token counts,
  the control bytes and the data bytes.
- ``index``: a Parquet table with each block's ``file``, ``offset``, ``size`` and global token offset, ``start``.

Each task attempt writes its own file. The index is written last and lists only successful attempts, so a lost
executor can leave an orphaned file, but never missing or duplicate data.
"""

import math
import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import stream_vbyte
from staylens.llm.ragged import Ragged
from staylens.llm.tables import select_id_and_text
from staylens.llm.word_tokenizer import WordTokenizer
from staylens.llm.words import STRETCH_BYTES, TOKEN_ID_DTYPE, encode_by_word
from staylens.operators.running import running_sum, with_running_aggregates
from staylens.session import get_shuffle_partitions
from staylens.stores.folders import Folder
from staylens.workspace import materialize

_BLOCK_HEADER_FORMAT = "<5I"
_RANK_FILE = "ids_by_rank.u32"
_INDEX_SCHEMA = "file string, offset long, size long, start long"

# Shard sizes vary. Leave headroom so that a shard fits in one chunk and its distinct words are encoded only once.
_SHARD_BYTES = STRETCH_BYTES * 7 // 8


def write_token_files(
    docs: DataFrame, tokenizer_path: str | Path, eos_id: int, folder: str
) -> None:
    """Tokenise each row's text, append ``eos_id``, and write the corpus to ``folder``, which must not exist yet.

    ``tokenizer_path`` is a Hugging Face tokenizers file. If the tokenizer drops whitespace, each distinct word is
    encoded only once. A null or empty text produces just the EOS token. Rows with a null id sort first; rows with
    duplicate ids are all written, ordered by text.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(WordTokenizer(tokenizer_json).id_count, eos_id + 1)
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(folder)

    blocks = materialize(
        _tokenize_into_blocks(select_id_and_text(docs), tokenizer_json, eos_id)
    )
    ids_by_rank = _sort_ids_by_frequency(blocks, vocab_size)
    target.create()
    with _open_output_stream(f"{target.uri()}/{_RANK_FILE}") as output:
        output.write(ids_by_rank.tobytes())

    manifest = materialize(
        _write_shards(
            blocks, np.argsort(ids_by_rank).astype(TOKEN_ID_DTYPE), target.uri()
        )
    )
    end_offsets = with_running_aggregates(
        manifest, [], ["shard", "offset"], {"end": running_sum(F.col("n_tokens"))}
    )
    index = end_offsets.select(
        "file", "offset", "size", (F.col("end") - F.col("n_tokens")).alias("start")
    )
    index.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (packed 32-bit integers) for each document.

    ``start`` is the document's token offset in the corpus. A corrupt block fails the job.
    """
    uri = Folder(spark, folder).uri()

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_file(f"{path}/{_RANK_FILE}") as source:
            ids_by_rank = np.frombuffer(source.read(), TOKEN_ID_DTYPE)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                doc_ids, ranks = _unpack_block(
                    source.read_at(entry["size"], entry["offset"])
                )
            metadata = {
                "doc_id": doc_ids,
                "start": entry["start"] + ranks.offsets[:-1],
                "n_tokens": ranks.lengths,
            }
            yield pa.record_batch(
                {**metadata, "token_ids": ranks.looked_up(ids_by_rank).to_binary()}
            )

    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .repartition(get_shuffle_partitions(spark), "start")
    )
    return index.mapInArrow(
        read_blocks, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _tokenize_into_blocks(
    docs: DataFrame, tokenizer_json: str, eos_id: int
) -> DataFrame:
    """Tokenise into globally ordered blocks of ``doc_ids``, ``lengths``, and compressed ``ids`` and ``counts``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_json)
        for doc_ids, doc_tokens in encode_by_word(
            batches, tokenizer.split, tokenizer.encode
        ):
            token_ids = np.insert(doc_tokens.values, doc_tokens.offsets[1:], eos_id)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [doc_tokens.lengths + 1],
                    "ids": [zstandard.compress(token_ids.tobytes())],
                    "counts": [zstandard.compress(np.bincount(token_ids).tobytes())],
                }
            )

    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _SHARD_BYTES),
    )
    sorted_docs = docs.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_docs.mapInArrow(
        tokenize, "doc_ids array<long>, lengths array<long>, ids binary, counts binary"
    )


def _sort_ids_by_frequency(blocks: DataFrame, vocab_size: int) -> np.ndarray:
    """Return all token ids by descending frequency, breaking ties by ascending id."""

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for compressed in (
            compressed
            for batch in batches
            for compressed in batch["counts"].to_pylist()
        ):
            counts = np.frombuffer(zstandard.decompress(compressed), np.int64)
            totals[: len(counts)] += counts
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = blocks.select("counts").mapInArrow(
        sum_counts, "id long, count long"
    )
    # Safe to collect: at most one row per token id in the vocabulary.
    token_counts = (
        partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.bincount(
        token_counts["id"].to_numpy(), token_counts["count"].to_numpy(), vocab_size
    )
    return np.argsort(-frequencies, kind="stable").astype(TOKEN_ID_DTYPE)


def _write_shards(blocks: DataFrame, ranks_by_id: np.ndarray, uri: str) -> DataFrame:
    """Write one shard file per partition and return one metadata row per block."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, entries = TaskContext.get(), []
        filename = f"shard-{task.partitionId():07d}-{task.taskAttemptId()}.tokens"
        with _open_output_stream(f"{uri}/{filename}") as output:
            for doc_ids, lengths, compressed in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                ranks = ranks_by_id.take(
                    np.frombuffer(
                        zstandard.decompress(compressed.as_py()), TOKEN_ID_DTYPE
                    )
                )
                entry = {
                    "shard": task.partitionId(),
                    "file": filename,
                    "offset": output.tell(),
                    "n_tokens": len(ranks),
                }
                size = output.write(
                    _pack_block(
                        doc_ids.values,
                        Ragged.of_lengths(ranks, lengths.values.to_numpy()),
                    )
                )
                entries.append({**entry, "size": size})
        if entries:
            yield pa.RecordBatch.from_pylist(entries)

    return blocks.drop("counts").mapInArrow(
        write_partition,
        "shard long, file string, offset long, n_tokens long, size long",
    )


def _pack_block(doc_ids: pa.Array, ranks: Ragged) -> bytes:
    control, data = stream_vbyte.encode(ranks.values)
    metadata = (
        doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
        + ranks.lengths.astype("<u4").tobytes()
    )
    sizes = (len(doc_ids), doc_ids.null_count, len(control), len(data))
    body = metadata + control + data
    return struct.pack(_BLOCK_HEADER_FORMAT, *sizes, zlib.crc32(body)) + body


def _unpack_block(block: bytes) -> tuple[pa.Array, Ragged]:
    doc_count, null_count, control_size, data_size, checksum = struct.unpack_from(
        _BLOCK_HEADER_FORMAT, block
    )
    body = memoryview(block)[struct.calcsize(_BLOCK_HEADER_FORMAT) :]
    if (
        zlib.crc32(body) != checksum
        or len(body) != 12 * doc_count + control_size + data_size
    ):
        raise OSError("A block of the token files is damaged.")
    doc_ids = pa.array(
        np.frombuffer(body, "<i8", doc_count).copy(),
        mask=np.arange(doc_count) < null_count,
    )
    lengths = np.frombuffer(body, "<u4", doc_count, 8 * doc_count)
    encoded = body[12 * doc_count :]
    ranks = stream_vbyte.decode(
        encoded[:control_size], encoded[control_size:], int(lengths.sum())
    )
    return doc_ids, Ragged.of_lengths(ranks, lengths)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_output_stream(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_output_stream(path)
