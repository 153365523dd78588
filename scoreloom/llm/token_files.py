"""Read and write a tokenised corpus as flat files that a training job can memory-map.

The corpus is a single sequence of token ids in ascending ``doc_id`` order, sharded at document boundaries.
All numbers are little-endian. The output directory contains:

* ``<shard>.tokens``: the token ids, as uint16 if the vocabulary fits and uint32 otherwise;
* ``<shard>.offsets``: each document's starting token offset in the shard, plus the final end offset, as uint64;
* ``<shard>.doc_ids``: each document's id, as int64;
* ``manifest.json``: the token dtype and the ordered shards, each with its ``base`` (global token offset).

Each task attempt writes its shard under a unique name. The manifest is written last and lists only the attempts
that Spark accepted, so a lost executor can leave orphaned files but cannot corrupt the corpus.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from scoreloom import files
from scoreloom.llm.batches import (
    MEGABYTE,
    to_list_array,
    split_batches_by_size,
    cache_per_worker,
    chunk_bounds,
)
from scoreloom.llm.corpus import select_texts
from scoreloom.llm.word_tokenizer import WordTokenizer, load_validated_tokenizer

BATCH_BYTES = 4 * MEGABYTE
TOKENS_PER_READ = 1 << 20
MANIFEST = "manifest.json"
PARTS = ("tokens", "offsets", "doc_ids")


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_file: str, end_id: int
) -> dict:
    """Write each document's token ids followed by ``end_id``, one shard per partition, and return the manifest.

    Null or empty text is stored as just ``end_id``, and an empty DataFrame produces a manifest with no shards.
    Raises ``FileExistsError`` if ``output_dir`` already contains a corpus. See the package docstring for how
    duplicate and missing document ids are handled.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} is no token id.")
    if files.exists(spark, f"{output_dir}/{MANIFEST}"):
        raise FileExistsError(f"{output_dir}/{MANIFEST}")
    tokenizer_data = load_validated_tokenizer(tokenizer_file)
    uri = files.resolve_arrow_uri(spark, output_dir)
    dtype = (
        "<u2"
        if max(end_id, *WordTokenizer(tokenizer_data).whole.get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    get_tokenizer = cache_per_worker(spark, WordTokenizer, tokenizer_data)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sized_batches = split_batches_by_size(batches, BATCH_BYTES)
        if (first_batch := next(sized_batches, None)) is None:
            return
        file_system, path = FileSystem.from_uri(uri)
        shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
        n_docs = 0
        n_tokens = 0
        with ExitStack() as stack:
            streams = (
                file_system.open_output_stream(f"{path}/{shard_name}.{ext}")
                for ext in PARTS
            )
            tokens, offsets, doc_ids = map(stack.enter_context, streams)
            offsets.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], sized_batches):
                ids = get_tokenizer().ids(batch["text"])
                ends = ids.offsets.to_numpy()[1:]
                tokens.write(
                    np.insert(ids.flatten().to_numpy().astype(dtype), ends, end_id)
                )
                offsets.write(
                    (np.arange(1, len(batch) + 1) + ends + n_tokens).astype("<u8")
                )
                doc_ids.write(batch["doc_id"].to_numpy().astype("<i8"))
                n_docs, n_tokens = n_docs + len(batch), n_tokens + int(ends[-1]) + len(
                    batch
                )
        yield pa.RecordBatch.from_pylist(
            [{"name": shard_name, "n_docs": n_docs, "n_tokens": n_tokens}]
        )

    files.create_folder(spark, output_dir)
    sorted_texts = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    shard_stats = sorted(
        sorted_texts.mapInArrow(
            write_shard, "name string, n_docs bigint, n_tokens bigint"
        ).collect()
    )
    base_offsets = accumulate((shard.n_tokens for shard in shard_stats), initial=0)
    shards = [
        shard.asDict() | {"base": base}
        for shard, base in zip(shard_stats, base_offsets)
    ]
    manifest = {"dtype": dtype, "end_id": end_id, "shards": shards}
    files.create_text_atomic(
        spark, f"{output_dir}/{MANIFEST}", json.dumps(manifest, indent=1)
    )
    return manifest


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read each document's corpus offset ``start``, ``n_tokens`` and ``ids`` (including the end id), one task per shard.

    ``ids`` is an array column, or a binary column of little-endian uint32 values if ``packed`` is set.
    """
    manifest = json.loads(files.read_text(spark, f"{input_dir}/{MANIFEST}"))
    uri = files.resolve_arrow_uri(spark, input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_idx in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield from _read_shard(
                uri, manifest["shards"][shard_idx], np.dtype(manifest["dtype"]), packed
            )

    n_shards = len(manifest["shards"])
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return spark.range(0, n_shards, 1, max(n_shards, 1)).mapInArrow(read_shards, schema)


def _read_shard(
    uri: str, shard: dict, dtype: np.dtype, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Read one shard, using memory mapping on a mounted file system and range reads on an object store."""
    file_system, path = FileSystem.from_uri(uri)
    open_file = (
        pa.memory_map
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_file
    )
    with ExitStack() as stack:
        tokens, offsets, doc_ids = (
            stack.enter_context(open_file(f"{path}/{shard['name']}.{ext}"))
            for ext in PARTS
        )
        expected_sizes = (
            shard["n_tokens"] * dtype.itemsize,
            8 * shard["n_docs"] + 8,
            8 * shard["n_docs"],
        )
        if (tokens.size(), offsets.size(), doc_ids.size()) != expected_sizes:
            raise OSError(
                f"The files of shard {shard['name']} do not have the sizes that the manifest gives."
            )
        bounds = np.frombuffer(offsets.read_buffer(), "<u8").astype(np.int64)
        counts = np.diff(bounds)
        for start, end in chunk_bounds(counts, TOKENS_PER_READ):
            ids = np.frombuffer(
                tokens.read_buffer((bounds[end] - bounds[start]) * dtype.itemsize),
                dtype,
            ).astype("<i4")
            yield pa.record_batch(
                {
                    "doc_id": np.frombuffer(doc_ids.read(8 * (end - start)), "<i8"),
                    "start": bounds[start:end] + shard["base"],
                    "n_tokens": counts[start:end],
                    "ids": (
                        _to_binary_array(ids, bounds[start : end + 1])
                        if packed
                        else to_list_array(ids, counts[start:end])
                    ),
                }
            )


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = ((bounds - bounds[0]) * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
