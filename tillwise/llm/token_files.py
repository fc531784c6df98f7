"""Arrow files of fixed-length token sequences, for zero-copy random access during training.

A dataset is a folder of ``shard-NNNNNN.arrow`` files plus a ``manifest`` table, which is written last and lists them
in order. Each file is an Arrow stream with a footer that indexes its batches. All batches except a file's last have
the same number of rows, so a sequence can be located by integer division. Each row contains:

- ``input_ids``: a fixed-size list of token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
- ``attention_mask``: a fixed-size list of booleans, false for the padding in a file's last sequence;
- ``doc_ids`` and ``doc_starts``: the ids and offsets of the documents that start in the sequence.

Tasks read and write the files through Arrow file systems, so the folder must be accessible through one.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.errors import DataError, SettingsError
from tillwise.functions.columns import zero_if_null
from tillwise.llm.shards import SHARD_BYTES, build_ordered_shards
from tillwise.llm.tasks import SLICE_BYTES, Batches, rows_to_batch, map_batches
from tillwise.llm.tokenizer import ID_TYPE, TokenizerFile
from tillwise.sources.storage import Location, join_path, is_committed, qualify_path
from tillwise.sources.tables import read_table, get_table_path, write_table

MANIFEST = "manifest"

_MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "n_sequences": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


@dataclass(frozen=True)
class FileLayout:
    """Token file settings. ``end_id`` follows each document, and each file covers about ``shard_bytes`` of text."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    end_id: int = 2
    pad_id: int = 0
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.sequences_per_batch, self.shard_bytes) < 1:
            raise SettingsError(
                "sequence_length, sequences_per_batch and shard_bytes must be at least 1"
            )


DEFAULT_LAYOUT = FileLayout()


def write_token_files(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    folder: Location,
    layout: FileLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Tokenize all documents, write them to ``folder`` in id order, and return the manifest.

    The manifest lists each ``shard``'s ``file``, ``n_sequences`` and ``n_tokens``, with its global offsets in
    ``first_sequence`` and ``first_token``. Files are renamed into place only when complete, and a retried task writes
    identical bytes. Raises ``DataError`` if the folder already contains a committed dataset.

    A null or empty text produces only the end id, and long texts span multiple sequences. Duplicate rows are
    preserved, and null ids sort last. Empty input produces an empty manifest and no files.
    """
    spark = docs.sparkSession
    if is_committed(spark, get_table_path(folder, MANIFEST)):
        raise DataError(f"{folder} already holds token files; choose another folder")
    write_shard = partial(
        _write_shard,
        tokenizer=tokenizer,
        folder=qualify_path(spark, folder),
        layout=layout,
    )
    files = map_batches(
        build_ordered_shards(docs, layout.shard_bytes), write_shard, _MANIFEST_SCHEMA
    )
    # An unpartitioned window is safe here: there is one row per shard, and the shard count is capped.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = {
        f"first_{unit}": zero_if_null(F.sum(f"n_{unit}s").over(preceding_shards))
        for unit in ("sequence", "token")
    }
    return write_table(files.withColumns(offset_cols), folder, MANIFEST)


def read_documents(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the documents in a dataset, using one task per file.

    Each row has the ``doc_id``, the document's global token offset ``start``, and its token ``ids`` packed as
    little-endian unsigned 32-bit integers.
    """
    manifest = read_table(spark, folder, MANIFEST)
    location = qualify_path(spark, folder)

    def read_shards(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            rows = []
            offset = entry["first_token"]
            flushed_offset = entry["first_token"]
            with TokenFile(join_path(location, entry["file"])) as file:
                for doc_id, ids in file.documents():
                    rows.append((doc_id, offset, ids.astype(ID_TYPE).tobytes()))
                    offset += len(ids)
                    if (offset - flushed_offset) * ID_TYPE.itemsize >= SLICE_BYTES:
                        yield rows_to_batch(rows, _DOCUMENT_SCHEMA)
                        rows, flushed_offset = [], offset
            yield rows_to_batch(rows, _DOCUMENT_SCHEMA)

    return map_batches(
        manifest.repartitionById(max(manifest.count(), 1), "shard"),
        read_shards,
        _DOCUMENT_SCHEMA,
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, location: str) -> None:
        file_system, path = _resolve_filesystem(location)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = len(self._reader.get_batch(0))
        last_index = self._reader.num_record_batches - 1
        self._length = last_index * self._batch_rows + len(
            self._reader.get_batch(last_index)
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return read-only views of a sequence's token ids and attention mask."""
        batch_index, row_index = divmod(range(self._length)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each document's id and token ids, in order."""
        doc_id, chunks = None, []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            ids = (
                batch["input_ids"]
                .flatten()
                .to_numpy()[: batch["attention_mask"].flatten().true_count]
            )
            doc_starts = batch["doc_starts"]
            row_starts = (
                doc_starts.value_parent_indices().to_numpy()
                * batch["input_ids"].type.list_size
            )
            continuation, *first_chunks = np.split(
                ids, row_starts + doc_starts.flatten().to_numpy()
            )
            if chunks:
                chunks.append(continuation)
            for next_id, first_chunk in zip(
                batch["doc_ids"].flatten().to_pylist(), first_chunks, strict=True
            ):
                if chunks:
                    yield doc_id, np.concatenate(chunks)
                doc_id, chunks = next_id, [first_chunk]
        yield doc_id, np.concatenate(chunks)


def _write_shard(
    batches: Batches, tokenizer: TokenizerFile, folder: str, layout: FileLayout
) -> Batches:
    first_input_batch = next(batches, None)
    if first_input_batch is None:
        return
    shard = first_input_batch["shard"][0].as_py()
    name = f"shard-{shard:06d}.arrow"
    id_type = (
        np.uint16
        if max(tokenizer.n_ids - 1, layout.end_id, layout.pad_id) < 2**16
        else np.uint32
    )
    packed_batches = _pack_sequences(
        tokenizer.documents(chain([first_input_batch], batches), layout.end_id),
        id_type,
        layout,
    )
    first_packed_batch = next(packed_batches)
    schema = first_packed_batch.schema.with_metadata(
        {"tokenizer": tokenizer.version, "end_id": str(layout.end_id)}
    )

    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = join_path(path, f".{name}.{uuid.uuid4().hex}")
    n_sequences = 0
    n_tokens = 0
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for batch in chain([first_packed_batch], packed_batches):
            writer.write_batch(batch)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].flatten().true_count
    file_system.move(temp_path, join_path(path, name))
    yield rows_to_batch([(shard, name, n_sequences, n_tokens)], _MANIFEST_SCHEMA)


def _pack_sequences(
    documents: Iterable[tuple[int | None, np.ndarray]],
    id_type: type,
    layout: FileLayout,
) -> Batches:
    capacity = layout.sequence_length * layout.sequences_per_batch
    chunks = []
    doc_ids = []
    doc_starts = []
    n_buffered = 0
    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        doc_starts.append(n_buffered)
        while len(ids):
            chunk = ids[: capacity - n_buffered]
            ids = ids[capacity - n_buffered :]
            chunks.append(chunk)
            n_buffered += len(chunk)
            if n_buffered == capacity:
                yield _build_sequence_batch(
                    np.concatenate(chunks).astype(id_type), doc_ids, doc_starts, layout
                )
                chunks = []
                doc_ids = []
                doc_starts = []
                n_buffered = 0
    if n_buffered:
        yield _build_sequence_batch(
            np.concatenate(chunks).astype(id_type), doc_ids, doc_starts, layout
        )


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: list, doc_starts: list[int], layout: FileLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padding = (0, -len(ids) % length)
    padded = np.pad(ids, padding, constant_values=layout.pad_id)
    mask = np.pad(np.ones(len(ids), bool), padding)
    list_offsets = np.searchsorted(doc_starts, np.arange(0, len(padded) + 1, length))
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
        "doc_ids": pa.ListArray.from_arrays(
            list_offsets, pa.array(doc_ids, pa.int64())
        ),
        "doc_starts": pa.ListArray.from_arrays(
            list_offsets, pa.array([start % length for start in doc_starts], pa.int32())
        ),
    }
    return pa.record_batch(columns)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for an absolute path or an unescaped, Spark-style URI."""
    return fs.FileSystem.from_uri(
        location if location.startswith("/") else quote(location, safe=":/@")
    )
