"""Vectorized helpers for Arrow batches of text, shared by several operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext

BatchMap = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Byte class table for ``split_words``: a word is a run of non-whitespace bytes.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIN_BYTE_PLANE_LENGTH = 128


def slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that exceed ``target_bytes`` of text by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts((np.cumsum(sizes) - sizes) // target_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def frees_memory(task: BatchMap) -> BatchMap:
    """Decorate a ``mapInArrow`` function to call ``release_memory`` before and after it runs."""

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper


def release_memory() -> None:
    """Return unused Arrow memory to the OS.

    Python workers are reused across tasks and would otherwise retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_task_id_offset() -> int:
    """Return the start of the current task's id range, which is unique to its partition."""
    return TaskContext.get().partitionId() << 36


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal consecutive values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Null is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying; the inverse of ``to_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(
    texts: pa.Array, classes: bytes = NON_WHITESPACE_TABLE
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and each text's offsets into that array.

    ``classes`` maps each byte value to a class. A word is a run of bytes of one nonzero class.
    """
    data, offsets = to_bytes_and_offsets(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[run_offsets[:-1]])
    return binary_array(data, run_offsets).take(word_indices), np.searchsorted(
        run_offsets[word_indices], offsets
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    digests = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(values))


def hash_words(words: pa.Array) -> np.ndarray:
    """Like ``hash_values``, but hash each distinct value once. Suits low-cardinality input."""
    encoded = words.dictionary_encode()
    return hash_values(encoded.dictionary)[encoded.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a combined hash for each full sliding window of ``n`` hashes."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, n):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + count]
    return combined


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64. Sums of hashes can serve as set fingerprints."""
    bits = (values.astype(np.uint64) + np.uint64(1)) * _GOLDEN_RATIO
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to buckets, preserving sort order."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)


def pack_arrays(*columns: np.ndarray) -> bytes:
    """Serialize integer arrays into one compressed blob, much smaller than one row per element."""
    lengths = np.array([len(column) for column in columns], "<u8")
    size = sum(part.nbytes for part in (lengths, *columns))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size)
    output = [compressor.compress(lengths.tobytes())]
    for column in columns:
        # Bytes of the same significance are similar, so compress each byte plane separately.
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            output.append(compressor.compress(plane.tobytes()))
            if len(plane) >= _MIN_BYTE_PLANE_LENGTH:
                output.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*output, compressor.flush()])


def unpack_arrays(blob: bytes, *dtypes: type) -> list[np.ndarray]:
    """Deserialize the output of ``pack_arrays``, given the dtypes of the original arrays."""
    content = np.frombuffer(zstandard.decompress(blob), np.uint8)
    columns, start = [], 8 * len(dtypes)
    for length, dtype in zip(
        content[:start].view("<u8").tolist(), map(np.dtype, dtypes)
    ):
        planes = content[start : start + length * dtype.itemsize].reshape(
            dtype.itemsize, length
        )
        columns.append(np.ascontiguousarray(planes.T).reshape(-1).view(dtype))
        start += planes.size
    return columns
