"""Words, hashes and the batch runner that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# ASCII letters are lower-cased; every other ASCII character but digits separates words.
_ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Odd 64-bit multiplier that makes a window's hash depend on the order of its words.
_STEP = np.uint64(0x9E3779B97F4A7C15)


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of characters other than ASCII white space, unchanged."""
    return text.split()


def lower_spaced_words(text: bytes) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z lower-cased."""
    return text.translate(_LOWER).split()


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_ALPHANUMERIC).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words (empty if there are fewer)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k:k + count]
    return mix(total)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices_by_size(sizes: Sequence[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows with at most ``most`` bytes together; a larger row has a range of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def add_columns(docs: DataFrame, prepare: Callable[[], Callable[..., list]], fields: Sequence[T.StructField],
                text: str = "text", keep: Sequence[str] | None = None, inputs: Sequence[str] = (),
                bytes_at_once: int | None = None) -> DataFrame:
    """``docs`` with columns computed from whole texts, batch by batch.

    ``prepare()`` runs once in each task and returns a function from a batch's
    texts (UTF-8, null as empty) to one array or list for each of ``fields``.
    ``keep`` names the input columns to return, all by default; a column that
    has the name of a new one is replaced.  The values of the columns ``inputs``
    are passed on after the texts.  ``bytes_at_once`` bounds the texts of a batch.
    """
    new = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    schema = T.StructType([docs.schema[c] for c in kept] + list(fields))
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for whole in batches:
            sizes = pc.binary_length(whole.column(whole.schema.get_field_index(text))).fill_null(0).to_pylist()
            for low, high in slices_by_size(sizes, bytes_at_once or sum(sizes)):
                batch = whole.slice(low, high - low)
                columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
                results = compute(text_bytes(batch.column(batch.schema.get_field_index(text))),
                                  *[batch.column(batch.schema.get_field_index(c)).to_pylist() for c in inputs])
                columns += [pa.array(r, types.field(len(kept) + i).type) for i, r in enumerate(results)]
                yield pa.RecordBatch.from_arrays(columns, schema=types)

    return docs.select(*{*kept, text, *inputs}).mapInArrow(run, schema)
