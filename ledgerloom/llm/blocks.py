"""Exchange of hashed keys between blocks of documents.

Counting every n-gram of a corpus as one row each would shuffle far more than
the corpus.  Here documents are grouped into blocks of bounded size; a block
sends its distinct keys as packed arrays to the buckets that own ranges of the
key space, and each bucket answers the blocks.  A key that stands in a third of
all documents is sent once by each block, so no bucket is overrun.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16_000_000


def block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks of the given size the texts of ``docs`` fill."""
    return -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) or 1


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a column ``_block``, and the number of blocks; texts are spread evenly by id and length."""
    count = block_count(docs, block_bytes)
    return docs.withColumn("_block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(count)).cast("int")), count


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys by byte position, so that their slowly growing high bytes compress."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted keys by their differences, which take fewer bytes the more keys there are."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def bucket_slices(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The non-empty range of sorted keys for each bucket."""
    borders = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, borders).tolist(), len(keys)]
    for bucket, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if high > low:
            yield bucket, slice(low, high)


def columns(declared: str) -> pa.Schema:
    """An Arrow schema from text such as ``bucket int32, keys binary``."""
    return pa.schema([(name, pa.type_for_alias(kind)) for name, kind in (c.split() for c in declared.split(","))])


def table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    """Rows as an Arrow table."""
    return pa.table([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)
