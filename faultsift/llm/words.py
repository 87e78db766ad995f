"""Words, which are runs of anything but ASCII white space, as columns and as hashes in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from faultsift.operators import arrays

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str) -> Column:
    """The text, with null read as empty."""
    return coalesce(column, lit(""))


def text_bytes(column: Column | str) -> Column:
    """The text's UTF-8 bytes, with null read as empty. Tasks take these, valid or not."""
    return text_or_empty(column).cast("binary")


def words(column: Column | str) -> Column:
    """The words of a text in order; none for null."""
    return regexp_extract_all(text_or_empty(column), lit(WORD), 0)


def hash_words(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word in order, after A to Z are lower-cased."""
    found = text.lower().split()
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)
    ).view(np.int64)


def dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`word_hashes` for many texts, which hashes each different word once.

    Returns those hashes, every word's position among them, and the offsets of the texts.
    """
    lowered = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    offsets, found = arrays.unpack_lists(pc.ascii_split_whitespace(lowered))
    is_word = pc.binary_length(found).to_numpy() > 0
    coded = found.view(pa.binary()).filter(is_word).dictionary_encode()
    different = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, different), np.uint64, len(different)
    )
    return (
        hashes.view(np.int64),
        coded.indices.to_numpy(),
        arrays.lengths_to_offsets(is_word)[offsets],
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in rising order. For integers this is far faster than `np.unique`."""
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def find_in_sorted(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's position in the sorted array `known`, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    positions = np.minimum(known.searchsorted(values), len(known) - 1)
    return np.where(known[positions] == values, positions, -1)


def slice_by_bytes(texts: pa.Array, size: int) -> list[slice]:
    """Cut rows into runs of about `size` bytes of text, to bound a task's working memory."""
    ends = pc.binary_length(texts).fill_null(0).to_numpy().cumsum(dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in zip(cuts, cuts[1:])]


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The batches again, cut by the size of their `text` column."""
    for batch in filter(len, batches):
        yield from (batch[rows] for rows in slice_by_bytes(batch["text"], size))
        # Workers are reused, and would otherwise keep their largest batch's memory while idle.
        pa.default_memory_pool().release_unused()
