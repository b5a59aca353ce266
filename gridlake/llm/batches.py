"""Handling texts inside a task, a bounded number of bytes at a time."""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlake.functions.values import ColumnOrName
from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

OTHER_LETTER, CAPITAL, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(6)

_WHITE_SPACE = re.compile(rb"\s")
_SPLIT_BYTES = 2**20


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """A text as tasks take it: bytes, which need not be valid UTF-8, and empty for null."""
    return F.coalesce(text, F.lit("")).cast("binary")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `size` bytes of `column`, plus one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        cuts = [*np.flatnonzero(np.diff(ends // size, prepend=-1)), len(ends)]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def iter_values(values: pa.Array) -> Iterator:
    """The values as Python objects, converted one at a time."""
    return (value.as_py() for value in values)


def iter_words(text: bytes) -> Iterator[bytes]:
    """The runs between ASCII white space. A huge text is never held as one list."""
    return chain.from_iterable(map(bytes.split, _iter_word_aligned_chunks(text)))


def _iter_word_aligned_chunks(text: bytes) -> Iterator[bytes]:
    start = 0
    while gap := _WHITE_SPACE.search(text, start + _SPLIT_BYTES):
        yield text[start : gap.start()]
        start = gap.end()
    yield text[start:]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_code_points(points: np.ndarray) -> np.ndarray:
    """The kind of each code point. Those beyond the basic plane, mostly emoji, count as symbols."""
    return _CHARACTER_CLASSES.take(points, mode="clip")


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CAPITAL if category == "Lu" else OTHER_LETTER
    if category[0] == "P" and character not in "#%&*/@\\_":
        return PUNCTUATION
    return SPACE if character.isspace() else DIGIT if category[0] == "N" else SYMBOL


_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(point)) for point in range(2**16)], np.uint8
)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
