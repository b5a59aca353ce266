"""A byte-level BPE tokenizer exposed as column functions."""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlake.functions.values import ColumnOrName
from gridlake.llm.batches import iter_values, to_utf8_bytes
from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE. Whitespace is matched 10,000 characters at a time,
# because a lookahead after a run of a million overflows the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,10000}(?!\S)|\s+"""


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer. Its rank file contents are serialized with the tasks, so executors need no local copy."""

    rank_file: bytes

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Tokenizer":
        """Load a `.tiktoken` file, defaulting to the multilingual vocabulary in TOKENIZER_DIR."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    @property
    def end_of_text(self) -> int:
        """The first id after the vocabulary, used as both the end-of-document and padding token."""
        return len(self.rank_file.splitlines())

    def encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def ids(self, text: ColumnOrName) -> Column:
        """Return a text's token ids, followed by `end_of_text`. Null is treated as empty."""
        eot_suffix = [self.end_of_text]
        return self._of_tokens(
            text, lambda ids: ids + eot_suffix, "array<int>", pa.list_(pa.int32())
        )

    def count(self, text: ColumnOrName) -> Column:
        """Return a text's token count, including `end_of_text`."""
        return self._of_tokens(text, lambda ids: len(ids) + 1, "bigint", pa.int64())

    def _of_tokens(
        self,
        text: ColumnOrName,
        transform: Callable,
        sql_type: str,
        arrow_type: pa.DataType,
    ) -> Column:
        @F.arrow_udf(sql_type)
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoding().encode_ordinary
            for texts in batches:
                yield pa.array(
                    (
                        transform(encode(text.decode(errors="replace")))
                        for text in iter_values(texts)
                    ),
                    arrow_type,
                )

        return tokenize(to_utf8_bytes(text))
