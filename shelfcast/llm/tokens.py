"""Token counts of texts, with huge texts encoded in overlapping chunks.

A chunk may start or end inside a word, so its first and last tokens can differ
from those of the whole text. Neighbouring chunks overlap and are joined where
both start a new piece of text, at a place that the left chunk has proven: all
that decides on pieces before it lies well inside that chunk. From such a place
on, the right chunk is cut as the whole text is. If the overlap holds no such
place, it is widened.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 9
#: Characters that rules for splitting look ahead at most, besides added tokens.
LOOKAHEAD_CHARS = 4
#: No token reaches over the end of a word, so texts can be cut where white space follows one.
WORD_START = re.compile(r"(?<=\S)(?=[ \t\n\r\f\v])")
MAX_KNOWN_WORDS = 500_000
TEXTS_AT_ONCE = 500


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Chunk:
    """An encoded part of a text: ``starts`` of its pieces in the text, and the tokens before each."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
        pieces, offsets = encoded.word_ids, encoded.offsets
        first = [i for i in range(len(pieces)) if not i or pieces[i] != pieces[i - 1]]
        self.end = end
        self.n_tokens = len(pieces)
        self.starts = [start + offsets[i][0] for i in first]
        self.tokens = dict(zip(self.starts, first))


def count_long_text(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of the whole text, from chunks of ``chunk`` characters."""
    margin = LOOKAHEAD_CHARS + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    left, joined, total = Chunk(tokenizer, text, 0, min(chunk, len(text))), 0, 0
    while left.end < len(text):
        proven = left.starts[:bisect_right(left.starts, left.end - margin)]
        end, width, common = min(left.end + chunk, len(text)), overlap, None
        while common is None:
            # At the last join the right chunk is in step with the text from its first character.
            start = max(joined, left.end - width)
            right = Chunk(tokenizer, text, start, end)
            common = joined if start == joined else next(
                (p for p in reversed(proven) if p > start and p in right.tokens), None)
            width *= 2
        total += left.tokens[common] - left.tokens[joined]
        left, joined = right, common
        chunk = max(chunk, 2 * overlap)
    return total + left.n_tokens - left.tokens.get(joined, 0)


def count_texts(tokenizer: Tokenizer, texts: list[str], known: dict[str, int], chunk: int = CHUNK_CHARS) -> list[int]:
    """Numbers of tokens of texts. Words repeat, so each is encoded once and kept in ``known``."""
    if len(known) > MAX_KNOWN_WORDS:
        known.clear()
    words = [[] if len(text) > chunk else WORD_START.split(text) for text in texts]
    new = list(set().union(*words).difference(known))
    known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
    return [count_long_text(tokenizer, text, chunk) if len(text) > chunk else sum(map(known.__getitem__, own))
            for text, own in zip(texts, words)]


def token_count(spark: SparkSession, text: Column, tokenizer_path: str | None = None,
                chunk_chars: int = CHUNK_CHARS) -> Column:
    """Number of tokens of a text, as its tokenizer gives for the whole text.

    ``tokenizer_path`` names a file of the ``tokenizers`` library whose tokens
    end where a word does; it is read here and sent to the executors. No begin, end or other special tokens are
    added; their strings inside a text count as the tokenizer's default has it.
    Null and empty texts have no tokens.
    """
    shared = spark.sparkContext.broadcast(Tokenizer.from_file(tokenizer_path or default_tokenizer_path()).to_str())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, int] = {}
        for batch in batches:
            counts = []
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                texts = [t or "" for t in batch.slice(start, TEXTS_AT_ONCE).to_pylist()]
                counts += count_texts(tokenizer, texts, known, chunk_chars)
            yield pa.array(counts, pa.int64())

    return count(text)
