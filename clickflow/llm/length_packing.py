"""Cut tokenised documents into pieces of power-of-two length and bucket equal lengths.

A document of n tokens becomes one piece for each set bit of n, the longest first, and as many
pieces of the largest length as fit. Each piece is a sequence of its own: none crosses documents
and none needs padding. Batches are then read from one bucket of equal lengths at a time.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import letter_pieces, split_words

#: Words that a Python worker remembers with their token ids; when full, the later half goes, as
#: frequent words come early.
REMEMBERED = 1_000_000
#: Bytes of token ids that leave a task together.
BATCH_BYTES = 8_000_000

MARKS = string.punctuation.encode()

_tokenizers: dict[str, WordTokenizer] = {}


class WordTokenizer(dict):
    """Words with their token ids as little-endian 32-bit numbers, encoded when first asked for;
    right for tokenizers that ignore case and drop white space."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        # Names of special tokens in a text give their ids; they hold no white space.
        names = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.named = re.compile(b"|".join(names) or b"(?!)", re.IGNORECASE).search
        self.letters = letter_pieces(self.tokenizer)
        self.lettered = re.compile("[" + "".join(map(chr, self.letters)) + "]+").fullmatch
        self.tokenize = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        # A name in capitals is no special token, so words with names keep their case.
        parts = (word,) if self.named(word) else plain(word)
        if parts != (word,):
            ids = b"".join([self[part] for part in parts])
        elif self.lettered(text := word.decode("utf-8", "replace")):
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenize(text.translate(self.letters))])
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED:
            first = dict(islice(self.items(), REMEMBERED // 2))
            self.clear()
            self.update(first)
        return b"".join(map(self.__getitem__, split_words(text)))


def plain(word: bytes) -> tuple[bytes, ...]:
    """The word in lower case if it is ASCII, with the marks at its end apart: parts that many
    words share and that give the same ids."""
    word = word.lower() if word.isascii() else word
    start = word.rstrip(MARKS)
    return (start, word[len(start):]) if len(start) < len(word) and start[-1:].isalnum() else (word,)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, descending, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, longest: int = 4096) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): ``start`` in the document, ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` and ``sequence_id``.

    Each document ends with ``end_id``; null and empty texts hold that id alone. ``longest`` is a
    power of two. ``tokenizer`` is a tokenizers JSON file, read once here and sent to the tasks.
    A piece is a whole sequence, so its offset there is 0. Repeated rows are packed each.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordTokenizer(definition.value)
        columns, out, held = ["doc_id", "start", "length", "ids", "doc_tokens"], [], 0
        for batch in batches:
            doc_ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            for doc_id, text in zip(doc_ids, batch["text"]):
                ids = _tokenizers[tokenizer].encode(text) + end
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, longest):
                    out.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total))
                    start += length
                held += len(ids)
                if held > BATCH_BYTES:
                    yield pd.DataFrame(out, columns=columns)
                    out, held = [], 0
        yield pd.DataFrame(out, columns=columns)

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInPandas(pieces, f"doc_id {doc_type}, start long, length long, ids binary, doc_tokens long")
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store pieces in one folder per length, from which batches of equal sequences are read."""
    pieces.write.partitionBy("length").parquet(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
