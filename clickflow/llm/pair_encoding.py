"""Byte-pair encoding of whole tables by an index of pair positions, and its way back.

The usual encoder goes word by word and looks for each word's best merge again and again. Here the
new words of a batch lie side by side in one array, and an index maps every mergeable pair to all
its positions. Ranks are then applied in ascending order, each at all of its positions at once, and
only the lists of the pairs beside a merge change.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from clickflow.llm.words import letter_pieces, split_words

#: Words that a Python worker remembers with their token ids, and bytes of text or ids that it handles at once.
REMEMBERED, SPLIT_BYTES = 300_000, 2_000_000

PLAIN = re.compile("[!-~\u00A1-\u017F]+")

_encoders: dict[str, PairEncoder] = {}


class Merges:
    """The merge rules of a vocabulary; their number is their rank."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.left, self.right = (np.array([vocab[pair[side]] for pair in pairs], np.int64) for side in (0, 1))
        self.made = np.array([vocab["".join(pair)] for pair in pairs], np.int64)
        self.size = max(vocab.values()) + 1
        born = np.full(self.size, -1)
        born[self.made[::-1]] = np.arange(len(pairs))[::-1]
        if len(np.unique(self.made)) < len(pairs) or (np.maximum(born[self.left], born[self.right]) >= np.arange(len(pairs))).any():
            raise ValueError("each merge must make a new token from tokens that exist by then")
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where no rule merges it."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


def merge_all(symbols: np.ndarray, lengths: np.ndarray, merges: Merges) -> np.ndarray:
    """Merge pieces of ``lengths`` that lie side by side in ``symbols``. A merged pair's token takes
    the pair's first place, and its other place holds -1."""
    symbols, size = symbols.copy(), len(symbols)
    # Places at either end stand for "nothing there"; no pair crosses the end of a piece.
    after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
    ends = np.cumsum(lengths)
    after[ends - 1], before[ends - lengths] = size, size
    symbols, after, before = np.append(symbols, -1), np.append(after, size), np.append(before, size)
    places: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def enter(first: np.ndarray) -> None:
        first = first[(first < size) & (after[first] < size)]
        ranks = merges.ranks(symbols[first], symbols[after[first]])
        first, ranks = first[ranks >= 0], ranks[ranks >= 0]
        if len(ranks):
            order = np.argsort(ranks, kind="stable")
            first, ranks = first[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, group in zip(ranks[np.append(0, cuts)].tolist(), np.split(first, cuts)):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(group)

    enter(np.arange(size))
    while active:
        rank = heapq.heappop(active)
        left, right = merges.left[rank], merges.right[rank]
        first = np.unique(np.concatenate(places.pop(rank)))
        first = first[(symbols[first] == left) & (symbols[after[first]] == right)]
        if left == right and len(first) > 1:
            # Of overlapping pairs in a run such as "aaa", every second one counts, from the left.
            number = np.arange(len(first))
            fresh = np.append(True, after[first[:-1]] != first[1:])
            first = first[(number - np.maximum.accumulate(np.where(fresh, number, 0))) % 2 == 0]
        second = after[first]
        symbols[first], symbols[second] = merges.made[rank], -1
        after[first] = after[second]
        before[after[first]] = first
        before[size] = size
        enter(np.concatenate([first, before[first]]))
    return symbols[:size]


class PairEncoder:
    """Encodes texts for tokenizers that drop white space and mark word ends, so that the ids of a
    word do not depend on its neighbours."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        spec = json.loads(definition)
        tokenizer, self.merges = Tokenizer.from_str(definition), Merges(spec["model"])
        # The tokenizer itself, with a model of its own, is not kept.
        self.normalize, self.cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = letter_pieces(tokenizer)
        self.lettered = re.compile("[" + "".join(map(chr, self.letters)) + "]+").fullmatch
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = [token for token in vocab if len(token) == 1]
        self.inner, self.last = (np.full(max(map(ord, letters)) + 1, -1) for _ in range(2))
        for letter in letters:
            self.inner[ord(letter)], self.last[ord(letter)] = vocab[letter], vocab[letter + suffix]
        self.special = {t["content"].encode(): np.array([t["id"]], "<i4").tobytes() for t in spec["added_tokens"]}
        self.names = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if self.special else None
        #: Ids, as little-endian 32-bit numbers, of words and of the pieces that the tokenizer cuts them into.
        self.known: dict[bytes, bytes] = {}
        self.made: dict[str, bytes] = {}

    def pieces(self, words: list[bytes]) -> list[list[str]]:
        """The pieces that the tokenizer cuts each word into."""
        texts = [word.decode("utf-8", "replace") for word in words]
        out = [[text.translate(self.letters)] if self.lettered(text) else [] for text in texts]
        rest = [number for number, whole in enumerate(out) if not whole]
        # Words of these characters hold no other white space and do not combine with what is beside
        # them, so they are cut together; each piece belongs to the word that as many blanks precede.
        plain = [number for number in rest if PLAIN.fullmatch(texts[number])]
        together = self.normalize(" ".join([texts[number] for number in plain]))
        blanks = np.flatnonzero(np.frombuffer(together.encode("utf-32-le"), "<u4") == ord(" "))
        found = self.cut(together)
        for piece, place in zip(found, np.searchsorted(blanks, [start for _, (start, _) in found]).tolist()):
            out[plain[place]].append(piece[0])
        for number in set(rest).difference(plain):
            out[number] = [piece for piece, _ in self.cut(self.normalize(texts[number]))]
        return out

    def merge(self, pieces: list[str]) -> None:
        """Make the ids of new pieces, all together."""
        if pieces:
            lengths = np.array(list(map(len, pieces)))
            letters, ends = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4"), np.cumsum(lengths)
            symbols = self.inner[letters]
            symbols[ends - 1] = self.last[letters[ends - 1]]
            merged = merge_all(symbols, lengths, self.merges)
            ids, stops = merged[merged >= 0].astype("<i4").tobytes(), 4 * np.cumsum(merged >= 0)[ends - 1]
            for piece, (start, stop) in zip(pieces, pairwise([0, *stops.tolist()])):
                self.made[piece] = ids[start:stop]

    def learn(self, words: set[bytes]) -> None:
        split = {w: self.names.split(w) for w in words if self.names and self.names.search(w)}
        plain = list((words - split.keys()) | {p for parts in split.values() for p in parts if p not in self.special})
        pieces = self.pieces(plain)
        self.merge(list(set(chain.from_iterable(pieces)) - self.made.keys()))
        for word, parts in zip(plain, pieces):
            self.known[word] = b"".join([self.made[piece] for piece in parts])
        for word, parts in split.items():
            self.known[word] = b"".join(self.special.get(p) or self.known[p] for p in parts)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers; null has none."""
        words = [split_words(text) for text in texts]
        for held in (self.known, self.made):
            if len(held) > REMEMBERED:
                # The later half goes, as frequent words come early.
                first = dict(islice(held.items(), REMEMBERED // 2))
                held.clear()
                held.update(first)
        self.learn(set().union(*words) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, found)) for found in words]


def parts(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about SPLIT_BYTES, by the size of each row, so that a task holds little at once."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SPLIT_BYTES)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(sizes)]):
        yield batch.slice(start, end - start)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in place of it, in the array column ``ids``.

    Ids equal those of the tokenizers library without added special tokens; names of special tokens
    in a text give their ids, as there. Null and empty texts have an empty array; repeated rows are
    encoded each. ``tokenizer`` is the path of a tokenizers JSON file, read once on the driver.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rest = [c for c in docs.columns if c not in (text, ids)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if definition.value not in _encoders:
                _encoders[definition.value] = PairEncoder(definition.value)
            sizes = pc.fill_null(pc.binary_length(batch.column(len(rest))), 0).to_numpy(zero_copy_only=False)
            for part in parts(batch, sizes):
                found = _encoders[definition.value].encode(part.column(len(rest)).to_pylist())
                ends = np.cumsum([0, *map(len, found)]) // 4
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], column], names=[*rest, ids])

    source = docs.select(*rest, text)
    return source.mapInArrow(encode, source.drop(text).schema.add(ids, ArrayType(IntegerType())))


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the string column ``text`` in place of ``ids``: the tokens joined by single
    blanks, special ones included, as the tokenizers library decodes for a file that names no
    decoder. An empty or null array gives the empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["decoder"] is not None:
        raise ValueError("the tokenizer file names a decoder of its own")
    tokens = {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    table = encoded.sparkSession.sparkContext.broadcast(tokens)
    rest = [c for c in encoded.columns if c not in (text, ids)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = table.value.__getitem__
        for batch in batches:
            for part in parts(batch, 4 * pc.fill_null(batch.column(len(rest)).value_lengths(), 0).to_numpy()):
                lists = part.column(len(rest))
                flat, ends = lists.flatten().to_numpy(), np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy()).tolist()
                texts = [" ".join(map(token, flat[start:end].tolist())) for start, end in pairwise([0, *ends])]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=[*rest, text])

    source = encoded.select(*rest, ids)
    return source.mapInArrow(decode, source.drop(ids).schema.add(text, StringType()))
