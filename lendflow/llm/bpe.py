"""Byte-level BPE encoding and decoding of text columns.

Text is cut into words by the byte-level split pattern, and each distinct word of a slice of texts is merged
once. A short word is held as one contiguous array of parts with the merge rank of every adjacent pair beside
it: the lowest rank is found by scanning, the boundary between its two parts is deleted, and the ranks of the
two neighbouring pairs are refreshed. Words of equal length go through this together, one row each. Long words,
on which repeated scans would take quadratic time, keep their pairs in a heap instead; both give the same parts.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from lendflow.llm.common import ragged, text_slices, worker_udf

SHORT_WORD = 64
NO_RANK = (1 << 31) - 1

#: White space of the split, which Python's \s widens by four control characters.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
USUAL = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


@lru_cache(maxsize=1)
def exact_split() -> tuple[frozenset[str], re.Pattern[str]]:
    """The split for any text, and the rare characters without which the faster USUAL pattern gives the same.

    Those are numbers that are no decimal digits, which Python counts as word characters, and the control characters.
    """
    kinds = {c: unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1)}
    numbers = [c for c, kind in kinds.items() if kind[0] == "N"]
    runs = np.split(numbers, np.flatnonzero(np.diff(numbers) != 1) + 1)
    number = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    rare = frozenset(chr(c) for c in [*range(0x1C, 0x20), *(c for c in numbers if kinds[c] != "Nd")])
    return rare, re.compile(
        rf" ?[^\W_{number}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?(?:[^{WHITE}\w]|_)+"
        rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
    )


def split_words(text: str) -> list[str]:
    """Contractions, letters, numbers, other signs and white space, each but the first and last with one leading space."""
    if text.isascii() and not any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return USUAL.findall(text)
    rare, exact = exact_split()
    return (USUAL if rare.isdisjoint(text) else exact).findall(text)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    rest = (b for b in range(256) if b not in set(printable))
    return letters | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteBPE:
    """A byte-level BPE vocabulary that encodes and decodes lists of texts."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        self.byte_id = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_id[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in merges] or [0], np.int64)
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges] or [-1], np.int64)
        self.pairs, self.pair_rank = np.unique(pairs, return_index=True)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        spelled = {
            i: bytes(map(letters.__getitem__, token)) if all(c in letters for c in token) else token.encode()
            for token, i in vocab.items()
        } | {i: token.encode() for token, i in self.special.items()}
        spelling = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.token_length = np.array([len(token) for token in spelling])
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(spelling), np.uint8)
        ordered = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, ordered))})") if ordered else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of adjacent parts; NO_RANK if they never merge."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_rank[at], NO_RANK)

    def merge_short(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of one length, a row each; gives (rows, their final parts) as rows come to an end.

        Every round deletes one boundary in each unfinished row, so those rows stay equally long.
        """
        rows = np.arange(len(parts))
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        while ranks.shape[1]:
            lowest = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), lowest]
            if (ended := rank == NO_RANK).any():
                yield rows[ended], parts[ended]
                rows, parts, ranks, lowest, rank = (x[~ended] for x in (rows, parts, ranks, lowest, rank))
            if not len(rows):
                return
            each = np.arange(len(rows))
            parts[each, lowest] = self.merged[rank]
            parts = _without(parts, lowest + 1)
            ranks = _without(ranks, lowest)
            for pair, there in ((lowest, lowest < ranks.shape[1]), (lowest - 1, lowest > 0)):
                row, at = each[there], pair[there]
                ranks[row, at] = self.ranks(parts[row, at], parts[row, at + 1])
        yield rows, parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in n log n time: a heap of ranked pairs over a linked list of parts."""
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        first = self.ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(rank, at, parts[at], parts[at + 1]) for at, rank in enumerate(first) if rank != NO_RANK]
        heapq.heapify(heap)
        gone = -1
        while heap:
            rank, at, left_part, right_part = heapq.heappop(heap)
            right = after[at]
            if right == end or parts[at] != left_part or parts[right] != right_part:
                continue  # one of the two parts has changed since this pair was ranked
            parts[at], parts[right] = int(self.merged[rank]), gone
            after[at] = after[right]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end:
                    a, b = parts[left], parts[after[left]]
                    if (found := int(self.ranks(np.int64(a), np.int64(b)))) != NO_RANK:
                        heapq.heappush(heap, (found, left, a, b))
        return [part for part in parts if part != gone]

    def _words(self, text: str) -> list[str]:
        if self.special_pattern is None or not self.special_pattern.search(text):
            return split_words(text)
        pieces = self.special_pattern.split(text)
        return [w for piece in pieces for w in ([piece] if piece in self.special else split_words(piece))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        words, counts = [], []
        for text in texts:
            found = self._words(text)
            words += found
            counts.append(len(found))
        number = dict(zip(dict.fromkeys(words), count()))
        spelled = [word.encode("utf-8", "surrogatepass") for word in number]
        size = np.array([len(word) for word in spelled], np.int64)
        start = np.cumsum(size) - size
        ids = self.byte_id[np.frombuffer(b"".join(spelled), np.uint8)]
        n_ids = size.copy()
        for length in np.unique(size[(size > 1) & (size <= SHORT_WORD)]):
            same = np.flatnonzero(size == length)
            for rows, parts in self.merge_short(ids[start[same][:, None] + np.arange(length)]):
                ids[start[same[rows]][:, None] + np.arange(parts.shape[1])] = parts
                n_ids[same[rows]] = parts.shape[1]
        for word in np.flatnonzero(size > SHORT_WORD):
            parts = self.merge_long(ids[start[word] : start[word] + size[word]].tolist())
            ids[start[word] : start[word] + len(parts)] = parts
            n_ids[word] = len(parts)
        for token in self.special.keys() & number.keys():
            ids[start[number[token]]], n_ids[number[token]] = self.special[token], 1
        used = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        lengths = n_ids[used]
        upto = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        return ragged(ids, start[used], lengths).astype(np.int32), np.diff(upto)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The texts of consecutive runs of ids; bytes that are no UTF-8 become replacement characters."""
        size = self.token_length[ids]
        spelled = ragged(self.token_bytes, self.token_start[ids], size)
        upto = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(lengths)])]
        whole = spelled.tobytes()
        return pa.array([whole[a:b].decode("utf-8", "replace") for a, b in zip(upto, upto[1:])], pa.string())


def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The matrix without one entry of each row."""
    kept = np.ones(matrix.shape, bool)
    kept[np.arange(len(matrix)), column] = False
    return matrix[kept].reshape(len(matrix), -1)


@lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> ByteBPE:
    return ByteBPE(tokenizer_json)


def _id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(ids))


def _send_vocabulary(spark: SparkSession, tokenizer_path: str):
    """Read the tokenizer file on the driver; its size is fixed by the vocabulary, so every worker gets a copy."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def round_trip(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """A struct column: ``ids``, the token ids of the text, and ``decoded``, the text read back from those ids.

    Null and empty text have no ids and decode to "". Strings of added tokens in a text become those tokens.
    """
    sent = _send_vocabulary(spark, tokenizer_path)

    @worker_udf("struct<ids: array<int>, decoded: string>")
    def encoded_and_decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = vocabulary(sent.value)
        for texts in text_slices(batches):
            ids, lengths = codec.encode(texts)
            yield pa.StructArray.from_arrays([_id_lists(ids, lengths), codec.decode(ids, lengths)], ["ids", "decoded"])

    return encoded_and_decoded(text)


def encode(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """The token ids of a text column as array<int>; null and empty text give an empty array."""
    sent = _send_vocabulary(spark, tokenizer_path)

    @worker_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = vocabulary(sent.value)
        for texts in text_slices(batches):
            yield _id_lists(*codec.encode(texts))

    return encoded(text)


def token_count(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """How many ids `encode` gives, as a long."""
    sent = _send_vocabulary(spark, tokenizer_path)

    @worker_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = vocabulary(sent.value)
        for texts in text_slices(batches):
            yield pa.array(codec.encode(texts)[1], pa.int64())

    return counted(text)


def decode(spark: SparkSession, ids: Column | str, tokenizer_path: str) -> Column:
    """The text of a column of token ids; a null array gives ""."""
    sent = _send_vocabulary(spark, tokenizer_path)

    @worker_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = vocabulary(sent.value)
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            yield codec.decode(batch.flatten().to_numpy(zero_copy_only=False), lengths)

    return decoded(ids)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: doc_id, ``ids`` and ``decoded``. Repeated rows stay; other columns are left out."""
    tokens = round_trip(docs.sparkSession, "text", tokenizer_path)
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.ids", "tokens.decoded")
