"""Token counts of texts, by merging the symbols of many pieces at once.

A byte-level tokenizer splits a text into pieces and then joins, in each piece, the adjacent pair of symbols
that ranks lowest, until no known pair is left. Here the new pieces of a batch lie end to end in numpy
arrays. Every round joins the lowest-ranked pair of each piece at all its places, so there are as many
rounds as the most demanding piece needs, and a text's count is the number of symbols that survive.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LIMIT = 512
#: Pieces whose counts a worker remembers before it starts anew.
REMEMBERED_PIECES = 300_000
#: Characters of a text that are split into pieces at a time, and pieces that are counted together.
CHARACTERS_AT_ONCE = 1 << 20
PIECES_AT_ONCE = 200_000
#: Longer pieces are merged in stretches of this many bytes that overlap.
STRETCH, OVERLAP = 1024, 256

_NO_PAIR = np.iinfo(np.int32).max


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairMerger:
    """Finds where the tokens of byte sequences start, given the pairs that may be joined, in rank order."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self.width = max(vocabulary.values()) + 1
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in _byte_characters().items():
            self.byte_ids[byte] = vocabulary[character]
        self.joined = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NO_PAIR)

    def token_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each byte of the sequences (row i: ``bounds[i]`` to ``bounds[i + 1]``), whether a token starts there."""
        starts = np.ones(len(data), bool)
        symbols, places = self.byte_ids[data], np.arange(len(data))
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        ranks = np.full(len(data), _NO_PAIR, np.int32)  # of the pair that begins at each symbol
        changed = np.arange(len(data))
        while len(symbols):
            inner = changed[changed + 1 < len(symbols)]
            inner = inner[rows[inner] == rows[inner + 1]]
            ranks[changed] = _NO_PAIR
            ranks[inner] = self._rank(symbols[inner], symbols[inner + 1])
            first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(rows))))
            hits = np.flatnonzero((ranks == lowest) & (lowest != _NO_PAIR))
            # Pairs that overlap are runs of one symbol: they are joined from the left.
            run = np.concatenate(([True], np.diff(hits) != 1))[:len(hits)]
            hits = hits[(np.arange(len(hits)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            symbols[hits] = self.joined[ranks[hits]]
            starts[places[hits + 1]] = False
            kept = lowest != _NO_PAIR  # rows without a pair are done
            kept[hits + 1] = False
            moved = (np.cumsum(kept) - 1)[hits]
            symbols, places, rows, ranks = symbols[kept], places[kept], rows[kept], ranks[kept]
            changed = np.union1d(moved, moved[moved > 0] - 1)
        return starts

    def count(self, pieces: list[bytes]) -> list[int]:
        """The number of tokens of each piece."""
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        short = np.flatnonzero(lengths <= STRETCH)
        counts = np.zeros(len(pieces), np.int64)
        filled = short[lengths[short] > 0]
        if len(filled):
            bounds = np.concatenate(([0], np.cumsum(lengths[filled])))
            data = np.frombuffer(b"".join([pieces[i] for i in filled]), np.uint8)
            counts[filled] = np.add.reduceat(self.token_starts(data, bounds).astype(np.int64), bounds[:-1])
        for i in np.flatnonzero(lengths > STRETCH):
            counts[i] = self._count_long(np.frombuffer(pieces[i], np.uint8))
        return counts.tolist()

    def _count_long(self, data: np.ndarray) -> int:
        """Tokens of a long piece, from stretches that overlap.

        Tokens are those of the whole piece if every two neighbours are tokens of their own bytes. So two
        stretches can be joined at a token that both have. Where they share none, the text repeats
        itself and the whole piece takes few rounds.
        """
        begins = np.arange(0, len(data) - OVERLAP, STRETCH - OVERLAP)
        ends = np.minimum(begins + STRETCH, len(data))
        bounds = np.concatenate(([0], np.cumsum(ends - begins)))
        found = self.token_starts(np.concatenate([data[b:e] for b, e in zip(begins, ends)]), bounds)
        total, left = 0, np.flatnonzero(found[:bounds[1]])
        for k in range(1, len(begins)):
            right = np.flatnonzero(found[bounds[k]:bounds[k + 1]]) + begins[k]
            both, at_left, at_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
            token = np.flatnonzero((np.diff(at_left) == 1) & (np.diff(at_right) == 1))
            if not len(token):
                return int(self.token_starts(data, np.array([0, len(data)])).sum())
            total += int(at_left[token[0] + 1])
            left = right[at_right[token[0] + 1]:]
        return total + len(left)


class TokenCounter:
    """Counts tokens as a byte-level ``tokenizers`` definition gives them, without tokens added at the ends."""

    _PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    #: Characters on which the tokenizer's own splitter and this pattern agree, whatever their Unicode versions.
    _SETTLED = regex.compile(r"[\x00-ԯ‐-‧]*")
    _CUT = regex.compile(r"(?<=\S)(?= \S)")

    def __init__(self, definition: str):
        settings = json.loads(definition)
        splitter, model = settings["pre_tokenizer"] or {}, settings["model"]
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        special = settings["added_tokens"]
        if not plain or settings["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges") or any(
                token[rule] for token in special for rule in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("the tokenizer isn't a plain byte-level one")
        self.merger = PairMerger(model["vocab"], model["merges"])
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        # In a text, a special token's own string is one token.
        self.special = regex.compile("|".join(regex.escape(token["content"]) for token in special) or r"(?!)")
        self.known = {}

    def _pieces(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text without special tokens, in lists of bounded length where it has spaces."""
        settled = self._SETTLED.fullmatch(text)
        start = 0
        while start < len(text):
            cut = self._CUT.search(text, start + CHARACTERS_AT_ONCE) if len(text) - start > CHARACTERS_AT_ONCE else None
            part = text[start:cut.start() if cut else len(text)]
            start += len(part)
            yield (self._PIECES.findall(part) if settled else
                   [part[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(part)])

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; null has none."""
        totals, waiting, held = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            plain = self.special.split(text or "")
            totals[i] += len(plain) - 1
            for part in plain:
                for pieces in self._pieces(part):
                    waiting.append((i, pieces))
                    held += len(pieces)
                    if held > PIECES_AT_ONCE:
                        self._settle(waiting, totals)
                        held = 0
        self._settle(waiting, totals)
        return totals

    def _settle(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        """Add the counts of the waiting pieces to their texts' totals."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        new = list({piece for _, pieces in waiting for piece in pieces} - self.known.keys())
        self.known.update(zip(new, self.merger.count([piece.encode() for piece in new])))
        for i, pieces in waiting:
            totals[i] += sum(map(self.known.__getitem__, pieces))
        waiting.clear()


@functools.lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_count(text: Column | str, definition: str) -> Column:
    """Tokens of a text column under a byte-level tokenizer's JSON definition; null and empty texts have none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(definition).count(texts.to_pylist()), pa.int64())

    return count(text)


def count_tokens(documents: DataFrame, definition: str, limit: int = LIMIT) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit to documents with a text column; these three are replaced.

    Every row gives one row. A null text has no bytes and no tokens.
    """
    own = [F.col(f"`{c}`") for c in documents.columns if c not in ("n_bytes", "n_tokens", "over_limit")]
    return (documents.select(*own, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             token_count("text", definition).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_count_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Size of every document in bytes and in tokens of the vocabulary byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    documents = spark.read.parquet(os.path.join(data_root, "documents.parquet")).select("doc_id", "text")
    return count_tokens(documents, definition).drop("text")
