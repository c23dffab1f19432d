"""Encode texts with a byte pair vocabulary, and decode the tokens again.

Merging pairs of symbols in the order of the merge list looks at a whole piece of text,
but what follows can change a token only up to a certain distance. That lookahead
follows from the merge list alone. So an encoder reads a piece of any length from left
to right, passes tokens on as soon as enough symbols after them are known, and keeps
only the symbols that are still open. A decoder turns token bytes into text as they come
and keeps only the bytes of an unfinished character.

The vocabulary file is in the JSON format of the ``tokenizers`` library, which also
normalizes the text and splits it into pieces. White space must separate pieces.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyfold.sources.tables import read_table, spread

TOKENIZER = "word_bpe_49k.json"
REMEMBERED = 500_000
LONG_WORD = 64
SLICE = 1 << 20
NEVER = 1 << 62
LOW = (1 << 32) - 1
WHITE = re.compile(rb"[\x20\x09-\x0D]")


def _byte_symbols() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


BYTE_SYMBOLS = _byte_symbols()


def _pack(numbers: list[int]) -> bytes:
    return struct.pack(f"<{len(numbers)}I", *numbers)


def _raw_bytes(token: str) -> bytes:
    return bytes(BYTE_SYMBOLS[c] for c in token) if all(c in BYTE_SYMBOLS for c in token) else token.encode()


def lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many symbols after a token must be known before the token is final.

    Suppose a merge joins ``v`` at the end of the known symbols, or does not, depending
    on what follows. That leaves the token ``u`` before it in doubt, which in turn
    affects only later merges whose right side begins with ``u``. The longest such chain
    bounds the doubt.
    """
    doubt: dict[str, int] = {}
    for u, v in merges:
        found = len(u) + max(doubt.get(v[:i], 0) for i in range(1, len(v) + 1))
        doubt[u] = max(doubt.get(u, 0), found)
    return max(doubt.values(), default=0)


class Encoder:
    """Turns one piece after another into token numbers, reading symbols from left to right.

    ``feed`` takes any number of symbols and returns the tokens that are final;
    ``finish`` ends the piece and returns the others.
    """

    def __init__(self, merges: list[tuple[str, str]], numbers: dict[str, int], word_end: str = ""):
        self.symbols = {s: numbers[s] for s in BYTE_SYMBOLS}
        self.last_symbols = {s: numbers[s + word_end] for s in BYTE_SYMBOLS}
        # One number for a pair gives one number for its rank and the joined token.
        self.joined = {numbers[u] << 32 | numbers[v]: rank << 32 | numbers[u + v] for rank, (u, v) in reversed([*enumerate(merges)])}
        self.size = {n: len(t.removesuffix(word_end)) for t, n in numbers.items()}
        self.lookahead = lookahead(merges)
        self.window = self.lookahead + max(self.size.values()) + 1024
        self.open = ""

    def feed(self, symbols: str) -> list[int]:
        tokens, self.open = [], self.open + symbols
        start = 0
        # The last symbol waits: it looks different at the end of a piece.
        while len(self.open) - start > self.window:
            end = start + self.window
            for token in self.merge([self.symbols[s] for s in self.open[start:end]]):
                if start + self.size[token] > end - self.lookahead:
                    break
                tokens.append(token)
                start += self.size[token]
        self.open = self.open[start:]
        return tokens

    def finish(self) -> list[int]:
        symbols, self.open = self.open, ""
        return self.merge([self.symbols[s] for s in symbols[:-1]] + [self.last_symbols[s] for s in symbols[-1:]])

    def merge(self, parts: list[int]) -> list[int]:
        """Join neighbours, the earliest pair of the merge list first and from left to right."""
        if len(parts) > 40:
            return self._merge_long(parts)
        joined = self.joined.get
        ranks = [joined(a << 32 | b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (first := min(ranks)) != NEVER:
            i = ranks.index(first)
            parts[i] = first & LOW
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = joined(parts[i - 1] << 32 | parts[i], NEVER)
            if i < len(ranks):
                ranks[i] = joined(parts[i] << 32 | parts[i + 1], NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same with a queue of pairs, so that time grows in proportion to the length."""
        size, joined = len(parts), self.joined.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        todo = [(found, i) for i in range(size - 1) if (found := joined(parts[i] << 32 | parts[i + 1])) is not None]
        heapq.heapify(todo)
        while todo:
            found, i = heapq.heappop(todo)
            j = after[i]
            if parts[i] < 0 or j == size or joined(parts[i] << 32 | parts[j]) != found:
                continue
            parts[i], parts[j], after[i] = found & LOW, -1, after[j]
            if after[i] < size:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < size and (new := joined(parts[left] << 32 | parts[right])) is not None:
                    heapq.heappush(todo, (new, left))
        return [p for p in parts if p >= 0]


class Vocabulary:
    """A vocabulary file as given to tasks: text to packed token numbers and back."""

    def __init__(self, file: str):
        content = json.loads(file)
        model, added = content["model"], content["added_tokens"]
        library = Tokenizer.from_str(file)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.pieces = library.pre_tokenizer.pre_tokenize_str
        if model["type"] != "BPE" or [p for p, _ in self.pieces("a b\nc")] != ["a", "b", "c"]:
            raise ValueError("the vocabulary must have a merge list, and pieces without white space")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] or not t["content"].strip() for t in added):
            raise ValueError("added tokens must stand for their exact text")
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.encoder = Encoder(pairs, model["vocab"], model.get("end_of_word_suffix") or "")
        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_text = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")" if added else "(?!)()")
        names = model["vocab"] | self.added
        kind = (content.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"unknown decoder {kind}")
        self.between = b"" if kind else b" "
        self.token_bytes = {i: _raw_bytes(name) if kind and name not in self.added else name.encode() for name, i in names.items()}
        self.known: dict[bytes, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}

    def _encode_word(self, word: bytes) -> bytes:
        """Token numbers of text without white space, as packed little-endian 32-bit integers."""
        found = []
        for i, part in enumerate(self.added_text.split(word.decode("utf-8", "replace"))):
            if i % 2:
                found.append(_pack([self.added[part]]))
                continue
            for piece, _ in self.pieces(self.normalize(part)) if part else ():
                found.append(self.known_pieces.get(piece) or self._encode_piece(piece))
        packed = b"".join(found)
        if len(word) <= LONG_WORD:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = packed
        return packed

    def _encode_piece(self, piece: str) -> bytes:
        tokens = [t for start in range(0, len(piece), SLICE) for t in self.encoder.feed(piece[start:start + SLICE])]
        found = _pack(tokens + self.encoder.finish())
        if len(piece) <= LONG_WORD:
            if len(self.known_pieces) >= REMEMBERED:
                self.known_pieces.clear()
            self.known_pieces[piece] = found
        return found

    def encode(self, text: bytes) -> bytes:
        out, start, known = [], 0, self.known
        while start < len(text):
            cut = WHITE.search(text, start + SLICE)
            end = cut.start() if cut else len(text)
            out.append(b"".join([known.get(w) or self._encode_word(w) for w in text[start:end].split()]))
            start = end
        return b"".join(out)

    def decode(self, packed: bytes) -> Iterator[str]:
        """The text of packed token numbers, part by part; unknown numbers are skipped."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        numbers, gap = np.frombuffer(packed, "<u4"), b""
        for start in range(0, len(numbers), SLICE):
            tokens = [t for n in numbers[start:start + SLICE].tolist() if (t := self.token_bytes.get(n)) is not None]
            if tokens:
                yield state.decode(gap + self.between.join(tokens))
                gap = self.between
        yield state.decode(b"", True)


class Tokens:
    """Column functions that encode and decode with one vocabulary file, read where the job is started."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            content = file.read()
        Vocabulary(content)
        shared = spark.sparkContext.broadcast({"file": content})

        def vocabulary() -> Vocabulary:
            # Python workers keep broadcast values between tasks, and here the words they have seen, too.
            kept = shared.value
            if "made" not in kept:
                kept["made"] = Vocabulary(kept["file"])
            return kept["made"]

        @F.arrow_udf("binary")
        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            made = vocabulary()
            for part in texts:
                yield pa.array([made.encode(t or b"") for t in part.cast(pa.binary()).to_pylist()], pa.binary())

        @F.arrow_udf("string")
        def decode(numbers: Iterator[pa.Array]) -> Iterator[pa.Array]:
            made = vocabulary()
            for part in numbers:
                yield pa.array(["".join(made.decode(n or b"")) for n in part.to_pylist()], pa.string())

        @F.arrow_udf("numbers binary, decoded string")
        def round_trip(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            made = vocabulary()
            for part in texts:
                numbers = [made.encode(t or b"") for t in part.cast(pa.binary()).to_pylist()]
                decoded = ["".join(made.decode(n)) for n in numbers]
                yield pa.StructArray.from_arrays([pa.array(numbers, pa.binary()), pa.array(decoded, pa.string())], ["numbers", "decoded"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """The tokens of a text as packed little-endian 32-bit numbers; a null text has none."""
        return self._encode(text)

    def decode(self, numbers: Column) -> Column:
        """The text of packed token numbers; null gives an empty text."""
        return self._decode(numbers)

    def round_trip(self, text: Column) -> Column:
        """The tokens of a text and the text they decode to, as a struct of ``numbers`` and ``decoded``.

        One Python worker does both, which takes half the memory of two calls.
        """
        return self._round_trip(text)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its tokens and of their decoded text.

    The vocabulary file is looked for in ``tokenizer_dir``, or else in the folder that the
    environment variable TOKENIZER_DIR names. Repeated documents give repeated rows.
    """
    tokens = Tokens(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = docs.select("doc_id", tokens.round_trip(F.col("text")).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", (F.length("numbers") / 4).cast("long").alias("n_tokens"), F.sha2("numbers", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
