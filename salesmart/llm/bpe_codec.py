"""Exact BPE encoding and decoding of a corpus with reuse of chunks shared by documents.

A rolling hash over the last bytes decides where a text is cut, so equal passages are cut into
equal chunks wherever they stand. A Python worker encodes each distinct chunk once and remembers it over
documents and tasks. A cut may fall inside a
word, where the tokens of the two sides would not agree with those of the whole text. Each join is
therefore repaired: the text around the cut is encoded again, out to the next white space on both
sides, from where on both encodings agree, because the tokenizer splits at white space before it
merges.
"""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from salesmart.llm.documents import map_texts, read_documents

# Bytes the rolling hash sees, and the share of positions it picks: one in 256.
WINDOW = 8
CUT_MASK = 0xFF

# Bytes of chunks and their ids, and distinct words, that a worker remembers before it starts anew;
# results do not depend on them.
REMEMBERED_BYTES = 48_000_000
REMEMBERED_WORDS = 700_000

_FACTORS = [pow(0x9E3779B1, k, 1 << 32) for k in range(1, WINDOW + 1)]


def cut_positions(data: bytes) -> list[int]:
    """Byte positions picked by the rolling hash; they depend only on the ``WINDOW`` bytes before."""
    if len(data) <= WINDOW:
        return []
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    h = np.zeros(len(b) - WINDOW + 1, np.uint32)
    for k, factor in enumerate(_FACTORS):
        h += b[k : k + len(h)] * np.uint32(factor)
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA6B)
    return (np.flatnonzero((h >> np.uint32(16)) & np.uint32(CUT_MASK) == 0) + WINDOW).tolist()


def space_before(data: bytes, at: int, start: int) -> int:
    """Position of the last space or line break in ``data[start:at]``, or -1."""
    return max(data.rfind(b" ", start, at), data.rfind(b"\n", start, at))


def space_after(data: bytes, at: int) -> int:
    """Position of the first space or line break from ``at`` on, or the end."""
    line = data.find(b"\n", at)
    space = data.find(b" ", at, line if line >= 0 else len(data))
    return space if space >= 0 else line if line >= 0 else len(data)


def parts_of(data: bytes) -> list[tuple[bytes, bool]]:
    """``data`` as consecutive parts: insides of chunks (True) and repaired joins (False).

    Every part starts at the start of the text or at white space, so tokens never span two parts.
    """
    parts, start = [], 0
    for cut in cut_positions(data):
        left = space_before(data, cut, start)
        if left <= start:
            continue
        right = space_after(data, cut)
        parts.append((data[start:left], True))
        parts.append((data[left:right], False))
        start = right
    parts.append((data[start:], True))
    return parts


class ChunkEncoder:
    """Encodes texts from remembered chunks; a new chunk is put together from its words."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words: dict[bytes, bytes] = {}
        self._chunks: dict[bytes, bytes] = {}
        self._held = 0

    def _learn(self, chunks: list[list[bytes]]) -> None:
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        new = list(set().union(*chunks).difference(self._words))
        found = self._tokenizer.encode_batch_fast([w.decode() for w in new],
                                                  add_special_tokens=False)
        for word, tokens in zip(new, found, strict=True):
            self._words[word] = array("I", tokens.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if self._held > REMEMBERED_BYTES:
            self._chunks.clear()
            self._held = 0
        parts = [parts_of(t.encode()) for t in texts]
        new = {part: part.replace(b"\n", b" ").split(b" ")
               for cut in parts for part, _ in cut if part not in self._chunks}
        self._learn(list(new.values()))
        ids = {part: b"".join(map(self._words.__getitem__, words)) for part, words in new.items()}
        encoded = [
            b"".join([ids[p] if p in ids else self._chunks[p] for p, _ in cut]) for cut in parts
        ]
        for cut in parts:
            for part, is_chunk in cut:
                if is_chunk and part in ids and part not in self._chunks:
                    self._chunks[part] = ids[part]
                    self._held += len(part) + len(ids[part])
        return encoded


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str) -> tuple[Tokenizer, ChunkEncoder]:
    """The encoder of this Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    return tokenizer, ChunkEncoder(tokenizer)


def splits_at_white_space(tokenizer: Tokenizer) -> bool:
    """Whether tokens of ``a b`` are those of ``a`` and ``b``, tested on strings that tend to fail."""
    words = ["a", "B", "12", "it's", "é", "́", "ß", "Σ", "<|endoftext|>", "...", "'s", "漢字", ""]

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return all(ids(a + s + b) == ids(a) + ids(b) for a in words for b in words for s in " \n")


def encode_documents(
    docs: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """``keep`` columns, ``n_tokens``, ``ids`` (little-endian 32-bit integers) and ``decoded``.

    Ids equal those of the tokenizer on the whole text without added special tokens, truncation or
    padding; ``decoded`` is the tokenizer's own decoding of these ids, special tokens included. A
    null text counts as empty (no ids, empty decoding); rows with null or repeated ids keep their
    own result; an empty table gives an empty result. Tokenizers for which white space is part of
    tokens are used on whole texts instead of chunks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    by_chunk = splits_at_white_space(Tokenizer.from_str(definition))
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        tokenizer, encoder = worker_encoder(shared.value)

        def encode(texts: list[str | None]) -> list[tuple]:
            given = [t or "" for t in texts]
            if by_chunk:
                ids = encoder.encode(given)
            else:
                ids = [np.array(e.ids, "<u4").tobytes()
                       for e in tokenizer.encode_batch_fast(given, add_special_tokens=False)]
            return [
                (len(i) // 4, i,
                 tokenizer.decode(np.frombuffer(i, "<u4").tolist(), skip_special_tokens=False))
                for i in ids
            ]

        return encode

    return map_texts(docs, "n_tokens bigint, ids binary, decoded string", make, keep)


def digest_encoding(encoded: DataFrame) -> DataFrame:
    """Digests of ids and decoded text in place of the values themselves."""
    return encoded.selectExpr(
        "doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def document_encoding_digests(spark: SparkSession, location: str) -> DataFrame:
    """Encodes and decodes all documents with the 49,000-entry word tokenizer."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return digest_encoding(encode_documents(read_documents(spark, location), tokenizer_file))
