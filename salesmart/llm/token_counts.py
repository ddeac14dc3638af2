"""Token counts of documents under a SentencePiece BPE model, without encoding common words.

In such a model no vocabulary entry has a space after another character and none holds a line
break, so merges never cross the start of a run of spaces or a line break. A text is therefore cut
into pre-tokens there, and its token count is the sum over its pre-tokens. Vocabulary strings that
the library itself encodes alone as one token are found once, before the job; pre-tokens equal to
one of them count 1 by a lookup. Only the others are merged by the library, once per distinct
string while a Python worker remembers it.
"""

from __future__ import annotations

import functools
import os
import re

import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.documents import map_texts, read_documents

PRE_TOKENS = re.compile(r" +[^ \n]*|\n|[^ \n]+")

# Distinct merged strings a Python worker remembers before it starts anew; results do not depend
# on it.
REMEMBERED = 1_000_000

# Texts on which a model must keep every character for the cuts above to hold.
_PROBES = ("a  b", "ﬁ é é", " 　 \tx", "Ａ ① Å")


def load_model(data: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=data)


def is_separable(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether counts of pre-tokens add up: texts stay unchanged and no entry spans a cut."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    whole = all(
        model.normalize(probe) == "▁" + probe.replace(" ", "▁") for probe in _PROBES
    )
    return whole and not any("\n" in p or re.search("[^▁]▁", p) for p in pieces)


def count_merged(model: sentencepiece.SentencePieceProcessor, pre_tokens: list[str]) -> list[int]:
    """Tokens of each pre-token by the library; a line break in front keeps its start as it is."""
    before = len(model.encode("\n"))
    merged = model.encode(["\n" + p for p in pre_tokens], num_threads=1) if pre_tokens else []
    return [len(ids) - before for ids in merged]


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> list[str]:
    """Vocabulary strings that encode alone as exactly one token."""
    entries = [
        model.id_to_piece(i).replace("▁", " ")
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    return [e for e, n in zip(entries, count_merged(model, entries), strict=True) if n == 1]


class PreTokenCounts:
    """Counts tokens of texts from proven whole tokens and from merged strings met before."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, whole: tuple[str, ...]):
        self._model, self._whole = model, dict.fromkeys(whole, 1)
        self._known = dict(self._whole)

    def of(self, texts: list[str]) -> list[int]:
        # The model stores spaces as U+2581, so that character counts as a space.
        cut = [PRE_TOKENS.findall(" " + t.replace("▁", " ")) if t else [] for t in texts]
        if len(self._known) > len(self._whole) + REMEMBERED:
            self._known = dict(self._whole)
        rest = list(set().union(*cut).difference(self._known))
        self._known.update(zip(rest, count_merged(self._model, rest), strict=True))
        return [sum(map(self._known.__getitem__, pre_tokens)) for pre_tokens in cut]


@functools.lru_cache(maxsize=1)
def worker_counts(data: bytes, whole: tuple[str, ...]) -> PreTokenCounts:
    """The counts of this Python worker, kept from task to task."""
    return PreTokenCounts(load_model(data), whole)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per document ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts equal those of the library without begin, end or other special tokens, for whole texts
    of any length. A null text counts as empty (0 tokens); rows with a null or repeated ``doc_id``
    each keep their own result; an empty table gives an empty result. The model is read where the
    job is started and sent to the tasks. Models that rewrite characters or whose entries span
    words are encoded text by text instead.
    """
    with open(model_file, "rb") as f:
        data = f.read()
    model = load_model(data)
    whole = tuple(whole_tokens(model)) if is_separable(model) else None
    shared = docs.sparkSession.sparkContext.broadcast((data, whole))

    def make():
        data, whole = shared.value
        if whole:
            count = worker_counts(data, whole).of
        else:
            model = load_model(data)

            def count(texts):
                return [len(model.encode(t)) for t in texts]

        def counts(texts: list[str | None]) -> list[tuple]:
            given = [t or "" for t in texts]
            return [(len(t.encode()), n, n > limit)
                    for t, n in zip(given, count(given), strict=True)]

        return counts

    return map_texts(docs, "n_bytes bigint, n_tokens bigint, over_limit boolean", make)


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Token counts of all documents under the 32,000-entry piece model."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_documents(spark, location), model_file)
