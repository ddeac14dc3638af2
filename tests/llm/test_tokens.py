"""Token counts, ids and decoded texts equal those of the tokenizer libraries."""

import os
import random

import numpy as np
import sentencepiece
from corpora import documents
from salesmart.llm.bpe_codec import encode_documents, parts_of
from salesmart.llm.token_counts import count_tokens
from tokenizers import Tokenizer

# Made-up pieces of text that tokenizers treat in special ways.
PIECES = [" ", "  ", "\n", "\t", "a", "The", "é", "́", "ﬁ", "<s>", "</s>", "<0x0A>", "▁", "漢字",
          "😀", "　", " ", "\r\n", "12", "\x00", "<unk>", "ing", "\xa0", "'s", "'ll", "İ",
          "<|endoftext|>", "<|startoftext|>", "harbour", "HARBOUR."]


def made_up_texts():
    rng = random.Random(3)
    texts = {i: "".join(rng.choices(PIECES, k=rng.randrange(60))) for i in range(400)}
    passage = " ".join(rng.choices(PIECES, k=3000))
    return texts | {500: "", 501: passage, 502: "Another start, " + passage}


def test_counts_equal_the_library(spark):
    texts = made_up_texts()
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = count_tokens(documents(spark, texts), model_file, limit=20).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in found} == {
        i: (len(t.encode()), len(model.encode(t)), len(model.encode(t)) > 20) for i, t in texts.items()
    }


def test_ids_and_decoding_equal_the_library(spark):
    texts = made_up_texts()
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        library = Tokenizer.from_file(path)
        for r in encode_documents(documents(spark, texts), path).collect():
            ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
            assert np.frombuffer(r["ids"], "<u4").tolist() == ids
            assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_shared_passages_are_cut_alike():
    rng = random.Random(5)
    passage = " ".join(f"w{rng.randrange(10**6)}" for _ in range(2000)).encode()
    first = {p for p, inside in parts_of(passage) if inside}
    second = {p for p, inside in parts_of(b"Another start of any length. " + passage) if inside}
    assert b"".join(p for p, _ in parts_of(passage)) == passage
    assert len(first & second) >= len(first) - 2 > 10
