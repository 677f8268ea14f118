"""Token counts and piece ids against the libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from porchlight.llm import pieces, token_counts

ODD_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "a",
    " a",
    "a ",
    "a  b   c",
    "\n\n\tx \n y  \r\n",
    "▁a ▁ b▁",
    "it's we'll I'D 123 4,5 ...!!",
    "naïve Übung señor 漢字 かな 한국 😀👍🏽 ​ x",
    "<|endoftext|>",
    "a <|endoftext|> b<|endoftext|><|endoftext|>",
    "<s> </s> <unk> <0x0A>",
    "՘ ꟎\U00010940 new letters",
    "\x00\x01\x1c\x85  control",
    "word " * 5000,
    "x" * 3000,
]


def random_texts(n: int) -> list[str]:
    """Made-up strings that mix words, signs, white space and rare characters."""
    r = random.Random(7)
    alphabet = [*"abcdeEST019.,'!-#  \n\t", "the", " and", "ción", "ß", "é", "▁", "  ", "'ll", "漢", "😀", " "]
    return ["".join(r.choices(alphabet, k=r.randrange(1, 120))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    return ODD_TEXTS + random_texts(800)


def test_token_counts_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    tokenizer = Tokenizer.from_file(path)
    df = spark.createDataFrame(list(enumerate(texts)), "n_tokens long, text string")
    got = {r["n_tokens"]: r["count"] for r in token_counts.count_tokens(df, path, into="count").collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_whole_tokens_encode_alone_as_one_token():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE), encoding="utf-8") as f:
        vocabulary = f.read()
    whole = token_counts.whole_tokens(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary)
    assert len(whole) > 40_000
    assert all(len(e) == 1 for e in tokenizer.encode_batch(list(whole), add_special_tokens=False))
    assert "<|endoftext|>" not in whole


def test_settled_characters_are_cut_as_the_library_cuts_them():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    cut = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
    settled = [c for c in map(chr, [*range(0xD800), *range(0xE000, 0x20000)]) if not token_counts.UNSETTLED.search(c)]
    for at in range(0, len(settled), 500):
        text = "".join(f"a{c}1{c}!{c} " for c in settled[at : at + 500])
        ends = [0]
        for token in token_counts.PRE_TOKEN.findall(text):
            ends.append(ends[-1] + len(token))
        assert [x for _, x in cut(text)] == list(zip(ends, ends[1:], strict=False))


def test_piece_ids_and_decoded_text_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = SentencePieceProcessor(model_file=path)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in pieces.encode_pieces(df, path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert got[i]["piece_ids"] == ids, repr(text)[:80]
        assert got[i]["decoded"] == library.decode(ids)


def test_piece_digests(spark):
    rows = {r["doc_id"]: r for r in pieces.piece_digests(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")).collect()}
    assert rows[1]["n_tokens"] == 1
    assert rows[1]["ids_sha256"] == hashlib.sha256(b"2").hexdigest()
    assert rows[2]["decoded_sha256"] == hashlib.sha256(b"a b").hexdigest()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.piece_digests(empty).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    assert token_counts.count_tokens(empty, path).count() == 0
