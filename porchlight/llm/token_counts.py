"""Token counts of a byte-level BPE vocabulary without merging most words.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with its
leading space, a number, a run of signs or white space) and merges bytes only
inside each. Vocabulary strings that encode alone as exactly one token are
found once, before any text is read; a pre-token among them counts one. Only
the other distinct pre-tokens are merged by the tokenizers library, each once
per task as long as the memo has room.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from porchlight.llm.tables import column, slices, text_or_empty
from porchlight.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"

# How byte-level BPE cuts a text into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Characters on whose kind all Unicode versions agree. Texts with others go to the library whole.
SETTLED = (
    (0x0000, 0x0557), (0x1E00, 0x208E), (0x20A0, 0x2BFF), (0x3000, 0x9FFF),
    (0xAC00, 0xD7A3), (0xFF00, 0xFFEF), (0x1F300, 0x1F9FF),
)
UNSETTLED = regex.compile("[^" + "".join(f"{chr(a)}-{chr(b)}" for a, b in SETTLED) + "]")

# Distinct pre-tokens whose counts one task remembers.
MEMO_ENTRIES = 400_000


class TokenCounter:
    """Counts tokens of texts as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, vocabulary: str, whole: tuple[str, ...]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = added_tokens(self.tokenizer)
        self.whole = dict.fromkeys(whole, 1)
        self.memo = dict(self.whole)

    def counts(self, texts: list[str]) -> list[int]:
        direct = [bool(UNSETTLED.search(t)) or any(s in t for s in self.special) for t in texts]
        cut = [[] if d else PRE_TOKEN.findall(t) for t, d in zip(texts, direct, strict=True)]
        if len(self.memo) > MEMO_ENTRIES + len(self.whole):
            self.memo = dict(self.whole)
        missing = list(set().union(*cut) - self.memo.keys())
        for at in range(0, len(missing), 20_000):
            part = missing[at : at + 20_000]
            self.memo.update(zip(part, map(len, self.tokenizer.encode_batch(part, add_special_tokens=False)), strict=True))
        known = self.memo.__getitem__
        return [
            len(self.tokenizer.encode(t, add_special_tokens=False)) if d else sum(map(known, c))
            for t, d, c in zip(texts, direct, cut, strict=True)
        ]


@lru_cache(maxsize=1)
def token_counter(vocabulary: str, whole: tuple[str, ...]) -> TokenCounter:
    """One counter per Python worker, so its memo serves all tasks of the worker."""
    return TokenCounter(vocabulary, whole)


def added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def whole_tokens(vocabulary: str) -> tuple[str, ...]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    tokenizer = Tokenizer.from_str(vocabulary)
    special = set(added_tokens(tokenizer))
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    strings = [s for s in dict.fromkeys(strings) if s and s not in special and PRE_TOKEN.fullmatch(s) and "\ufffd" not in s]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return tuple(s for s, e in zip(strings, encoded, strict=True) if len(e) == 1)


def count_tokens(df: DataFrame, vocabulary_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``df`` with a long column ``into``: the tokens of each whole text.

    NULL and empty texts count 0. A special token's string inside a text is
    one token, as is the library's default. No begin or end tokens, no
    truncation. The vocabulary file is read where the job is submitted and
    sent to the tasks (about 2 MB), so executors need no copy of it.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    shared = df.sparkSession.sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(*shared.value)
        for batch in batches:
            texts = (x.as_py() for x in batch)
            yield pa.array([n for part in slices(texts) for n in counter.counts(part)], pa.int64())

    return df.withColumn(into, n_tokens(column(text)))


def document_token_counts(
    spark: SparkSession, root: str, tokenizers: str | None = None, limit: int = 512
) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``limit`` tokens.

    ``tokenizers`` is the folder of vocabulary files (default: TOKENIZER_DIR).
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, path).select(
        "doc_id",
        F.octet_length(text_or_empty(F.col("text"))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
