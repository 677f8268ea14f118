"""Texts scored by a word-pair model with deleted interpolation.

The probability of a word after another mixes three estimates: the pair's
share of the context, the word's share of all tokens, and a uniform one. The
mixture weights depend on how often the context was seen. They are learned by
expectation-maximisation on held-out counts: each token is taken out of the
counts before they predict it.

Counts never pass through one place. Documents are packed into slices of
some megabytes. Each slice asks every part of the hash space once for the counts
of its distinct words and pairs; a part sums what all slices hold and answers
each. The answers are joined to the slices once and stored, and both learning and
scoring read that table. Numbers travel packed, so a token takes about two bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.near_dedup import U64, mix
from porchlight.llm.tables import column, store
from porchlight.llm.word_bytes import cut_words, hash_words, shards
from porchlight.sources.tables import read_table

SLICE_BYTES = 7_000_000
# Tokens of all texts for each part of the hash space; it gets about half as many distinct pairs.
PART_TOKENS = 2_500_000
# Pairs are counted under 48-bit hashes: of a trillion pairs, one in 300 would share its count.
PAIR_BITS = 48
# Contexts are in one bucket if their counts have the same number of binary digits.
BUCKETS = 48
# Ratios of estimates are rounded to this share of a factor of two for learning.
STEPS = 4
NEVER = -(10**4)

END = U64(2)

SLICES = "slice long, ids array<long>, learn array<boolean>, lengths array<int>, words binary, tokens binary"
REQUESTS = "slice long, part int, words binary, word_counts binary, pairs binary, pair_counts binary"
ANSWERS = "slice long, part int, word_counts binary, pair_counts binary, vocabulary long"
COUNTED = "ids array<long>, learn array<boolean>, lengths array<int>, words binary, pairs binary, vocabulary long"


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 as compressed bytes, the lowest bytes of all numbers first."""
    wide = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)
    used = (int(numbers.max(initial=0)).bit_length() + 7) // 8
    return len(numbers).to_bytes(7, "little") + bytes([used]) + pa.compress(wide[:, :used].T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    n, used = int.from_bytes(packed[:7], "little"), packed[7]
    wide = np.zeros((n, 8), np.uint8)
    wide[:, :used] = np.frombuffer(pa.decompress(packed[8:], n * used, "zstd"), np.uint8).reshape(used, n).T
    return wide.view(U64).ravel()


def cut_slices(slice_bytes: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 24
        for batch in batches:
            for part in shards(batch["text"], slice_bytes) if batch.num_rows else ():
                words = cut_words(batch["text"][part])
                lengths = np.bincount(words.text, minlength=part.stop - part.start) + 1
                hashes = np.full(lengths.sum(), END)
                is_word = np.ones(len(hashes), bool)
                is_word[np.cumsum(lengths) - 1] = False
                hashes[is_word] = hash_words(words)
                found, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
                # Frequent words get small numbers, which pack best.
                by_count = np.argsort(-counts, kind="stable")
                number_of = np.empty(len(found), np.int32)
                number_of[by_count] = np.arange(len(found))
                row = [batch["id"][part], batch["learn"][part], lengths.astype(np.int32), pack(found[by_count]), pack(number_of[tokens])]
                yield one_row(SLICES, [number, *row])
                number += 1

    return cut


def one_row(schema: str, values: list) -> pa.RecordBatch:
    """A batch of one row; array values become lists."""
    names = [x.split()[0] for x in schema.split(", ")]
    columns = []
    for v in values:
        if isinstance(v, np.ndarray | pa.Array):
            v = v if isinstance(v, pa.Array) else pa.array(v)
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v))
        else:
            columns.append(pa.array([v]))
    return pa.RecordBatch.from_arrays(columns, names)


class Slice:
    """The tokens of a slice and its distinct pairs, in the order in which they are asked for."""

    def __init__(self, table: pa.Table | pa.RecordBatch, at: int = 0):
        lengths = table["lengths"][at].values.to_numpy()
        self.words, self.tokens = unpack(table["words"][at].as_py()), unpack(table["tokens"][at].as_py()).astype(np.int32)
        self.learned = np.repeat(table["learn"][at].values.to_numpy(zero_copy_only=False).astype(bool), lengths)
        joined = mix(mix(before(self.words[self.tokens], lengths), 1) + self.words[self.tokens]) >> U64(64 - PAIR_BITS)
        self.word_order = np.argsort(self.words)
        self.pairs, self.pair_of = np.unique(joined, return_inverse=True)


def before(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each token the one before it; a text starts after an end."""
    ends = np.cumsum(lengths)
    found = np.concatenate([tokens[:1], tokens[:-1]])
    found[ends - lengths] = tokens[ends - 1]
    return found


def parts_of(keys: np.ndarray, bits: int, n_parts: int) -> np.ndarray:
    """Where each part of the key space begins in the sorted keys."""
    return np.searchsorted((keys >> U64(bits - 32)) * U64(n_parts) >> U64(32), np.arange(n_parts + 1).astype(U64))


def ask(n_parts: int):
    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                s = Slice(batch, at)
                words, word_counts = s.words[s.word_order], np.bincount(s.tokens[s.learned], minlength=len(s.words))[s.word_order]
                pair_counts = np.bincount(s.pair_of[s.learned], minlength=len(s.pairs))
                w, p = parts_of(words, 64, n_parts), parts_of(s.pairs, PAIR_BITS, n_parts)
                for i in range(n_parts):
                    a, b = slice(w[i], w[i + 1]), slice(p[i], p[i + 1])
                    if a.stop > a.start or b.stop > b.start:
                        row = [words[a], word_counts[a], s.pairs[b], pair_counts[b]]
                        yield one_row(REQUESTS, [batch["slice"][at].as_py(), np.int32(i), *map(pack, row)])

    return requests


def answer(part: pa.Table) -> pa.Table:
    """Sums the counts of one part of the key space over all slices and answers each slice."""

    def totals(keys: str, counts: str) -> tuple[list[bytes], int]:
        each = [unpack(x.as_py()) for x in part[keys]]
        _, of = np.unique(np.concatenate(each), return_inverse=True)
        summed = np.bincount(of, weights=np.concatenate([unpack(x.as_py()) for x in part[counts]])).astype(np.int64)
        ends = np.cumsum([0, *map(len, each)])
        return [pack(summed[of[a:b]]) for a, b in zip(ends[:-1], ends[1:], strict=True)], int((summed > 0).sum())

    word_counts, vocabulary = totals("words", "word_counts")
    pair_counts, _ = totals("pairs", "pair_counts")
    return pa.table(
        {
            "slice": part["slice"],
            "part": part["part"],
            "word_counts": pa.array(word_counts, pa.binary()),
            "pair_counts": pa.array(pair_counts, pa.binary()),
            "vocabulary": pa.array([vocabulary] + [0] * (len(word_counts) - 1), pa.int64()),
        }
    )


def count_tokens(table: pa.Table, answers: pa.Table) -> pa.Table:
    """A slice with the counts of each token's word and of its pair with the word before."""
    s, answers = Slice(table), answers.sort_by("part")
    words, pairs = (np.concatenate([unpack(x.as_py()) for x in answers[c]]) for c in ("word_counts", "pair_counts"))
    words = words[np.argsort(s.word_order)]
    row = [*(table[c][0].values for c in ("ids", "learn", "lengths")), pack(words[s.tokens]), pack(pairs[s.pair_of])]
    return pa.Table.from_batches([one_row(COUNTED, [*row, sum(answers["vocabulary"].to_pylist())])])


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Of each slice: ids, lengths, which tokens were learned, and per token the counts of pair, context and word."""
    for batch in batches:
        for at in range(batch.num_rows):
            lengths = batch["lengths"][at].values.to_numpy()
            learned = np.repeat(batch["learn"][at].values.to_numpy(zero_copy_only=False).astype(bool), lengths)
            word, pair = (unpack(batch[c][at].as_py()).astype(np.int64) for c in ("words", "pairs"))
            yield batch["ids"][at].values, lengths, learned, pair, before(word, lengths), word


def bucket_of(contexts: np.ndarray) -> np.ndarray:
    return np.frexp(contexts.astype(float))[1]


def held_out_counts(n_tokens: int, vocabulary: int):
    """How often each mix of estimates predicts a token that was taken out of the counts."""

    def steps(share: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.where(share > 0, np.round(STEPS * np.log2(np.maximum(share, 1e-300) * (vocabulary + 1))), NEVER).astype(np.int64)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, learned, *found in counted(batches):
            pair, context, word = (x[learned] - 1 for x in found)
            # The three numbers are packed into one, which sorts much faster than rows.
            pair_step, word_step = steps(pair / np.maximum(context, 1)) - NEVER, steps(word / max(n_tokens - 1, 1)) - NEVER
            kinds, n = np.unique((bucket_of(context).astype(np.int64) << 40) + (pair_step << 20) + word_step, return_counts=True)
            low = (1 << 20) - 1
            yield pa.RecordBatch.from_pydict({"bucket": kinds >> 40, "pair": (kinds >> 20 & low) + NEVER, "word": (kinds & low) + NEVER, "n": n})

    return counts


def learn_weights(seen: np.ndarray, turns: int = 40) -> np.ndarray:
    """Weights (bucket x pair, word, uniform) from rows of (bucket, pair step, word step, count)."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    for bucket in np.unique(seen[:, 0]):
        _, pair, word, n = seen[seen[:, 0] == bucket].T
        estimates = np.stack([np.exp2(pair / STEPS), np.exp2(word / STEPS), np.ones(len(n))], axis=1)
        mixed = np.full(3, 1 / 3)
        for _ in range(turns):
            share = estimates * mixed
            mixed = (share / share.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) / n.sum()
        # No weight is quite zero, so no text is impossible.
        weights[int(bucket)] = (mixed + 1e-6) / (1 + 3e-6)
    return weights


def score(weights: np.ndarray, n_tokens: int, vocabulary: int):
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, _, pair, context, word in counted(batches):
            mixed = weights[bucket_of(context)]
            chance = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * word / max(n_tokens, 1) + mixed[:, 2] / (vocabulary + 1)
            starts = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_pydict(
                {
                    "id": ids,
                    "n_tokens": lengths.astype(np.int64),
                    "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
                    "base_score": np.add.reduceat(np.log10((word + 1) / (n_tokens + vocabulary + 1)), starts),
                    "score": np.add.reduceat(np.log10(chance), starts),
                }
            )

    return scores


def score_texts(
    df: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", slice_bytes: int = SLICE_BYTES, part_tokens: int = PART_TOKENS
) -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``learn`` holds.

    Returns per row: id (long), n_tokens (with one end a text), n_known (tokens
    seen in learning), base_score (single words, one added to each count),
    score (the model) and train_tokens. NULL and empty texts are one end.
    """
    asked = df.select(column(doc_id).cast("long").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), column(text).alias("text"))
    slices = store(asked.mapInArrow(cut_slices(slice_bytes), SLICES), "slices")

    def tokens(learned: bool) -> Column:
        each = F.aggregate(F.arrays_zip("learn", "lengths"), F.lit(0).cast("long"), lambda n, x: n + F.when(x["learn"] | (not learned), x["lengths"]).otherwise(0))
        return F.coalesce(F.sum(each), F.lit(0))

    n_tokens, n_all = slices.agg(tokens(True), tokens(False)).first()
    answers = slices.mapInArrow(ask(1 + n_all // part_tokens), REQUESTS).groupBy("part").applyInArrow(answer, ANSWERS)
    joined = store(slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(count_tokens, COUNTED), "counts")
    vocabulary = joined.agg(F.coalesce(F.sum("vocabulary"), F.lit(0))).first()[0]

    held_out = joined.mapInArrow(held_out_counts(n_tokens, vocabulary), "bucket long, pair long, word long, n long")
    seen = held_out.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()
    weights = learn_weights(np.array(seen, dtype=float).reshape(-1, 4))
    scored = joined.mapInArrow(score(weights, n_tokens, vocabulary), "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score by a model of six sevenths of the documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")

    def held_out(doc_id: str) -> Column:
        return F.crc32(F.encode(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "UTF-8")) % 7 == 2

    scored = score_texts(docs, ~held_out("doc_id"))
    return scored.select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
