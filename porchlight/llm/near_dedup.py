"""Near-duplicates by ProbMinHash signatures, banding and exact verification.

Texts are weighted sets of five-word shingles. For each shingle, points of a
Poisson process with the shingle's weight as rate arrive at the registers of
the signature in random order; a register keeps the shingle that came first.
Two signatures then agree in a register with the probability Jaccard
similarity of the texts. A shingle stops once its next point comes later than
every register's first, so most shingles take one or two steps. Texts that
repeat shingles get a second signature with all weights 1, as copies may
differ in how often a line repeats.

Texts that share a band of registers are compared by the exact Jaccard
similarity of their shingles, inside tasks, and linked texts form classes.
Large groups are first joined by cheap comparisons; what these leave apart is
then compared exactly, so no link between texts that share a band is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.components import connected_components
from porchlight.llm.exact_dedup import join_groups, normalised
from porchlight.llm.quality_rules import words
from porchlight.llm.tables import column, spare, store
from porchlight.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# 24 bands of 6 registers find a pair of similarity 0.8 with probability 0.999.
# The number of registers is a prime, so that steps through them form permutations.
REGISTERS = 149
BANDS, BAND_ROWS = 24, 6

# Texts compared with each other in one task. Larger groups are first dealt into chunks that share some members.
CHUNK, SHARED = 48, 8
# Of a large group, about so many of the texts with the most links are compared with all others.
HUBS = 32
# A task compares up to about so many texts with as many others of the same group.
BLOCK = 256
SLICE_WORDS = 200_000
# Row ids sent to all tasks at once (8 bytes each); more are joined by shuffle.
BROADCAST_IDS = 4_000_000
# The same for digests of texts, which take about 100 bytes each in memory.
BROADCAST_DIGESTS = 1_000_000

U64 = np.uint64


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scrambles 64-bit integers."""
    x = x + U64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def shingles(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of distinct shingles; a text of one to four words is one shingle."""
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, U64)])
    text = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.cumsum(lengths) - lengths
    left = np.repeat(starts + lengths, lengths) - np.arange(len(hashes))
    rolled = np.zeros(len(hashes), U64)
    for i in range(SHINGLE_WORDS):
        rolled = mix(rolled + np.where(left > i, padded[i : i + len(hashes)], U64(i + 1)))
    whole = (left >= SHINGLE_WORDS) | (np.arange(len(hashes)) == starts[text])
    text, rolled = text[whole], rolled[whole]
    order = np.lexsort((rolled, text))
    text, rolled = text[order], rolled[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (rolled[1:] != rolled[:-1])])) if len(text) else np.array([], int)
    return text[first], rolled[first], np.diff(np.append(first, len(text)))


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """ProbMinHash registers (texts x registers) of weighted elements; zeros for texts without any."""
    came = np.full(n_texts * REGISTERS, np.inf)
    kept = np.zeros(n_texts * REGISTERS, U64)
    time = np.zeros(len(element))
    offset, stride = mix(element, 1) % U64(REGISTERS), mix(element, 2) % U64(REGISTERS - 1) + U64(1)
    for step in range(REGISTERS):
        uniform = ((mix(element, 3 + step) >> U64(11)).astype(float) + 1) / 2**53
        time = time - np.log(uniform) / (weight * (REGISTERS - step))
        register = text * REGISTERS + ((offset + stride * U64(step)) % U64(REGISTERS)).astype(int)
        earlier = np.flatnonzero(time < came[register])
        earlier = earlier[np.argsort(-time[earlier], kind="stable")]  # of several, the earliest is written last
        came[register[earlier]] = time[earlier]
        kept[register[earlier]] = element[earlier]
        on = time < came.reshape(n_texts, REGISTERS).max(axis=1)[text]
        if not on.any():
            break
        text, element, weight, time, offset, stride = (x[on] for x in (text, element, weight, time, offset, stride))
    return kept.reshape(n_texts, REGISTERS)


def band_hashes(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different bands of each text's signatures, and their number per text.

    Without repeated shingles, the weighted signature is also the one with all weights 1.
    """

    def bands_of(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
        registers = signatures(text, element, weight, n_texts)
        bands = np.zeros((n_texts, BANDS), U64)
        for row in range(BAND_ROWS):
            bands = mix(bands + registers[:, row * BANDS : (row + 1) * BANDS])
        return mix(bands + np.arange(BANDS, dtype=U64)).view(np.int64)

    text, element, weight = shingles(hashes, lengths)
    bands = np.tile(bands_of(text, element, weight, len(lengths)), 2)
    repeats = np.zeros(len(lengths), bool)
    repeats[text[weight > 1]] = True
    again = repeats[text]
    if again.any():
        place = np.cumsum(repeats) - 1
        bands[repeats, BANDS:] = bands_of(place[text[again]], element[again], np.ones(again.sum()), repeats.sum())
    different = np.ones(bands.shape, bool)
    different[:, BANDS:] = bands[:, BANDS:] != bands[:, :BANDS]
    return bands[different], different.sum(axis=1)


def shingle_ids(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 32-bit ids of each text's shingles, and their number per text."""
    text, element, _ = shingles(hashes, lengths)
    ids = (element >> U64(32)).astype(np.uint32)  # elements are sorted, so their upper halves are too
    return ids.view(np.int32), np.bincount(text, minlength=len(lengths))


def from_words(text: Column, make: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], kind: str) -> Column:
    """An array per text, which ``make`` gives from the hashes of its words."""

    @F.arrow_udf(f"array<{kind}>")
    def made(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            hashes, ends = batch.flatten().to_numpy(zero_copy_only=False).view(U64), np.diff(batch.offsets.to_numpy())
            values, sizes, begin = [np.array([], np.int32)], [np.zeros(1, int)], 0
            part = np.cumsum(ends) // SLICE_WORDS
            for p in np.unique(part):
                lengths = ends[part == p]
                value, size = make(hashes[begin : begin + lengths.sum()], lengths)
                begin += lengths.sum()
                values.append(value), sizes.append(size)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(values)))

    return made(F.transform(words(text), lambda w: F.xxhash64(w)))


def words_digest(text: Column) -> Column:
    """Digest of the words in order, the same for texts that differ in white space only."""
    return F.unhex(F.md5(F.trim(normalised(text))))


def links_in_chunk(chunk: pa.Table) -> pa.Table:
    """Links that join all similar texts of a chunk, at most one per text."""
    rows, sets = chunk["row"].to_numpy(), [x.values.to_numpy() for x in chunk["shingles"]]
    root = list(range(len(rows)))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    linked = []
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)) or top(i) == top(j):
                continue
            shared = len(np.intersect1d(a, b, assume_unique=True))
            if shared >= SIMILARITY * (len(a) + len(b) - shared):
                root[top(i)] = top(j)
                linked.append((rows[i], rows[j]))
    return pa.table({"a": pa.array([x for x, _ in linked], pa.int64()), "b": pa.array([x for _, x in linked], pa.int64())})


def compare(members: DataFrame, shingle_sets: DataFrame, n_rows: int) -> DataFrame:
    """Links between members (``bucket``, ``row``) of the same bucket.

    Buckets of up to CHUNK texts are compared whole. Larger ones are dealt
    into chunks by a hash; texts with the smallest hashes, about SHARED of
    them, go to every chunk and connect them.
    """
    n_chunks = F.ceil(F.col("size") / (CHUNK - SHARED)).cast("int")
    dealt = join_groups(members, count_members(members), "bucket", "size", BANDS * n_rows).withColumn("order", F.xxhash64("row"))
    shared = (F.col("order") / 2.0**64 + 0.5) < SHARED / F.col("size")
    chunks = (
        F.when(F.col("size") <= CHUNK, F.array(F.lit(0)))
        .when(shared, F.sequence(F.lit(0), n_chunks - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("order"), n_chunks).cast("int")))
    )
    dealt = dealt.select("bucket", "row", F.explode(chunks).alias("chunk"))
    return dealt.join(shingle_sets, "row").groupBy("bucket", "chunk").applyInArrow(links_in_chunk, "a long, b long").distinct()


def links_between(part: pa.Table) -> pa.Table:
    """Links that join each asking text to all classes with a similar text among the others, one per class."""
    _, codes = np.unique(np.concatenate([x.values.to_numpy() for x in part["shingles"]]), return_inverse=True)
    rows, sizes = part["row"].to_numpy(), np.array([len(x) for x in part["shingles"]])
    _, label = np.unique(part["label"].to_numpy(), return_inverse=True)
    asks = part["asks"].to_numpy(zero_copy_only=False).astype(bool)
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    others = np.flatnonzero(~asks)
    held, n_held = np.concatenate([sets[i] for i in others] or [codes[:0]]), sizes[others]
    starts, in_set, linked = np.cumsum(n_held) - n_held, np.zeros(len(codes), bool), []
    for i in np.flatnonzero(asks) if len(others) else []:
        if (label[others] == label[i]).all():
            continue
        in_set[sets[i]] = True
        shared = np.add.reduceat(in_set[held], starts, dtype=np.int64)
        in_set[sets[i]] = False
        similar = others[(shared >= SIMILARITY * (sizes[i] + n_held - shared)) & (label[others] != label[i])]
        joined, first = np.unique(label[similar], return_index=True)
        linked += [(rows[i], rows[j]) for j in similar[first]]
        label[np.isin(label, joined)] = label[i]
    return pa.table({"a": pa.array([x for x, _ in linked], pa.int64()), "b": pa.array([x for _, x in linked], pa.int64())})


def compare_with_all(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Links between members (``bucket``, ``row``, ``label``, ``asks``) that ask and all others of their bucket with another label.

    Both sides are cut into blocks, and each pair of blocks meets in a task of its own.
    """

    def blocks(size: str) -> Column:
        return F.ceil(F.col(size) / BLOCK).cast("int")

    def block(size: str) -> Column:
        return F.pmod(F.xxhash64("row"), blocks(size)).cast("int")

    def every(size: str) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks(size) - 1))

    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.count_if("asks").alias("asking")).where("asking > 0")
    sized = members.join(small_enough(sizes), "bucket")
    asked = sized.select("bucket", "row", "label", F.lit(False).alias("asks"), every("asking").alias("x"), block("size").alias("y"))
    asking = sized.where("asks").select("bucket", "row", "label", "asks", block("asking").alias("x"), every("size").alias("y"))
    return asked.unionByName(asking).join(shingle_sets, "row").groupBy("bucket", "x", "y").applyInArrow(links_between, "a long, b long").distinct()


def small_enough(ids: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """``ids`` (a few columns of fixed width) marked for broadcast if it has at most ``most`` rows."""
    return F.broadcast(ids) if ids.count() <= most else ids


def count_members(members: DataFrame) -> DataFrame:
    return members.groupBy("bucket").agg(F.count("*").alias("size"))


def shingles_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(``row``, ``shingles``) of the texts whose digests are in ``wanted`` (``digest``, ``row``), once for each digest."""
    found = texts.withColumn("digest", words_digest(F.col("text"))).join(small_enough(wanted, BROADCAST_DIGESTS), "digest")
    once = found.groupBy("row").agg(F.first("text").alias("text"))
    return once.select("row", from_words(F.col("text"), shingle_ids, "int").alias("shingles"))


def unjoined(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members (``bucket``, ``row``) of the buckets that hold several classes, with their ``label`` and the bucket's ``main`` one."""
    labelled = members.join(labels.withColumnRenamed("id", "row"), "row", "left").withColumn("label", F.coalesce("label", "row"))
    classes = labelled.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket")
    classes = classes.agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.count("*").alias("classes")).where("classes > 1")
    return labelled.join(small_enough(classes.select("bucket", "main")), "bucket")


def hubs(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` in which the texts with the most links ask, one of each of HUBS shares of a bucket."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("row")).groupBy("row").agg(F.count("*").alias("degree"))
    share = F.pmod(F.xxhash64("row"), F.lit(HUBS))
    best = members.join(degrees, "row").groupBy("bucket", share).agg(F.max(F.struct("degree", "row"))["row"].alias("row"))
    return members.join(best.select("bucket", "row", F.lit(True).alias("asks")), ["bucket", "row"], "left").fillna(False, ["asks"])


def outsiders(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` in which all texts outside the main class of their bucket ask."""
    return members.withColumn("asks", F.col("label") != F.col("main"))


def near_copies(texts: DataFrame, made: DataFrame) -> DataFrame:
    """(``row``, ``label``): rows of one class of near-copies have the same label, a row of the class.

    ``made`` has the stored digests and bands of ``texts`` (``text``) with a
    unique long ``row``. Shingles are not stored for all texts, but made in a
    second reading for those that share a band; digests tell which they are,
    so the order of rows may differ between readings. Rows with the same
    words are copies; of those only the first is compared. Of the
    groups too large for one task, a text first joins only its largest. In
    groups that still hold several classes, the texts with the most links are
    compared with all others, which joins copies that resemble only their
    original. Last, all texts outside a group's main class are compared with
    the whole group.
    """
    n_rows = made.count()
    firsts = store(made.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("size")), "copies")
    banded = made.select("row", "bands").join(firsts.select(F.col("first").alias("row")), "row").select("row", F.explode("bands").alias("bucket"))
    # Several bands often gather the same texts; one of them is enough.
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("row")).alias("texts"))
    sizes = store(sizes.where("size > 1").groupBy("size", "texts").agg(F.min("bucket").alias("bucket")).select("bucket", "size"), "buckets")
    members = store(banded.join(small_enough(sizes), "bucket"), "members")
    candidates = firsts.select("digest", F.col("first").alias("row")).join(members.select("row").distinct(), "row")
    sets = store(shingles_of(texts, store(candidates, "wanted")), "candidates")

    large = members.where(F.col("size") > CHUNK)
    largest = large.groupBy("row").agg(F.max(F.struct("size", "bucket"))["bucket"].alias("bucket"))
    first_deal = members.where(F.col("size") <= CHUNK).select("bucket", "row").unionByName(largest.select("bucket", "row"))
    links = store(compare(first_deal, sets, n_rows), "links")
    labels = connected_components(links)
    large = large.select("bucket", "row")
    for asks in (hubs, outsiders):
        large = store(unjoined(large, labels), "members")
        if not large.take(1):
            break
        links = store(links.unionByName(compare_with_all(asks(large, links), sets)), "links")
        labels = connected_components(links)
        large = large.select("bucket", "row")

    classed = firsts.join(labels.withColumnRenamed("id", "first"), "first", "left")
    classed = classed.select("digest", "size", F.coalesce("label", "first").alias("label"))
    return join_groups(made.select("row", "digest"), classed, "digest", "size", n_rows).select("row", "label")


def mark_near_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id, its class (the smallest id in it), the class's size and whether the row stays.

    One row of each class stays, the one with the smallest id (NULL ids last).
    NULL and empty texts are copies of each other.
    """
    return _marked(df, doc_id, text).drop("digest")


def _marked(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    rows = df.select(column(doc_id).alias("doc_id"), column(text).cast("string").alias("text"))
    bands = from_words(F.col("text"), band_hashes, "bigint").alias("bands")
    made = store(rows.select("doc_id", words_digest(F.col("text")).alias("digest"), bands, F.monotonically_increasing_id().alias("row")), "sketches")
    labelled = store(made.select("row", "doc_id", "digest").join(near_copies(rows.select("text"), made), "row"), "classes")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("first")
    classes = labelled.groupBy("label").agg(first, F.count("*").alias("size"))
    return join_groups(labelled, classes, "label", "size", labelled.count()).select(
        "doc_id", F.col("first.doc_id").alias("class_id"), F.col("size").alias("class_size"), (F.col("row") == F.col("first.row")).alias("kept"), "digest"
    )


def drop_near_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The row of each class that stays, all columns unchanged.

    Rows are told apart by id and words. Of repeated rows with the same id
    and words, any one may stay.
    """
    digest, other_id, other_digest = spare(df, "digest", "other_id", "other_digest")
    marks = _marked(df, doc_id, text).groupBy("doc_id", "digest").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("size"))
    marks = store(marks.where("not kept or size > 1").toDF(other_id, other_digest, "kept", "size"), "dropped")
    keyed = df.withColumn(digest, words_digest(column(text).cast("string")))
    same = (F.col(digest) == F.col(other_digest)) & column(doc_id).eqNullSafe(F.col(other_id))
    rest = keyed.join(small_enough(marks.select(other_id, other_digest), BROADCAST_DIGESTS), same, "left_anti")
    repeated = marks.where("kept").select(other_id, other_digest)
    if repeated.take(1):
        rest = rest.unionAll(keyed.join(small_enough(repeated, BROADCAST_DIGESTS), same, "left_semi").dropDuplicates([digest, doc_id]))
    return rest.select(*[column(c) for c in df.columns])


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose five-word shingles are at least 80 % the same."""
    return mark_near_copies(read_table(spark, root, "documents").select("doc_id", "text"))
