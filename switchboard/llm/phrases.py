"""Collocations: phrases whose words meet far more often than chance.

Words are counted first, and each frequent one gets a number. Chunks of texts are kept as
places and words: places are numbered through a chunk with a gap between pieces, so the
next word of the same piece is the one at the following place. From every place a chunk
then hands on the numbers of the longest phrase that starts there, equal ones once with
their count. Those that begin with the same three words meet in one bucket, which counts
them word by word and goes on only with frequent beginnings; pairs are dealt out by
themselves, as a common one begins very many phrases. So a word of text is shuffled in two
phrases at most, however many phrases are frequent. Buckets are packed and grow in number
with the text, not in size.

All counts are per language; a null language counts as ``und``. Null and empty texts
hold no words. An empty table gives an empty result; columns other than ``text`` and
``lang`` are ignored, and a repeated row counts as often as it is there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.words import mix, text_bytes
from switchboard.sources.tables import read_table
from switchboard.store import Store

CHUNK_BYTES = 16 << 20  # text held by a task at a time,
STEP_ROWS = 500  # taken in by so many rows
BUCKET_WORDS = 2 << 20  # a bucket counts the phrases of so many words of text
SLOTS = 1024  # words are numbered in so many groups
LONGEST = 5
SUPPORT = 100
LISTED = 2000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INSIDE, _BLANK, _BREAK = 0, 1, 2
_CLASS = np.zeros(256, np.uint8)
_CLASS[[9, 32]] = _BLANK
_CLASS[[*b".,;:!?", *range(10, 14)]] = _BREAK

# places (as steps from the one before) and codes tell where each of the words occurs.
_RELATION = "chunk long, lang string, tokens long, places binary, codes binary, words array<string>, counts array<int>"
# Phrases of a chunk with at least ``least`` words: a line for each word's numbers (0 after the end), one for the counts.
_DEALT = "least int, bucket int, phrases binary"
_FOUND = "numbers array<int>, a long"


def _pack(x: np.ndarray) -> bytes:
    """Compressed integers, their low bytes first: the high ones are mostly 0."""
    planes = np.ascontiguousarray(x, "<i4").view(np.uint8).reshape(-1, 4).T
    return x.size.to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(x: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(x[8:], 4 * int.from_bytes(x[:8], "little"), codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


def word_places(texts: list[pa.Array]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Places and lower-cased words of texts; places of different pieces never adjoin."""
    places, lengths, letters, base = [], [], [], 0
    for array in texts:
        whole, starts = text_bytes(array)
        data = np.insert(whole, starts[1:], 10)  # a text ends its last piece
        kind = _CLASS[data]
        inside = kind == _INSIDE
        begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        ends = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]]))
        piece = np.cumsum(kind == _BREAK, dtype=np.int32)[begins]
        places.append(base + np.arange(len(begins), dtype=np.int32) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0, dtype=np.int32))
        lengths.append((ends - begins + 1).astype(np.int32))
        letters.append(_LOWER[data[inside]])
        base = int(places[-1][-1]) + 2 if len(begins) else base
    offsets = np.concatenate([[0], *lengths]).astype(np.int32)
    np.cumsum(offsets, out=offsets)
    spelled = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(letters)))
    return np.concatenate(places).astype(np.int32), spelled.dictionary_encode()


def _single_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = TaskContext.get().partitionId() << 32
    held: dict[str, list[pa.Array]] = {}
    sizes: dict[str, int] = {}

    def release(lang: str) -> Iterator[pa.RecordBatch]:
        nonlocal chunk
        places, words = word_places(held.pop(lang))
        sizes.pop(lang)
        if len(places):
            codes = words.indices.to_numpy()
            one = lambda items, kind: pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items.cast(kind))
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk], pa.int64()), pa.array([lang]), pa.array([len(places)], pa.int64()),
                 pa.array([_pack(np.diff(places, prepend=0))], pa.binary()), pa.array([_pack(codes)], pa.binary()),
                 one(words.dictionary, pa.string()), one(pa.array(np.bincount(codes)), pa.int32())],
                ["chunk", "lang", "tokens", "places", "codes", "words", "counts"])
            chunk += 1

    for batch in (whole.slice(i, STEP_ROWS) for whole in batches for i in range(0, whole.num_rows, STEP_ROWS)):
        langs = batch.column(0)
        for lang in pc.unique(langs).to_pylist():
            texts = batch.column(1).filter(pc.equal(langs, lang))
            held.setdefault(lang, []).append(texts)  # a copy of the rows, not a view of the batch
            sizes[lang] = sizes.get(lang, 0) + texts.nbytes
        while sum(sizes.values()) >= CHUNK_BYTES:
            yield from release(max(sizes, key=sizes.get))
    for lang in list(held):
        yield from release(lang)


def _longer(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Numbers from 0 of phrases one word longer, in the order of their words."""
    return np.unique(codes.astype(np.int64) * (int(words.max(initial=0)) + 1) + words, return_inverse=True)[1]


def _one_each(codes: np.ndarray) -> np.ndarray:
    """For each code from 0 the index of a row that has it."""
    at = np.empty(int(codes.max(initial=-1)) + 1, np.int64)
    at[codes] = np.arange(len(codes))
    return at


def _deal(buckets: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def dealt(numbers: np.ndarray, least: int) -> pa.RecordBatch:
        """Distinct phrases (a line of ``numbers`` for each word), by their first ``least`` words."""
        codes = numbers[0]
        for words in numbers[1:]:
            codes = _longer(codes, words)
        phrases = np.vstack([numbers[:, _one_each(codes)], np.bincount(codes).astype(np.int32)])
        key = np.zeros(phrases.shape[1], np.uint64)
        for words in phrases[:least]:
            key = mix(key + words.astype(np.uint64))
        bucket = (key % np.uint64(buckets)).astype(np.int32)
        phrases = phrases[:, np.argsort(bucket, kind="stable")]
        filled, sizes = np.unique(bucket, return_counts=True)
        ends = np.cumsum(sizes)
        packed = [_pack(phrases[:, end - size:end].ravel()) for end, size in zip(ends.tolist(), sizes.tolist())]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(filled), least, np.int32)), pa.array(filled), pa.array(packed, pa.binary())],
                                          ["least", "bucket", "phrases"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                places, codes = np.cumsum(_unpack(row["places"].as_py()), dtype=np.int32), _unpack(row["codes"].as_py())
                at, number = row["frequent"].values.flatten()
                numbered = np.zeros(codes.max() + 1, np.int32)
                numbered[at.to_numpy()] = number.to_numpy()
                words = numbered[codes]
                places, words = places[words > 0], words[words > 0]
                numbers = np.zeros((longest, len(words)), np.int32)
                numbers[0] = words
                for k in range(1, min(longest, len(words))):
                    numbers[k, :-k] = np.where(places[k:] - places[:-k] == k, words[k:], 0)
                del places, codes, words
                for least, most in ((2, 2), (3, longest)):
                    if least <= longest:
                        yield dealt(numbers[:most, numbers[least - 1] > 0], least)

    return deal


def _count(support: int, longest: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Frequent phrases of a bucket; a beginning that is not frequent has no frequent longer phrase."""
        least = key[0].as_py()
        lines = 1 + (least if least == 2 else longest)
        phrases = np.concatenate([_unpack(x.as_py()).reshape(lines, -1) for x in table["phrases"]], axis=1)
        codes, found = phrases[0], []
        for size in range(2, lines):
            codes = _longer(codes, phrases[size - 1])
            if size < least:
                continue
            a = np.bincount(codes, phrases[-1]).astype(np.int64)  # sums of whole numbers far below 2**53
            often = (a >= support) & (phrases[size - 1, _one_each(codes)] > 0)
            numbers = phrases[:size, _one_each(codes)[often]].T
            found.append(pa.table({"numbers": pa.ListArray.from_arrays(
                pa.array(np.arange(len(numbers) + 1, dtype=np.int32) * size), pa.array(numbers.ravel())), "a": a[often]}))
            phrases, codes = phrases[:, often[codes]], codes[often[codes]]
        return pa.concat_tables(found)

    return count


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """(lang, n) with the words of each language, and (lang, phrase, size, a) with every
    phrase of up to ``longest`` words that occurs at least ``support`` times."""
    store = Store.for_job(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    relation = store.write("relation", texts.mapInArrow(_single_words, _RELATION))
    totals = store.write("totals", relation.groupBy("lang").agg(F.sum("tokens").alias("n")))

    # A word has one row in each chunk. Its number counts the words of its slot, frequent ones first.
    everywhere = Window.partitionBy("slot", "lang", "word")
    in_slot = Window.partitionBy("slot").orderBy(F.desc("a"), "lang", "word")
    words = store.write("words", relation.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
                        .select("chunk", "lang", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
                        .withColumn("slot", F.pmod(F.xxhash64("lang", "word"), F.lit(SLOTS)).cast("int")).repartition("slot")
                        .withColumn("a", F.sum("count").over(everywhere)).where(F.col("a") >= support)
                        .select("chunk", "at", "lang", "word", "a", ((F.dense_rank().over(in_slot) - 1) * SLOTS + F.col("slot") + 1).alias("number")))
    single = words.groupBy("number", "lang", "word").agg(F.max("a").alias("a"))
    found = single.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "a")
    if longest > 1:
        buckets = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS
        frequent = words.groupBy("chunk").agg(F.collect_list(F.struct("at", "number")).alias("frequent"))
        dealt = relation.select("chunk", "places", "codes").join(frequent, "chunk").mapInArrow(_deal(buckets, longest), _DEALT)
        longer = store.write("numbers", dealt.groupBy("least", "bucket").applyInArrow(_count(support, longest), _FOUND))
        spelled = longer.select("numbers", "a", F.posexplode("numbers").alias("at", "number")).join(single.drop("a"), "number") \
            .groupBy("numbers", "a").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
        found = found.unionByName(spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), F.size("numbers").alias("size"), "a"))
    return totals, store.write("phrases", found)


def collocations(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, listed: int = LISTED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's ``listed`` best phrases.

    A phrase of a occurrences cut into parts of l and r occurrences scores
    floor(1000 * a * n / (l * r)); its weakest cut counts. Phrases that only ever occur
    inside one longer frequent phrase are left out. Ties go to the more frequent phrase,
    then to the one that sorts first by its bytes.
    """
    totals, found = frequent_phrases(docs, support, longest)
    # A phrase always inside a longer one is also always inside one that is one word longer.
    inner = found.where("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    cuts = found.where("size > 1").join(inner, ["lang", "phrase", "a"], "left_anti") \
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))) \
        .withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring_index(phrase, ' ', cut - size)"))
    part = lambda text, count: found.select("lang", F.col("phrase").alias(text), F.col("a").alias(count))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang") \
        .withColumn("up", F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("n")).withColumn("down", exact("l") * exact("r")) \
        .withColumn("score", F.expr("up div down"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return weakest.select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long")) \
        .where(F.col("rank") <= listed).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language in the ``documents`` table."""
    return collocations(read_table(spark, tables_dir, "documents"))
