"""Join documents whose word n-gram sets have a high Jaccard similarity.

Candidates come from PartEnum signatures.  The domain of n-grams is partitioned,
sets are grouped into bands of size, and each set lists subsets of partitions:
two sets of a band that are similar enough differ in at most k partitions, so if
each lists k + 1 of those that it occupies, in one order that holds for all
sets, they share a listed subset with equal content.  Partitions are so fine that
a set has one n-gram in each; subsets are single partitions, and n-grams that a
sample shows to be common come last, so that passages shared by many otherwise
different documents seldom make candidates.  The order decides the cost only:
no similar pair is lost, whatever the sample holds.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.words import NOT_SPACE, Words, mix, shingles, slices, words_of
from skyledger.sources.tables import materialize, read_table

SHINGLE_WORDS = 5
#: Least similarity in hundredths.
SIMILARITY = 75
#: Sizes of a band go up to BAND times its smallest.
BAND = 4
#: One document in so many shows which n-grams are common; at most so many n-grams are kept, 16 bytes each.
SAMPLE_EVERY = 8
COMMON_NGRAMS = 2_000_000
#: Members of one group that one task compares in a row.
GROUP_ROWS = 2000
#: Numbers of 64 bits that tell of each n-gram set which parts of the domain hold an odd count.
PARITIES = 4
#: Marks that tell which documents are wanted: at most SLOTS / 64 short rows are sent to all tasks.
SLOTS = 1 << 24
#: Codes of n-grams leave so many top bits free.
LEVEL_BITS = 5


def distinct_ngrams(texts: pa.Array, size: int, levels: Levels | None = None) -> Words:
    """The set of n-gram codes of each text, in ascending order.

    With ``levels``, common n-grams get larger codes than all others, the more
    common the larger.
    """
    runs = shingles(words_of(texts, NOT_SPACE), size)
    codes = runs.codes >> np.uint64(LEVEL_BITS)
    if levels:
        codes = levels.lift(codes)
    ends = runs.first.tolist()
    for a, b in zip(ends, ends[1:]):
        codes[a:b].sort()
    new = np.ones(len(codes), dtype=bool)
    new[1:] = codes[1:] != codes[:-1]
    new[runs.first[:-1][np.diff(runs.first) > 0]] = True
    return Words(codes[new], np.concatenate(([0], np.cumsum(new)))[runs.first])


class Levels:
    """How common n-grams are, in steps of powers of two, as the top bits of their codes."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.level = codes[order], np.log2(counts[order]).astype(np.uint64) << np.uint64(64 - LEVEL_BITS)
        self.maybe = np.zeros(1 << 24, dtype=bool)
        self.maybe[self._slot(codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return codes & np.uint64((1 << 24) - 1)

    def lift(self, codes: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.maybe[self._slot(codes)])
        if len(at):
            entry = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
            same = self.codes[entry] == codes[at]
            codes[at[same]] |= self.level[entry[same]]
        return codes


def band_of(size: int) -> int:
    band = 0
    while size >= BAND ** (band + 1):
        band += 1
    return band


@functools.cache
def listed(size: int, similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Which bands a set of this size lists signatures in, and how many.

    In its own band its partner may be smaller, down to ``similarity`` percent;
    in the next band partners are larger, and fewer of its n-grams can be missing.
    """
    if not size:
        return []
    own = band_of(size)
    out = [(own, size - -(-similarity * size // 100) + 1)]
    if band_of(size * 100 // similarity) > own:
        shared = -(-2 * similarity * size // (100 + similarity))
        out.append((own + 1, size - shared + 1))
    return out


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each set's values, modulo two to the 64."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[first]).view(np.int64)


def _parities(codes: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each set, the parts of the domain of which it holds an odd number of codes, as bits.

    Each code that only one of two sets holds changes one bit, so sets differ in at
    least as many codes as bits.
    """
    bit = np.uint64(1) << (codes >> np.uint64(8) & np.uint64(63))
    out = np.empty((len(first) - 1, PARITIES), dtype=np.uint64)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    for k in range(PARITIES):
        np.bitwise_xor.accumulate(np.where(codes % np.uint64(PARITIES) == k, bit, np.uint64(0)), out=total[1:])
        out[:, k] = total[first[1:]] ^ total[first[:-1]]
    return pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, PARITIES), pa.int32()), pa.array(out.ravel().view(np.int64)))


def _signatures(batches: Iterator[pa.RecordBatch], levels: Levels, similarity: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = distinct_ngrams(batch.column("text"), size, levels)
        common = sets.codes >> np.uint64(64 - LEVEL_BITS) > 0
        kept, ends = [np.zeros(0, np.uint64)], [0]
        for first, count in zip(sets.first.tolist(), np.diff(sets.first).tolist()):
            total = ends[-1]
            for band, most in listed(count, similarity):
                signature = mix(sets.codes[first : first + most] + np.uint64(band)) >> np.uint64(1) << np.uint64(1)
                kept.append(signature + common[first : first + most])
                total += most
            ends.append(total)
        spread = mix(sets.codes)
        parts = (~common, spread, mix(sets.codes ^ np.uint64(1 << 63)))
        rare, one, other = [_sums(x.astype(np.uint64), sets.first) for x in parts]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                *(pa.array(x) for x in (np.diff(sets.first), rare, one, other)),
                _parities(spread, sets.first),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept).view(np.int64))),
            ],
            names=["doc_id", "n_shingles", "n_rare", "set_a", "set_b", "parities", "signatures"],
        )


def common_ngrams(documents: DataFrame, size: int) -> Levels:
    """The n-grams that occur in most documents of a sample, if in several, with their counts."""

    def ngrams(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(distinct_ngrams(batch.column("text"), size).codes.view(np.int64))], names=["code"])

    sample = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_EVERY)) == 0).select("text")
    top = (
        sample.mapInArrow(ngrams, "code long").groupBy("code").count().filter("count > 1")
        .orderBy(F.desc("count"), "code").limit(COMMON_NGRAMS).toPandas()
    )
    return Levels(top["code"].to_numpy(np.int64).view(np.uint64), top["count"].to_numpy(np.int64))


def _similar(batches: Iterator[pa.RecordBatch], similarity: int, size: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each group with the group's first row, its centre."""
    centre, ngrams = None, None
    for batch in slices(batches):
        sets = distinct_ngrams(batch.column("text"), size)
        rows = zip(*(batch.column(c).to_pylist() for c in ("centre", "doc_id")), sets.first, sets.first[1:])
        found = []
        for of, doc, a, b in rows:
            own = sets.codes[a:b]
            if of == doc:
                centre, ngrams = of, own
                continue
            assert of == centre, "a group without its centre"
            at = np.minimum(np.searchsorted(ngrams, own), len(ngrams) - 1)
            both = int((ngrams[at] == own).sum())
            if 100 * both >= similarity * (len(own) + len(ngrams) - both):
                found.append((of, doc))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def likely_among(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents with a ``doc_id`` of ``wanted`` and a few others, found without a shuffle of texts.

    Each wanted id marks one of ``SLOTS`` bits, so what is broadcast stays small
    however many ids there are; only ids that fall on a marked bit are kept.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    bit = (slot % 64).cast("int")
    marks = wanted.groupBy(F.floor(slot / 64).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"))
    near = documents.withColumn("word", F.floor(slot / 64)).join(F.broadcast(marks), "word")
    return near.filter(F.getbit("marks", bit) == 1).select(*documents.columns)


def similar_pairs(documents: DataFrame, pairs: DataFrame, similarity: int, size: int) -> DataFrame:
    """Those of the pairs ``(centre, doc_id)`` whose whole sets are similar enough.

    Texts travel, as they are smaller than their sets, and hardly any but those
    of the pairs.  The rows of a centre are dealt to several tasks if there are
    many; the centre's own text goes to each.
    """
    share = pairs.groupBy("centre").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("shares"))
    dealt = pairs.join(share, "centre").withColumn("share", F.pmod(F.xxhash64("doc_id"), "shares"))
    dealt = materialize(dealt.select("centre", "share", "doc_id"), "pairs")
    wanted = dealt.union(dealt.select("centre", "share", F.col("centre").alias("doc_id")).distinct())
    return (
        wanted.join(likely_among(documents.select("doc_id", "text"), wanted), "doc_id")
        .repartition("centre", "share")
        .sortWithinPartitions("centre", "share", F.col("doc_id") != F.col("centre"))
        .select("centre", "doc_id", "text")
        .mapInArrow(lambda batches: _similar(batches, similarity, size), "a long, b long")
    )


def similarity_classes(documents: DataFrame, similarity: int = SIMILARITY, size: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents connected by links between similar texts.

    Words are runs of anything but white space, A-Z as a-z; a document's set
    holds its distinct runs of ``size`` words (the whole text as one, if it has
    fewer).  Two documents link if their sets' Jaccard similarity is at least
    ``similarity`` percent.  Returns one row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Null, empty and blank texts have empty sets and link with nothing.
    ``doc_id`` must be unique; rows without it are left out.  Other columns are
    not read.  An empty table gives an empty result.

    Equal sets are represented by one document.  In the first round each
    document is compared with one other document for each group of shared
    signatures; this connects groups of near copies without comparing all their
    pairs.  The second round compares what shares a signature and is not yet
    connected, so no link between components is missed.
    """
    documents = documents.filter("doc_id is not null")
    levels = common_ngrams(documents, size)
    sets = materialize(
        documents.select("doc_id", "text").mapInArrow(
            lambda batches: _signatures(batches, levels, similarity, size),
            "doc_id long, n_shingles long, n_rare long, set_a long, set_b long, parities array<long>, signatures array<long>",
        ),
        "signatures",
    )
    first = sets.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("same_as"), F.count("*").alias("n"))
    copies = materialize(
        sets.select("doc_id", "set_a", "set_b", "n_shingles").join(first.filter("n > 1"), ["set_a", "set_b", "n_shingles"])
        .filter("doc_id <> same_as").select("doc_id", "same_as"),
        "copies",
    )
    rows = sets.join(copies, "doc_id", "left_anti").select(F.explode("signatures").alias("signature"), "doc_id")
    centred = rows.withColumn("centre", F.min("doc_id").over(Window.partitionBy("signature"))).filter("doc_id <> centre")
    shared = materialize(centred, "shared")
    about = sets.select("doc_id", F.struct("n_shingles", "n_rare", "parities").alias("of"))
    pairs = (
        shared.groupBy("doc_id", "centre").count()
        .join(about, "doc_id").join(about.select(F.col("doc_id").alias("centre"), F.col("of").alias("with")), "centre")
        .filter(_enough_shared("count", "of", "with", similarity) & _few_differ("of", "with", similarity))
    )
    nearest = pairs.groupBy("doc_id").agg(F.max_by("centre", F.struct("count", -F.col("centre"))).alias("centre"))
    tried = materialize(nearest, "nearest")
    links = materialize(similar_pairs(documents, tried, similarity, size), "similar")
    groups = materialize(connected_components(links), "groups")

    more = materialize(_unconnected_pairs(shared, groups, about, tried, similarity), "unconnected")
    links = links.union(similar_pairs(documents, more, similarity, size))
    found = connected_components(links.union(copies.select("doc_id", "same_as")))
    return sets.join(found, sets["doc_id"] == found["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _enough(shared: Column, a: str, b: str, similarity: int) -> Column:
    """Whether sets of these sizes are similar if they share so many n-grams."""
    return shared * (100 + similarity) >= (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * similarity


def _few_differ(a: str, b: str, similarity: int) -> Column:
    """Whether two sets can be similar by their parities."""
    bits = sum(F.bit_count(F.col(f"{a}.parities")[k].bitwiseXOR(F.col(f"{b}.parities")[k])) for k in range(PARITIES))
    return bits * (100 + similarity) <= (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * (100 - similarity)


def _share_common(a: str, b: str, similarity: int, rare: Column | int = 0) -> Column:
    """Whether two sets can be similar that share only so many of their rare n-grams."""
    common = [F.col(f"{x}.n_shingles") - F.col(f"{x}.n_rare") for x in (a, b)]
    return _enough(F.least(*common) + rare, a, b, similarity)


def _enough_shared(count: str, a: str, b: str, similarity: int) -> Column:
    """Whether two sets can be similar that share ``count`` signatures.

    Both list their n-grams in one order.  What they share and the count lacks
    comes after the end of a list, and a set has only so many n-grams left there.
    """
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    small, large = F.least(*sizes), F.greatest(*sizes)
    band = lambda n: F.length(F.conv(n, 10, BAND))
    left = [F.ceil(small * similarity / 100), F.ceil(large * similarity / 100), F.ceil(small * 2 * similarity / (100 + similarity))]
    after = F.when(band(small) == band(large), F.greatest(left[0], left[1])).otherwise(F.greatest(left[1], left[2]))
    return (small * 100 >= large * similarity) & _enough(F.col(count) + after, a, b, similarity)


def _unconnected_pairs(shared: DataFrame, groups: DataFrame, about: DataFrame, tried: DataFrame, similarity: int) -> DataFrame:
    """Pairs that share a signature, lie in different groups, can be similar and were not compared.

    Rare n-grams are listed first, so sets that list a common one (odd
    signatures) list all their rare ones too.  If such sets are too different in
    what is common, they are met only in the rare n-grams that they share.
    """
    members = shared.select("signature", "doc_id").union(shared.select("signature", "centre").distinct())
    about = about.join(groups, about["doc_id"] == groups["id"], "left")
    members = members.join(about.select("doc_id", "of", F.coalesce("component_id", "doc_id").alias("group")), "doc_id")
    same = Window.partitionBy("signature")
    n, least = F.col("of.n_shingles"), F.greatest(F.min("of.n_shingles").over(same), F.col("of.n_shingles") * similarity / 100)
    useful = (F.col("signature") % 2 == 0) | ((n - F.col("of.n_rare")) * (100 + similarity) >= (n + least) * similarity)
    members = members.withColumn("useful", useful).filter("useful").drop("useful")
    members = members.withColumns({"low": F.min("group").over(same), "high": F.max("group").over(same)})
    members = materialize(members.filter("low < high").drop("low", "high"), "members")
    # Of two groups the smaller comes first, so the larger is met by few rows and only what can be similar is put out.
    sides = members.groupBy("signature", "group").agg(F.count("*").alias("n")).select("signature", F.struct("n", "group").alias("side"))
    between = sides.alias("a").join(
        sides.alias("b"), (F.col("a.signature") == F.col("b.signature")) & (F.col("a.side") < F.col("b.side"))
    ).select("a.signature", F.col("a.side.group").alias("one"), F.col("b.side.group").alias("other"))
    left, right = [members.select("signature", F.col("group").alias(g), F.struct("doc_id", "of.*").alias(x)) for g, x in (("one", "a"), ("other", "b"))]
    size_fits = F.least("a.n_shingles", "b.n_shingles") * 100 >= F.greatest("a.n_shingles", "b.n_shingles") * similarity
    meet = (F.col("left.signature") % 2 == 0) | _share_common("a", "b", similarity)
    fits = size_fits & meet & _few_differ("a", "b", similarity)
    pairs = (
        between.join(left, ["signature", "one"]).alias("left")
        .join(right.alias("right"), (F.col("left.signature") == F.col("right.signature")) & (F.col("left.other") == F.col("right.other")) & fits)
        .select(*(F.struct(f"{x}.doc_id", f"{x}.n_shingles", f"{x}.n_rare").alias(x) for x in "ab"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .groupBy("a", "b")
        .count()
        .filter(_enough_shared("count", "a", "b", similarity) | _share_common("a", "b", similarity, F.col("count")))
        .select(F.least("a.doc_id", "b.doc_id").alias("centre"), F.greatest("a.doc_id", "b.doc_id").alias("doc_id"))
    )
    compared = tried.select(F.least("centre", "doc_id").alias("centre"), F.greatest("centre", "doc_id").alias("doc_id"))
    return pairs.join(compared, ["centre", "doc_id"], "left_anti")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return similarity_classes(read_table(spark, tables_dir, "documents"))
