"""Repeat documents so that domains reach target shares of all tokens.

Documents belong to domains by degrees.  A classifier learned from a labelled
table gives each document a probability for each domain; then nonnegative rates,
one for each document, are fitted by projected gradient steps until the expected
tokens of each domain match the targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.columns import free_name
from skyledger.llm.token_frames import encoder, standard_tokenizer
from skyledger.llm.training import training_sample
from skyledger.llm.words import slices, words_of
from skyledger.sources.tables import materialize, read_table

#: Words are counted by so many classes of their codes.
CLASSES = 64
TRAINING_ROWS = 20_000
#: Steps go on until the domains' tokens change by less than this share of all; so many steps without that are an error.
TOLERANCE, MOST_STEPS = 1e-4, 1000
#: Shares of tokens by language of the standard mix.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12}


def word_profiles(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, number of token ids with the one that ends the document, and the share of words in each class.

    Texts without ids of their own have 0 tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            n = np.diff(words.first)
            slot = np.repeat(np.arange(batch.num_rows), n) * CLASSES + (words.codes % np.uint64(CLASSES)).astype(np.int64)
            share = np.bincount(slot, minlength=batch.num_rows * CLASSES).reshape(-1, CLASSES) / np.maximum(n, 1)[:, None]
            _, _, ids = encoder(tokenizer_file).look_up(batch.column("text").fill_null("").to_pylist())
            ends = pa.array(np.arange(0, share.size + 1, CLASSES, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.where(ids > 0, ids + 1, 0).astype(np.int64)), pa.ListArray.from_arrays(ends, pa.array(share.ravel().astype(np.float32)))],
                names=["doc_id", "tokens", "profile"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, tokens long, profile array<float>")


def domain_posteriors(documents: DataFrame, labels: DataFrame, domains: list[str], tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``tokens`` and the probabilities ``p`` of the domains, learned from a bounded sample of ``labels`` (``doc_id``, ``domain``)."""
    rows = materialize(word_profiles(documents, tokenizer_file), "profiles")
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1
    known = rows.join(labels.filter(F.col("domain").isin(domains)).select("doc_id", number.alias("label")), "doc_id").filter("tokens > 0")
    count = known.count()
    if not count:
        return rows.select("doc_id", "tokens", F.array(*[F.lit(1 / len(domains))] * len(domains)).alias("p"))
    sample = materialize(training_sample(known, count, TRAINING_ROWS), "training")
    as_vector = array_to_vector(F.col("profile").cast("array<double>")).alias("features")
    model = LogisticRegression(regParam=1e-4, maxIter=50, family="multinomial").fit(sample.select("label", as_vector))
    scored = model.transform(rows.select("doc_id", "tokens", as_vector)).withColumn("p", vector_to_array("probability"))
    # Domains after the last one that has labels are unknown to the model.
    missing = F.array_repeat(F.lit(0.0), F.lit(len(domains)) - F.size("p"))
    return scored.select("doc_id", "tokens", F.concat("p", missing).alias("p"))


def fit_rates(members: DataFrame, targets: np.ndarray, least: float = 0.0) -> Column:
    """Rates of at least ``least`` for which the expected tokens of the domains are closest to ``targets``.

    A document's gradient is its domain vector times the domains' missing tokens,
    so a step needs one sum over all rows, of as many numbers as there are
    domains.  Steps are scaled by the domains' second moments.  The rate is an
    expression that repeats the steps; nothing is stored for each document.
    """
    k = len(targets)
    p = [F.col("p")[i] for i in range(k)]
    weight = F.col("tokens").cast("double")
    moments = members.agg(*(F.sum(weight * p[i] * p[j]) for i in range(k) for j in range(k))).first()
    scale = np.linalg.pinv(np.array([x or 0.0 for x in moments]).reshape(k, k))
    steps: list[list[float]] = []

    def rate() -> Column:
        if not steps:
            return F.lit(max(1.0, least))
        path = F.array(*(F.array(*map(F.lit, s)) for s in steps))
        dot = lambda s: sum((s[i] * p[i] for i in range(1, k)), s[0] * p[0])
        return F.aggregate(path, F.lit(max(1.0, least)), lambda r, s: F.greatest(F.lit(float(least)), r + dot(s)))

    before = None
    while True:
        now = members.select("tokens", "p", rate().alias("rate"))
        reached = np.array([x or 0.0 for x in now.agg(*(F.sum(weight * p[i] * F.col("rate")) for i in range(k))).first()])
        # Rates that may not fall can leave a rest that no further step removes.
        if before is not None and np.abs(reached - before).max() <= TOLERANCE * max(targets.sum(), 1):
            return rate()
        if len(steps) == MOST_STEPS:
            raise RuntimeError(f"rates did not settle in {MOST_STEPS} steps")
        before = reached
        steps.append((scale @ (targets - reached)).tolist())


def mix_to_targets(documents: DataFrame, labels: DataFrame, shares: dict[str, float], least: float = 1.0, tokenizer_file: str | None = None) -> DataFrame:
    """Repeat documents until the domains' expected tokens have the given ``shares``.

    Tokens are the ids that ``tokenizer_file`` gives, by default the one that token files are written with.
    The total is the smallest that needs no domain to shrink, so with ``least`` 1
    no document is lost: scarce domains are repeated.  A rate of 2.3 gives two
    copies, and a third to three documents in ten, chosen by a hash of the id.
    Columns stay as they are; copies are equal rows.  Texts without ids count
    no tokens and are kept once, as are documents without an id; rows that repeat
    an id each get its rate.  An empty table stays empty.
    """
    domains = sorted(shares)
    members = materialize(domain_posteriors(documents, labels, domains, tokenizer_file or standard_tokenizer()).filter("tokens > 0 and doc_id is not null").dropDuplicates(["doc_id"]), "members")
    now = np.array([x or 0.0 for x in members.agg(*(F.sum(F.col("p")[i] * F.col("tokens")) for i in range(len(domains)))).first()])
    wanted = np.array([shares[d] for d in domains]) / sum(shares.values())
    total = max((n / w for n, w in zip(now, wanted) if w), default=0.0)
    own, rate, copy = (free_name(documents, x) for x in ("rated", "rate", "copy"))
    rates = members.select(F.col("doc_id").alias(own), fit_rates(members, wanted * total, least).alias(rate))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    copies = F.coalesce(F.floor(F.col(rate) + part), F.lit(1)).cast("int")
    joined = documents.join(rates, F.col("doc_id") == F.col(own), "left").withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies)))
    return joined.drop(own, rate, copy)


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated so that languages have their standard shares of tokens."""
    documents = read_table(spark, tables_dir, "documents")
    return mix_to_targets(documents, documents.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_SHARES)
