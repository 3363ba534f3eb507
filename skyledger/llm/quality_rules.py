"""Score the quality of texts with an ensemble of simple rules.

Small decision trees are grown on statistics of labelled texts; every path in them
is a rule, a conjunction of thresholds.  A lasso logistic regression weighs the
rules and drops most.  What is left compiles into one column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.training import training_sample
from skyledger.llm.words import NOT_SPACE, slices, text_buffer, words_of
from skyledger.sources.tables import materialize, read_table

#: At most about so many labelled rows are learned from.
TRAINING_ROWS = 20_000
TREES, DEPTH, LASSO = 20, 3, 0.001
THRESHOLD = 0.7

#: Bytes of each kind, as a share of the text's bytes.
KINDS = {
    "upper": range(0x41, 0x5B),
    "digits": range(0x30, 0x3A),
    "stops": b".,;:",
    "shouts": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": b" \t",
    "lines": b"\n",
    "wide": range(0x80, 0x100),
}
STATISTICS = (*KINDS, "n_words", "word_bytes", "distinct_words", "same_as_before", "top_word")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; all 0 for null and empty texts."""
    buffer, starts = text_buffer(texts)
    size = np.maximum(np.diff(starts), 1)
    out = np.zeros((len(texts), len(STATISTICS)))
    for k, kind in enumerate(KINDS.values()):
        of_kind = np.zeros(256, dtype=np.int64)
        of_kind[list(kind)] = 1
        out[:, k] = np.diff(np.concatenate(([0], np.cumsum(of_kind[buffer])))[starts]) / size
    words = words_of(texts, NOT_SPACE)
    for i, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
        if n := b - a:
            own = words.codes[a:b]
            ordered = np.sort(own)
            ends = np.flatnonzero(np.concatenate((ordered[1:] != ordered[:-1], [True])))
            most = np.diff(ends, prepend=-1).max()
            out[i, len(KINDS) :] = n, size[i] / n, len(ends) / n, (own[1:] == own[:-1]).sum() / n, most / n
    return out


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, statistics(batch.column("text")).T)], names=["doc_id", *STATISTICS])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)]))


def tree_rules(described: str) -> list[str]:
    """Every inner and outer path of a printed tree ensemble, as a condition on the statistics."""
    rules, path = {}, []
    for line in described.splitlines():
        if m := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"{STATISTICS[int(m[2])]} {m[3]} {float(m[4])!r}D")]
            rules[" AND ".join(sorted({p[1] for p in path}))] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def in_test(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_score(rows: DataFrame, labels: DataFrame) -> Column:
    """Learn a score from ``rows`` with statistics and ``labels`` (``doc_id``, ``quality``); 1 means good.

    Documents of the test quarter are left out.  With labels of one kind only,
    every text gets that label; without any, 1.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    known = materialize(rows.join(known, "doc_id").filter(~in_test()), "labelled")
    count, share = known.agg(F.count("*"), F.avg("label")).first()
    if not count or share in (0, 1):
        return F.lit(1.0 if share is None else float(share))
    known = materialize(training_sample(known, count, TRAINING_ROWS), "training")
    known = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(known)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=1).fit(known)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return F.lit(float(share))
    held = known.select("label", F.array(*(F.expr(r).cast("double") for r in rules)).alias("held"))
    held = held.select("label", _vector("held"))
    fitted = LogisticRegression(featuresCol="held", regParam=LASSO, elasticNetParam=1.0, maxIter=100).fit(held)
    used = [(w, r) for w, r in zip(fitted.coefficients.toArray().tolist(), rules) if w]
    return 1 / (1 + F.exp(-reduce(lambda total, x: total + F.when(F.expr(x[1]), x[0]).otherwise(0.0), used, F.lit(fitted.intercept))))


def _vector(column: str) -> Column:
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(F.col(column)).alias(column)


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    Only the text decides a score.  Null and empty texts are scored like any
    other, from statistics of 0.  Repeated rows get equal scores; other columns
    are not read.
    """
    rows = materialize(with_statistics(documents), "statistics")
    score = fit_score(rows, labels)
    return rows.select("doc_id", F.coalesce(in_test(), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
