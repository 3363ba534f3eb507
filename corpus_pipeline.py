"""From raw documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  Its result
is written and read again before the next stage, so a failure costs one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.columns import free_name
from skyledger.llm.contamination import find_benchmark_text
from skyledger.llm.mixing import LANGUAGE_SHARES, mix_to_targets
from skyledger.llm.quality_rules import quality_scores
from skyledger.llm.set_join import similarity_classes
from skyledger.llm.token_frames import tokenized
from skyledger.sources.tables import materialize, read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rejected = quality_scores(docs, read_table(spark, tables_dir, "labels")).filter("predicted = 0")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the smallest id."""
    copies = similarity_classes(docs).filter("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages; columns named like those the search adds keep their values."""
    own = {c: free_name(docs, f"own_{c}") for c in docs.columns}
    renamed = docs.withColumnsRenamed({c: n for c, n in own.items() if c not in ("doc_id", "text")})
    found = find_benchmark_text(renamed, read_table(spark, tables_dir, "benchmark")).filter(F.size("spans") == 0)
    return found.select("doc_id", "text", *(F.col(n).alias(c) for c, n in own.items() if c not in ("doc_id", "text"))).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until all have their shares of tokens."""
    return mix_to_targets(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_SHARES)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token ids and report where each lies."""
    return tokenized(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark passages", keep_clean_of_benchmarks),
    ("language mix", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
