"""Pipeline that turns raw documents into packed training sequences.

Quality and toxicity filters run before deduplication so that a bad copy is never retained in place
of a good one. Exact and near duplicates are then removed, and the remaining documents are packed.
Each stage consumes the previous stage's output; all but the last only filter rows. The classifiers
are always trained on the documents and labels in the data folder, regardless of the rows scored.

See :mod:`playtally.llm` and the individual operators for the handling of nulls, empty texts,
duplicate rows and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.llm import queries
from playtally.llm.exact_dedup import drop_exact_duplicates
from playtally.llm.quality import drop_low_quality
from playtally.llm.simhash import drop_near_duplicates
from playtally.llm.tables import materialize
from playtally.llm.toxicity import drop_toxic


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least a 50% probability of a quality grade in the upper half."""
    return drop_low_quality(docs, queries.fit_quality_model(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below 0.7."""
    return drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def dedupe_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def dedupe_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed 2048-token sequences."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("exact_dedup", dedupe_exact),
    ("near_dedup", dedupe_near),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
