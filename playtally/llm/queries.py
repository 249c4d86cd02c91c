"""Entry points that run the corpus operators on a data directory with production settings.

The directory holds ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``) and
``embeddings``. Vocabulary files are read from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size

from playtally.llm import byte_bpe, quality, toxicity, vector_search
from playtally.llm.exact_dedup import find_exact_duplicates
from playtally.llm.line_dedup import dedupe_line_runs
from playtally.llm.packing import pack
from playtally.llm.pieces import tokenize_into_pieces
from playtally.llm.sharding import assign_shards
from playtally.llm.simhash import find_near_duplicates
from playtally.llm.tables import text_bytes
from playtally.llm.token_counts import count_tokens
from playtally.session import new_work_dir
from playtally.sources.parquet import Folder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

EXACT_DUPLICATES_SQL = """
    WITH texts AS (
        SELECT doc_id,
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents
    )
    SELECT doc_id,
           max(doc_id) OVER copies AS keep_id,
           count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept,
           sha256(lowered) AS text_sha256
    FROM texts
    WINDOW copies AS (PARTITION BY lowered)
"""

NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id,
               list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scores AS (
        SELECT asking.vec_id AS query_id,
               other.vec_id,
               CAST(list_inner_product(asking.vector, other.vector) AS BIGINT) AS score
        FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
        WHERE asking.vec_id % 50 = 0
    )
    SELECT query_id,
           CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER)
               AS rank,
           vec_id,
           score
    FROM scores
    QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(Folder(spark, data_dir).path(name))


def _resolve_vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for classifier evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1).alias(
        "held_out"
    )


def _read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return read_table(spark, data_dir, "documents"), labels


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    return toxicity.train_toxicity(*_read_training_tables(spark, data_dir))


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality model on the ratings in ``data_dir``, excluding the holdout set."""
    return quality.train_quality(*_read_training_tables(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, fit_toxicity_model(spark, data_dir))
    return scored.select("doc_id", _is_held_out(), "score", "predicted")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, tail probability, and kept and holdout flags."""
    docs = read_table(spark, data_dir, "documents")
    return quality.grade_quality(docs, fit_quality_model(spark, data_dir)).select(
        "*", _is_held_out()
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    path = _resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 16, map_dir: str | None = None
) -> DataFrame:
    """Return each document's shard, its position (``slot``) and a checksum for verification.

    Shards are balanced by bytes. A document's assignment after adding a shard depends on the
    whole corpus, so ``grown_shard`` is null. Rerun with the same ``map_dir`` to compute it.
    """
    docs = read_table(spark, data_dir, "documents")
    assigned = assign_shards(
        docs, map_dir or new_work_dir(spark), num_shards, crc32(text_bytes())
    )
    return assigned.select(
        "doc_id",
        "size",
        col("record").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, stride: int = 50
) -> DataFrame:
    """Find the ``k`` nearest other vectors for each one whose id is a multiple of ``stride``."""
    vectors = vector_search.quantize(read_table(spark, data_dir, "embeddings"))
    query_vectors = vectors.filter(col("vec_id") % stride == 0)
    return vector_search.top_k(vector_search.build_index(vectors), query_vectors, k)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from it."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines in the documents, keeping the first occurrence."""
    return dedupe_line_runs(read_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    path = _resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(
        _resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = byte_bpe.encode(
        read_table(spark, data_dir, "documents"), ranks
    ).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(concat_ws(",", col("ids").cast("array<string>")), 256),
        }
    )
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )
