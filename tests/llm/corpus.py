"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two words",
    "it's we'll they've I'm 'r 'l ''s x'LL !'s 're",
    "trailing  blanks   \n  \nnext\xa0\xa0word\u2003 \x1c\x85 end  ",
    "ÉCOLE école İstanbul ΟΔΟΣ straße e\u0301 \u0301x",
    "汉字没有空格。日本語も 🙂👩\u200d👩\u200d👧 ١٢٣ ½ 2024-03-15",
    "a<|endoftext|>b <|endoftext|><|endoftext|>  <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "nul\x00byte\x0bvertical\x0cfeed",
    "слова идут 言葉が 続く。\n次\u3000 の\u2003 \xa0 \u1680 x",
    "a" * 3000,
    " " * 700 + "x",
    "=-" * 400,
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "score",
        "predicted",
        "kept",
        "fingerprint",
        "salt",
        "copy",
        "ids",
    ),
    *(
        "length",
        "size",
        "shard",
        "lines",
        "label",
        "toxic",
        "quality",
        "n_tokens",
        "odd.name",
    ),
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from synthetic words of one to three syllables."""
    syllables = (
        "ka",
        "lo",
        "mi",
        "ra",
        "ten",
        "sun",
        "dor",
        "é",
        "vi",
        "bo",
        "nu",
        "pel",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows(seed: int = 0, num_regular: int = 20) -> Rows:
    """Build rows of edge-case and regular texts, with null IDs, a duplicate ID and duplicate rows."""
    rng = random.Random(seed)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randint(1, 300)) for _ in range(num_regular)
    ]
    rows = list(enumerate(texts, start=-3))
    return [
        *rows,
        rows[-1],
        rows[0],
        (None, generate_text(rng, 40)),
        (None, None),
        (5, generate_text(rng, 50)),
    ]


def create_docs_df(
    spark: SparkSession, rows: Rows, with_conflicts: bool = True
) -> DataFrame:
    """Create a three-partition documents DataFrame, with :data:`CONFLICTING_COLUMNS` by default."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(3)
    return docs.select(
        "*",
        *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS if with_conflicts),
    )


def check_and_select_docs(docs: DataFrame) -> DataFrame:
    """Assert that a filter preserved the input columns, then select ``doc_id`` and ``text``."""
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    return docs.select("doc_id", "text")


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
