"""Small synthetic corpora for tests."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = "count start position spans term fingerprint score bucket salt_0 firsts_0 cut_0 lines_0 row id a.b".split()


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "ka lo mi ne su ta vo ri",
    per_line: int = 10,
) -> str:
    rng = Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("mine")))


def make_documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", texts.items())


def make_dirty_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build documents from `texts`, adding duplicate rows, null texts for existing IDs, null IDs and extra columns."""
    subset = list(texts.items())[::3]
    rows = [
        *texts.items(),
        *subset,
        *((doc_id, None) for doc_id, _ in subset),
        *((None, text) for _, text in subset),
    ]
    return with_clashing_columns(make_df(spark, "doc_id bigint, text string", rows))


def sample(data_dir: str, table: str, key_column: str, value_column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        zip(arrow_table[key_column].to_pylist(), arrow_table[value_column].to_pylist())
    )


PASSAGE = generate_text(1, 60)

EDGE_CASE_TEXTS = {
    -(2**63): f"{generate_text(2, 40)}\n{PASSAGE}",
    -1: None,
    0: "",
    1: " \t\r\n\n \x0b\x0c",
    2: "One",
    3: "two WORDS",
    4: "Two\twords\n",
    5: PASSAGE,
    6: PASSAGE,
    7: PASSAGE.upper(),
    8: PASSAGE.replace("\n", " \r\n\n"),
    9: "again " * 500,
    10: "same line\n" * 40,
    11: f"Éé ß İ 日本語 🙂 no\xa0break nul\x00byte back\\slash {'x' * 5000} {PASSAGE[:200]}",
    12: f"{generate_text(3, 50)}\n{generate_text(4, 30)}\n{generate_text(3, 50)}",
    13: f"{generate_text(5, 100_000)}\n{PASSAGE}\n{generate_text(6, 100_000)}",
    2**63 - 1: f"{PASSAGE}\n{generate_text(7, 40)}",
}
