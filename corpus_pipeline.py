"""Clean a corpus and pack it into training batches: python corpus_pipeline.py DATA_DIR OUT_DIR

DATA_DIR contains `documents.parquet` and `benchmark.parquet`. Each stage consumes the full output of
the previous one. Every stage except the last preserves its input columns, including extra ones, and
returns an empty result for empty input. From the second stage on, rows with a null `doc_id` are
dropped and the rest are deduplicated by ID; see `gridlake.llm.relational.deduplicate_by_key`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import decontamination, language, line_dedup, packing, simhash
from gridlake.llm.queries import read
from gridlake.llm.relational import (
    BROADCAST_BYTES,
    deduplicate_by_key,
    unique_column_name,
)
from gridlake.llm.tokens import Tokenizer
from gridlake.runtime.session import build_session
from gridlake.runtime.storage import materialize

_BYTES_PER_ID = 32
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous to a classifier trained on `lang`."""
    _set_default_arrow_batch_size(spark)
    return docs.filter(language.fit(docs).identify("text")["accepted"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen three-line windows, update `n_chars`, and drop documents that become blank."""
    report_col = unique_column_name("lines", docs)
    cleaned = line_dedup.remove_repeated_lines(docs, window=3, report=report_col)
    changed = F.col(report_col)["n_removed"] > 0
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        )
    return _select_input_columns(
        cleaned.filter(~changed | F.col("text").rlike(r"\S")), docs
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group. Null and blank texts form one group."""
    _set_default_arrow_batch_size(spark)
    groups = simhash.near_duplicate_groups(docs, shingle=3, max_distance=2)
    return _exclude_ids(docs, groups.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    report = decontamination.contamination(
        docs, read(spark, sf_dir, "benchmark"), window=10
    )
    return _exclude_ids(docs, report.filter("contaminated"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a length bucket, batch and slot."""
    _set_default_arrow_batch_size(spark)
    return packing.pack(docs, Tokenizer.load())


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. Text batches are off-heap and stay allocated between stages."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def _exclude_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` and anti-join the excluded IDs, broadcast when small enough to avoid shuffling text."""
    ids = excluded_docs.select("doc_id")
    if ids.count() * _BYTES_PER_ID <= BROADCAST_BYTES:
        ids = F.broadcast(ids)
    return _select_input_columns(
        deduplicate_by_key(docs).join(ids, "doc_id", "left_anti"), docs
    )


def _select_input_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of `docs` from `result`, quoting names to allow special characters."""
    return result.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training batches."
    )
    parser.add_argument("data_dir")
    parser.add_argument("out_dir", help="gets one Parquet folder per stage")
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    docs = read(spark, options.data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, options.data_dir).write.parquet(
            f"{options.out_dir}/{name}.parquet"
        )
        docs = read(spark, options.out_dir, name)


if __name__ == "__main__":
    main()
