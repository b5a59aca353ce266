"""Named queries that run the corpus operators on a directory of Parquet tables."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import (
    chat,
    html_templates,
    language,
    line_dedup,
    multi_index,
    packing,
    quality,
    simhash,
)
from gridlake.llm.decontamination import contamination
from gridlake.llm.substring_dedup import remove_repeated_substrings
from gridlake.llm.tokens import Tokenizer

SQL_FOLDER = Path(__file__).parent


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain `text` conversations, then hash the turns and loss text parsed from the output.

    SHA-256 digests of separate chunks can't be combined, so each conversation is formatted as one sample.
    """
    parsed_df = chat.format_chats(
        _to_text_turns(conversations), turns_per_sample=None
    ).withColumns(
        {
            "turns": chat.parse_turns("text"),
            "loss": F.array_join(chat.extract_loss_texts("text", "loss_spans"), ""),
        }
    )
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training samples, with loss spans for the assistant's text."""
    return chat.format_chats(_to_text_turns(read(spark, data_dir, "conversations")))


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a length bucket, batch and slot."""
    return packing.pack(read(spark, data_dir, "documents"), Tokenizer.load())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return multi_index.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    )


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    deduped_df = line_dedup.remove_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text"), window=3
    )
    return deduped_df.select("doc_id", "lines.n_lines", "lines.n_removed", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching items."""
    docs = read(spark, data_dir, "documents")
    benchmark_items = read(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination(docs, benchmark_items, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def substring_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by repeated 35-word windows, and hash the remaining words."""
    normalized_text = F.array_join(
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]"), ""), " "
    )
    deduped_df = remove_repeated_substrings(
        read(spark, data_dir, "documents"), window=35
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of four out of five folds."""
    is_held_out = _assign_fold(5) == 0
    scored_df = quality.score_quality(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~is_held_out),
    )
    predicted_label = (F.col("score") >= 0.3).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles, and group those linked within Hamming distance 2."""
    groups = simhash.near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three out of four folds."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    prediction = language.fit(docs.filter(~is_held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions_df.select("doc_id", "held_out", "verdict.*")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = html_templates.extract_main_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def _to_text_turns(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        "conv_id", "turn", "role", chat.to_text_parts("text").alias("parts")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
