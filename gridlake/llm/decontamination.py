"""Benchmark decontamination with a positional inverted index, using only built-in Spark functions.

The corpus is scanned once to build postings (term, document, position). Each benchmark item is
searched as overlapping phrases. Candidate start positions come from the postings of a phrase's
rarest term, minus that term's offset. The candidates are intersected with the posting list of the
second rarest term, and the few that remain with the posting lists of the more common terms.

Posting lists are joined on document and position, never on term alone, so frequent words don't cause skew.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.values import ColumnOrName, or_zero
from gridlake.llm import relational
from gridlake.llm.relational import index_range, join_lookup, let, deduplicate_by_key
from gridlake.runtime.storage import materialize, materialize_all, stored_result

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# Estimated row size. The lookup tables in this module hold at most four numeric values per row.
_ROW_BYTES = 48


def split_words(text: ColumnOrName) -> Column:
    """Split text on non-alphanumeric ASCII characters and lowercase A-Z. Null yields an empty array."""
    normalized = F.translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return F.coalesce(F.array_remove(F.split(normalized, " "), ""), F.array())


def extract_phrases(items: DataFrame, window: int) -> DataFrame:
    """Return each item's word n-grams of length `window`, as (item_id, phrase, terms).

    A shorter item yields one phrase, and an item with no words yields none. Identical phrases share an id.
    """

    def build_ngrams(terms: Column) -> Column:
        ngram_count = F.greatest(
            F.size(terms) - window + 1, F.least(F.size(terms), F.lit(1))
        )
        return F.transform(
            index_range(ngram_count), lambda start: F.slice(terms, start + 1, window)
        )

    terms = F.transform(split_words("text"), lambda word: F.xxhash64(word))
    ngrams_df = items.select(
        "item_id", F.explode(let(terms, build_ngrams)).alias("terms")
    ).distinct()
    return ngrams_df.select("item_id", F.xxhash64("terms").alias("phrase"), "terms")


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index with one posting (term, doc_id, position) per word. A term is the word's 64-bit hash.

    The index is benchmark-independent, so `postings` can be saved and reused for other benchmarks.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> "PositionalIndex":
        """Index documents with unique ids. Each partition is sorted by term and materialized without a shuffle."""
        tokens_df = docs.select(
            "doc_id", F.posexplode(split_words("text")).alias("position", "word")
        )
        postings_df = tokens_df.select(
            F.xxhash64("word").alias("term"), "doc_id", "position"
        )
        return cls(materialize(postings_df.sortWithinPartitions("term")))

    def search(self, phrases_df: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of the given phrases, as (phrase, length, doc_id, start, exact).

        The rarest term determines `start`. A proximity match requires every other term to be within
        `slop` of its expected position. The match is `exact` if all terms are at their expected positions.
        """
        terms_df = materialize(self._by_rarity(phrases_df))
        term_bytes = terms_df.count() * _ROW_BYTES
        rarest_terms_df = terms_df.filter("rarity = 0").drop("rarity")
        matches_df = join_lookup(
            self.postings, rarest_terms_df, term_bytes, ["term"], "doc_id"
        ).selectExpr(
            "phrase", "length", "doc_id", "position - offset AS start", "true AS exact"
        )
        for matched_term_count, rarity_filter in (
            (1, "rarity = 1"),
            (2, "rarity >= 2"),
        ):
            matches_df = materialize(matches_df)
            partial_matches_df = matches_df.filter(F.col("length") > matched_term_count)
            intersected_df = self._intersect(
                partial_matches_df, terms_df.filter(rarity_filter), term_bytes, slop
            )
            matches_df = matches_df.filter(
                F.col("length") <= matched_term_count
            ).unionByName(intersected_df)
        return materialize(matches_df)

    def _by_rarity(self, phrases_df: DataFrame) -> DataFrame:
        """Rank each phrase's terms by ascending corpus frequency, starting at 0."""
        unique_phrases_df = phrases_df.select("phrase", "terms").distinct()
        terms_df = materialize(
            unique_phrases_df.select(
                "phrase", F.posexplode("terms").alias("offset", "term")
            )
        )
        counts_df = materialize(
            _prune_postings(self.postings, terms_df, "term").groupBy("term").count()
        )
        joined_df = join_lookup(
            terms_df,
            counts_df,
            counts_df.count() * _ROW_BYTES,
            ["term"],
            "phrase",
            "left",
        )
        return (
            joined_df.groupBy("phrase")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias(
                    "ranked"
                )
            )
            .select(
                "phrase",
                F.size("ranked").alias("length"),
                F.posexplode("ranked").alias("rarity", "word"),
            )
            .select("phrase", "length", "rarity", "word.offset", "word.term")
        )

    def _intersect(
        self, matches_df: DataFrame, terms_df: DataFrame, term_bytes: int, slop: int
    ) -> DataFrame:
        """Keep matches whose phrase terms in `terms_df` all occur within `slop` of their expected positions."""
        block_size = 16 * slop + 1
        required_terms_df = terms_df.groupBy("phrase").agg(
            F.collect_list(F.struct("offset", "term")).alias("terms")
        )
        expected_df = (
            join_lookup(matches_df, required_terms_df, term_bytes, ["phrase"], "doc_id")
            .select(
                *matches_df.columns, F.size("terms").alias("needed"), F.inline("terms")
            )
            .withColumn("place", F.col("start") + F.col("offset"))
            .selectExpr(
                "*",
                f"explode(sequence((place - {slop}) DIV {block_size}, (place + {slop}) DIV {block_size})) AS block",
            )
        )
        postings_df = _prune_postings(
            _prune_postings(self.postings, terms_df, "term"), matches_df, "doc_id"
        )
        return (
            expected_df.join(
                postings_df.selectExpr("*", f"position DIV {block_size} AS block"),
                ["doc_id", "block", "term"],
            )
            .filter(F.abs(F.col("position") - F.col("place")) <= slop)
            .groupBy(*matches_df.columns, "needed")
            .agg(
                F.count_distinct("offset").alias("near"),
                F.expr("count_if(position = place)").alias("in_place"),
            )
            .filter("near = needed")
            .selectExpr(
                "phrase",
                "length",
                "doc_id",
                "start",
                "exact AND in_place = needed AS exact",
            )
        )


def _prune_postings(
    postings_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Pre-filter postings with a semi join ahead of a later join, if the keys are small enough to broadcast."""
    keys_df = lookup_df.select(join_key).distinct()
    if keys_df.count() * _ROW_BYTES > relational.BROADCAST_BYTES:
        return postings_df
    return postings_df.join(F.broadcast(keys_df), join_key, "left_semi")


@stored_result
def contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Measure each document's overlap with the benchmark `items` (item_id, text).

    Returns `doc_id`, `n_words`, `n_hit` (words covered by an exact phrase match), `item_ids`
    (the exactly matched items, ascending), `contaminated` (`n_hit` > 0) and `n_near` (inexact
    proximity matches, which suggest edited copies but do not mark a document as contaminated).

    Null and empty texts have no words. Items with a null id still count toward `n_hit` but are omitted
    from `item_ids`, and duplicate items count once. Other columns are ignored. Null and duplicate
    document ids are handled by `deduplicate_by_key`. If `items` is empty, no document is contaminated.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop not negative")
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    index = PositionalIndex.build(docs)
    word_counts_df = index.postings.groupBy("doc_id").agg(F.count("*").alias("n_words"))
    word_counts_df, phrases_df = materialize_all(
        word_counts_df, extract_phrases(items, window)
    )
    matches_df = index.search(phrases_df, slop)

    hit_position = F.explode_outer(
        F.expr("if(exact, sequence(start, start + length - 1), NULL)")
    )
    hits_df = (
        matches_df.select("doc_id", "exact", hit_position.alias("position"))
        .groupBy("doc_id")
        .agg(
            F.count_distinct("position").alias("n_hit"),
            F.count_if(~F.col("exact")).alias("n_near"),
        )
    )
    matched_items_df = (
        relational.join_salted(
            matches_df.filter("exact"), phrases_df.drop("terms"), ["phrase"], "doc_id"
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    report_df = (
        docs.select("doc_id")
        .join(word_counts_df, "doc_id", "left")
        .join(hits_df, "doc_id", "left")
    )
    return report_df.join(matched_items_df, "doc_id", "left").select(
        "doc_id",
        or_zero("n_words").alias("n_words"),
        or_zero("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (or_zero("n_hit") > 0).alias("contaminated"),
        or_zero("n_near").alias("n_near"),
    )
