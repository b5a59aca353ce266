r"""Chat formatting for typed content parts, using only built-in Spark functions.

A turn's content is a list of parts: text, image, audio or document. A visitor flattens each part
into text or a numbered placeholder, and the turns are concatenated into training samples:

    <s><|role|>user<|content|>What is this?\n<|image_1|></s><|role|>assistant<|content|>A cat.</s>

Control tokens in the text are escaped by inserting a backslash after their first character, even
if backslashes are already present. This prevents token injection and is reversible with `unescape`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.values import ColumnOrName, as_column, finite
from gridlake.llm.relational import let

PARTS_TYPE = """array<struct<
    type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int
>>"""

BEGIN = "<s>"
ROLE = "<|role|>"
CONTENT = "<|content|>"
TURN_END = "</s>"
BETWEEN_PARTS = "\n"

# Matches the control tokens above, all placeholders, and the [INST] tags that many tokenizers reserve.
_CONTROL_TOKEN_PATTERN = r"<(?=\\*+(?:/?s>|\|))|\[(?=\\*+/?INST\])"


def escape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$0\\")


def unescape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, rf"({_CONTROL_TOKEN_PATTERN})\\", "$1")


def to_text_parts(text: ColumnOrName) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    return F.array(F.struct(F.lit("text"), as_column(text), *[F.lit(None)] * 5)).cast(
        PARTS_TYPE
    )


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part into a struct of `kind`, escaped `text`, `uri` and token count (`tokens`).

    Subclass this to match another model's encoders. An attachment with a missing or invalid size
    counts as one patch, second or page. Null parts and unknown types are treated as text.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    bytes_per_token: float = 4.0

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Flatten a text part, estimating its token count from byte length rather than running a tokenizer."""
        text = F.coalesce(part["text"], F.lit(""))
        return build_flat_part(
            "text",
            F.ceil(F.octet_length(text) / self.bytes_per_token),
            text=escape(text),
        )

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            F.ceil(_positive_or_one(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return build_flat_part("image", patches_x * patches_y, uri=part["uri"])

    def visit_audio(self, part: Column) -> Column:
        return build_flat_part(
            "audio",
            F.ceil(_positive_or_one(part["seconds"]) * self.tokens_per_second),
            uri=part["uri"],
        )

    def visit_document(self, part: Column) -> Column:
        return build_flat_part(
            "document",
            _positive_or_one(part["pages"]) * self.tokens_per_page,
            uri=part["uri"],
        )


def build_flat_part(
    kind: str,
    token_count: Column,
    text: Column | None = None,
    uri: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(text).cast("string").alias("text"),
        F.lit(uri).cast("string").alias("uri"),
        token_count.try_cast("bigint").alias("tokens"),
    )


def _positive_or_one(value: Column) -> Column:
    return F.when(finite(value.cast("double")) > 0, value.cast("double")).otherwise(1.0)


def format_chats(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    turns_per_sample: int | None = 1024,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (see `PARTS_TYPE`) as samples, in a single shuffle.

    Returns one row per `conv_id` and `sample` with the formatted `text`, `n_turns`, `content_tokens`, and:
    - `loss_spans`: zero-based UTF-8 byte ranges of the text parts from `loss_role` (`stop` is exclusive);
    - `attachments`: the `number`, `kind`, `uri`, `tokens` and `start` byte offset of each placeholder, in order.

    Conversations are split into samples every `turns_per_sample` turn numbers, so that a very long
    conversation is distributed across tasks. Pass None to disable splitting.

    Each row is one turn, and duplicates are kept. Turns are ordered by `turn` (nulls first), then by
    role and content. Null roles, null texts and turns without parts are treated as empty. Rows with a
    null `conv_id` form a single conversation. Other columns are ignored.
    """
    sample = (
        F.floor(F.coalesce("turn", F.lit(0)) / turns_per_sample)
        if turns_per_sample
        else F.lit(0).cast("bigint")
    )
    sample_window = Window.partitionBy("conv_id", "sample")
    running_window = sample_window.orderBy("ordinal", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_attachment = F.col("kind") != "text"
    header = F.concat(F.lit(ROLE), escape("role"), F.lit(CONTENT))
    parts_df = (
        turns_df.select(
            "conv_id",
            sample.alias("sample"),
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            "parts",
        )
        .withColumn(
            "ordinal",
            F.row_number().over(sample_window.orderBy("turn", "role", "parts")),
        )
        .select(
            "*",
            F.size("parts").alias("n_parts"),
            F.posexplode_outer("parts").alias("place", "part"),
        )
        .select("*", F.inline(F.array(visitor.visit(F.col("part")))))
        .withColumn("number", F.count_if(is_attachment).over(running_window))
        .withColumns(
            {
                "opening": F.when(F.col("place") > 0, BETWEEN_PARTS).otherwise(header),
                "body": F.when(
                    is_attachment, F.format_string("<|%s_%d|>", "kind", "number")
                ).otherwise(F.col("text")),
                "closing": F.when(F.col("place") < F.col("n_parts") - 1, "").otherwise(
                    TURN_END
                ),
            }
        )
        .withColumn("piece", F.concat("opening", "body", "closing"))
        .withColumn(
            "stop",
            len(BEGIN)
            + F.sum(F.octet_length("piece")).over(running_window)
            - F.octet_length("closing"),
        )
        .withColumn("start", F.col("stop") - F.octet_length("body"))
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    return parts_df.groupBy("conv_id", "sample").agg(
        F.concat(
            F.lit(BEGIN),
            F.array_join(collect_sorted(F.lit(True), "start", "piece")["piece"], ""),
        ).alias("text"),
        F.max("ordinal").alias("n_turns"),
        F.try_sum("tokens").alias("content_tokens"),
        collect_sorted(
            ~is_attachment & (F.col("role") == loss_role), "start", "stop"
        ).alias("loss_spans"),
        collect_sorted(is_attachment, "number", "kind", "uri", "tokens", "start").alias(
            "attachments"
        ),
    )


def parse_turns(formatted_text: ColumnOrName) -> Column:
    """Parse formatted text into an array of turns, each with an unescaped `role` and `text`."""

    def parse_turn(fields: Column) -> Column:
        text = F.substring_index(fields[1], TURN_END, 1)
        return F.struct(unescape(fields[0]).alias("role"), unescape(text).alias("text"))

    raw_turns = F.filter(F.split(formatted_text, rf"\Q{ROLE}\E"), lambda _, i: i > 0)
    return F.transform(
        raw_turns,
        lambda raw_turn: let(F.split(raw_turn, rf"\Q{CONTENT}\E", 2), parse_turn),
    )


def extract_loss_texts(formatted_text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Return the unescaped text of each span in the loss mask, in order."""

    def extract_span(raw: Column, span: Column) -> Column:
        return unescape(
            raw.substr(span["start"] + 1, span["stop"] - span["start"]).cast("string")
        )

    return let(
        as_column(formatted_text).cast("binary"),
        lambda raw: F.transform(spans, lambda span: extract_span(raw, span)),
    )
