"""Format conversations as training text with a loss mask, and parse them back, using only Spark SQL.

With the default template, two user messages followed by an assistant reply are rendered as

    <s><|start|>user<|message|>Hi<|next|>Anyone?<|end|><|start|>assistant<|message|>Hello<|end|></s>

Consecutive turns with the same role are merged into one block, with a separator so the merge is reversible.
Control strings inside a text or role are escaped by inserting a backslash after their first character,
even if there are already backslashes at that position. All other text is left unchanged.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.columns import sanitize_text
from quaymart.operators.ranking import with_running_totals
from quaymart.sources.scratch import materialize

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for conversations, blocks and merged turns, plus other models' control strings to escape."""

    opening: str = "<s>"
    closing: str = "</s>"
    before_role: str = "<|start|>"
    before_text: str = "<|message|>"
    between_texts: str = "<|next|>"
    after_text: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        special_chars = {token[:1] for token in self.control_strings} | {"\\"}
        if any(
            len(token) < 2 or token[0] == "\\" or special_chars & set(token[1:])
            for token in self.control_strings
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no first character inside"
            )
        if any(
            token.startswith(other)
            for token, other in permutations(self.control_strings, 2)
        ):
            raise ValueError("no control string may begin with another")

    @property
    def control_strings(self) -> tuple[str, ...]:
        markers = (
            self.before_role,
            self.before_text,
            self.between_texts,
            self.after_text,
        )
        return self.opening, self.closing, *markers, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._start_of_control(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._start_of_control(r"\\++") + r"\\", "$1")

    def _start_of_control(self, backslashes: str) -> str:
        patterns = (
            f"{re.escape(token[0])}(?={backslashes}{re.escape(token[1:])})"
            for token in self.control_strings
        )
        first_chars = re.escape(
            "".join(sorted({token[0] for token in self.control_strings}))
        )
        return f"(?=[{first_chars}])({'|'.join(patterns)})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_on_markers: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as `(conv_id, part, n_parts, formatted, loss_spans)` rows.

    `loss_spans` holds the zero-based `start` and the `length`, in code points, of each `trained_role` message.
    With `train_on_markers`, each span also includes the trailing marker, so the model learns when to stop.

    Each part is self-contained and holds up to `turns_per_part` consecutive turns. A typical conversation
    produces a single row (part 0), while a very long one is split across multiple rows and tasks.

    Null texts and roles are treated as empty strings, and null turn numbers sort first. Ties on turn number
    are broken by role and text, and duplicate rows are kept. Rows with a null `conv_id` form one
    conversation. Empty input produces no rows, and extra columns are ignored.
    """
    clean_df = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    parts_df = (
        _with_parts(clean_df, turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(sorted_turns.alias("turns"))
    )
    blocks = _merge_consecutive_roles(F.col("turns"))
    segments = F.flatten(
        F.transform(
            blocks, lambda block: _build_segments(block, template, trained_role)
        )
    )
    rendered = F.transform(
        "segments",
        lambda segment: F.concat(segment.header, segment.text, segment.marker),
    )
    return parts_df.withColumn("segments", segments).select(
        "conv_id",
        "part",
        "n_parts",
        F.concat(
            F.lit(template.opening), F.array_join(rendered, ""), F.lit(template.closing)
        ).alias("formatted"),
        _compute_loss_spans(
            F.col("segments"), len(template.opening), train_on_markers
        ).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into its original turns, as an array of `(role, text)` structs."""

    def parse_block(block: Column) -> Column:
        role = template.unescape(F.substring_index(block, template.before_text, 1))
        body = F.substring_index(
            F.substring_index(block, template.before_text, -1), template.after_text, 1
        )
        texts = F.split(body, re.escape(template.between_texts))
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    blocks = F.filter(
        F.split(formatted, re.escape(template.before_role)), lambda _, index: index > 0
    )
    return F.flatten(F.transform(blocks, parse_block))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the unescaped text of each loss span, in order and without a separator."""
    span_texts = F.transform(
        loss_spans, lambda span: F.substring(formatted, span.start + 1, span.length)
    )
    return F.array_join(F.transform(span_texts, template.unescape), "")


def digest_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests for auditing formatted conversations against their source.

    `turns_sha256` hashes each turn's role and text, each followed by a line feed. `loss_sha256` hashes the text in
    the loss spans. Hashing needs the full input, so this is the only step that reassembles a conversation's parts.
    """
    parsed_df = parts.select(
        "conv_id",
        "part",
        "n_parts",
        F.length("formatted").alias("size"),
        parse_turns(F.col("formatted"), template).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans"), template).alias(
            "loss"
        ),
    )
    lines = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )
    loss = F.col("loss")
    is_single_part = F.col("n_parts") == 1

    def hash_if(condition: Column, text: Column) -> Column:
        return F.when(condition, F.sha2(text, 256)).otherwise(text)

    part = F.struct(
        "part",
        hash_if(is_single_part, lines).alias("lines"),
        hash_if(is_single_part, loss).alias("loss"),
    )
    conversations_df = parsed_df.groupBy("conv_id", "n_parts").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length(loss)).alias("loss_chars"),
        F.sum("size").alias("formatted_chars"),
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        hash_if(~is_single_part, F.array_join("parts.lines", "")).alias("turns_sha256"),
        "loss_chars",
        hash_if(~is_single_part, F.array_join("parts.loss", "")).alias("loss_sha256"),
        "formatted_chars",
    )


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a `part`. Only oversized conversations need row numbers, computed by range partition."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns.withColumn("conversation", F.struct("conv_id"))
    oversized_keys = materialize(
        keyed_df.groupBy("conversation").count().filter(F.col("count") > turns_per_part)
    )
    # Use the input partition id as the last sort key so that large runs of duplicate rows can still be split.
    long_df = keyed_df.withColumn("origin", F.spark_partition_id()).join(
        oversized_keys, "conversation", "left_semi"
    )
    numbered_df = with_running_totals(
        long_df, ["turn", "role", "text", "origin"], ["conversation"], position=F.lit(1)
    )
    short_df = keyed_df.join(oversized_keys, "conversation", "left_anti").selectExpr(
        *turns.columns, "0L AS part", "1L AS n_parts"
    )
    part, last_part = (
        f"({position} - 1) div {turns_per_part}"
        for position in ("position", "position_overall")
    )
    return short_df.union(
        numbered_df.selectExpr(*turns.columns, part, f"{last_part} + 1")
    )


def _merge_consecutive_roles(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into `(role, texts)` blocks."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        merged_block = F.struct(
            turn.role.alias("role"),
            F.concat(last_block.texts, F.array(turn.text)).alias("texts"),
        )
        new_block = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        updated_blocks = F.concat(
            F.slice(blocks, 1, F.size(blocks) - 1), F.array(merged_block)
        )
        return F.when(last_block.role == turn.role, updated_blocks).otherwise(
            F.concat(blocks, F.array(new_block))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        merge_turn,
    )


def _build_segments(block: Column, template: ChatTemplate, trained_role: str) -> Column:
    """Build one segment per text in a block: its `header`, escaped `text`, trailing `marker` and `trained` flag."""
    header = F.concat(
        F.lit(template.before_role),
        template.escape(block.role),
        F.lit(template.before_text),
    )

    def build_segment(text: Column, index: Column) -> Column:
        is_last = index == F.size(block.texts) - 1
        return F.struct(
            F.when(index == 0, header).otherwise("").alias("header"),
            template.escape(text).alias("text"),
            F.when(is_last, template.after_text)
            .otherwise(template.between_texts)
            .alias("marker"),
            (block.role == trained_role).alias("trained"),
        )

    return F.transform(block.texts, build_segment)


def _compute_loss_spans(
    segments: Column, start_offset: int, include_markers: bool
) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.position + F.length(segment.header)
        text_len = F.length(segment.text)
        marker_len = F.length(segment.marker)
        span = F.struct(
            start.alias("start"),
            (text_len + marker_len if include_markers else text_len).alias("length"),
        )
        spans = F.when(segment.trained, F.concat(acc.spans, F.array(span))).otherwise(
            acc.spans
        )
        return F.struct(
            (start + text_len + marker_len).alias("position"), spans.alias("spans")
        )

    empty_spans = (
        F.array().cast("array<struct<start: int, length: int>>").alias("spans")
    )
    return F.aggregate(
        segments,
        F.struct(F.lit(start_offset).alias("position"), empty_spans),
        accumulate_spans,
    ).spans
