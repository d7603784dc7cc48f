"""Format chosen and rejected conversations for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form
its completion, with a character-level loss mask.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.llm.rows import TEXT_SQL
from groundswell.operators.ranking import number_rows
from groundswell.operators.skew import SkewedRows, lookup_join
from groundswell.sources.scratch import materialize, store

_LAST_TURN = 2**63 - 1
_IS_TRAINABLE_SQL = "size(chosen_mask) > 0 AND size(rejected_mask) > 0"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `opening`, role, `after_role`, text, `closing`, `between`.

    Defaults to ChatML. The loss covers the text and `closing` of turns from `trained_roles`.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(
            F.transform(turns, lambda turn: F.concat(*self._pieces(turn))), ""
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for `render` as zero-based [`start`, `end`) spans in code points.

        Offsets are computed from lengths, so template markers inside a text cannot shift them.
        """

        def add_turn(acc: Column, turn: Column) -> Column:
            header_len, content_len, separator_len = map(F.length, self._pieces(turn))
            start = acc["length"] + header_len
            span = F.struct(start.alias("start"), (start + content_len).alias("end"))
            is_trained = turn["role"].isin(*self.trained_roles)
            spans = acc["spans"]
            spans = F.when(is_trained, F.array_append(spans, span)).otherwise(spans)
            return F.struct(
                (start + content_len + separator_len).alias("length"),
                spans.alias("spans"),
            )

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial, add_turn)["spans"]

    def _pieces(self, turn: Column) -> tuple[Column, Column, Column]:
        header = F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))
        return header, F.concat(turn["text"], F.lit(self.closing)), F.lit(self.between)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_task: int = 1024,
) -> DataFrame:
    """Build preference pairs from two tables with columns `conv_id`, `turn`, `role` and `text`.

    Returns one row per pair: `conv_id`, `prompt`, `prompt_turns`, `chosen`, `chosen_mask`,
    `rejected`, `rejected_mask`, and `trainable`, which is true if both masks are non-empty.
    Conversations longer than `turns_per_task` turns are sorted, compared and rendered in parts and
    then concatenated, with the same result. Only the final row has to fit in a single task.

    Turn numbers are used only for ordering, with nulls last and ties broken by role and text.
    Identical conversations become all prompt, and a conversation missing from one side becomes all
    completion. Null texts are treated as empty, null roles as `unknown`, and null ids as a single
    conversation. Rows are deduplicated, other columns are ignored, and empty input gives empty
    output.
    """
    if turns_per_task < 1:
        raise ValueError("turns_per_task must be positive")
    turns = _tag_side(chosen, True).unionByName(_tag_side(rejected, False))
    max_turns_sql = "greatest(count_if(is_chosen), count_if(NOT is_chosen))"
    lengths = aggregate(turns, ["pair"], length=max_turns_sql)
    long_pairs = store(
        lengths.where(f"length > {turns_per_task}").select("pair"), pairs="count(*)"
    )
    if not long_pairs.figures["pairs"]:
        return _format_whole_conversations(turns, template)
    skewed_turns = SkewedRows(turns, ["pair"], spread_by=["turn", "text"])
    long_turns = _assign_parts(
        skewed_turns.join(long_pairs.frame, "left_semi").distinct(), turns_per_task
    )
    formatted_short = _format_whole_conversations(
        skewed_turns.join(long_pairs.frame, "left_anti"), template
    )
    return formatted_short.unionByName(_format_in_parts(long_turns, template))


def format_preference_rows(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format rows that already contain a `conv_id` and both conversations, without a shuffle.

    `chosen` and `rejected` are ordered arrays of turns, each with a `role` and a `text`. Returns
    one row per input row, with the same columns as `format_preferences`.

    Null arrays and null texts are treated as empty, and null roles as `unknown`. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    turn_sql = "struct(coalesce(turn.role, 'unknown') AS role, coalesce(turn.text, '') AS text)"
    normalized = pairs.select("conv_id", "chosen", "rejected").selectExpr(
        "conv_id",
        f"coalesce(transform(chosen, turn -> {turn_sql}), array()) AS better",
        f"coalesce(transform(rejected, turn -> {turn_sql}), array()) AS worse",
        "false AS past_fork",
    )
    return _render_pairs(normalized, ["conv_id"], template)


def _render_pairs(
    pairs: DataFrame, key_cols: Sequence[str], template: ChatTemplate
) -> DataFrame:
    """Split `better` and `worse` after their common prefix and render the prompt and completions."""
    matches_sql = (
        "zip_with(better, worse, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    prefix_length_sql = f"if(past_fork, 0, int(array_position(array_append({matches_sql}, false), false)) - 1)"
    with_prompt_turns = pairs.withColumn("prompt_turns", F.expr(prefix_length_sql))
    chosen_turns, rejected_turns = (
        F.expr(f"slice({side}, prompt_turns + 1, size({side}))")
        for side in ("better", "worse")
    )
    return with_prompt_turns.select(
        *key_cols,
        template.render(F.expr("slice(better, 1, prompt_turns)")).alias("prompt"),
        "prompt_turns",
        template.render(chosen_turns).alias("chosen"),
        template.mask(chosen_turns).alias("chosen_mask"),
        template.render(rejected_turns).alias("rejected"),
        template.mask(rejected_turns).alias("rejected_mask"),
    ).withColumn("trainable", F.expr(_IS_TRAINABLE_SQL))


def _tag_side(turns: DataFrame, is_chosen: bool) -> DataFrame:
    """Fill nulls, add `is_chosen`, and wrap the id in a struct to make it a null-safe join key."""
    return turns.selectExpr(
        "struct(conv_id) AS pair",
        f"coalesce(bigint(turn), {_LAST_TURN}) AS turn",
        "coalesce(role, 'unknown') AS role",
        f"{TEXT_SQL} AS text",
        f"{is_chosen} AS is_chosen",
    )


def _collect_turns(turns: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    sorted_turns_sql = (
        "sort_array(collect_set(struct(turn, role, text)) FILTER (WHERE {}))"
    )
    aggregations = {
        "better": sorted_turns_sql.format("is_chosen"),
        "worse": sorted_turns_sql.format("NOT is_chosen"),
    }
    return aggregate(turns, key_cols, **aggregations)


def _format_whole_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    pairs = _collect_turns(turns, ["pair"]).withColumn("past_fork", F.lit(False))
    return _render_pairs(pairs, ["pair.conv_id"], template)


def _format_in_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format each part, offset its masks by the preceding text length, and concatenate in order."""
    parts = _render_pairs(
        _collect_turns(turns, ["pair", "part", "past_fork"]), ["pair", "part"], template
    )
    shift_span_sql = (
        "span -> struct(span.start + before AS start, span.end + before AS end)"
    )
    for side in ("chosen", "rejected"):
        offset_sql = f"int(sum(length({side})) OVER (PARTITION BY pair ORDER BY part)) - length({side})"
        parts = parts.withColumn("before", F.expr(offset_sql)).withColumn(
            f"{side}_mask", F.expr(f"transform({side}_mask, {shift_span_sql})")
        )
    grouped = aggregate(
        parts, ["pair"], parts=F.sort_array(F.collect_list(F.struct(*parts.columns)))
    )
    return grouped.selectExpr(
        "pair.conv_id",
        "aggregate(parts.prompt_turns, 0, (turns, more) -> turns + more) AS prompt_turns",
        *(
            f"array_join(parts.{text_col}, '') AS {text_col}"
            for text_col in ("prompt", "chosen", "rejected")
        ),
        *(
            f"flatten(parts.{mask_col}) AS {mask_col}"
            for mask_col in ("chosen_mask", "rejected_mask")
        ),
    ).withColumn("trainable", F.expr(_IS_TRAINABLE_SQL))


def _assign_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Add each turn's `part`, and `past_fork`, which is true if the sides diverge in an earlier part.

    Turns are numbered with a range-partitioned sort, which distributes even a single conversation
    across all tasks.
    """
    side_keys = ["pair", "is_chosen"]
    numbered = number_rows(turns, [*side_keys, "turn", "role", "text"], "number").frame
    starts = aggregate(numbered, side_keys, start="min(number)")
    indexed = lookup_join(numbered, starts, side_keys, spread_by=["number"])
    indexed = materialize(indexed.withColumn("place", F.expr("number - start")))
    sides_match_sql = (
        "count(*) = 2 AND min(struct(role, text)) = max(struct(role, text))"
    )
    mismatches = aggregate(indexed, ["pair", "place"], alike=sides_match_sql).where(
        "NOT alike"
    )
    first_mismatches = aggregate(mismatches, ["pair"], fork="min(place)")
    return lookup_join(
        indexed, first_mismatches, ["pair"], ["number"], "left"
    ).selectExpr(
        *turns.columns,
        f"place div {part_size} AS part",
        f"coalesce(fork div {part_size} < place div {part_size}, false) AS past_fork",
    )
