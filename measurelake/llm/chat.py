"""Format conversations as training windows within a token budget, using only Spark SQL.

Prefix sums of the token counts give each turn a token offset in its conversation. A window holds
the turns that end within one stride, where the stride is the budget minus the system turn and the
history. Each turn's window is therefore computed from its offsets, without iterating over the
conversation.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    get,
    greatest,
    instr,
    lag,
    lead,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from measurelake.llm.expressions import excerpts, once, running_sums, span
from measurelake.operators.lookups import prefilter_by_keys

_LAST_TURN = 2**63 - 1
_TEXT_COLUMNS = ("turns", "loss")
# Every step groups by these same columns, so all of them share one shuffle of the text.
_SECTION_KEY = ("conv_id", "section")
_SECTION_METADATA_COLUMNS = ("system", "is_first", "n_sections")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as opening, role, separator, text and closing.

    Markers and ``reserved`` strings in a role or text are escaped by inserting a backslash after
    their first character. Occurrences that already have backslashes there get one more, so escaping
    is reversible.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls} | {"\\"}
        if any(
            len(control) < 2 or first_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "the first character of a control string must occur inside none"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def _inside_controls(self, pattern: str) -> str:
        return "|".join(
            rf"(?<={re.escape(control[0])}){pattern}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )

    def _where_needed(self, text: Column, pattern: str, replacement: str) -> Column:
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self._controls})
        )
        replaced = regexp_replace(text, pattern, replacement)
        return when(text.rlike(f"[{first_chars}]"), replaced).otherwise(text)

    def escape(self, text: Column) -> Column:
        return self._where_needed(text, self._inside_controls(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return self._where_needed(text, self._inside_controls(r"\\"), "")

    def render(self, role: Column, text: Column) -> Column:
        opening, separator, closing = map(
            lit, (self.opening, self.separator, self.closing)
        )
        return concat(opening, self.escape(role), separator, self.escape(text), closing)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each a ``[role, text]`` array."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.opening) + 1))
            parts = split(body, re.escape(self.separator))
            return transform(parts, lambda part: self.unescape(part))

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count. A token is up to four letters or one other non-space character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\S"))


def format_windows(
    turns_df: DataFrame,
    token_budget: int = 2048,
    history_tokens: int = 512,
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
    section_turns: int = 4096,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of whole turns.

    Each window starts with the conversation's opening system turn, followed by as many trailing
    turns of the previous window as fit in ``history_tokens``, then the new turns. Output columns:

    - ``conv_id``, ``section`` and ``window_no``, which order the windows, and ``n_sections``;
    - ``text`` and ``n_tokens``. Turns are never truncated, so one that exceeds ``token_budget``
      together with the system turn gets its own oversized window;
    - ``n_repeated``: the number of leading turns that already appeared in an earlier window;
    - ``loss_spans``: code point spans of the new assistant texts, so each is a target exactly once.

    Conversations are split into sections of ``section_turns`` turn numbers. Sections are formatted
    independently, so a very long conversation is distributed across tasks. Each section takes its
    initial history from the preceding sections.

    Null roles and texts are treated as empty, and null turn numbers sort last. Ties are broken by
    role, then text, and duplicate rows are kept as separate turns. Rows with a null id form one
    conversation. Other columns are ignored.
    """
    sectioned_df = _assign_sections(turns_df, section_turns)
    history_source_df = _placed(
        _render_section_turns(
            _filter_multi_section_conversations(sectioned_df), template
        ),
        token_budget,
        history_tokens,
        count_tokens,
    )
    rendered_df = _render_section_turns(
        sectioned_df, template, _get_history_turns(history_source_df, history_tokens)
    )
    positioned_df = _placed(rendered_df, token_budget, history_tokens, count_tokens)
    turn = when(col("tokens") > 0, struct("start", "piece", "is_target"))
    section_cols = [
        *_SECTION_KEY,
        *_SECTION_METADATA_COLUMNS,
        "system_tokens",
        "room",
        "history",
    ]
    windows_df = positioned_df.groupBy(*section_cols, "slot").agg(
        array_sort(collect_list(turn)).alias("new"),
        flatten(collect_list("lent")).alias("lent"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    ordered_spec = Window.partitionBy(*_SECTION_KEY).orderBy("slot")
    history_start = greatest(col("start") - col("history"), col("end") - col("room"))
    previous_turns = coalesce("before", "lent")
    windows_df = windows_df.withColumns(
        {
            "before": lag("new").over(ordered_spec),
            "window_no": row_number().over(ordered_spec) - 1,
        }
    ).withColumn(
        "old",
        F.filter(previous_turns, lambda previous: previous["start"] >= history_start),
    )

    context = concat_ws("", "system", "old.piece")
    is_first_window = col("is_first") & (col("window_no") == 0)
    repeats_system = col("system").isNotNull() & ~is_first_window
    first_token = coalesce(get("old", 0)["start"], "start")
    return windows_df.select(
        *_SECTION_KEY,
        "window_no",
        "n_sections",
        concat_ws("", context, "new.piece").alias("text"),
        (col("system_tokens") + col("end") - first_token).alias("n_tokens"),
        (size("old") + repeats_system.cast("int")).alias("n_repeated"),
        _loss_spans(col("new"), length(context), template).alias("loss_spans"),
    )


def conversation_digests(
    windows_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests for verifying that the windows cover each turn and target exactly once.

    Returns one row per conversation: ``n_turns``, ``turns_sha256`` of the newline-terminated roles
    and texts, ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans,
    ``formatted_chars`` and ``n_windows``. Partial digests can't be merged, so this is the only step
    that collects all sections of a conversation into one row.
    """
    parsed_turns = template.parse(col("text"))
    new_turns = once(
        parsed_turns, lambda turns: F.slice(turns, col("n_repeated") + 1, size(turns))
    )
    targets = transform(excerpts(col("text"), col("loss_spans")), template.unescape)
    parsed_df = windows_df.withColumn("new", new_turns).select(
        *_SECTION_KEY,
        "n_sections",
        "window_no",
        concat(array_join(flatten("new"), "\n"), lit("\n")).alias("turns"),
        array_join(targets, "").alias("loss"),
        size("new").alias("n_turns"),
        length("text").alias("formatted_chars"),
    )
    counted_df = parsed_df.withColumns(
        {"loss_chars": length("loss"), "n_windows": lit(1)}
    )
    sections_df = _concat_texts(counted_df, [*_SECTION_KEY, "n_sections"], "window_no")
    # Nearly all conversations have one section. Hash those first to shuffle only their digests.
    is_single_section = col("n_sections") == 1
    conversations_df = _concat_texts(
        _with_digests(sections_df, is_single_section),
        ["conv_id", "n_sections"],
        "section",
    )
    return _with_digests(conversations_df, ~is_single_section).select(
        "conv_id",
        "n_turns",
        col("turns").alias("turns_sha256"),
        "loss_chars",
        col("loss").alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _assign_sections(turns_df: DataFrame, section_turns: int) -> DataFrame:
    turn_number = coalesce(col("turn").cast("long"), lit(_LAST_TURN))
    return turns_df.select(
        "conv_id",
        floor(turn_number / section_turns).alias("section"),
        turn_number.alias("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _filter_multi_section_conversations(df: DataFrame) -> DataFrame:
    """Keep the turns of multi-section conversations. The result may include false positives."""
    df = df.withColumn("conversation", xxhash64("conv_id"))
    is_multi_section = (F.min("section") < F.max("section")).alias("is_long")
    keys_df = (
        df.groupBy("conversation")
        .agg(is_multi_section)
        .filter("is_long")
        .select("conversation")
    )
    return prefilter_by_keys(df, keys_df).drop("conversation")


def _get_history_turns(positioned_df: DataFrame, history_tokens: int) -> DataFrame:
    """Return each later section's history turns as ``lent``, offset to precede its first token."""
    section_end = F.max("end").over(Window.partitionBy(*_SECTION_KEY))
    turns_df = positioned_df.filter(col("n_sections") > 1).withColumn(
        "start", col("start") - section_end
    )
    is_recent = (col("tokens") > 0) & (col("start") >= -history_tokens)
    recent_turns = collect_list(when(is_recent, struct("start", "piece", "is_target")))
    sections_df = turns_df.groupBy(*_SECTION_KEY, "history").agg(
        F.sum("tokens").alias("tokens"), array_sort(recent_turns).alias("tail")
    )

    def shift_starts(turns_col: str, offset: Column) -> Column:
        return transform(
            turns_col, lambda turn: turn.withField("start", turn["start"] + offset)
        )

    ordered_spec = Window.partitionBy("conv_id").orderBy("section")
    # A section may be shorter than the history, so the history can span several sections.
    lookback_spec = (
        Window.partitionBy("conv_id").orderBy("end").rangeBetween(-history_tokens, 0)
    )
    return (
        sections_df.withColumn("end", F.sum("tokens").over(ordered_spec))
        .withColumn("tail", shift_starts("tail", col("end")))
        .withColumn("recent", flatten(collect_list("tail").over(lookback_spec)))
        .withColumn("recent", shift_starts("recent", col("history") - col("end")))
        .select(*_SECTION_KEY, lag("recent").over(ordered_spec).alias("lent"))
        .filter(col("lent").isNotNull())
    )


def _render_section_turns(
    df: DataFrame, template: ChatTemplate, history_df: DataFrame | None = None
) -> DataFrame:
    """Add each turn's rendered text as ``piece`` and the rendered opening turn as ``system``.

    A section's history from ``history_df`` is attached to its first turn.
    """
    system_text = when(col("role") == "system", col("text")).alias("text")
    first_turn = F.min(struct("turn", "role", system_text)).alias("head")
    first_turns_df = df.groupBy(*_SECTION_KEY).agg(first_turn)
    conversation_spec = Window.partitionBy("conv_id")
    opening_turn = F.min("head").over(conversation_spec)
    metadata_df = first_turns_df.withColumn("opening", opening_turn).select(
        *_SECTION_KEY,
        template.render(lit("system"), col("opening.text")).alias("system"),
        (col("head") == col("opening")).alias("is_first"),
        count("*").over(conversation_spec).alias("n_sections"),
    )
    # Union the metadata as an extra row per section: a null-safe join would partition differently.
    section_spec = Window.partitionBy(*_SECTION_KEY)
    df = df.unionByName(metadata_df, allowMissingColumns=True)
    if history_df is not None:
        # With a role but no turn number, this row sorts between the metadata and the first turn.
        df = df.unionByName(
            history_df.withColumn("role", lit("")), allowMissingColumns=True
        )
        df = df.withColumn(
            "lent", lag("lent").over(section_spec.orderBy("turn", "role", "text"))
        )
    return (
        df.withColumns(
            {name: F.max(name).over(section_spec) for name in _SECTION_METADATA_COLUMNS}
        )
        .filter(col("turn").isNotNull())
        .withColumn("piece", template.render(col("role"), col("text")))
    )


def _placed(
    df: DataFrame,
    token_budget: int,
    history_tokens: int,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Add each turn's ``start`` and ``end`` token offsets and its window key, ``slot``."""
    ordered_spec = Window.partitionBy(*_SECTION_KEY).orderBy("turn", "role", "text")
    cumulative_spec = ordered_spec.rowsBetween(Window.unboundedPreceding, 0)
    is_system_prompt = (
        col("is_first")
        & col("system").isNotNull()
        & (row_number().over(ordered_spec) == 1)
    )
    # The system turn is added to every window, so keep its row only if the section has no other.
    df = df.withColumns(
        {"opens": is_system_prompt, "is_last": lead("role").over(ordered_spec).isNull()}
    )
    df = df.filter(~col("opens") | col("is_last"))

    turn_tokens = greatest(count_tokens(col("piece")), lit(1))
    system_tokens = when(col("system").isNull(), 0).otherwise(
        count_tokens(col("system"))
    )
    history_offset = when(col("is_first"), 0).otherwise(col("history"))
    stride = col("room") - col("history")
    stride_index = greatest(floor((col("end") - col("history") - 1) / stride), lit(0))
    starts_before_window = col("start") < stride_index * stride
    return (
        df.withColumn("tokens", when(col("opens"), 0).otherwise(turn_tokens))
        .withColumn("is_target", col("role") == "assistant")
        .withColumn("system_tokens", system_tokens)
        .withColumn("room", greatest(token_budget - col("system_tokens"), lit(1)))
        .withColumn("history", least(lit(history_tokens), floor(col("room") / 2)))
        .withColumn("end", F.sum("tokens").over(cumulative_spec) + history_offset)
        .withColumn("start", col("end") - col("tokens"))
        .withColumn("slot", 2 * stride_index - starts_before_window.cast("int"))
    )


def _loss_spans(turns: Column, offset: Column, template: ChatTemplate) -> Column:
    def get_target_span(turn: Column, end: Column) -> Column:
        header_length = (
            instr(turn["piece"], template.separator) - 1 + len(template.separator)
        )
        text_span = span(
            end - length(turn["piece"]) + header_length, end - len(template.closing)
        )
        return when(turn["is_target"], text_span)

    lengths = transform(turns, lambda turn: length(turn["piece"]))
    ends = F.slice(running_sums(concat(array(offset), lengths)), 2, size(turns))
    return array_compact(zip_with(turns, ends, get_target_span))


def _concat_texts(df: DataFrame, key_cols: list[str], order: str) -> DataFrame:
    parts = array_sort(collect_list(struct(order, *_TEXT_COLUMNS))).alias("parts")
    count_cols = ("n_turns", "loss_chars", "formatted_chars", "n_windows")
    grouped_df = df.groupBy(*key_cols).agg(
        parts, *(F.sum(name).alias(name) for name in count_cols)
    )
    return grouped_df.withColumns(
        {name: array_join(f"parts.{name}", "") for name in _TEXT_COLUMNS}
    )


def _with_digests(df: DataFrame, condition: Column) -> DataFrame:
    digests = {
        name: when(condition, sha2(name, 256)).otherwise(col(name))
        for name in _TEXT_COLUMNS
    }
    return df.withColumns(digests)
