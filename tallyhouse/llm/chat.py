"""Convert conversations to training examples: one per reply, with all earlier turns as context.

Uses only built-in functions. Each turn is escaped and formatted once, and the turns are shuffled once. Examples are
prefixes of their conversation and are extracted after that shuffle, so the repeated context is never shuffled.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm.tasks import text_of

# The control strings that open and close a turn of each role.
INSTRUCT_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a conversation as `start` followed by its turns, each wrapped in the `markers` for its role.

    Any other role uses the three `named` markers, which delimit the role name and the text. Escaping inserts
    a backslash after the first character of every control string in a text, including those that already look
    escaped. This prevents a text from ending or injecting a turn, is reversible, and leaves ordinary text unchanged.
    """

    start: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=INSTRUCT_MARKERS.copy
    )
    named: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self):
        controls = self.controls
        openers = [
            self.start,
            self.named[0],
            *(pair[0] for pair in self.markers.values()),
        ]
        if len(set(openers)) < len(openers):
            raise ValueError("each role needs an opening marker of its own")
        for control in controls:
            overlaps = any(
                other[:1] in control[1:] or control[:-1].startswith(other)
                for other in controls
            )
            if len(control) < 2 or "\\" in control or overlaps:
                raise ValueError(
                    f"the control string {control!r} is too short, has a backslash or can overlap another"
                )

    @property
    def controls(self) -> list[str]:
        return sorted(
            {
                self.start,
                *self.named,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_start, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_start + r"\\", "$1")

    def opening(self, role: Column) -> Column:
        return self._by_role(
            role, 0, concat(lit(self.named[0]), self.escape(role), lit(self.named[1]))
        )

    def closing(self, role: Column) -> Column:
        return self._by_role(role, 1, lit(self.named[2]))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns with their original `role` and `text`."""
        before_role, after_role, end = map(re.escape, self.named)
        openers, closers = (
            [re.escape(pair[side]) for pair in self.markers.values()] for side in (0, 1)
        )
        opening = "|".join([*openers, f"{before_role}(.*?){after_role}"])
        closing = "|".join([*closers, end])
        turn_pattern = f"(?s)(?:{opening})(.*?)(?:{closing})"

        def parse_turn(turn: Column) -> Column:
            roles = (
                when(turn.startswith(opener), role)
                for role, (opener, _) in self.markers.items()
            )
            name, text = (
                self.unescape(regexp_extract(turn, turn_pattern, group))
                for group in (1, 2)
            )
            return struct(coalesce(*roles, name).alias("role"), text.alias("text"))

        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 0), parse_turn
        )

    @property
    def _control_start(self) -> str:
        """Regex matching the first character of a control string, with any number of backslashes after it."""
        return "({})".format(
            "|".join(
                rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
                for control in self.controls
            )
        )

    def _by_role(self, role: Column, side: int, default: Column) -> Column:
        return coalesce(
            *(when(role == name, pair[side]) for name, pair in self.markers.items()),
            default,
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_closing: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per `trained_role` turn: `conv_id`, `n_turns`, `text`, `loss_start`, `loss_end`, `is_whole`.

    `text` contains the first `n_turns` turns, ending with the reply; `is_whole` marks a complete conversation. The
    loss mask is the 0-based code point range [`loss_start`, `loss_end`), covering the reply and, if `train_closing`
    is set, its closing marker. With `keep_unanswered`, a conversation that does not end in a reply produces an extra
    example with all turns and an empty loss mask, so that no turn is dropped.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are not read and cannot cause name conflicts.
    Rows are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are separate turns. A
    null role or text is treated as empty, rows with a null id form one conversation, and empty input returns no rows.
    Nothing is truncated, so a conversation must fit in one string, as its last example does, and the total size of
    its examples is quadratic in its length.
    """
    role = col("role")
    is_trained = col("role") == trained_role
    raw_turns = turns.select(
        "conv_id", "turn", text_of("role").alias("role"), text_of().alias("text")
    )
    marker_columns = {
        "opening": template.opening(role),
        "closing": template.closing(role),
    }
    formatted = concat("opening", template.escape(col("text")), "closing")
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    # Assign row numbers first so that only the raw text is shuffled, without its formatted copy.
    formatted_turns = (
        raw_turns.withColumn("n_turns", row_number().over(turn_window))
        .withColumns(marker_columns)
        .withColumn(
            "marked",
            when(col("n_turns") == 1, concat(lit(template.start), formatted)).otherwise(
                formatted
            ),
        )
        .withColumn("end", F.sum(length("marked")).over(cumulative_window))
    )
    prefix_len = length("opening") + when(
        col("n_turns") == 1, len(template.start)
    ).otherwise(0)
    loss_bounds = {
        "loss_start": col("end") - length("marked") + prefix_len,
        "loss_end": col("end") - (0 if train_closing else length("closing")),
    }
    loss_mask = (
        when(is_trained, offset).otherwise(col("end")).alias(name)
        for name, offset in loss_bounds.items()
    )
    conversations = formatted_turns.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "marked")))["marked"], ""
        ).alias("whole"),
        collect_list(
            struct("n_turns", "end", is_trained.alias("trained"), *loss_mask)
        ).alias("cuts"),
        F.max("n_turns").alias("all_turns"),
    )
    is_whole = col("n_turns") == col("all_turns")
    candidates = conversations.select("conv_id", "whole", "all_turns", inline("cuts"))
    return candidates.where(col("trained") | (is_whole & lit(keep_unanswered))).select(
        "conv_id",
        "n_turns",
        expr("left(whole, int(end)) AS text"),
        *loss_bounds,
        is_whole.alias("is_whole"),
    )


def parse_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from its examples' texts and loss masks, for validation against the source.

    `turns` is parsed from the `is_whole` example, or null if there is none. `trained_text` is the text covered by the
    loss masks, unescaped and in order. `n_examples` counts the examples and `formatted_chars` their code points.
    """
    trained_text = template.unescape(
        expr("substr(text, int(loss_start + 1), int(loss_end - loss_start))")
    )
    projected = examples.select(
        "conv_id",
        when(col("is_whole"), col("text")).alias("whole"),
        struct("n_turns", trained_text.alias("text")).alias("reply"),
        length("text").alias("n_chars"),
    )
    return projected.groupBy("conv_id").agg(
        template.parse(first("whole", ignorenulls=True)).alias("turns"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained_text"),
        count("*").alias("n_examples"),
        F.sum("n_chars").alias("formatted_chars"),
    )
