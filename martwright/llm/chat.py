"""Convert conversations to training examples: one per reply, with all earlier turns as context.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. In roles and texts, every
backslash and the pipe of every ``<|`` is backslash-escaped, which prevents marker injection and is
exactly reversed by :func:`unescape`. Only native DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.evaluation import eval_once
from martwright.llm.corpus import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = rf"(?s)\Q{TURN_START}\E((?:[^\\\n]|\\.)*+)\n(.*?)\Q{TURN_END}\E\n"
# Output size is quadratic in conversation length, so long conversations are split across tasks.
_TURNS_PER_TASK_ROW = 32


def expand_replies(
    turns: DataFrame,
    trained_role: str = "assistant",
    train_end_marker: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``trained_role`` turn from rows of conv_id, turn, role and text.

    Each example has ``conv_id``, ``text``, ``n_turns`` (the number of turns in the text) and
    ``is_whole`` (whether it covers the full conversation). The loss applies only to the last turn's
    text, at code points ``loss_start`` to ``loss_end`` (exclusive). With ``keep_unanswered``, a
    conversation that does not end in a reply also yields one full example with an empty loss range,
    so that no turn is dropped.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null conv_id and extra columns are ignored.
    Each conversation must fit in a single row, as must its last example.
    """
    role = F.coalesce("role", F.lit("")).alias("role")
    turn = F.struct(F.isnull("turn"), "turn", role, text_or_empty().alias("text"))
    conversations = (
        turns.filter(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.count("*").alias("length"),
        )
    )
    chunk_starts = F.sequence(F.lit(1), F.size("turns"), F.lit(_TURNS_PER_TASK_ROW))
    required_turns = F.slice("turns", 1, F.col("first") + _TURNS_PER_TASK_ROW - 1)
    chunks = (
        conversations.withColumn("first", F.explode(chunk_starts))
        .withColumn(
            "turns",
            F.transform(required_turns, lambda turn: _format_turn(turn, trained_role)),
        )
        .repartition("conv_id", "first")
    )

    prefixes = chunks.withColumn(
        "n_turns", F.explode(F.sequence("first", F.size("turns")))
    )
    last_turn = F.element_at("turns", F.col("n_turns"))
    is_whole = F.col("n_turns") == F.col("length")
    examples = prefixes.filter(
        last_turn["trained"] | (is_whole & F.lit(keep_unanswered))
    ).withColumn(
        "text",
        eval_once(F.array_join(F.slice("turns.written", 1, F.col("n_turns")), "")),
    )
    reply_end = F.length("text") - len(f"{TURN_END}\n")
    loss_end = reply_end + (len(TURN_END) if train_end_marker else 0)
    loss_start = F.when(
        last_turn["trained"], reply_end - last_turn["text_length"]
    ).otherwise(loss_end)
    return examples.select(
        "conv_id",
        "n_turns",
        is_whole.alias("is_whole"),
        "text",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def parse_turns(text: Column | str) -> Column:
    """Parse an example into an array of turns, each with its unescaped ``role`` and ``text``."""
    roles, texts = (
        F.regexp_extract_all(text, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )

    def unescape_turn(role: Column, content: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.zip_with(roles, texts, unescape_turn)


def extract_trained_text() -> Column:
    """Return the unescaped text in an example's loss range."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return unescape(F.substring("text", start + 1, end - start))


def escape(text: Column) -> Column:
    """Escape backslashes and ``<|`` so that the text cannot contain a control marker."""
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(escaped, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _format_turn(turn: Column, trained_role: str) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("\\\n"))
    text = escape(turn["text"])
    formatted = F.concat(
        F.lit(TURN_START), role, F.lit("\n"), text, F.lit(f"{TURN_END}\n")
    )
    return F.struct(
        formatted.alias("written"),
        F.length(text).alias("text_length"),
        (turn["role"] == trained_role).alias("trained"),
    )
