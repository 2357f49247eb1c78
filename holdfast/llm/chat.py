"""Conversations as training examples: one per assistant turn, with all turns before it as context.

A turn is written ``<turn>role<say>text</turn>`` and a line break. Where a role or text holds one of
these markers itself, a backslash is put after its ``<``, also if some are there already. So content
can never forge a turn, other text is untouched, and the escaping can be undone. No Python runs in the tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    when,
)

from holdfast.errors import InvalidInputError
from holdfast.llm.tasks import get_shuffle_partitions
from holdfast.operators.joins import lookup
from holdfast.operators.ordering import with_running_totals
from holdfast.session import stage_as_parquet

TURN_START = "<turn>"
TEXT_START = "<say>"
TURN_END = "</turn>\n"
ASSISTANT = "assistant"

_MARKER_NAME_LOOKAHEAD = r"(?=\\*+(?:/?turn|say)>)"
_PART_KEY = ("conv_id", "n_turns", "is_last", "part")


def build_prefix_examples(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` into ``conv_id, n_turns, is_last, part, text, loss_start, loss_end``.

    An example is named by ``conv_id, n_turns``, and has a row for every ``turns_per_part`` of its
    turns, so most are one row. Its text is that of its rows in the order of ``part``. No row or task
    thus holds more of a conversation than that, and the examples of a long one, which together grow
    with the square of its length, are written by many tasks.

    The loss span, in code points of the last part with the end exclusive, is the text of the last
    turn; other parts have a null span. A conversation that does not end with the assistant gets one
    more example with all its turns and no span, so that no turn is lost; drop those for training.

    A null role or text is empty. Rows are ordered by ``turn``, nulls first, then by role and text,
    and a repeated row is a repeated turn. Rows without a ``conv_id`` form one conversation. An empty
    table gives no examples, and other columns are ignored.
    """
    if turns_per_part < 1:
        raise InvalidInputError(
            f"A part must hold at least one turn, not {turns_per_part}."
        )
    short, long = _build_turn_blocks(turns, turns_per_part)
    text = array_join(F.slice("turns.formatted", 1, "n_own"), "").alias("text")
    ends = _explode_example_ends(short.union(long), turns_per_part).select(
        *_PART_KEY, text, "reply_length"
    )
    loss_end = when(isnotnull("reply_length"), length("text") - len(TURN_END)).cast(
        "long"
    )
    span = {"loss_start": loss_end - col("reply_length"), "loss_end": loss_end}
    last_parts = ends.withColumns(span).drop("reply_length")
    return last_parts.unionByName(
        _build_context_parts(long, turns_per_part), allowMissingColumns=True
    )


def parse_turns(text: Column | str) -> Column:
    """The turns of a formatted text as an array of ``role, text``, as they were before formatting."""

    def parsed(turn: Column) -> Column:
        role, text = (substring_index(turn, TEXT_START, side) for side in (1, -1))
        return struct(
            unescape(substring_index(role, TURN_START, -1)).alias("role"),
            unescape(text).alias("text"),
        )

    return transform(array_remove(split(text, TURN_END), ""), parsed)


def extract_loss_text() -> Column:
    """The unescaped text under an example's loss span; null if it has none."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def escape(content: Column) -> Column:
    """Disarm the template's markers in a role or text."""
    return regexp_replace(content, f"<{_MARKER_NAME_LOOKAHEAD}", r"<\\")


def unescape(content: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(content, rf"<\\{_MARKER_NAME_LOOKAHEAD}", "<")


def _build_turn_blocks(
    turns: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """The rendered ``turns`` of each ``part``, for the conversations of one part and for the longer ones.

    Conversations are counted first, so that only the long ones need their turns numbered.
    """
    contents = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(
        "conv_id", _conversation_key(), struct("turn", *contents).alias("turn")
    )
    sizes = rows.groupBy("conversation").agg(count("*").alias("size"))
    sized = lookup(
        rows,
        stage_as_parquet(sizes.filter(col("size") > turns_per_part)),
        "conversation",
    )
    rendered = transform(sort_array(collect_list("turn")), _render_turn).alias("turns")
    short = (
        sized.filter(isnull("size"))
        .groupBy("conv_id")
        .agg(count("*").alias("size"), rendered)
    )

    long = stage_as_parquet(
        sized.filter(isnotnull("size")).withColumn("row", monotonically_increasing_id())
    )
    counted = with_running_totals(long, ["conv_id"], ["turn", "row"], {"turns": lit(1)})
    parted = counted.selectExpr(
        "conv_id", "size", "turn", f"(turns_so_far - 1) DIV {turns_per_part} AS part"
    )
    spread = parted.repartition(
        get_shuffle_partitions(turns.sparkSession), "conv_id", "part"
    )
    long = spread.groupBy("conv_id", "size", "part").agg(rendered)
    return short.withColumn("part", lit(0)).select(long.columns), long


def _explode_example_ends(blocks: DataFrame, turns_per_part: int) -> DataFrame:
    """A block once for each example that ends in it, after ``n_own`` of its turns."""
    prefixes = blocks.withColumn("n_own", explode(sequence(lit(1), size("turns"))))
    n_turns = col("part") * turns_per_part + col("n_own")
    reply_length = element_at("turns", col("n_own"))["reply_length"]
    facts = {
        "n_turns": n_turns,
        "is_last": n_turns == col("size"),
        "reply_length": reply_length,
    }
    return prefixes.withColumns(facts).filter("reply_length IS NOT NULL OR is_last")


def _build_context_parts(blocks: DataFrame, turns_per_part: int) -> DataFrame:
    """The whole blocks that lie before each example's last part.

    A block is sent once to each later block, where it meets at most ``turns_per_part`` examples.
    """
    ends = _explode_example_ends(
        blocks.filter("part > 0"), turns_per_part
    ).withColumnRenamed("part", "last_part")
    earlier = explode(sequence(lit(0), col("last_part") - 1)).alias("part")
    wanted = ends.select(
        "conv_id", _conversation_key(), "n_turns", "is_last", "last_part", earlier
    )

    final_part = expr(f"(size - 1) DIV {turns_per_part}")
    texts = blocks.filter(col("part") < final_part).withColumn(
        "text", array_join("turns.formatted", "")
    )
    later = explode(sequence(col("part") + 1, final_part)).alias("last_part")
    meeting = ["conversation", "part", "last_part"]
    sent = texts.select(_conversation_key(), "part", "text", later)
    sent = sent.repartition(get_shuffle_partitions(blocks.sparkSession), *meeting)
    return wanted.join(sent.hint("merge"), meeting).select(*_PART_KEY, "text")


def _conversation_key() -> Column:
    # As JSON text, a null id equals itself in a join.
    return to_json(array("conv_id")).alias("conversation")


def _render_turn(turn: Column) -> Column:
    text = escape(turn["text"])
    return struct(
        concat(
            lit(TURN_START), escape(turn["role"]), lit(TEXT_START), text, lit(TURN_END)
        ).alias("formatted"),
        when(turn["role"] == ASSISTANT, length(text)).alias("reply_length"),
    )
