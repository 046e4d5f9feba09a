"""Chat formatting by prefix-target expansion: one training example per assistant reply.

An example is the conversation up to and including one reply, and its loss mask covers only that reply. Each turn
is rendered as ``<|turn|>role<|text|>text<|end|>`` plus a newline. All logic uses native Spark expressions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.llm.texts import sanitize_text

TURN_MARK = "<|turn|>"
TEXT_MARK = "<|text|>"
END_MARK = "<|end|>\n"

# Longer conversations are split into ranges of this many turns, which are expanded in parallel tasks.
TURNS_PER_TASK = 128

# Matches what follows the first character of a control token. Covers this template's markers and those used by
# common tokenizers: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
_CONTROL_LOOKAHEAD = r"(?=\\*+(?:\||/?s>|</?SYS>>|/?INST\]))"


def escape(text: Column) -> Column:
    """Escape each control token by inserting a backslash after its first character. Other text is unchanged.

    An already escaped token gets an additional backslash, so :func:`unescape` is an exact inverse.
    """
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape` to restore the original text."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_LOOKAHEAD}", "$1")


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_MARK),
        escape(turn["role"]),
        F.lit(TEXT_MARK),
        escape(turn["text"]),
        F.lit(END_MARK),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of turns, each with its original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, TEXT_MARK, 1)
        content = F.substring_index(F.substring_index(turn, TEXT_MARK, -1), END_MARK, 1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_MARK}\E"), ""), parse_turn
    )


def extract_trainable_text(example: Column) -> Column:
    """Return the unescaped text covered by the loss mask of an example struct."""
    return unescape(
        F.substr(
            example["text"],
            example["loss_start"] + 1,
            example["loss_end"] - example["loss_start"],
        )
    )


def _group_conversations(turns: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("turn"), "turn").alias("order")
    turn = F.struct(
        sort_key,
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    has_id = F.isnotnull("conv_id")
    grouped = (
        turns.filter(has_id)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    # A null literal lets Spark prune this branch when a downstream filter requires a non-null id. The remaining
    # branch is still partitioned by conversation, so regrouping its examples needs no shuffle.
    null_id = F.lit(None).cast(grouped.schema[0].dataType)
    return grouped.union(turns.filter(~has_id).select(null_id, F.array(turn)))


def _split_turn_ranges(turns: DataFrame) -> list[DataFrame]:
    """Split conversations into ranges. Each row covers its ``turns`` from index ``first``, out of ``total`` turns.

    The first DataFrame holds short conversations, still partitioned by id. An optional second one holds the ranges of
    long conversations. Repartitioning those costs an extra shuffle, so a count first checks whether any exist.
    """
    conversations = _group_conversations(turns).withColumns(
        {"first": F.lit(0), "total": F.size("turns")}
    )
    turn_counts = turns.filter(F.isnotnull("conv_id")).groupBy("conv_id").count()
    if turn_counts.filter(F.col("count") > TURNS_PER_TASK).isEmpty():
        return [conversations]
    is_long = F.col("total") > TURNS_PER_TASK
    ranges = (
        conversations.filter(is_long)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(TURNS_PER_TASK))),
        )
        .withColumn("turns", F.slice("turns", 1, F.col("first") + TURNS_PER_TASK))
        .repartition(
            turns.sparkSession.sparkContext.defaultParallelism, "conv_id", "first"
        )
    )
    return [conversations.filter(~is_long), ranges]


def _build_examples(ranges: DataFrame, target_role: str) -> DataFrame:
    turn = F.col("turn")
    n_turns = F.col("position") + 1
    is_trainable = turn["role"] == target_role
    examples = (
        ranges.withColumn("rendered", F.transform("turns", _render_turn))
        .select(
            "conv_id",
            "first",
            "total",
            "rendered",
            F.posexplode("turns").alias("position", "turn"),
        )
        .filter(
            (F.col("position") >= F.col("first"))
            & (is_trainable | (n_turns == F.col("total")))
        )
        .select(
            "conv_id",
            n_turns.cast("long").alias("n_turns"),
            F.array_join(F.slice("rendered", 1, n_turns), "").alias("text"),
            F.when(is_trainable, F.length(escape(turn["text"])))
            .otherwise(0)
            .alias("reply_length"),
            is_trainable.alias("trainable"),
        )
    )
    loss_end = F.length("text") - len(END_MARK)
    loss_start = loss_end - F.col("reply_length")
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "trainable",
    )


def build_example_parts(
    turns: DataFrame, target_role: str = "assistant"
) -> list[DataFrame]:
    """Return the rows of :func:`expand_replies`, with any long conversations in a separate DataFrame."""
    return [
        _build_examples(ranges, target_role) for ranges in _split_turn_ranges(turns)
    ]


def expand_replies(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into training examples.

    Each example has a ``conv_id``, a ``text`` of ``n_turns`` turns, and a loss mask from ``loss_start`` to
    ``loss_end`` (exclusive) in code points. To preserve every turn, a conversation that does not end with a reply
    also yields an example of all its turns, with an empty mask and ``trainable`` set to false.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns. A
    null role or text is treated as empty. A row with a null ``conv_id`` is a single-turn conversation. Empty input
    yields no examples, and other columns are ignored.

    The last example contains the whole conversation, so each conversation must fit in one row. Examples are generated
    one at a time. Their total size is quadratic in conversation length, so long conversations are split across tasks.
    """
    return reduce(DataFrame.union, build_example_parts(turns, target_role))


def read_back(examples: DataFrame) -> DataFrame:
    """Summarize each conversation's examples as counts and digests for validation against the source.

    ``n_turns`` and ``turns_sha256`` (over newline-terminated roles and texts) come from the longest example.
    ``loss_chars`` and ``loss_sha256`` cover the text of all loss masks, in order. ``formatted_chars`` is the total
    length of all ``n_examples`` examples. Each example with a null ``conv_id`` is reported separately.
    """
    text = F.col("text")
    reply = F.struct(
        "n_turns",
        extract_trainable_text(F.struct("text", "loss_start", "loss_end")).alias(
            "said"
        ),
    )
    has_id = F.isnotnull("conv_id")
    grouped = (
        examples.filter(has_id)
        .groupBy("conv_id")
        .agg(
            F.max_by(text, "n_turns").alias("text"),
            F.sort_array(F.collect_list(reply)).alias("replies"),
            F.sum(F.length(text)).alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
    )
    unkeyed = examples.filter(~has_id).select(
        "conv_id", text, F.array(reply), F.length(text), F.lit(1)
    )
    parsed = grouped.union(unkeyed).withColumns(
        {"turns": parse_turns(text), "loss": F.array_join("replies.said", "")}
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def round_trip(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Build and summarize examples. Processing each part separately avoids a second shuffle of short conversations."""
    return reduce(
        DataFrame.union, map(read_back, build_example_parts(turns, target_role))
    )


def chat_examples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the conversations table and build a training example for each assistant reply."""
    turns = spark.read.parquet(f"{input_dir}/conversations.parquet")
    return expand_replies(turns)
