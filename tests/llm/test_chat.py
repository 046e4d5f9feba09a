import hashlib
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from peakledger.llm import chat
from tests.support import sum_plan_metric


def compute_expected_digests(turns):
    conversations = defaultdict(list)
    for row_index, (conv_id, turn, role, text) in enumerate(turns):
        conversations[conv_id, row_index if conv_id is None else 0].append(
            (turn is None, turn, role or "", text or "")
        )
    for (conv_id, _), rows in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(rows), full_digest, len(loss_text), loss_digest


def test_read_back_does_not_shuffle_expanded_examples(spark, sample_dir, capsys):
    chat.read_back(chat.chat_examples(spark, sample_dir)).explain()
    plan_after_explode, _ = capsys.readouterr().out.split("Generate posexplode", 1)
    assert "max_by" in plan_after_explode and "Exchange" not in plan_after_explode


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    fragments = ["<", "|", "\\", "/", "s>", "[", "INST]", "SYS>>", ""]
    texts_df = spark.createDataFrame(
        [("".join(parts),) for parts in product(fragments, repeat=4)], "text string"
    )
    escaped_col = chat.escape(F.col("text"))
    for text, escaped, restored in texts_df.select(
        "text", escaped_col, chat.unescape(escaped_col)
    ).collect():
        assert restored == text
        assert not any(
            token in escaped
            for token in (
                "<|",
                "<s>",
                "</s>",
                "[INST]",
                "[/INST]",
                "<<SYS>>",
                "<</SYS>>",
            )
        )


def test_long_conversation_does_not_reshuffle_short_conversations(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    # Synthetic skewed data: one 200-turn conversation and 1,000 two-turn conversations.
    turns_df = spark.range(2200, numPartitions=1).selectExpr(
        "if(id < 200, 0, id div 2) AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat('line ', id) AS text",
    )
    actual_df = chat.round_trip(turns_df)
    reference_df = chat.read_back(chat.expand_replies(turns_df))
    assert sorted(actual_df.collect()) == sorted(reference_df.collect())
    assert (
        sum_plan_metric(actual_df, "shuffleRecordsWritten")
        <= sum_plan_metric(reference_df, "shuffleRecordsWritten") - 1000
    )
