"""All turns here are made up for the test."""

import random

import pytest

from pricebands.llm.chat import END, START, TURN_TOKENS, count_tokens, format_windows, read_windows

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def talk(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in enumerate(conversations) for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("window, history", [(2048, 256), (60, 20), (1, 0)])
def test_turns_and_loss_are_read_back_exactly(spark, window, history):
    r = random.Random(8)
    parts = [START, END, "<|", "<", "|", "<||", "\n", "assistant", "ok ", "\xe9\U0001F600"]
    text = lambda: r.choice([None, "", "".join(r.choice(parts) for _ in range(r.randrange(12)))])
    conversations = [[(r.choice(["system", "user", "assistant", None, "a\nb<|n|>"]), text()) for _ in range(r.randrange(1, 25))]
                     for _ in range(60)] + [[("system", "s"), ("assistant", "long " * 5_000)]]
    back = read_windows(format_windows(talk(spark, conversations), window, history)).collect()
    assert len(back) == len(conversations)
    for row in back:
        turns = [(role or "", text or "") for role, text in conversations[row.conv_id]]
        assert [(t.role, t.text) for t in row.turns] == turns
        assert row.learnt == [text for role, text in turns if role == "assistant"]


def test_windows_keep_their_budget_and_repeat_the_system_turn(spark):
    turns = [("system", "be kind")] + [("user" if i % 2 else "assistant", f"turn {i} " + "x" * (i % 40)) for i in range(100)]
    windows = format_windows(talk(spark, [turns]), 200, 40)
    rows = windows.orderBy("window").withColumn("n", count_tokens(windows.formatted)).collect()
    assert len(rows) > 3
    for row in rows:
        assert row.formatted.startswith(f"{START}system\nbe kind{END}\n")
        # Control strings count as TURN_TOKENS in the budget, not by their characters.
        text = sum(-(-len(p.split("\n", 1)[1]) // 4) + TURN_TOKENS for p in row.formatted.split(END + "\n")[:-1])
        assert text <= 200
    assert all(row.n_context > 1 for row in rows[1:])


def test_empty_table(spark):
    assert format_windows(talk(spark, [[("user", "x")]]).limit(0)).count() == 0
