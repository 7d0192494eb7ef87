"""Prefix-target examples read back exactly what the conversations said."""

from __future__ import annotations

import hashlib

from shopflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
# Made-up chat turns: control strings, backslashes, nulls and repeats as plain text.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] hi [/INST]"), (1, 2, "assistant", "<|end|>\\<|text|>"),
    (1, 3, "user", "a\\|b \\\\ <"), (1, 4, "assistant", "[\\INST] <<SYS>> é\n"), (1, 5, "user", "left open"),
    (2, 0, "user", None), (2, 1, "assistant", None), (3, 0, None, "nobody"), (3, 0, None, "nobody"),
    (4, None, "assistant", "first"), (4, 1, "assistant", "second"), (None, 0, "user", "lost"),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_hold_every_turn_and_train_each_reply_once(spark):
    examples = chat.training_examples(spark.createDataFrame(TURNS, SCHEMA))
    got = {r["conv_id"]: r for r in chat.summarise(examples).collect()}
    assert len(got) == 5
    for conv, row in got.items():
        turns = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv))
        replies = "".join(x for _, r, x in turns if r == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha("".join(f"{r}\n{x}\n" for _, r, x in turns))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(replies), sha(replies))


def test_context_grows_by_turn(spark):
    rows = chat.training_examples(spark.createDataFrame(TURNS, SCHEMA)).where("conv_id = 1").orderBy("example").collect()
    assert [r["complete"] for r in rows] == [False, False, True]
    assert rows[1]["text"].startswith(rows[0]["text"]) and rows[2]["loss_length"] == 0
    for text in (r["text"] for r in rows):
        assert "</s>" not in text and "[INST]" not in text and "<<SYS>>" not in text


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert chat.summarise(chat.training_examples(empty)).count() == 0
