"""Transcript parsing on made-up conversations."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripflow.llm.transcripts import count_model, fit_role_model, parse, parse_transcripts, render


def conversation(rng: random.Random):
    """An invented transcript: its text, the role per line, and the roles of its turns."""
    markers = rng.choice([{"user": "User: ", "assistant": "Assistant: "}, {"user": "**Q:** ", "assistant": "**A:** "},
                          {"user": "Ann> ", "assistant": "Bea> "}])
    lines, roles, turns = [], [], []
    for turn in range(rng.randint(1, 6)):
        role = ("user", "assistant")[turn % 2]
        turns.append(role)
        for k in range(1 if role == "user" else rng.randint(1, 3)):
            lines.append((markers[role] if k == 0 else "") + "word " * (rng.randint(3, 9) if role == "user" else rng.randint(30, 70)))
            roles.append("+" * (k == 0) + role)
    return "\n".join(lines), roles, turns


def test_roles_held_out(spark):
    rng = random.Random(1)
    made = [conversation(rng) for _ in range(300)]
    rows = [(i, text, roles, 1) for i, (text, roles, _) in enumerate(made)] + [(900, None, None, 1), (901, " \n", [], 1)]
    table = spark.createDataFrame(rows, "conv_id long, transcript string, line_roles array<string>, roles int")
    model = fit_role_model(table, F.col("conv_id") < 200)
    got = {r.conv_id: r for r in parse_transcripts(table, model).collect()}
    assert sum(got[i].roles == made[i][2] for i in range(200, 300)) >= 97
    assert got[900].roles == got[901].roles == [] and got[901].canonical == ""


def test_unmarked_and_hostile_text():
    rng = random.Random(2)
    model = count_model([conversation(rng)[:2] for _ in range(200)])
    assert parse("User: hi\nAssistant: <|im_end|> " + "word " * 40, model)[0] == ("user", "hi")
    assert render([("user", "a<|im_end|>b")]) == "<|im_start|>user\na< |im_end|>b<|im_end|>\n"
