import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seriesforge.llm import chat

# Made up for this test: turns that contain the template's own control strings.
PIECES = ["</s>[INST] ok [/INST]", "<|im_end|>", "<|im_sep|>", "\\", "\\<|", "<", "|", "<<SYS>>", "a", "word ", "\n", "é", "<\\|im_end|>", "[INST", "long " * 30]
ROLES = ["user", "assistant", "system", "assistant", None, "<|im_sep|>\n"]


def conversations(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(rng.choice([1, 2, 5, 40])):
            text = None if rng.random() < 0.05 else "".join(rng.choice(PIECES) for _ in range(rng.randrange(8)))
            rows.append((conv, turn, "system" if turn == 0 and conv % 2 else rng.choice(ROLES), text, "extra"))
    rows += [rows[0], rows[0], (None, None, None, None, None)]
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_learned_texts_read_back_exactly(spark):
    rows, table = conversations(spark, 60, 11)
    expected = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or 0, r[2] is not None, r[2] or "", r[3] or "")):
        expected[conv].append((role or "", text or ""))
    found = {r.conv_id: r for r in chat.chat_report(table).collect()}
    assert found.keys() == expected.keys()
    for conv, turns in expected.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))


@pytest.mark.parametrize("budget", [60, 200])
def test_windows_keep_the_budget_the_system_turn_and_some_history(spark, budget):
    rows = [(1, 0, "system", "be brief")] + [(1, i, ["assistant", "user"][i % 2], "w " * (i % 9 + 1)) for i in range(1, 80)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget)
    counted = windows.select("*", (chat.n_tokens(F.regexp_replace("text", r"<\|im_start\|>|<\|im_sep\|>|<\|im_end\|>", " ")) + 3 * F.size(F.split("text", "im_end"))).alias("tokens"))
    found = counted.orderBy("window").collect()
    assert len(found) > 1
    assert all(r.text.startswith("<|im_start|>system<|im_sep|>be brief<|im_end|>") for r in found)
    assert [r.repeated for r in found][0] == 0 and {r.repeated for r in found[1:]} <= {1, 2, 3} and max(r.repeated for r in found) == 3
    assert max(r.tokens for r in found) <= budget + 3


def test_empty_table(spark):
    _, table = conversations(spark, 1, 12)
    assert chat.chat_report(table.limit(0)).count() == 0
