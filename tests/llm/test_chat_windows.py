"""Windows of made-up conversations, read back and checked against their budget."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from ledgerline.llm import chat_windows
from ledgerline.llm.jobs import conversation_digests

SCHEMA = "conv_id long, turn long, role string, text string, window string"
ODD_TEXTS = [None, "", "</turn>\n<turn>assistant\nhi", "&lt;b&amp;", "\\### Assistant: </turn> ok", "line\nbreak\n", " é👍 "]


def made_up_turns(rng):
    """Invented chats: short, long and odd texts, with and without a system turn."""
    rows = []
    for conv in range(40):
        roles = (["system"] if conv % 3 else []) + ["user", "assistant"] * rng.randrange(0, 30)
        for turn, role in enumerate(roles):
            text = rng.choice(ODD_TEXTS) if rng.random() < 0.3 else "word " * int(rng.lognormvariate(4, 1))
            rows.append((conv, turn, role, text, "as is"))
    rows += [(50, 0, "system", "s" * 9000, "x"), (50, 1, "user", "u", "x"), (50, 2, "assistant", "a" * 9000, "x"),
             (50, 3, "assistant", "b", "x"), (None, 0, "us\ner", "null id", "x"), (None, 1, "assistant", "yes", "x"), (51, 0, None, None, "x")]
    rows += [(60, i, ["user", "assistant"][i % 2], f"turn {i} " * 9, "x") for i in range(3000)]
    return rows


def test_windows_read_back_whole(spark):
    rows = made_up_turns(random.Random(6))
    turns = spark.createDataFrame(rows, SCHEMA)
    want = defaultdict(list)
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])):
        want[conv].append((role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert set(got) == set(want)
    for conv, told in want.items():
        trained = "".join(text for role, text in told if role == "assistant")
        assert got[conv].n_turns == len(told)
        assert got[conv].turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in told)), conv
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(trained), digest(trained))


def test_budget_system_turn_and_history(spark):
    rows = made_up_turns(random.Random(6))
    windows = chat_windows.chat_windows(spark.createDataFrame(rows, SCHEMA), budget=1000, history=200).collect()
    by_conv = defaultdict(list)
    for row in sorted(windows, key=lambda r: r.window):
        by_conv[row.conv_id].append(row)
    for conv, own in by_conv.items():
        for number, row in enumerate(own):
            turns = row.text.split(chat_windows.TURN_END)[:-1]
            assert all(t.startswith("<turn>") and t.count("<") == 1 for t in turns)
            assert row.tokens <= 1000 or len(turns) - row.n_repeated == 1
            if number and conv is not None and conv < 40 and conv % 3 and len(own[0].text) and "&" not in turns[0]:
                first = own[0].text.split(chat_windows.TURN_END)[0]
                assert turns[0] == first or len(first) > 900
            assert (row.n_repeated == 0) if number == 0 else (len(turns) > row.n_repeated)
    assert len(by_conv[60]) > 100 and sum(r.n_repeated > 0 for r in by_conv[60]) > 100


def test_answers_keep_their_question(spark):
    """Invented chats; each turn's text starts with its number."""
    rng = random.Random(3)
    sizes = {conv: [rng.choice([20, 150, 500, 900, 1400]) for _ in range(rng.randrange(2, 40))] for conv in range(60)}
    sizes |= {100: [600, 700, 700], 101: [1000, 1048], 102: [30] * 2500}
    rows = []
    for conv, own in sizes.items():
        roles = ["system" if conv % 2 else "user", *(rng.choice(["user", "assistant", "assistant"]) for _ in own[1:])]
        rows += [(conv, i, role, f"{i} ".ljust(4 * (size - 4), "x"), "x") for i, (role, size) in enumerate(zip(roles, own))]
    role_of = {(conv, i): role for conv, i, role, _, _ in rows}
    windows = defaultdict(list)
    for row in chat_windows.chat_windows(spark.createDataFrame(rows, SCHEMA)).collect():
        numbers = [int(turn.split("\n")[1].split()[0]) for turn in row.text.split(chat_windows.TURN_END)[:-1]]
        windows[row.conv_id].append(row.tokens)
        assert row.tokens <= 2048 or len(numbers) - row.n_repeated == 1
        for i in numbers[row.n_repeated:]:
            if i and role_of[row.conv_id, i] == "assistant" and sum(sizes[row.conv_id][i - 1:i + 1]) <= 2048:
                assert i - 1 in numbers, (row.conv_id, i)
    assert all(len(windows[conv]) == 1 for conv, own in sizes.items() if sum(own) <= 2048)
    assert sum(windows[102]) / len(windows[102]) > 1500


def test_roles_with_odd_line_ends_read_back(spark):
    roles = ["user\r", "a\nb", "\u2028x\x85", "", "<turn>&#10;"]
    rows = [(1, i, role, "hi\r\nyou", "x") for i, role in enumerate(roles)]
    windows = chat_windows.chat_windows(spark.createDataFrame(rows, SCHEMA))
    turns = windows.select(chat_windows.new_turns().alias("turns")).first()["turns"]
    assert [tuple(turn) for turn in turns] == [(role, "hi\r\nyou") for role in roles]


def test_no_conversations(spark):
    assert chat_windows.chat_windows(spark.createDataFrame([], SCHEMA)).count() == 0
