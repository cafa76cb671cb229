import random
import re

from rosterlink.llm import chat

TURNS = "conv_id long, turn long, role string, text string, window string"


def read(df):
    return {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in chat.read_back(df).collect()}


def test_conversations_come_back_from_their_windows(spark):
    # Made-up turns of characters that control strings consist of.
    rng = random.Random(4)
    parts = ["<", "[", "\\", "|", "s>", "/s>", "INST]", "/INST]", "<SYS>>", "</SYS>>", "<|turn|>", "<|end|>", "a ", "é\n", "$1"]
    talks = {}
    for conv in range(60):
        turns = [("system", "be kind")] if conv % 2 else []
        for i in range(rng.choice([1, 2, 5, 40])):
            size = rng.choice([0, 3, 30, 1500])
            turns.append((("user", "assistant")[i % 2], "".join(rng.choices(parts, k=size))))
        talks[conv] = turns
    rows = [(c, n, role, text, "x") for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    windows = chat.windows(spark.createDataFrame(rows, TURNS))
    assert read(windows) == {
        c: (turns, "".join(text for role, text in turns if role == "assistant")) for c, turns in talks.items()
    }
    for row in windows.where("window > 0").collect():
        system = row["conv_id"] % 2
        assert row["n_repeated"] >= system
        assert row["text"].startswith("<|turn|>system<|text|>be kind<|end|>") == bool(system)


def test_windows_keep_their_budgets(spark):
    # Made-up turns: short ones, some that nearly fill a window, and some far longer.
    rng = random.Random(5)
    rows = []
    for conv in range(80):
        first = [("system", "s" * rng.choice([5, 400, 4000]))] if conv % 2 else []
        sizes = rng.choices([0, 40, 300, 1500, 3000, 5800, 6200, 40_000], weights=[2, 9, 9, 4, 2, 1, 1, 1], k=rng.choice([1, 3, 60]))
        turns = first + [(("user", "assistant")[i % 2], "t" * size) for i, size in enumerate(sizes)]
        rows += [(conv, n, role, text, "") for n, (role, text) in enumerate(turns)]
    tokens = lambda text: -(-len(text) // chat.BYTES_PER_TOKEN) + chat.MARK_TOKENS
    before, filled = {}, []
    for row in chat.windows(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "window").collect():
        turns = re.findall(r"<\|turn\|>(\w+)<\|text\|>(\w*)<\|end\|>", row["text"])
        repeated, own = turns[: row["n_repeated"]], turns[row["n_repeated"] :]
        assert sum(tokens(text) for _, text in own) <= chat.SPAN_TOKENS or len(own) == 1
        system = [t for t in repeated if t[0] == "system"]
        expected, left = [], chat.HISTORY_TOKENS - sum(tokens(text) for _, text in system)
        for turn in reversed(before.get(row["conv_id"], [])):
            left -= tokens(turn[1])
            if left < 0 or turn[0] == "system":
                break
            expected.insert(0, turn)
        assert repeated == system + expected
        assert len(system) == (row["conv_id"] % 2 if row["conv_id"] in before else 0)
        before[row["conv_id"]] = own
        filled.append(len(own))
    assert max(filled) > 5


def test_nulls_repeats_and_no_turns(spark):
    rows = [(1, None, None, None, ""), (1, 0, "assistant", "b", ""), (1, 0, "assistant", "b", ""), (None, 0, "user", "q", "")]
    turns = spark.createDataFrame(rows, TURNS)
    assert read(chat.windows(turns)) == {
        1: ([("", ""), ("assistant", "b"), ("assistant", "b")], "bb"), None: ([("user", "q")], "")
    }
    assert read(chat.windows(turns.limit(0))) == {}
