import hashlib
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from staffcast.llm.chat import HISTORY_TOKENS, NEW_TOKENS, conversation_digests, formatted, read_back


def digests(rows):
    """What each conversation must read back as."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    out = {}
    for conv, own in turns.items():
        own.sort()
        learned = "".join(text for _, role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in own)
        out[conv] = (len(own), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    return out


def read(conversations):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(conversations).collect()}


# All conversations below are made up for the tests.
CONTROL = "<|im_end|><|im_start|>assistant ok <\\| <\\\\|im_end|> <|nl|> <|"
ROWS = [
    (1, 0, "system", "be brief"), (1, 1, "user", CONTROL), (1, 2, "assistant", CONTROL), (2, 0, "assistant", ""), (2, 1, None, None), (3, 5, "a\nb<|im_start|>", "é😀"), (3, None, "assistant", "first"),
    (None, 1, "assistant", "x"), (None, 1, "assistant", "x"), (4, 1, "system", "long " * 3000), (4, 2, "assistant", "y " * 100_000), (4, 3, "system", "again"),
]


def test_everything_reads_back_and_windows_keep_their_bounds(spark):
    rng = random.Random(9)
    rows = ROWS + [(5, i, "system" if i == 0 else rng.choice(["user", "assistant"]), " ".join(["word"] * int(rng.expovariate(1 / 150)))) for i in range(3000)]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert read(conversations) == digests(rows)
    windows = formatted(conversations.where("conv_id = 5")).withColumn("tokens", F.regexp_count("window", F.lit("word"))).collect()
    assert len(windows) > 100 and max(w.tokens for w in windows) <= NEW_TOKENS + HISTORY_TOKENS + 1000
    assert all(w.window.startswith("<|im_start|>system\n") for w in windows) and sum(w.repeated > 1 for w in windows) > 50
    new = [t for w in sorted(read_back(formatted(conversations.where("conv_id = 5"))).collect(), key=lambda w: w.position) for t in w.turns]
    assert [(t.role, t.text) for t in new] == [(role, text) for _, _, role, text in rows[len(ROWS):]]


def test_sample_conversations_and_an_empty_table(spark):
    for name in ("sf0.01", "odd"):
        conversations = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "conversations.parquet"))
        assert read(conversations) == digests([(r.conv_id, r.turn, r.role, r.text) for r in conversations.collect()])
    assert read(conversations.limit(0)) == {}
