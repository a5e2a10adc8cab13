import random
import tracemalloc

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.llm import quality
from eventlens.llm.chat import conversation_digests, format_conversations, marked_turns, read_turns, turn_spans
from eventlens.llm.quality import fit, fit_on, untrained, with_quality

# Chat turns made up for the test, rich in the template's own marks.
marks = st.lists(st.sampled_from(["### ", "Assistant", ": ", "</turn>", "\\", "\n", "a", "<", "é"]), max_size=8).map("".join)


@given(st.lists(st.tuples(marks, marks), max_size=5))
def test_turns_and_masks_survive_any_text(turns):
    formatted, spans = turn_spans(turns, marked_turns)
    assert read_turns(formatted) == turns
    assert not any(s["rewrites"] for s in spans)
    assert "".join(formatted[s["start"]:s["end"]] for s in spans) == formatted


def test_a_template_that_rewrites_history_is_marked():
    only_last = lambda turns: "".join(f"[{r}]" + (t if i == len(turns) - 1 else "...") for i, (r, t) in enumerate(turns))
    _, spans = turn_spans([("user", "hello"), ("assistant", "yes")], only_last)
    assert [s["rewrites"] for s in spans] == [False, True]


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", "hi"), (2, None, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, spans string")
    formatted = format_conversations(df)
    got = {r.conv_id: r for r in formatted.collect()}
    assert read_turns(got[1].formatted) == [("user", "hi"), ("assistant", "yes")]
    assert read_turns(got[2].formatted) == [("", ""), ("assistant", ""), ("assistant", "")]
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(formatted).collect()}
    assert digests == {1: (2, 3), 2: (3, 0)}
    assert format_conversations(df.limit(0)).collect() == []


def labelled(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeiounrst") for _ in range(rng.randrange(2, 9)))
    out = []
    for i in range(n):
        good = " ".join(word() for _ in range(rng.randrange(20, 200)))
        junk = rng.choice([lambda: (word() + " ") * 15, lambda: "".join(rng.choice("$%&*#") for _ in range(60))])()
        out.append((i, good if i % 2 else f"{good} {junk} {word()}", i % 2))
    return out


def test_held_out_accuracy():
    rows = labelled(400, 1)
    network = fit([x for _, x, _ in rows], [q for *_, q in rows])
    fresh = labelled(200, 2)
    scores = network.score([x for _, x, _ in fresh])
    assert np.mean((scores >= 0.5) == [q for *_, q in fresh]) > 0.95


def test_scores_do_not_depend_on_neighbours(spark):
    rows = labelled(60, 3)
    network = fit([x for _, x, _ in rows], [q for *_, q in rows], steps=20)
    texts = [None, "", "a", "b" * 64, "c" * 65, *(x for _, x, _ in rows)]
    alone = [network.score([x])[0] for x in texts]
    assert np.allclose(network.score(texts), alone, atol=1e-5)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in with_quality(df, ["doc_id", "text"], "text", network).collect()}
    assert np.allclose([got[i] for i in range(len(texts))], alone, atol=1e-5)


def plain_score(network, text):
    """The network's definition, one place and one chunk after another."""
    data = list((text or "").encode())
    byte = lambda i: data[i] if i < len(data) else 256
    cells = max(1, -(-len(data) // quality.CELL))
    strongest = np.zeros(quality.FILTERS)
    for first in range(max(1, cells - 1)):
        own = range(first * quality.CELL, min(len(data), (first + 2) * quality.CELL))
        places = [i for i in own if i % quality.STRIDE == 0]
        responses = [np.maximum(network.offsets + sum(quality.SEEN[byte(i + k)] @ network.sequences[k] for k in range(quality.WIDTH)), 0) for i in places]
        again = [quality.REPEAT_SCALE * sum(byte(i) == byte(i + lag) for i in own) / max(1, len(own)) for lag in quality.LAGS]
        inputs = np.concatenate((np.mean(responses, axis=0) if places else np.zeros(quality.SEQUENCES), again))
        strongest = np.maximum(strongest, inputs @ network.filters + network.levels)
    return 1 / (1 + np.exp(-(strongest @ network.weights + network.bias)))


def test_scores_equal_a_plain_loop_and_see_the_order_of_letters(monkeypatch):
    monkeypatch.setattr(quality, "PIECE", 256)  # texts are read in several pieces
    rows = labelled(60, 5)
    network = fit([x for _, x, _ in rows], [q for *_, q in rows], steps=30)
    texts = [None, "", "a", "é" * 40, "x" * 63, "y" * 128, "z" * 129, *(x * 3 for _, x, _ in rows[:8])]
    assert np.allclose(network.score(texts), [plain_score(network, x) for x in texts], atol=1e-4)
    shuffled = "".join(random.Random(1).sample(texts[-1], len(texts[-1])))
    assert abs(network.score([texts[-1]])[0] - network.score([shuffled])[0]) > 1e-4


def test_memory_does_not_grow_with_a_text():
    text = "some words again and again. " * 400_000
    network = untrained()
    tracemalloc.start()
    network.score([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(text)


def test_fitting_leaves_out_held_out_and_odd_labels(spark):
    docs = spark.createDataFrame([(i, x) for i, x, _ in labelled(30, 4)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert fit_on(docs, labels).score(["text"])[0] == 0.5
