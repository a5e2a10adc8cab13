"""Chat formatting with any template, and where each turn went.

A template is a function from a list of (role, text) to one string; nothing is known
of its inside. Rendering a conversation turn by turn shows where each turn lies: what
the output gained since the turn before. If earlier output changed instead, the
template rewrites history and the turn is marked. Rendering a turn with two other
texts shows which part of its span is the text itself, which gives the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = Sequence[tuple[str, str]]
Template = Callable[[Turns], str]

FORMATTED_SCHEMA = ("conv_id long, formatted string, "
                    "spans array<struct<role:string,start:long,end:long,text_start:long,text_end:long,rewrites:boolean>>")

_AT_ONCE = 256  # conversations held as Python objects

_ESCAPED = re.compile(r"\\|###|</turn>|:")
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<]|<(?!/turn>))*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before everything that could be read as a mark of the template."""
    return _ESCAPED.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: Turns) -> str:
    """The default template: ``### Role: text</turn>`` and a line break for each turn."""
    return "".join(f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``marked_turns`` has written, exactly as they were."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def shared_length(a: str, b: str) -> int:
    """How many characters two strings have in common at their beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def turn_spans(turns: Turns, template: Template) -> tuple[str, list[dict]]:
    """The formatted conversation, and for each turn its span and that of its text."""
    spans, before = [], template([])
    for n, (role, text) in enumerate(turns, 1):
        output = template(turns[:n])
        kept = len(before) if output.startswith(before) else shared_length(before, output)
        # The same turn with two texts that differ at once: the frame around them is what both share.
        probes = [template([*turns[:n - 1], (role, x)]) for x in ("a", "b")]
        start = shared_length(*probes)
        after = len(probes[0]) - start - 1
        spans.append({"role": role, "start": kept, "end": len(output), "text_start": start,
                      "text_end": max(start, len(output) - after), "rewrites": kept < len(before)})
        before = output
    return before, spans


def format_conversations(rows: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per ``conv_id``: the formatted text and its spans in code points.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn in any
    order; other columns are ignored. Null roles and texts are empty. Rows without a
    turn number come first, and rows of the same number are ordered by role and text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _AT_ONCE) for b in batches for i in range(0, len(b), _AT_ONCE)):
            done = [turn_spans([(t["role"], t["text"]) for t in turns], template) for turns in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in done], pa.string()),
                                              pa.array([s for _, s in done], spans)], names=["conv_id", "formatted", "spans"])

    number = [(n, pa.int64()) for n in ("start", "end", "text_start", "text_end")]
    spans = pa.list_(pa.struct([("role", pa.string()), *number, ("rewrites", pa.bool_())]))
    return whole.select(F.col("conv_id").cast("long"), "turns").mapInArrow(run, FORMATTED_SCHEMA)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation of the default template:
    its turns, and the assistant's texts under the loss mask."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _AT_ONCE) for b in batches for i in range(0, len(b), _AT_ONCE)):
            counts, turns, masked = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                read = read_turns(text)
                counts.append(len(read))
                turns.append("".join(f"{role}\n{said}\n" for role, said in read))
                masked.append("".join(unescape(text[s["text_start"]:s["text_end"]]) for s in spans if s["role"] == "assistant"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(turns), pa.array(masked),
                                              pa.array(map(len, batch.column(1).to_pylist()), pa.int64())], names=names)

    schema = "conv_id long, n_turns long, turns string, loss string, formatted_chars long"
    names = [c.split()[0] for c in schema.split(", ")]
    digest = lambda c: F.sha2(F.col(c).cast("binary"), 256)
    return formatted.select("conv_id", "formatted", "spans").mapInArrow(run, schema).select(
        "conv_id", "n_turns", digest("turns").alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        digest("loss").alias("loss_sha256"), "formatted_chars")
