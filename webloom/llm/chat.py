"""Chat transcripts for training: marked turns, reversible escapes, loss mask.

Assistant turns stand between ``<s>`` and ``</s>``, all others between ``[INST]``
and ``[/INST]`` after a line with their role. Every transcript is parsed back and
compared with its source; texts that would be misread have a backslash put into
each control string, until the round trip is exact.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANSWERS = "assistant"
CONTROL = re.compile(r"([<\[]\\*)(/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[]\\*)\\(/?s>|/?INST\])")
TURN = re.compile(r"<s>(?P<answer>.*?)</s>|\[INST\](?P<role>.*?)\n(?P<text>.*?)\[/INST\]", re.S)

Turn = tuple[str, str]


def escape(text: str) -> str:
    """One more backslash in every control string, with or without some already."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def render(turns: list[Turn], escaped: set[int]) -> tuple[str, list[tuple[int, int]]]:
    """The transcript, and where the assistant's texts lie in it."""
    out, at, spans = [], 0, []
    for i, (role, text) in enumerate(turns):
        if i in escaped:
            role, text = escape(role.replace("\\", "\\\\").replace("\n", "\\n")), escape(text)
        head, tail = ("<s>", "</s>") if role == ANSWERS else (f"[INST]{role}\n", "[/INST]")
        if role == ANSWERS:
            spans.append((at + len(head), at + len(head) + len(text)))
        out += [head, text, tail]
        at += len(head) + len(text) + len(tail)
    return "".join(out), spans


def parse(transcript: str) -> list[Turn] | None:
    """Turns of a transcript; None where it breaks the grammar."""
    turns, at = [], 0
    while at < len(transcript):
        found = TURN.match(transcript, at)
        if not found:
            return None
        at = found.end()
        if found["answer"] is not None:
            turns.append((ANSWERS, unescape(found["answer"])))
        else:
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(found["role"]))
            turns.append((role, unescape(found["text"])))
    return turns


def conflicts(turn: Turn) -> bool:
    """Whether a turn on its own comes back different."""
    return parse(render([turn], set())[0]) != [turn]


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """A transcript that parses back to exactly ``turns``."""
    escaped: set[int] = set()
    while True:
        transcript, spans = render(turns, escaped)
        if parse(transcript) == turns:
            return transcript, spans
        more = {i for i, t in enumerate(turns) if conflicts(t)} - escaped or set(range(len(turns))) - escaped
        if not more:
            raise ValueError("a transcript doesn't parse back to its turns")
        escaped |= more


def format_chats(turns: DataFrame) -> DataFrame:
    """One transcript for each ``conv_id``: ``formatted``, and ``loss``, the spans
    (code points, end exclusive) of the assistant's texts.

    Rows go by ``turn``, null first, then by role and text; repeated rows are
    repeated turns. A null role or text counts as empty, and rows without a
    ``conv_id`` make up one conversation. A conversation is one row of the
    result, so it has to fit into one.
    """
    chats = (turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))

    def formatted(batches):
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in chat.as_py()]) for chat in batch["turns"]]
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch["conv_id"], "formatted": pa.array([d[0] for d in done], pa.string()),
                "loss": pa.array([[{"start": a, "stop": b} for a, b in d[1]] for d in done],
                                 pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))})
    return chats.mapInArrow(formatted, "conv_id bigint, formatted string, loss array<struct<start: bigint, stop: bigint>>")


def read_back(chats: DataFrame) -> DataFrame:
    """What ``format_chats`` wrote, read from its output: number and digest of
    the turns, length and digest of the text under the loss mask, and length."""
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches):
        for batch in batches:
            out = []
            for conv, text, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss"))):
                turns, answers = parse(text), "".join(unescape(text[s["start"]:s["stop"]]) for s in loss)
                out.append({"conv_id": conv, "n_turns": len(turns), "turns_sha256": digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                            "loss_chars": len(answers), "loss_sha256": digest(answers), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))
    return chats.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
