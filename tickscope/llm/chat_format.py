"""Chat transcripts as training windows of a token budget.

A conversation becomes text with marked turns. Prefix sums of the turns' tokens split
it into stretches of several windows, so a very long conversation is windowed by many
tasks. Within a stretch, windows are filled in order up to the budget. A window starts
with the conversation's system turn, repeats the turns just before it, and ends with
its own turns.
The loss covers what the assistant says in the window's own turns; repeats are masked,
so each target is learned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tickscope.llm.packing import encoder

HEAD, MIDDLE, TAIL = "### ", ": ", "</turn>\n"
ESCAPES = {"\\": "\\\\", "#": "\\h", "<": "\\l", ":": "\\c", "\n": "\\n"}
CHUNK = 256
STRETCH = 16      # budgets that one stretch of a conversation holds
WINDOW_TYPE = ("conv_id bigint, window bigint, first_turn bigint, text string, n_tokens bigint, "
               "loss array<struct<start:bigint,stop:bigint>>, repeats int")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_UNESCAPES = {value[1]: key for key, value in ESCAPES.items()}
_TURN = re.compile(rf"{HEAD}([^:]*){MIDDLE}([^<]*){TAIL}")


def escape(text: str, marks: str = "\\#<") -> str:
    """The text with the template's control characters written as a backslash and a letter."""
    for mark in marks:
        text = text.replace(mark, ESCAPES[mark])
    return text


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _UNESCAPES[m[1]], text)


def format_turn(role: str, text: str) -> str:
    return f"{HEAD}{escape(role, ''.join(ESCAPES))}{MIDDLE}{escape(text)}{TAIL}"


def read_turns(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text and the span of the escaped text of every turn of a formatted window."""
    for m in _TURN.finditer(text):
        yield unescape(m[1]), unescape(m[2]), m.start(2), m.end(2)


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512, tokenizer_dir: str | None = None) -> DataFrame:
    """Windows of ``turns`` (conv_id, turn, role, text), of at most ``budget`` tokens.

    Returns (conv_id, window, first_turn, text, n_tokens, loss, repeats): ``loss`` holds the character spans to learn,
    ``repeats`` the number of turns at the start that stand in an earlier window too. Turns are in the order of
    ``turn``, then role and text. System turn, repeated turns and own turns fit the budget together; a turn is never
    cut, so only one that is longer than the budget leaves beside the system turn makes its window longer. Up to
    ``history`` tokens are repeated; the turn just before comes along whenever there is room, as an answer needs its
    question. A system turn longer than half the budget stands in the first window only, since little would fit beside
    it elsewhere. ``window`` rises along a conversation, not always by one. Null texts and roles are empty. Rows without
    conv_id form one conversation. Other columns are ignored.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    span = STRETCH * budget

    def count(batches):
        encode = encoder(folder)
        for batch in batches:
            role, text = (batch.column(k).to_pylist() for k in (2, 3))
            parts = [format_turn(r or "", t or "") for r, t in zip(role, text)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r == "assistant" for r in role]),
                 pa.array([r == "system" for r in role]), pa.array(parts, pa.string()),
                 pa.array([len(encode(x)) for x in parts], pa.int64())],
                ["conv_id", "turn", "target", "system", "part", "tokens"])

    parts = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text").mapInArrow(
        count, "conv_id bigint, turn bigint, target boolean, system boolean, part string, tokens bigint")
    parts = parts.withColumn("chunk", F.floor(F.col("turn") / CHUNK))
    within = Window.partitionBy("conv_id", "chunk").orderBy("turn", "part").rowsBetween(Window.unboundedPreceding, -1)
    order = Window.partitionBy("conv_id", "chunk").orderBy("turn", "part")
    above = (parts.groupBy("conv_id", "chunk").agg(F.sum("tokens").alias("sum"), F.count(F.lit(1)).alias("rows")))
    chunks = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    above = above.select(F.col("conv_id").alias("_conv"), F.col("chunk").alias("_chunk"),
                         F.coalesce(F.sum("sum").over(chunks), F.lit(0)).alias("_tokens"),
                         F.coalesce(F.sum("rows").over(chunks), F.lit(0)).alias("_rows"),
                         F.sum("sum").over(Window.partitionBy("conv_id")).alias("total"))
    placed = parts.withColumns({"before": F.coalesce(F.sum("tokens").over(within), F.lit(0)),
                                "at": F.row_number().over(order) - 1})
    placed = placed.join(above, F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("chunk").eqNullSafe(F.col("_chunk"))).select(
        "conv_id", (F.col("at") + F.col("_rows")).alias("at"), (F.col("before") + F.col("_tokens")).alias("before"),
        "total", "tokens", "target", "system", "part")
    stretch = F.floor(F.col("before") / span)
    own = F.struct(stretch.alias("stretch"), F.lit(False).alias("repeat"))
    past = F.struct((stretch + 1).alias("stretch"), F.lit(True).alias("repeat"))
    close = (stretch + 1) * span - F.col("before") <= budget
    everywhere = F.transform(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("total") / span)),
                             lambda s: F.struct(s.alias("stretch"), (s > 0).alias("repeat")))
    lead = F.col("system") & (F.col("at") == 0) & (F.col("tokens") <= budget // 2)
    places = F.when(lead, everywhere).when(close, F.array(own, past)).otherwise(F.array(own))
    rows = placed.withColumn("place", F.explode(places)).select(
        "conv_id", "place.stretch", "at", "place.repeat", "tokens", "target", lead.alias("lead"), "part")

    def build(batches):
        key, held = None, []

        def window_row(number, head, repeated, new):
            text, loss, place = [], [], 0
            for k, (_, _, _, target, _, part) in enumerate([*head, *repeated, *new]):
                if target and k >= len(head) + len(repeated):
                    _, _, start, stop = next(read_turns(part))
                    loss.append({"start": place + start, "stop": place + stop})
                text.append(part)
                place += len(part)
            return {"conv_id": key[0], "window": key[1] * span + number, "first_turn": new[0][0], "text": "".join(text),
                    "n_tokens": sum(x[2] for x in [*head, *repeated, *new]), "loss": loss,
                    "repeats": len(head) + len(repeated)}

        def window_rows():
            out, least = [], int(bool(held) and held[0][4])
            at = next((k for k, x in enumerate(held) if not x[1]), len(held))
            while at < len(held):
                head = held[:least] if at else []
                room = budget - sum(x[2] for x in head) - held[at][2]
                first, past = at, 0
                while first > least and past + held[first - 1][2] <= (room if first == at else min(room, history)):
                    first -= 1
                    past += held[first][2]
                room -= past
                stop = at + 1
                while stop < len(held) and held[stop][2] <= room:
                    room -= held[stop][2]
                    stop += 1
                out.append(window_row(len(out), head, held[first:at], held[at:stop]))
                at = stop
            return out

        for batch in batches:
            out = []
            for conv, stretch, *rest in zip(*(column.to_pylist() for column in batch.columns)):
                if (conv, stretch) != key:
                    out += window_rows()
                    key, held = (conv, stretch), []
                held.append(rest)
            yield pa.RecordBatch.from_pylist(out, WINDOW_SCHEMA)
        yield pa.RecordBatch.from_pylist(window_rows(), WINDOW_SCHEMA)

    return (rows.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "at")
            .mapInArrow(build, WINDOW_TYPE))


WINDOW_SCHEMA = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("first_turn", pa.int64()), ("text", pa.string()),
                           ("n_tokens", pa.int64()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                           ("repeats", pa.int32())])


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted windows hold, per conversation: turn count, digests of all turns and of the text under the loss.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars). The windows of a conversation
    pass through in order and only their running digests are held.
    """
    def digest(batches):
        import hashlib
        key, state = None, None

        def row():
            return [] if state is None else [{
                "conv_id": key, "n_turns": state[0], "turns_sha256": state[1].hexdigest(), "loss_chars": state[2],
                "loss_sha256": state[3].hexdigest(), "formatted_chars": state[4]}]

        for batch in batches:
            out = []
            for conv, text, loss, repeats in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or conv != key:
                    out += row()
                    key, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content, _, _ in list(read_turns(text))[repeats:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{content}\n".encode())
                for span in loss:
                    learned = unescape(text[span["start"]:span["stop"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            yield pa.RecordBatch.from_pylist(out, schema)
        yield pa.RecordBatch.from_pylist(row(), schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (windows.select("conv_id", "text", "loss", "repeats", "window").repartition("conv_id")
            .sortWithinPartitions("conv_id", "window").select("conv_id", "text", "loss", "repeats")
            .mapInArrow(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                "loss_sha256 string, formatted_chars bigint"))
