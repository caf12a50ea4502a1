"""Chat formatting from event logs.

A chat log records how messages came about: texts arrive in streamed deltas,
users edit what they said, and answers are generated again.  Replaying the
log of a conversation in sequence gives its final messages, which are then
rendered with turn markers for training.

Events are rows ``(conv_id, seq, turn, role, kind, text)``:

* ``message`` starts a message at a turn, ``delta`` appends to it;
* ``edit`` and ``regenerate`` replace the message at their turn, and with it
  everything said from that turn on, since it answered the old text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape_text(text: Column) -> Column:
    """Make control strings harmless: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


_ESCAPED = re.compile(r"<\\(\\*)\|")


def unescape_text(text: str) -> str:
    """The text that :func:`escape_text` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def final_messages(events: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)``: what each conversation says after replaying its log.

    An event is void if a later edit or regeneration took place at its turn
    or an earlier one.  The window reads each conversation once, backwards,
    and spills; messages are then put together in parallel.  Null texts are
    empty, null roles an empty name, and the role is that of the event that
    starts the message.  Events without a turn form one message at the start.
    """
    later = Window.partitionBy("conv_id").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    turn = F.coalesce("turn", F.lit(-1)).cast("bigint")
    replaced = F.min(F.when(F.col("kind").isin("edit", "regenerate"), turn)).over(later)
    alive = (events.select("conv_id", "seq", turn.alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), replaced.alias("replaced"))
             .where("replaced is null or replaced > turn"))
    return (alive.groupBy("conv_id", "turn")
            .agg(F.min_by("role", "seq").alias("role"),
                 F.array_sort(F.collect_list(F.struct("seq", "text"))).alias("parts"))
            .select("conv_id", "turn", "role", F.array_join("parts.text", "").alias("text")))


def render_turns(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, formatted)``: each message between turn markers, its text escaped.

    A conversation's training text is its turns in order, nothing between.
    Roles are escaped too, and a line break in one becomes a space, since the
    role ends at the first line break.
    """
    return messages.select("conv_id", "turn", F.concat(
        F.lit(START), escape_text(F.translate("role", "\n", " ")), F.lit("\n"),
        escape_text(F.col("text")), F.lit(END + "\n")).alias("formatted"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one rendered turn."""
    role, _, text = formatted[len(START):-len(END) - 1].partition("\n")
    return unescape_text(role), unescape_text(text)


def conversation_digests(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Digests of every formatted conversation, read back from its rendered turns.

    ``turns_sha256`` covers role, line break, text, line break of each turn;
    the loss mask covers the texts of ``trained_role``, whose code points and
    digest are ``loss_chars`` and ``loss_sha256``.  Turns stream through the
    task in order, so a conversation of any length needs constant memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return {"conv_id": conv, "n_turns": n, "turns_sha256": said.hexdigest(), "loss_chars": chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": size}

        open_, done = False, []
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not open_ or key != conv:
                    if open_:
                        done.append(row())
                    open_, conv, n, chars, size = True, key, 0, 0, 0
                    said, loss = hashlib.sha256(), hashlib.sha256()
                role, spoken = read_turn(text)
                said.update(f"{role}\n{spoken}\n".encode())
                n, size = n + 1, size + len(text)
                if role == trained_role:
                    loss.update(spoken.encode())
                    chars += len(spoken)
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done = []
        if open_:
            done.append(row())
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn").select("conv_id", "formatted")
            .mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                             "loss_sha256 string, formatted_chars bigint"))


def format_conversations(events: DataFrame) -> DataFrame:
    """Replay the logs, render the conversations and digest the formatted texts."""
    return conversation_digests(render_turns(final_messages(events)))
