"""Chat formatting with a loss mask, for any template, by incremental rendering.

A template is a function from a list of turns (``role, text``) to a string, and is treated as a
black box. Successive prefixes of a conversation are rendered; what an output adds to the previous
one is the span of the new turn. If an output does not start with the previous one, the template
rewrites its history: such a turn gets no piece and is flagged. Rendering the turn once more with a
probe character for its text shows where inside the span the text itself lies, which is the loss
mask of an assistant turn.

Prefixes are rendered whole, so a template may read any earlier turn; the work then grows with the
square of a conversation's turns. A template that reads only the last few turns before the new one
can say how many in its attribute ``looks_back``. Prefixes are then cut to these, and a conversation
is streamed through its task turn by turn and never held as a whole.

Turns are ordered by turn, then role and text, so repeated turns stay. Null texts and roles count
as empty ones; turns without a conv_id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBE = "\ue000"
Turn = tuple[str, str]

# Control strings of the instruction template.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[TURN]", "[/TURN]")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_TURN = re.compile(
    r"<s>\[INST\] (?P<user>.*?) \[/INST\]|<<SYS>>(?P<system>.*?)<</SYS>>|\[TURN\](?P<role>[^\n]*)\n(?P<other>.*?)\[/TURN\]|(?P<assistant>.*?)</s>", re.S
)


def escape(text: str) -> str:
    """Break up control strings with a backslash after their first character; backslashes double."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def instruction_template(turns: list[Turn]) -> str:
    """Users' turns as instructions, assistants' turns closed by the end sign, others named."""
    out = []
    for role, text in turns:
        body = escape(text)
        if role == "user":
            out.append(f"<s>[INST] {body} [/INST]")
        elif role == "assistant":
            out.append(f"{body}</s>")
        elif role == "system":
            out.append(f"<<SYS>>{body}<</SYS>>")
        else:
            out.append(f"[TURN]{escape(role).replace('\n', '\\n')}\n{body}[/TURN]")
    return "".join(out)


# No turn depends on others. With one turn before it, outputs are still compared and a rewrite would show.
instruction_template.looks_back = 1


def read_turns(text: str) -> tuple[list[Turn], str]:
    """Roles and texts of all whole turns in a text of the instruction template, and what follows them.

    Turns are told apart by their marks alone, which escaped texts can't hold.
    """
    turns, end = [], 0
    while match := _TURN.match(text, end):
        kind, end = match.lastgroup, match.end()
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], match["role"]) if kind == "other" else kind
        turns.append((role, unescape(match[kind])))
    return turns, text[end:]


def render_turn(before: list[Turn], turn: Turn, template: Callable[[list[Turn]], str]) -> tuple[str | None, int, int]:
    """What ``turn`` adds to the rendered prefix, and where its text starts and ends in that."""
    prefix, whole = template(before) if before else "", template([*before, turn])
    if not whole.startswith(prefix):
        return None, 0, 0
    probed = template([*before, (turn[0], PROBE)])
    start = probed.rfind(PROBE)
    if start < len(prefix):
        return whole[len(prefix) :], 0, 0
    return whole[len(prefix) :], start - len(prefix), len(whole) - (len(probed) - start - 1) - len(prefix)


def format_conversations(
    turns: DataFrame, template: Callable[[list[Turn]], str] = instruction_template, *, loss_roles: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """One row per turn: ``conv_id, piece, loss_start, loss_end, rewritten``.

    A conversation's pieces joined in row order are its formatted text. ``loss_start`` and
    ``loss_end`` bound the loss mask inside the piece. Rows of a conversation stay together.
    """
    looks_back = getattr(template, "looks_back", None)

    def render(batches):
        current, before = object(), []
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv_id != current:
                    current, before = conv_id, []
                piece, start, end = render_turn(before, (role, text), template)
                masked = role in loss_roles and piece is not None
                rows.append((conv_id, piece, start if masked else 0, end if masked else 0, piece is None))
                before.append((role, text))
                if looks_back is not None:
                    del before[: max(len(before) - looks_back, 0)]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (batch.schema.field("conv_id").type, pa.string(), pa.int32(), pa.int32(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "piece", "loss_start", "loss_end", "rewritten"])

    ordered = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = dict(turns.dtypes)["conv_id"]
    return ordered.select("conv_id", "role", "text").mapInArrow(render, f"conv_id {kind}, piece string, loss_start int, loss_end int, rewritten boolean")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of the turns and of the text under the mask.

    Per conversation: ``conv_id, n_turns, turns_sha256`` (role and text, each with a line break),
    ``loss_chars, loss_sha256`` (unescaped) and ``formatted_chars``.
    """
    pieces = format_conversations(turns)

    def digest(batches):
        current, state, rest = None, None, ""

        def row():
            return [current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

        for batch in batches:
            rows = []
            for conv_id, piece, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "loss_start", "loss_end")), strict=True):
                if state is None or conv_id != current:
                    if state:
                        rows.append(row())
                    current, state, rest = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0], ""
                turns, rest = read_turns(rest + piece)
                for role, text in turns:
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = unescape(piece[start:end])
                state[3].update(learned.encode())
                state[0], state[2], state[4] = state[0] + len(turns), state[2] + len(learned), state[4] + len(piece)
            yield table(rows, batch.schema.field("conv_id").type)
        if state:
            yield table([row()], batch.schema.field("conv_id").type)

    def table(rows, kind):
        types = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = dict(pieces.dtypes)["conv_id"]
    return pieces.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
