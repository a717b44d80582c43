"""Chat transcripts formatted for training, with the loss mask found by incremental rendering.

A template is a function from turns to text and is treated as a black box.  Rendering one more
turn at a time and comparing consecutive outputs shows which part each turn added; rendering the
same turn with two probe texts shows where in that part its text lies.  A template whose output
for more turns doesn't start with its output for fewer rewrites history: spans found for it
would be wrong, so it is reported instead.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"
_BLOCK = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Add a backslash within every ``<|``, so that no text holds a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "|" in text and "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn between control strings, its role on the first line."""
    return "".join(f"{_OPEN}{escape(role).replace(chr(10), '<|nl|>')}\n{escape(text)}{_CLOSE}\n" for role, text in turns)


def parsed(formatted: str) -> list[Turn]:
    """Read the turns back from the default template's output."""
    return [(unescape(role.replace("<|nl|>", "\n")), unescape(text)) for role, text in _BLOCK.findall(formatted)]


def text_spans(turns: list[Turn], template: Callable[[list[Turn]], str] = marked_turns) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered turns, and where each turn's text lies in them, or None if history is rewritten."""
    before, spans = template([]), []
    for i, (role, text) in enumerate(turns):
        now = template(turns[:i + 1])
        probes = [template([*turns[:i], (role, probe)]) for probe in "01"]
        if not all(x.startswith(before) for x in (now, *probes)):
            return template(turns), None
        added = [x[len(before):] for x in probes]  # what comes earlier is equal, and may be long
        head = len(os.path.commonprefix(added))
        tail = len(os.path.commonprefix([x[head:][::-1] for x in added]))
        spans.append((len(before) + head, len(now) - tail))
        before = now
    return before, spans


def formatted_chats(turns: DataFrame, template: Callable[[list[Turn]], str] = marked_turns,
                    trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted``, ``loss_spans``, ``rewrites_history``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns
    are in order of ``turn``, then role and text, nulls first; repeated rows stay.  Null roles and texts are
    empty.  ``loss_spans`` holds start and end (exclusive, in code points) of each text of
    ``trained_role``; it is null if the template rewrites history.  A conversation is one row of
    the result, so it must fit into one.  An empty table gives an empty result.
    """
    @F.udf("struct<formatted:string, loss_spans:array<struct<start:int,end:int>>, rewrites_history:boolean>", useArrow=True)
    def render(rows):
        own = [(r["role"] or "", r["text"] or "") for r in rows]
        text, spans = text_spans(own, template)
        loss = None if spans is None else [s for s, (role, _) in zip(spans, own) if role == trained_role]
        return text, loss, spans is None

    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
    return whole.select("conv_id", render("rows").alias("out")).select("conv_id", "out.*")


def read_back(chats: DataFrame) -> DataFrame:
    """Check figures read from the formatted texts alone: turns, and the text under the loss mask.

    ``turns_sha256`` is the digest of role, line feed, text, line feed of each turn;
    ``loss_sha256`` that of the unescaped texts under the mask, one after the other.  Both figures of the
    mask are null where there is none because the template rewrites history.
    """
    @F.udf("struct<n_turns:long, turns_sha256:string, loss_chars:long, loss_sha256:string, formatted_chars:long>", useArrow=True)
    def figures(text, spans):
        turns = parsed(text)
        said = "".join(f"{role}\n{body}\n" for role, body in turns)
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        if spans is None:
            return len(turns), digest(said), None, None, len(text)
        loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
        return len(turns), digest(said), len(loss), digest(loss), len(text)

    return chats.select("conv_id", figures("formatted", "loss_spans").alias("out")).select("conv_id", "out.*")
