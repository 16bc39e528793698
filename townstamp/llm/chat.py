"""Chat turns as training text, with typed content parts.

A turn's content is a list of parts: text, images, audio and documents.  A
visitor turns them, in order, into text with a placeholder for each attachment,
and notes what the placeholder refers to and how many tokens it stands for once
the attachment is encoded.  The template puts the turn between markers.  Markers
that occur in the texts themselves are escaped, so that no text can end its turn
or pose as another, and reading the result back gives the same texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What marks the turns of each role; any other role is named after the marker of OTHER.
TURNS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE]", "[/ROLE]")
NAME_END = "[:]"
PLACEHOLDERS = {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"}
MARKERS = [*(m for pair in [*TURNS.values(), OTHER] for m in pair), NAME_END, *PLACEHOLDERS.values()]

# A marker, or one that was escaped before: backslashes after its first character.
_RESTS = "|".join(sorted((re.escape(m[1:]) for m in MARKERS), key=len, reverse=True))
_TO_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_RESTS})")

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT = "struct<type: string, ref: string, start: long, tokens: long>"


def escape(text: str) -> str:
    """``text`` with a backslash more inside everything that looks like a marker."""
    return _TO_ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@dataclass(frozen=True)
class TokenCosts:
    """How many tokens an attachment takes: by patches of an image, seconds of audio, pages of a document."""

    patch: int = 28
    per_second: float = 25.0
    per_page: int = 1024


@dataclass
class Flattener:
    """Visits the parts of a turn and gathers its text and attachments."""

    costs: TokenCosts = TokenCosts()
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    length: int = 0

    def visit(self, part: dict) -> None:
        """Hands the part to the method of its type; a part without a type, or of an unknown one, is text."""
        getattr(self, f"visit_{part['type']}" if part["type"] in PLACEHOLDERS else "visit_text")(part)

    def visit_text(self, part: dict) -> None:
        self._add(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        sides = [ceil((part[side] or 0) / self.costs.patch) for side in ("width", "height")]
        self._attach(part, sides[0] * sides[1])

    def visit_audio(self, part: dict) -> None:
        self._attach(part, ceil((part["seconds"] or 0) * self.costs.per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.costs.per_page)

    def _attach(self, part: dict, tokens: int) -> None:
        self._flush()
        self.attachments.append({"type": part["type"], "ref": part["ref"], "start": self.length, "tokens": max(1, tokens)})
        self.pieces.append(PLACEHOLDERS[part["type"]])
        self.length += len(self.pieces[-1])

    # Neighbouring texts are escaped as one, as a marker may begin in one part and end in the next.
    _open: str = ""

    def _add(self, text: str) -> None:
        self._open += text

    def _flush(self) -> None:
        self.pieces.append(escape(self._open))
        self.length += len(self.pieces[-1])
        self._open = ""

    def text(self) -> str:
        self._flush()
        return "".join(self.pieces)


def format_turn(role: str | None, content: list[dict] | None, costs: TokenCosts = TokenCosts()) -> dict:
    """One turn between its markers, its attachments, and where the text begins and ends that a model learns from."""
    flat = Flattener(costs)
    for part in [] if content is None else content:
        if part is not None:
            flat.visit(part)
    before, after = TURNS.get(role, OTHER)
    if role not in TURNS:
        before += escape(role or "") + NAME_END
    text = flat.text()
    learned = role == "assistant"
    return {
        "formatted": before + text + after, "loss_start": len(before) if learned else 0, "loss_end": len(before) + len(text) if learned else 0,
        "attachments": [a | {"start": a["start"] + len(before)} for a in flat.attachments], "attachment_tokens": sum(a["tokens"] for a in flat.attachments),
    }


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in formatted text, as they were before.

    Raises ValueError where text stands outside of turns.
    """
    at = 0
    while at < len(formatted):
        role, (before, after) = next(((r, m) for r, m in [*TURNS.items(), ("", OTHER)] if formatted.startswith(m[0], at)), ("", ("", "")))
        end = formatted.find(after, at) if before else -1
        if end < 0:
            raise ValueError(f"no turn begins at character {at}")
        text = formatted[at + len(before) : end]
        if before == OTHER[0]:
            role, _, text = text.partition(NAME_END)
        yield unescape(role), unescape(text)
        at = end + len(after)


def text_part(text: str | Column) -> Column:
    """Content of one text part."""
    text = F.col(text) if isinstance(text, str) else text
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *[nothing.alias(n) for n in ("ref", "width", "height", "seconds", "pages")]).cast(PART))


def format_turns(turns: DataFrame, costs: TokenCosts = TokenCosts()) -> DataFrame:
    """Every turn as training text; a conversation is its turns' texts in order, with nothing between.

    ``turns``: (role string, content array of parts, ...), a part being type
    (text, image, audio or document), text, ref, width, height, seconds and
    pages, null where they do not apply.  Adds formatted; loss_start and
    loss_end, the characters of it that a model learns from (all text of an
    assistant, else none); attachments (type, ref, start of the placeholder,
    tokens) and attachment_tokens, their sum.  These columns replace others of
    the same names.  A null role is an empty one, a null text or content an
    empty text; an attachment of unknown size takes one token.
    """
    added = {"formatted": "string", "loss_start": "long", "loss_end": "long", "attachments": f"array<{ATTACHMENT}>", "attachment_tokens": "long"}

    @F.pandas_udf(f"struct<{', '.join(f'{n}: {t}' for n, t in added.items())}>")
    def of(roles: pd.Series, contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turn(r, c, costs) for r, c in zip(roles, contents)], columns=list(added))

    rest = [F.col(f"`{c}`") for c in turns.columns if c not in added]
    return turns.select(*rest, of("role", "content").alias("_turn")).select(*rest, *[F.col("_turn")[n].alias(n) for n in added])


def parsed(formatted: str | Column) -> Column:
    """Formatted text read back: an array of (role, text)."""

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"role": r, "text": x} for r, x in read_turns(t)] for t in texts])

    return read(formatted)


def unescaped(text: str | Column) -> Column:
    """A part of formatted text without the template's escapes."""
    return F.regexp_replace(text, _ESCAPED.pattern, "$1$2")
