"""Streaming event parser and pretty-printer for JSON trees of arbitrary depth and size."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

#: Event types: node start, node end, ordinary field, start of a node's child or leaf list, and list element.
OPEN = "open"
CLOSE = "close"
FIELD = "field"
LIST = "list"
ITEM = "item"

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[^\[\]{},:"\s]+|\S')
_CLOSERS = {dict: "}", list: "]"}


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


class JsonCursor:
    """A cursor over strict JSON text supplied in chunks. `pieces` must not split a value that is decoded whole.

    Numbers are parsed as floats, and malformed text raises ValueError.
    """

    def __init__(self, pieces: Iterable[str]):
        self._pieces = iter(pieces)
        self._text = ""
        self._at = 0
        self._decode = json.JSONDecoder(
            parse_int=float, parse_constant=_reject_constant
        ).raw_decode

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at end of input."""
        while (offset := _WHITESPACE.match(self._text, self._at).end()) == len(
            self._text
        ):
            if (chunk := next(self._pieces, None)) is None:
                return ""
            self._text, self._at = chunk, 0
        self._at = offset
        return self._text[offset]

    def takes(self, token: str) -> bool:
        """Consume `token` if it comes next, and return whether it matched."""
        matched = self.peek() == token
        self._at += matched
        return matched

    def expect(self, token: str) -> None:
        """Consume `token` or raise JSONDecodeError. An empty token matches the end of input."""
        if not self.takes(token):
            raise json.JSONDecodeError(
                f"Expecting {token!r}" if token else "Extra data", self._text, self._at
            )

    def key(self) -> str:
        """Parse an object key and consume the colon after it."""
        if self.peek() != '"':
            self.expect('"')
        name = self.value()
        self.expect(":")
        return name

    def value(self) -> object:
        """Parse the next complete JSON value."""
        self.peek()
        try:
            value, self._at = self._decode(self._text, self._at)
        except RecursionError:
            return self.value_with_stack()
        return value

    def items(self) -> Iterator[object]:
        """Yield the elements of an array whose opening bracket has just been consumed."""
        if not self.takes("]"):
            yield self.value()
            while self.takes(","):
                yield self.value()
            self.expect("]")

    def value_with_stack(self) -> object:
        """Parse the next value like `value`, using an explicit stack to avoid the recursion limit."""
        stack: list = [[]]
        while True:
            container = stack[-1]
            key = self.key() if isinstance(container, dict) else None
            opens_container = self.peek() in ("{", "[")
            value = {} if self.takes("{") else [] if self.takes("[") else self.value()
            if key is None:
                container.append(value)
            else:
                container[key] = value
            if opens_container:
                stack.append(value)
                if self.peek() != _CLOSERS[type(value)]:
                    continue
            while len(stack) > 1 and self.takes(_CLOSERS[type(stack[-1])]):
                stack.pop()
            if len(stack) == 1:
                return stack[0][0]
            self.expect(",")


def tree_events(
    pieces: Iterable[str], children_key: str, leaves_key: str
) -> Iterator[tuple[str, str | None, object]]:
    """Yield (event, key, value) tuples for a tree of JSON objects with children listed under `children_key`.

    The list under `leaves_key` is streamed one element at a time. Only the current depth is tracked, not the tree.
    """
    cursor = JsonCursor(pieces)
    depth = 1
    in_node = True
    is_first = True
    if not cursor.takes("{"):
        cursor.value()
        raise ValueError("the document is not an object")
    yield OPEN, None, None
    while depth:
        if cursor.takes("}" if in_node else "]"):
            if in_node:
                depth -= 1
                yield CLOSE, None, None
            in_node, is_first = not in_node, False
            continue
        if not is_first:
            cursor.expect(",")
        is_first = False
        if not in_node and cursor.takes("{"):
            depth, in_node, is_first = depth + 1, True, True
            yield OPEN, None, None
        elif not in_node:
            yield ITEM, children_key, cursor.value()
        elif (key := cursor.key()) not in (
            children_key,
            leaves_key,
        ) or not cursor.takes("["):
            yield FIELD, key, cursor.value()
        elif key == children_key:
            in_node, is_first = False, True
            yield LIST, key, None
        else:
            yield LIST, key, None
            for item in cursor.items():
                yield ITEM, key, item
    cursor.expect("")


def indented_lines(pieces: Iterable[str], indent: int) -> Iterator[str]:
    """Pretty-print valid JSON line by line, like `json.dumps` with `indent`. `pieces` must not split a token."""
    line, level, prev_token = "", 0, ""
    for token in (
        match.group() for chunk in pieces for match in _TOKEN.finditer(chunk)
    ):
        follows_opener = prev_token in ("{", "[")
        is_closer = token in ("}", "]")
        level += follows_opener - is_closer
        if follows_opener != is_closer or prev_token == ",":
            yield line
            line = " " * (indent * level)
        line = line + (": " if token == ":" else token)
        prev_token = token
    yield line
