"""ChatML rendering and parsing, with escaping to prevent text from injecting turn delimiters."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

_TURN_PATTERN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Escape ``<|``, the prefix of all special tokens. Backslashes are doubled to keep the escaping reversible."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def render(turns: Sequence[Mapping[str, str]]) -> str:
    """Render turns as ChatML. A newline terminates the role, so newlines within a role are also escaped."""
    roles = (escape(turn["role"]).replace("\n", "\\n") for turn in turns)
    return "".join(
        f"<|im_start|>{role}\n{escape(turn['content'])}<|im_end|>\n"
        for role, turn in zip(roles, turns)
    )


def parse(text: str) -> list[dict[str, str]]:
    """Parse ChatML text into turns. Inverse of :func:`render`."""
    return [
        {"role": unescape(role), "content": unescape(content)}
        for role, content in _TURN_PATTERN.findall(text)
    ]
