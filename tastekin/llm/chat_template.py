"""Chat template: markers that delimit each turn, and reversible escaping that prevents marker
injection.

Escaping doubles backslashes and inserts one after the first character of any marker in the text,
so every marker in a formatted conversation comes from the template.
"""

import re
from base64 import b64decode

import tiktoken

from tastekin.llm.inputs import resolve_vocabulary_path

# The opening and closing markers of a turn, by role.
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Custom roles are written by name. These go before the role, before the text, and after the text.
ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
SPECIAL_TOKENS = (
    *(marker for pair in TURN_MARKERS.values() for marker in pair),
    *ROLE_MARKERS,
)

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Long runs are tokenized in chunks of this length, as the pre-tokenizer cannot handle unbounded runs.
MAX_RUN_LENGTH = 4096

_MARKER_PATTERN = "|".join(map(re.escape, SPECIAL_TOKENS))
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in TURN_MARKERS.items()}


def escape(text: str) -> str:
    """Escape all markers and backslashes in the text."""
    return re.sub(
        _MARKER_PATTERN,
        lambda match: f"{match[0][0]}\\{match[0][1:]}",
        text.replace("\\", "\\\\"),
    )


def unescape(text: str) -> str:
    """Restore text produced by ``escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    parts = re.split(f"({_MARKER_PATTERN})", formatted)
    turns, custom_role = [], ""
    for marker, text in zip(parts[1::2], parts[2::2]):
        if marker == ROLE_MARKERS[0]:
            custom_role = unescape(text)
        elif marker == ROLE_MARKERS[1] or marker in _ROLE_BY_MARKER:
            turns.append((_ROLE_BY_MARKER.get(marker, custom_role), unescape(text)))
    return turns


def read_token_ranks(vocabulary: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a ``.tiktoken`` file."""
    lines = resolve_vocabulary_path(vocabulary).read_bytes().splitlines()
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ChatTokenizer:
    """A lossless byte-level tokenizer that adds each marker to the vocabulary as a special token."""

    def __init__(self, ranks: dict[bytes, int]):
        self._marks = {
            marker: i
            for i, marker in enumerate(SPECIAL_TOKENS, max(ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._marks,
        )

    def encode_turn(
        self, role: str, text: str
    ) -> tuple[list[int], list[int], list[int]]:
        """Return the token ids of a turn's prefix, text and suffix."""
        if role in TURN_MARKERS:
            opening, closing = (self._marks[marker] for marker in TURN_MARKERS[role])
            return [opening], self._encode(text), [closing]
        opening, separator, closing = (self._marks[marker] for marker in ROLE_MARKERS)
        return [opening, *self._encode(role), separator], self._encode(text), [closing]

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(ids, errors="strict")

    def _encode(self, text: str) -> list[int]:
        chunks = [escape(text)]
        if len(text) > MAX_RUN_LENGTH:
            chunks = re.split(
                rf"(\S{{{MAX_RUN_LENGTH}}}|\s{{{MAX_RUN_LENGTH}}})", chunks[0]
            )
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]
