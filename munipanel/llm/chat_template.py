r"""Chat template: turn delimiters, and escaping that prevents special token injection.

Escaping inserts a backslash after the first character of each special token and before each
backslash, so ``</s>`` becomes ``<\/s>``. Escaped text contains no special tokens, and removing the
inserted backslashes restores the original.
"""

import base64
import re
from collections.abc import Sequence

import tiktoken

from munipanel.llm.tokens import vocabulary_path

VOCABULARY = "byte_bpe_50k.tiktoken"
ASSISTANT = "assistant"

# Start and end tokens for each standard role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
# Tokens for any other role: before the role name, before the text and after the text.
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

SPECIAL_TOKENS = [
    *(token for tokens in ROLE_DELIMITERS.values() for token in tokens),
    *CUSTOM_ROLE_DELIMITERS,
]

# Pre-tokenization pattern used by public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPECIAL_TOKEN_PATTERN = re.compile(
    "(" + "|".join(map(re.escape, SPECIAL_TOKENS)) + ")"
)
_ESCAPE_PATTERN = re.compile(
    "|".join(
        [
            r"\\",
            *(
                f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                for token in SPECIAL_TOKENS
            ),
        ]
    )
)
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_START_TOKEN = {
    start_token: role for role, (start_token, _) in ROLE_DELIMITERS.items()
}

# BPE merging is quadratic on unbroken runs, so long texts are encoded in chunks. Each chunk ends
# before a word, which is already a token boundary, unless there is none within 4,096 characters.
_CHUNK_PATTERN = re.compile(r".{1,4096}(?= \S|\Z)|.{4096}", re.DOTALL)


def escape(text: str) -> str:
    """Escape special tokens and backslashes in ``text``."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(escaped: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return _UNESCAPE_PATTERN.sub(r"\1", escaped)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into the role and unescaped text of each turn."""
    parts = _SPECIAL_TOKEN_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for token, text in zip(parts[1::2], map(unescape, parts[2::2]), strict=True):
        if token == CUSTOM_ROLE_DELIMITERS[0]:
            custom_role = text
        elif token == CUSTOM_ROLE_DELIMITERS[1] or token in _ROLE_BY_START_TOKEN:
            turns.append((_ROLE_BY_START_TOKEN.get(token, custom_role), text))
    return turns


class ChatTokenizer:
    """Tokenizer for a byte-level ``.tiktoken`` vocabulary extended with ``SPECIAL_TOKENS``."""

    def __init__(self, vocabulary: str = VOCABULARY) -> None:
        lines = map(bytes.split, vocabulary_path(vocabulary).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        first_special_id = max(ranks.values()) + 1
        self._control_ids = {
            token: first_special_id + i for i, token in enumerate(SPECIAL_TOKENS)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._control_ids,
        )

    def encode_turn(self, role: str, text: str) -> tuple[list[int], slice]:
        """Return a turn's token ids, including delimiters, and the slice covering its text."""
        if role in ROLE_DELIMITERS:
            start_id, end_id = map(self._control_ids.get, ROLE_DELIMITERS[role])
            prefix = [start_id]
        else:
            start_id, separator_id, end_id = map(
                self._control_ids.get, CUSTOM_ROLE_DELIMITERS
            )
            prefix = [start_id, *self._encode_text(role), separator_id]
        body = self._encode_text(text)
        return [*prefix, *body, end_id], slice(len(prefix), len(prefix) + len(body))

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to formatted text, preserving delimiters and escapes."""
        return self._encoding.decode(ids)

    def _encode_text(self, text: str) -> list[int]:
        ids: list[int] = []
        for chunk in _CHUNK_PATTERN.findall(escape(text)):
            ids += self._encoding.encode_ordinary(chunk)
        return ids
