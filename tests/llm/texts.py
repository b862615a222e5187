"""Synthetic test texts, including prose generated from random syllables."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": "ka lo mi nu ta re so vi pa do",
    "bb": "sch ung ein ber keit ach zu lich ür ge",
    "cc": "ов ни ра ко ст ел ая ть ми да",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "no\xa0break\u2003space\x1cand\x85more",
    "ÀÉ İß ΟΔΟΣ e\u0301 J\u030c 😀 中文 \x00 nul",
    "12 345 -- 6.7",
    "same\nsame\r\nsame\n \n \nsame",
    "<|endoftext|> a<|startoftext|>b </s>",
    "x" * 70_000,
    "la " * 70_000,
]


def prose(seed: int, words: int = 120, lang: str = "aa") -> str:
    """Generate text in a synthetic language, with a few sentences per line."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang].split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize()
        for start in range(0, words, 10)
    ]
    return "".join(sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences)


def with_ids(texts, start_id: int = 0) -> list[tuple]:
    """Return (id, text) pairs with sequential IDs."""
    return list(enumerate(texts, start_id))
