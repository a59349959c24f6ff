"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, id string, spans int, row string"


def passage(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    source = random.Random(seed)
    return " ".join("".join(source.choice("abcdeéghß") for _ in range(source.randint(2, 9))) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Copies, near-copies, shared passages, repeated rows, NULLs, blanks and a long text; the last columns have clashing names."""
    shared, body = passage(1, 60), passage(2, 120)
    lines = "\n".join(passage(s, 9) for s in range(20, 26))
    texts = [
        body, body, body.replace("a", "b", 1), f"{passage(3, 30)} {shared} {passage(4, 20)}", f"{passage(5, 7)}\t{shared}\n{passage(6, 50)}",
        f"{shared} {shared}", None, "", "  \n\t ", "one", "One two", f"{lines}\nown line", f"first\n\n{lines.upper()}\n{lines}", f"{lines}", "x" * 500, "ab" * 300,
        passage(7, 20_000), "\x00 nul and \U0001f642 " * 20,
    ]
    rows = [(i * 3, text, "other", 1, None) for i, text in enumerate(texts)]
    # A repeated row, one without an id, and two texts under one id.
    return [*rows, rows[3], (None, body, None, None, "r"), (3000, shared, None, None, None), (3000, lines, None, None, None)]


def table(spark, rows: list[tuple], parts: int = 3):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)
