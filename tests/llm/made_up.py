"""Texts invented for the tests."""

import random


def words(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("aeinorst", k=chosen.randint(2, 7))) for _ in range(n))


def made_up_texts() -> list[str | None]:
    """Texts invented for the tests: prose-like words, copies, near copies and odd cases."""
    base = words(1, 120).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 60, 12)]
    return [None, "", " ", "\n\t ", "one", "One  TWO", "one two three", "one two three four", "ONE two three\tfour",
            " ".join(base), " ".join(base), " ".join(base).upper(), *near, " ".join(base[:70]), "?!. 12 34", "héé ñandú Ünder",
            "\U0001f600 smile", "日本語の文章です。空白はありません。", words(2, 30_000), "x" * 50_000, *(words(k, 40) for k in range(10, 30)), "a b " * 300]
