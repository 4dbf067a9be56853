"""Small document tables made up for the tests, with the odd rows that every operator must take."""

import random
import re

SCHEMA = "doc_id long, text string, row_number string, row string, count int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed: int = 1, documents: int = 90) -> list[tuple]:
    """(doc_id, text, and columns whose names operators might want for themselves)."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 8))) for _ in range(300)] + [
        "naïve", "漢字", "🙂", "a b", "It's", "#tag", "$5", "a|b", "x" * 70]

    def words(n: int) -> str:
        return "".join(pick.choice(vocabulary) + pick.choice([" "] * 12 + ["\n", "  ", "\t", "\r\n"]) for _ in range(n))
    shared = [words(n) for n in (12, 25, 40, 60, 90)]
    lines = [f"  The Shared line number {i} of a good many documents, Äpfel included \t" for i in range(4)]
    texts: list[str | None] = []
    for _ in range(documents):
        parts = [words(pick.randint(0, 60)) for _ in range(pick.randint(1, 4))]
        parts += pick.choices(shared, k=pick.choice([0, 0, 1, 2]))
        parts += ["\n" + x.upper() + "\n" if pick.random() < 0.3 else f"\n{x}\n" for x in lines if pick.random() < 0.2]
        pick.shuffle(parts)
        texts.append("".join(parts))
    base = words(120)
    near = base.split(" ")
    near[3] = "changed"
    texts += [base, base, base, " ".join(near), base + "more", shared[4] * 3, "the same " * 40]
    texts += [None, "", " ", "\n\n", "one", "a b c d", "a b c d", words(9000) + shared[3]]
    rows = [(i * 7 % 1000, text, "clash", None, i) for i, text in enumerate(texts)]
    return rows + [rows[5], (None, texts[6], None, "clash", 1), (None, None, None, None, None)]


def frame(spark, rows: list[tuple], parts: int = 5):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts, "count")


def unique(rows: list[tuple]) -> list[tuple]:
    """The rows whose ids say which document comes first."""
    return list({r[0]: r for r in rows if r[0] is not None}.values())


def clashes_kept(result) -> bool:
    return {"row_number", "row", "count"} <= set(result.columns)
