"""A small corpus made up for these tests, with copies, long, empty and null texts."""

from __future__ import annotations

import random

import pytest

WORDS = "river market engine Lamp stone über garden signal 42 paper... winter token, bridge naïve copper".split()


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Rows of (doc_id, text); a third of them are copies, some with a word changed."""
    rng = random.Random(7)

    def prose(n: int) -> str:
        return " ".join(f"{rng.choice(WORDS)}{rng.choice(['', '', 's', rng.randrange(99)])}" for _ in range(n))

    shared = prose(60)
    common = prose(120)
    rows: list[tuple[int | None, str | None]] = [(i, prose(rng.randrange(1, 150))) for i in range(10, 40)]
    rows += [(i, common) for i in range(40, 52)]
    rows += [(i, common.replace(common.split()[i], "changed", 1)) for i in range(52, 57)]
    rows += [(i, f"{prose(20)}\n{shared}\t{prose(i % 7)}") for i in range(60, 66)]
    rows += [(70, f"{shared} {shared}"), (71, prose(6000)), (72, "ab" * 300), (73, "the end"), (74, "One")]
    rows += [(80, None), (81, ""), (82, " \t\n"), (83, "日本語のテキスト 😀 " * 30)]
    return rows + [(10, rows[0][1]), (84, "again and again"), (84, "another text, same id"), (None, common)]


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The corpus with columns whose names the operators use for themselves."""
    rows = [(i, t, *"abcdef") for i, t in texts]
    names = ("hash", "n", "score", "kept", "secrets", "row")
    return spark.createDataFrame(rows, f"doc_id long, text string, {' string, '.join(names)} string").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
