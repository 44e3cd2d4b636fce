import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(seed, n, letters="abcdefghij"):
    r = random.Random(seed)
    common = ["the", "of", "and", "to", "in", "is"]
    return " ".join(
        r.choice(common) if r.random() < 0.4 else "".join(r.choices(letters, k=r.randint(3, 8))) for _ in range(n)
    )


@pytest.fixture(scope="session")
def rows():
    """Made-up texts: odd ones, copies, near copies, shared passages and invented personal data."""
    base, shared = prose(1, 300), prose(2, 120)
    words = base.split()
    near = " ".join([*words[:150], "changed", *words[151:]])
    further = " ".join([*words[:40], "other", *words[41:150], "changed", *words[151:]])
    half = " ".join([*words[:150], *prose(3, 150).split()])
    call = "Call +1 (555) 010-0199 or mail jo.doe_1@mail.example.com_x@b.example.org. from 10.0.0.255, not 10.0.0.256.1"
    card = "card 4111 1111 1111 1111 or 4111111111111112, code 12345678901234567890123"
    texts = [
        None, "", " \t\n", "one", "One", "two words", "▁ sign \U0001f600 é́ \x00 end", base, base, base.upper(),
        base.replace(" ", "\n "), near, further, half, f"{prose(4, 80)} {shared} {prose(5, 80)}", f"{shared}\n{prose(6, 90)}",
        "a" * 1500, "xyz " * 400, "same line here\n" * 60, prose(7, 9000), prose(8, 70) + " ### $$$ <<<>>>" * 40,
        call, f"{call} {card}", f"{card}\n{call}", "9" * 3000, "x" * 40_000 + " y", "the of " + prose(9, 60) + " x y",
    ]
    langs, sources = ["en", "de", None, ""], ["a.example.com", "b.example.de", None]
    return [
        (i * 7 + 3, t, langs[i % 4], sources[i % 3], None if t is None else len(t), "clashes with a result column")
        for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def pairs(rows):
    return [(r[0], r[1]) for r in rows]


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def spark():
    from emporium.session import build_session
    import tempfile

    session = build_session("local[8]", app_name="emporium-text-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session
