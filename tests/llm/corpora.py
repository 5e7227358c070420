"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ka lo mi ren tu sha vé ño zür ba po di".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, num_words: int, words_per_line: int = 12) -> str:
    words = generate_words(rng, num_words)
    lines = (
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def edge_case_rows() -> Rows:
    """Return nulls, blanks, ties, duplicates, extreme ids, special characters and two huge texts."""
    rng = random.Random(1)
    duplicate_text = generate_prose(rng, 40)
    null_id_text = generate_prose(rng, 40)
    long_text = generate_prose(rng, 60_000)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r\n"),
        (9003, "?!"),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, generate_prose(rng, 30)),
        (9005, duplicate_text),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
        (9006, null_id_text),
        (9007, "nul\0 ตลาด 😀😀 É é x\x85y\x1cz"),
        (9008, long_text),
        (9009, f"{generate_prose(rng, 20)}\n{long_text}"),
        (-(1 << 63), duplicate_text[:90]),
        ((1 << 63) - 1, null_id_text[20:]),
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame, with extra string columns that each hold their own name."""
    schema = ", ".join(
        ["doc_id bigint, text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return spark.createDataFrame(
        [(*row, *extra_columns) for row in rows], schema
    ).coalesce(3)
