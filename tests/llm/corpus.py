"""Small test corpora. All languages, prose and low-quality texts are synthetic."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import numpy as np
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table
from vitrine.llm.queries import tokenizer_path

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Each language's function words and syllables.
LANGUAGES = {
    "north": ("the of and to a in is it", "th an er on re st ing wh ed ly"),
    "south": ("de la que el en y los se", "ci ón ña do ra ez ll mi ja co"),
    "east": ("и в не на с он по это", "ка ло ми ст ов ен жи ры ча ду"),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\v\f",
        "x",
        "12 34 !?",
        "Two Words",
        "It's  here,\n\n  isn't it?.. ",
        "\x00a b\x01 c",
    ),
    *(
        "a\u00a0  b\u3000 \u2003c\u0085 d",
        "Éé İß ΟΔΟΣ e\u0301 \u0301",
        "漢字 かな 😀👍🏽 ▁x",
        "a b c a b c a b",
        "z z z z",
    ),
    *(
        "a  <|endoftext|> b<|endoftext|><|startoftext|>, <|endof",
        "one line\none line\n \n \none line\r\n#*$%&|<>",
    ),
    "ab" * 1500,
]

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = (
    "id key size copy score kept words rest n_words n_tokens labels unit row turn member identity document original "
    "fingerprint start piece added reference _salt dotted.name"
).split()


def generate_prose(rng: Random, language: str, num_words: int) -> str:
    """Generate sentences in which about a third of the words are function words."""
    function_words, syllables = map(str.split, LANGUAGES[language])

    def generate_word(position: int) -> str:
        word = (
            rng.choice(function_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        return (
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )

    return " ".join(map(generate_word, range(num_words)))


def generate_clean_rows(count: int, seed: int = 0, first_id: int = 0) -> list[tuple]:
    """Generate documents of 80 to 300 words across all languages, about half of them from a single source."""
    rng, rows = Random(seed), []
    for doc_id in range(first_id, first_id + count):
        language = list(LANGUAGES)[doc_id % len(LANGUAGES)]
        source = rng.choice(["web", "web", "web", "books", "news", "Wiki"])
        rows.append(
            (
                doc_id,
                generate_prose(rng, language, rng.randint(80, 300)),
                language,
                source,
            )
        )
    return rows


@cache
def odd_rows() -> list[tuple]:
    """Return clean rows mixed with edge-case texts, a very long text, nulls in every column, duplicate rows and ids."""
    rng = Random(1)
    clean_rows = generate_clean_rows(30)
    edge_case_rows = [
        (100 + i, text, [None, "north"][i % 2], [None, "", "é"][i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    long_row = (-5, generate_prose(rng, "south", 40_000), "south", "books")
    duplicate_id_rows = [
        (7, "another text with the id seven", None, None),
        (None, "no id", "north", "web"),
        (None,) * 4,
    ]
    rows = [
        *clean_rows,
        *edge_case_rows,
        long_row,
        *duplicate_id_rows,
        clean_rows[3],
        clean_rows[3],
        (200, *clean_rows[4][1:]),
    ]
    return rng.sample(rows, len(rows))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame with three partitions. If ``clashing``, add the columns in `CONFLICTING_COLUMN_NAMES`."""
    docs = table(spark, COLUMNS, rows).repartition(3)
    return docs.select(
        "*",
        *(
            F.create_map(F.lit(1), F.lit(2)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES * clashing
        ),
    )


def split_ascii_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    """Encode the full text with the tokenizers library and return its token ids."""
    return _library(tokenizer_name).encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(token_ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.array(token_ids, "<u4").tobytes()


def get_fold(doc_id: int, num_folds: int) -> int:
    """Return the fold that the queries assign to a document."""
    return zlib.crc32(str(doc_id).encode()) % num_folds


@cache
def _library(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(tokenizer_path(name)))
