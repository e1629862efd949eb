"""Small test corpora. All words and texts in this directory are synthetic."""

import random
from functools import cache

from pyspark.sql import functions as F

from gangway.session import create_local_df

SYLLABLES = {
    "aa": "ka ri mo ta shi nu ye ko ha mi".split(),
    "bb": "sch ung ber ei lich ver keit ä pf tz".split(),
    "cc": "eau oi ment é ç aux ier que on è".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Two WORDS",
    "12 345 !?",
    "no break ÄÖ İß \x00 nul 😀 中文 ▁",
    "  spaces   around  ",
    "x" * 30_000,
    "word " * 20_000,
]


@cache
def vocabulary(language: str) -> list[str]:
    rng = random.Random(language)
    return [
        "".join(rng.choices(SYLLABLES[language], k=1 + rank % 4))
        for rank in range(4000)
    ]


def words(seed, num_words: int, language: str = "aa") -> list[str]:
    """Sample words from the language's vocabulary with a Zipf distribution."""
    rng = random.Random(f"{seed} {language}")
    vocab = vocabulary(language)
    return [vocab[int(len(vocab) ** rng.random()) - 1] for _ in range(num_words)]


def generate_text(seed, num_words: int, language: str = "aa") -> str:
    return " ".join(words(seed, num_words, language)).capitalize() + "."


def make_documents(spark, texts):
    """Create a multi-partition DataFrame of texts, using each text's index as its `doc_id`."""
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def evaluate_column(spark, column, texts) -> list:
    """Evaluate a column expression over `text` and return the values in input order."""
    rows = (
        make_documents(spark, texts).select("doc_id", column.alias("value")).collect()
    )
    return [row.value for row in sorted(rows, key=lambda row: row.doc_id)]


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = (
        "id key size salt word count ids row others node root bucket component_id kept score rank "
        "shard block vector draw grade common row_no n_tokens piece_ids place first matches"
    )
    new_columns = [name for name in names.split() if name not in df.columns]
    return df.withColumns(dict.fromkeys(new_columns, F.lit("x")))
