"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table
from tests.llm.plain import Doc

# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    *(
        "row_key",
        "block",
        "place",
        "name",
        "words",
        "lines",
        "size",
        "score",
        "kept",
        "copies",
        "fingerprint",
    ),
    *("spans", "quality", "group", "host", "rule", "n_words", "column_0", "odd.name"),
]


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "ci",
        "do",
        "el",
        "fü",
        "go",
        "hy",
        "is",
        "jo",
        "ké",
        "lu",
        "mo",
        "nt",
        "or",
        "pa",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_docs() -> list[Doc]:
    """Return null, empty, blank, very long and duplicate texts, a duplicate row, extreme and null ids, and unusual characters."""
    shared_text = prose(1, 90)
    long_text = prose(2, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "word"),
        (5, shared_text),
        (5, shared_text),
        (6, shared_text.replace(" ", " \n ")),
        (7, f"{prose(3, 30)} {shared_text} {prose(4, 30)}"),
        (8, long_text),
        (9, long_text[:-1] + "!"),
        (10, "no\xa0break wide\x1cfile\x85next \0 ÀÉ Σ İ 😀 中文"),
        (11, "ha " * 500),
        (12, "a" * 3000),
        (None, shared_text),
        (None, prose(5, 40)),
        (-(2**63), prose(6, 60)),
        (2**63 - 1, prose(6, 60).upper()),
    ]


def make_overlapping_docs(seed: int, n_docs: int) -> list[Doc]:
    """Generate documents that combine random words with excerpts from a few shared passages."""
    rng = random.Random(seed)
    passages = [prose(seed + offset, 60).split() for offset in range(4)]

    def sample_excerpt() -> str:
        start = rng.randrange(40)
        return " ".join(rng.choice(passages)[start : start + rng.randrange(30)])

    texts = [
        f"{sample_excerpt()} {prose(rng.getrandbits(32), rng.randrange(9))} {sample_excerpt()}"
        for _ in range(n_docs)
    ]
    return list(zip(rng.sample(range(10 * n_docs), n_docs), texts, strict=True))


def documents(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    """Create a DataFrame of the documents with null `lang` and `source`, plus the `CLASHING_COLUMNS`."""
    rows = [(*doc, None, None) for doc in docs]
    return with_clashing_columns(
        table(spark, "doc_id bigint, text string, lang string, source string", rows)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("x").alias(name) for name in CLASHING_COLUMNS])
