"""Small corpora for testing the text operators. All text is synthetic, including the junk."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Stop words and syllables for three synthetic languages.
LANGUAGES = {
    "north": (
        "the of and to in is it on".split(),
        "ther ing st an ble on wh ed re ly".split(),
    ),
    "south": (
        "la de el que y los un se".split(),
        "ción ña ado mi ez co rr ue bo ía".split(),
    ),
    "east": (
        "der die und zu das mit den im".split(),
        "sch keit ung ü ver ach tz ei pf ge".split(),
    ),
}
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "Block",
    "words",
    "n_words",
    "KEPT",
    "group",
    "rate",
    "count",
    "_settled",
    "_carried_0",
    "a.b`c",
)


def generate_prose(seed: object, num_words: int, lang: str = "north") -> str:
    """Generate sentences in a synthetic language."""
    rng, (stop_words, syllables) = random.Random(f"{seed}{lang}"), LANGUAGES[lang]

    def generate_word(position: int) -> str:
        parts = (
            [rng.choice(stop_words)]
            if rng.random() < 0.35
            else rng.choices(syllables, k=rng.randint(2, 4))
        )
        word = "".join(parts)
        return (
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )

    return "".join(
        generate_word(i) + ("\n" if i % 36 == 35 else " ") for i in range(num_words)
    ).strip()


def generate_junk(seed: int, num_words: int = 120) -> str:
    """Generate low-quality text. The seed selects all caps, symbol noise, a menu without stop words, or repetition."""
    tokens = generate_prose(seed, num_words).split()
    return [
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(f"{word}###" for word in tokens),
        " | ".join(word for word in tokens if len(word) > 5),
        " ".join(tokens[:1] * num_words),
    ][seed % 4]


def replace_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in the text."""
    tokens = text.split()
    for position in random.Random(str(seed)).sample(
        range(len(tokens)), num_replacements
    ):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def edge_case_documents() -> list[tuple]:
    """Return null, empty, blank and very long texts, null and duplicate IDs, duplicate rows, and unusual characters."""
    duplicate_text = generate_prose("twin", 60)
    return [
        (9001, None, "north", "web"),
        (9002, "", None, None),
        (9003, " \t\r\n\v\f ", "north", "web"),
        (9004, "one", "north", None),
        (None, generate_prose("nameless", 70), "north", "web"),
        (None, duplicate_text, None, "web"),
        (None, None, None, None),
        (9005, duplicate_text, "north", "web"),
        (9005, duplicate_text, "north", "web"),
        (9005, generate_prose("namesake", 50), "north", "web"),
        (
            -7,
            "日本語の文　🙂 İstanbul\xa0ÉCOLE\x85x y \0 it's <|endoftext|>\r\n" * 9,
            "north",
            "web",
        ),
        (2**62, generate_prose("long", 30_000), "north", "books"),
        (9006, "z" * 40_000, "north", "web"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, (*row, "north", "web"))) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add a column with the literal "mine" for each name in `CONFLICTING_COLUMNS`."""
    return docs_df.select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def assert_columns_preserved(rows: Sequence, added_cols: Sequence[str] = ()) -> None:
    """Assert that rows have exactly the input columns plus `added_cols`, with conflicting ones intact unless replaced."""
    preserved_cols = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in added_cols
    ]
    assert rows[0].__fields__ == [*DOCUMENT_SCHEMA.names, *preserved_cols, *added_cols]
    assert {row[name] for row in rows for name in preserved_cols} == {"mine"}


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def to_multiset(rows: Iterable, *names: str) -> Counter:
    """Return the named fields of each row as a multiset, converting lists to tuples."""
    fields = ([row[name] for name in names] for row in rows)
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in values)
        for values in fields
    )
