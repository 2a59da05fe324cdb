"""Prose, junk and awkward rows. All of it is made up for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.session import create_small_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly tion wh sh".split(),
    "de": "sch ein ung ge be ver keit heit ü ö ß tz pf lich ach ie".split(),
    "ru": "ст но то на ен ов ни ра во ко ще ый ть жи пр ль".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to in a".split(),
    "de": "der die und zu das".split(),
    "ru": "и в не на".split(),
}
# Column names that the operators use internally.
CLASHING_NAMES = (
    "id key line line_no length size digest payload address head component component_id kept group tile first start "
    "offset ids words seed score quality toxic label rank copies home cell n_tokens first_sequence slots cut_"
).split()


def words(random: Random, count: int, lang: str = "en") -> list[str]:
    def generate_word() -> str:
        return "".join(random.choices(SYLLABLES[lang], k=random.randint(2, 4)))

    return [
        (
            random.choice(FUNCTION_WORDS[lang])
            if random.random() < 0.3
            else generate_word()
        )
        for _ in range(count)
    ]


def prose(random: Random, count: int, lang: str = "en") -> str:
    separators = random.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1], k=count)
    return "".join(
        word + separator
        for word, separator in zip(words(random, count, lang), separators)
    ).strip()


def junk(random: Random, count: int) -> str:
    tokens = words(random, count)
    return random.choice(
        ["!! ".join(tokens).upper(), " ".join(tokens[:1] * count), "$$$ ".join(tokens)]
    )


def with_replaced_words(random: Random, text: str, count: int) -> str:
    tokens = text.split(" ")
    for i in random.sample(range(len(tokens)), count):
        tokens[i] = f"other{random.randrange(10**9)}"
    return " ".join(tokens)


def make_adversarial_df(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, and repartition into three partitions."""
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_adversarial_df(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
