"""Small test corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from propensity.runtime import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = """
    key _key KEY_0 salt owner digest node root summary n_shingles component_id place start ids n_tokens
    mix mix_key mix_own position size label measures found score words ends term weight fingerprint seed
    context item_id contaminated candidates span spans count address rejected host a.b
""".split()


def random_text(
    n_words: int, seed: object, syllables: str = "ba de ki lo mu na re si tu va zo fe"
) -> str:
    """Generate deterministic text from synthetic, mostly distinct words."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{tag}x{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c ", "en", "web"),
    (4, "12 + 34 = 46 !!!", "en", "Ä"),
    (5, "Word", "en", "books"),
    (6, random_text(60, 6), "en", "web"),
    (6, random_text(60, 6), "en", "web"),
    (7, random_text(60, 6), None, "books"),
    (8, random_text(50, 8), "en", None),
    (8, random_text(50, 9), "en", "web"),
    (None, random_text(40, 10), "en", "web"),
    (None, None, None, None),
    (-5, random_text(30_000, 11), "en", "books"),
    (9, "ab" * 20_000, "en", "web"),
    (2**62, "Ünï çödé İß 漢字 😀 x\x00y <|endoftext|> it's", "en", "Ä"),
]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def sort_records(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows as tuples with nulls first, matching ``tests.support.collect_sorted``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_links(
    texts: Sequence[str | None], width: int, threshold: str
) -> dict[tuple, Fraction]:
    shingles = [shingle_set(text, width) for text in texts]
    similarities = {
        (i, j): Fraction(len(shingles[i] & shingles[j]), len(shingles[i] | shingles[j]))
        for i, j in combinations(range(len(shingles)), 2)
        if not shingles[i].isdisjoint(shingles[j])
    }
    return {
        pair: jaccard
        for pair, jaccard in similarities.items()
        if jaccard >= Fraction(threshold)
    }


def brute_force_roots(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots
