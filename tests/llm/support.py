"""Test data builders for the text operators. All texts are synthetic."""

import random
import re

from volgauge.llm.frames import BROADCAST_LIMIT_SETTING
from volgauge.session import session_setting
from volgauge.sources.literals import create_local_dataframe

SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' output or temporary columns, plus some that need special quoting.
CONFLICTING_COLUMNS = (
    *"score predicted severity grade toxic shard slot ids decoded size draw label digest content node row".split(),
    *"component kept group order start total count _draw _block _rank _digest _class _listed _sum_place".split(),
    "a.b",
    "c`d",
)


def prose(seed, words=60):
    """Generate sentences of synthetic words, with almost no phrase overlap between seeds."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "cor",
        "di",
        "el",
        "fu",
        "gré",
        "ho",
        "is",
        "ju",
        "ka",
        "lü",
        "mo",
        "ne",
        "or",
        "pi",
    ]
    generated_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(generated_words))


LONG_TEXT = prose("long", 400_000)

EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "a"),
    (4, "one", "b"),
    (5, prose(5), "b"),
    (5, prose(5), "b"),
    (6, prose(6), "a"),
    (6, prose(60), None),
    (None, prose(7), "a"),
    (None, None, None),
    (-(2**63), "naïve 梦 🙂\x00\u00a0end", "é"),
    (2**63 - 1, LONG_TEXT, "b"),
]


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples. The source defaults to ``web``."""
    return create_local_dataframe(spark, [(*row, "web")[:3] for row in rows], SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, df[0]))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def disable_broadcast_joins(spark):
    """Temporarily set the broadcast limit to zero so every key table is treated as too large to broadcast."""
    return session_setting(spark, BROADCAST_LIMIT_SETTING, "0")
